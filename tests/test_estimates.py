"""Hazard ratios, change points and matched pairs against plain calculations on small made-up rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from carelake.operators import change_points, matching, relink, survival
from tests import fixtures as fx

DAY0 = dt.date(2025, 1, 1)
MART = ("encounter_id string, patient_id string, encounter_type string, service_line string, admit_date date, "
        "discharge_date date, next_encounter_id string, next_admit_date date, readmitted_30d int")
PATIENTS = "patient_id string, age_years int, risk_segment string"


def _readmissions(rng, count, types):
    rows, people = [], []
    for i in range(count):
        risk, age = rng.choice(["low", "moderate", "high"]), rng.randrange(90)
        people.append((f"P{i}", age, risk))
        left = DAY0 + dt.timedelta(rng.randrange(40))
        gap = rng.choice([None, None, 0, 1, 2, 3, 5, 8 if risk == "low" else 2, 30])
        again = None if gap is None else left + dt.timedelta(gap)
        rows.append((f"E{i}", f"P{i}", rng.choice(types), "surgery", left, left, again and "next", again, 0))
    return rows, people


def _plain_cox(rows, people, columns):
    """Breslow's partial likelihood with a loop over readmissions and plain Newton steps."""
    end = max(r[4] for r in rows)
    traits = {p: (risk == "moderate", risk == "high", age / 10) for p, age, risk in people}
    data = [(((r[7] or end) - r[5]).days, r[7] is not None,
             np.array([*traits[r[1]][:2], r[2] == "emergency", r[2] == "inpatient", traits[r[1]][2]], float)[columns]) for r in rows]
    data = [x for x in data if x[0] >= 1]
    b = np.zeros(len(columns))
    for _ in range(30):
        slope, information = np.zeros(len(b)), np.zeros((len(b), len(b)))
        for time, event, x in data:
            if event:
                at_risk = np.array([v for t, _, v in data if t >= time])
                w = np.exp(at_risk @ b)
                mean = w @ at_risk / w.sum()
                slope += x - mean
                information += (at_risk * w[:, None]).T @ at_risk / w.sum() - np.outer(mean, mean)
        b = b + np.linalg.solve(information, slope)
    s = np.sqrt(np.diag(np.linalg.inv(information)))
    return np.exp([b, b - 1.96 * s, b + 1.96 * s]).T


@pytest.mark.parametrize("types,columns,empty", [
    (["emergency", "inpatient", "outpatient"], [0, 1, 2, 3, 4], {"risk_complex"}),
    (["emergency", "inpatient"], [0, 1, 2, 4], {"risk_complex", "type_inpatient"}),  # inpatient = 1 - emergency
])
def test_hazards_equal_a_plain_solver(spark, types, columns, empty):
    rows, people = _readmissions(random.Random(4), 90, types)
    patients = spark.createDataFrame(people, PATIENTS)
    for copies in (1, 3):
        found = survival.readmission_hazards(spark.createDataFrame(rows * copies, MART), patients).collect()
        assert {r["term"] for r in found if r["hazard_ratio"] is None} == empty
        ratios = np.array([tuple(r)[1:] for r in found if r["hazard_ratio"] is not None])
        expected = _plain_cox(rows, people, columns)
        np.testing.assert_allclose(ratios[:, 0], expected[:, 0], rtol=1e-6)
        if copies == 1:
            np.testing.assert_allclose(ratios, expected, rtol=1e-5)


def test_no_rows_give_no_ratios(spark):
    found = survival.readmission_hazards(spark.createDataFrame([], MART), spark.createDataFrame([], PATIENTS)).collect()
    assert [r["hazard_ratio"] for r in found] == [None] * 6
    assert survival.readmission_survival(spark.createDataFrame([], MART)).count() == 0


def _cost(values, cuts, penalty):
    variance = (np.diff(values) ** 2).mean() / 2
    parts = np.split(np.asarray(values, float), cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * penalty * np.log(len(values)) * variance


def test_levels_equal_trying_every_segmentation():
    rng = random.Random(2)
    for n in (1, 5, 6, 11, 13):
        for _ in range(20):
            values = [rng.choice([0, 1, 2]) + (6 if i > n / 2 else 0) for i in range(n)]
            options = [c for k in range(n) for c in itertools.combinations(range(3, n - 2), k)
                       if all(b - a >= 3 for a, b in zip(c, c[1:]))] if n >= 6 else [()]
            best = min(_cost(values, c, 0.5) for c in options) if n > 1 else 0
            found = change_points.levels(np.array(values, float), 3, 0.5)
            assert found[-1] == n and (n == 1 or _cost(values, found[:-1], 0.5) == pytest.approx(best, abs=1e-6))
    assert change_points.levels(np.full(50, 3.0), 5) == [50]


def test_segments_cover_the_calendar(spark):
    days = [DAY0 + dt.timedelta(i) for i in range(80) for _ in range(1 if i < 40 else 9)]
    rows = [("surgery", dt.datetime.combine(d, dt.time(5))) for d in days] + [("cardiology", dt.datetime(2025, 1, 3))]
    table = spark.createDataFrame(rows, "service_line string, admit_datetime timestamp_ntz")
    found = sorted(tuple(r) for r in change_points.volume_change_points(table).collect())
    last, cut = days[-1], DAY0 + dt.timedelta(40)
    assert found == [("cardiology", 1, DAY0, last, 1 / 80),
                     ("surgery", 1, DAY0, cut - dt.timedelta(1), 1.0), ("surgery", 2, cut, last, 9.0)]
    assert change_points.volume_change_points(table.limit(0)).count() == 0


def test_as_many_pairs_as_possible(spark):
    rng = random.Random(8)
    stays = [(f"E{i}", rng.choice("AB"), rng.choice(["low", "high"]), rng.randrange(40, 75), i % 2, int(rng.random() < 0.4))
             for i in range(160)] + [("E900", "C", "low", 50, 1, 0), ("E901", "D", "low", 50, 0, 1)]
    table = spark.createDataFrame(stays, "encounter_id string, service_line string, risk_segment string, age_years int, "
                                         "readmitted int, treated int")
    pairs = matching.matched_controls(table, years=2)
    rows = pairs.collect()
    by_id = {s[0]: s for s in stays}
    assert sorted(r[0] for r in rows) == sorted(s[0] for s in stays if s[5])
    matched = [r for r in rows if r["control_encounter_id"]]
    assert len({r["control_encounter_id"] for r in matched}) == len(matched)
    for r in matched:
        case, control = by_id[r["case_encounter_id"]], by_id[r["control_encounter_id"]]
        assert case[1:3] == control[1:3] and abs(case[3] - control[3]) <= 2 and control[5] == 0
        assert (r["case_readmitted"], r["control_readmitted"]) == (case[4], control[4])

    partner = {}

    def augment(case, seen):
        for s in stays:
            if not s[5] and s[1:3] == case[1:3] and abs(s[3] - case[3]) <= 2 and s[0] not in seen:
                seen.add(s[0])
                if s[0] not in partner or augment(partner[s[0]], seen):
                    partner[s[0]] = case
                    return True
        return False

    assert len(matched) == sum(augment(s, set()) for s in stays if s[5])
    after, before = matching.balance(table, pairs).orderBy("stage").collect()
    assert (after["cases"], after["controls"], after["mix_difference"]) == (len(matched), len(matched), 0)
    assert abs(after["case_age"] - after["control_age"]) <= 2 and before["cases"] + before["controls"] == len(stays)


def test_relinking_splits_a_patient_with_many_orders(spark):
    rng = random.Random(1)
    time = lambda h: (dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)).isoformat(" ")
    stays = []
    for i in range(120):
        start = rng.randrange(400)
        stays.append((f"E{i:03}", rng.choice(["P1", "P1", "P2"]), "inpatient", "surgery", time(start),
                      rng.choice([time(start + rng.randrange(-2, 9)), None]) if i % 9 == 0 else time(start + rng.randrange(4)), "I10", "home"))
    orders = [(f"L{i:03}", f"E{rng.randrange(130):03}", rng.choice(["P1", "P2"]), time(rng.randrange(420)), "crp", 1.0, "normal")
              for i in range(300)]
    raw = fx.raw_tables(spark, encounters=stays, labs=orders)
    plain = relink.misfiled_lab_orders(raw.encounters, raw.lab_orders).collect()
    split = relink.misfiled_lab_orders(raw.encounters, raw.lab_orders, [("P1", 3_000_000)]).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, split)) and len(plain) > 200
    for r in plain:
        at = next(o[3] for o in orders if o[0] == r["lab_order_id"])
        fits = [s[0] for s in stays if s[1] == r["patient_id"] and s[4] <= at and (s[5] is None or at <= s[5])]
        assert (r["candidates"], r["relinked_encounter_id"]) == (len(fits), fits[0] if len(fits) == 1 else None)
