"""Admission forecasts, changes between two journeys and diagnosis groups; small rows are made up for the tests."""

import datetime as dt
import random

import pytest

from carelake import schemas as S
from carelake.operators.communities import diagnosis_communities
from carelake.operators.forecast import admission_forecast
from carelake.plans import refresh

AS_OF = dt.datetime(2026, 1, 1)
DIAGNOSES = "patient_id int, primary_diagnosis_code string"


def _stays(first, days, daily, rng):
    """``daily`` stays a day, half of them extracted at once and half ten days later."""
    for day in range(days):
        for n in range(daily):
            admitted = first + dt.timedelta(days=day, hours=rng.randrange(20))
            yield (f"E{first:%j}-{day}-{n}", "P1", "inpatient", "surgery", admitted, None, None, None,
                   admitted + dt.timedelta(days=10 * (n % 2), hours=2))


def test_forecast_makes_up_for_late_extracts_and_ignores_later_rows(spark):
    rng = random.Random(1)
    rows = list(_stays(AS_OF - dt.timedelta(days=120), 150, 20, rng))
    rows += [("old", "P1", "inpatient", "closed", dt.datetime(2025, 1, 1), None, None, None, dt.datetime(2025, 1, 2)),
             ("x", "P1", "inpatient", None, None, None, None, None, dt.datetime(2025, 1, 2))]
    forecast = lambda given: {(r[0], r[1]): r[2] for r in admission_forecast(
        spark.createDataFrame(given, S.RAW_SCHEMAS[S.ENCOUNTERS]), str(AS_OF)).collect()}
    got = forecast(rows + rows[:100])
    assert len(got) == 56 and {line for line, _ in got} == {"surgery", "closed"}
    assert min(d for _, d in got) == AS_OF.date() and max(d for _, d in got) == dt.date(2026, 1, 28)
    for (line, _), expected in got.items():
        assert expected == (pytest.approx(20, rel=0.1) if line == "surgery" else 0)
    assert forecast([r for r in rows if r[-1] < AS_OF]) == pytest.approx(got)
    assert forecast([]) == {}


def test_changes_turn_the_old_journey_into_the_new_one(spark, small):
    old, new = (refresh.journey_as_of(spark, small, f"2025-{month}-01 00:00:00") for month in ("06", "07"))
    text = lambda df: {r.patient_id: {c: None if v is None else str(v) for c, v in r.asDict().items() if c != "patient_id"}
                       for r in df.collect()}
    before, after = text(old), text(new)
    rows = refresh.changed_values(old, new, "patient_id").collect()
    assert {r.change for r in rows} >= {"added", "changed"} and len({r[:2] for r in rows}) == len(rows)
    for r in rows:
        assert r.old_value != r.new_value
        assert r.change == ("added" if r.patient_id not in before else "removed" if r.patient_id not in after else "changed")
        row = before.get(r.patient_id, {})
        assert row.get(r.column_name) == r.old_value
    patched = {p: dict(values) for p, values in before.items() if p in after}
    for r in rows:
        if r.patient_id in after:
            patched.setdefault(r.patient_id, dict.fromkeys(new.columns[1:]))[r.column_name] = r.new_value
    assert patched == after
    back = refresh.changed_values(new, old, "patient_id").collect()
    assert {(r.patient_id, r.column_name, r.new_value, r.old_value) for r in back} == {
        (r.patient_id, r.column_name, r.old_value, r.new_value) for r in rows}
    assert refresh.changed_values(new, new, "patient_id").isEmpty()


def test_diagnoses_of_the_same_patients_form_groups(spark):
    rng = random.Random(2)
    groups = [["E11", "I10", "N18"], ["F32", "G47", "M54"]]
    rows = [(p, c + rng.choice(["", ".9", " "])) for p in range(200) for c in rng.sample(groups[p % 2], 2)]
    rows += [(p, "z00") for p in range(0, 200, 3)] + [(1, None), (2, "unknown"), (3, "")] + rows[:40]
    got = {r.code: r for r in diagnosis_communities(spark.createDataFrame(rows, DIAGNOSES)).collect()}
    assert {c: r.community for c, r in got.items()} == {
        **dict.fromkeys(groups[0], "E11"), **dict.fromkeys(groups[1], "F32"), "Z00": "Z00"}
    assert got["E11"].strength == 1 and got["Z00"].strength is None and got["Z00"].patients == 67
    assert diagnosis_communities(spark.createDataFrame([], DIAGNOSES)).count() == 0
