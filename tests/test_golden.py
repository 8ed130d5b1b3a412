"""Hand-derived results on the small made-up tables in fixtures.py."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators import integrity, mart, pathways, utilization
from carelake.sources.loading import load_sources, loaded_sources
from tests.fixtures import PATIENTS, raw_tables


@pytest.fixture(scope="module")
def built(spark):
    loaded = loaded_sources(raw_tables(spark))
    return loaded, mart.derive_mart(loaded)


def test_encounter_facts_and_flags(built):
    _, m = built
    rows = {r["encounter_id"]: r for r in m.mart_readmission_30d.collect()}
    facts = {r["encounter_id"]: r for r in m.fact_encounter.collect()}
    expected = {  # id: (stay hours, amount, next id, flag)
        "E01": ("1.50", "200.00", "E02", 1), "E02": ("1.00", "250.50", "E03", 0),
        "E03": ("6.00", "1500.00", "E04", 0), "E04": ("48.00", "12000.00", "E05", 1),
        "E05": ("1.00", "180.25", "E06", 0), "E06": ("0.50", "0.00", None, 0),
        "E07": ("240.00", "44800.00", "E08", 0), "E08": ("1.00", "200.00", None, 0),
        "E09": ("36.00", "44799.99", "E10", 1), "E10": ("1.00", "200.00", None, 0),
        "E11": ("2.00", "0.00", "E12", 0), "E12": ("1.00", "0.00", None, 0),
    }
    for eid, (hours, amount, nxt, flag) in expected.items():
        assert facts[eid]["length_of_stay_hours"] == Decimal(hours), eid
        assert facts[eid]["allowed_amount"] == Decimal(amount), eid
        assert rows[eid]["next_encounter_id"] == nxt, eid
        assert rows[eid]["readmitted_30d"] == flag, eid


def test_journey_golden_row_values(built):
    _, m = built
    got = {r["patient_id"]: r for r in m.mart_patient_journey.collect()}
    assert [c for c in m.mart_patient_journey.columns] == mart.JOURNEY_COLUMNS
    p1, p2, p3, p4 = got["P1"], got["P2"], got["P3"], got["P4"]
    assert (p1.age_years, p1.total_encounters, p1.total_los_days, p1.total_cost) == \
        (56, 6, Decimal("2.42"), Decimal("14130.75"))
    assert (p1.total_lab_orders, p1.abnormal_lab_orders, p1.readmission_events, p1.high_utilizer_flag) == \
        (3, 2, 2, 1)
    assert (p2.age_years, p2.total_los_days, p2.total_cost, p2.abnormal_lab_orders, p2.high_utilizer_flag) == \
        (0, Decimal("10.04"), Decimal("45000.00"), 1, 1)
    assert (p3.age_years, p3.total_los_days, p3.mortality_flag, p3.high_utilizer_flag) == \
        (75, Decimal("1.54"), 1, 0)
    # 0.125 days is a tie and rounds away from zero.
    assert (p4.total_los_days, p4.total_cost, p4.emergency_visits) == (Decimal("0.13"), Decimal("0.00"), 1)


def test_week_numbers_match_python_strftime(spark):
    import datetime as dt

    from carelake.functions.expressions import week_of_year
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(0, 3 * 366)]
    df = spark.createDataFrame([(x,) for x in days], "d date").select("d", week_of_year("d").alias("w"))
    assert all(r.w == int(r.d.strftime("%W")) for r in df.collect())


def test_age_is_not_birthday_arithmetic(spark):
    df = spark.createDataFrame([("A", "2025-01-01"), ("B", "1900-01-01"), ("C", "2026-06-01")],
                               "patient_id string, b string").select(
        "patient_id", F.col("b").cast("date").alias("birth_date"), F.lit("x").alias("sex"),
        F.lit("c").alias("city"), F.lit("low").alias("risk_segment"),
        F.lit("2024-01-01").cast("date").alias("registered_date"))
    got = {r.patient_id: r.age_years for r in mart.dim_patient(df).collect()}
    assert got == {"A": 0, "B": 125, "C": 0}


FAILURES = [
    ("empty", "check_has_patients"),
    ("one_encounter", "check_encounter_volume"),
    ("second_claim", "check_fact_encounter_count"),
    ("patient_without_encounter", "check_journey_count"),
]


def test_load_rejects_nulls_orphans_and_keeps_latest(spark):
    import datetime as dt

    from tests import fixtures as fx
    raw = raw_tables(spark)
    later = fx.T0 + dt.timedelta(days=1)
    # A newer version of P4 with a null city is current and gets rejected;
    # its encounters become orphans, and so do their claims.
    extra = spark.createDataFrame([("P4", fx.d("1990-07-04"), "M", None, "moderate", fx.d("2024-02-01"), later)],
                                  raw.patients.schema)
    raw = type(raw)(raw.patients.unionByName(extra), raw.encounters, raw.lab_orders, raw.claims)
    result = load_sources(raw)
    counts = {r.table_name: tuple(r)[1:] for r in result.counts.collect()}
    assert counts["src_patients"] == (5, 1, 1, 3)
    assert counts["src_encounters"] == (12, 0, 2, 10)
    rules = {(r.table_name, r.row_id): r.rule for r in result.rejected.collect()}
    assert rules[("src_patients", "P4")] == "not_null"
    assert rules[("src_encounters", "E11")] == "foreign_key"


def test_overlaps_episodes_and_revisits(built):
    loaded, _ = built
    pairs = {(r.encounter_id, r.overlapping_encounter_id)
             for r in integrity.overlapping_encounters(loaded.encounters).collect()}
    assert pairs == {("E07", "E08")}
    episodes = {(r.patient_id, r.episode_seq): r.encounters
                for r in pathways.care_episodes(loaded.encounters).collect()}
    # E03 -> E04 (1 h later) -> E05 (16 h after E04's discharge) form one episode.
    assert episodes[("P1", 3)] == 3
    e2i = [r.emergency_encounter_id for r in pathways.emergency_to_inpatient(loaded.encounters).collect()]
    assert e2i == ["E03"]


def test_cost_deciles_and_concentration(built):
    _, m = built
    deciles = {r.patient_id: (r.cost_rank, r.cost_decile)
               for r in utilization.patient_cost_deciles(m.mart_patient_journey).collect()}
    assert deciles == {"P2": (1, 1), "P3": (2, 3), "P1": (3, 6), "P4": (4, 8)}
    conc = {r.share_pct: (r.top_patients, r.top_cost)
            for r in utilization.cost_concentration(m.mart_patient_journey).collect()}
    assert conc[50] == (2, Decimal("89999.99"))
