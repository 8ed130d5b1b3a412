"""Repaired builds, SQL steps, erasure requests and discharge-time history, on rows with known results."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from fixtures import CLAIMS, ENCOUNTERS, LABS, PATIENTS, d, raw_tables

from carelake import schemas as S
from carelake.operators.mart import fact_encounter, mart_readmission_30d
from carelake.operators.accruals import unreported_claims_estimate
from carelake.operators.training import readmission_training_table
from carelake.sources.extracts import SourceTables
from carelake.sources.loading import loaded_sources

UNSEEN = ("P5", d("1980-01-01"), "M", "Santos", "low", d("2024-01-01"))


def store(raw):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name, rows in raw.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def offending(spark):
    """A patient without an encounter, a lab order and a claim that name them, and a second claim."""
    return store(raw_tables(spark, patients=PATIENTS + [UNSEEN],
                            labs=LABS + [("L9", "E01", "P5", "2025-01-01 08:00:00", "glucose", 90.0, "normal")],
                            claims=CLAIMS + [("C00", "E01", "P5", "medicare", 1.0, 0),
                                             ("C99", "E01", "P1", "medicare", 5.0, 0)]))


def test_history_at_discharge_ignores_later_rows(spark):
    """A claim that arrives after the second discharge, and a visit that is given to another patient later."""
    at = lambda n: dt.datetime(2025, 1, n)
    visit = lambda e, p, kind, out, seen: (e, p, kind, "cardiology", at(out), at(out), "I10", "home", at(seen))
    patients = [("P1", d("1970-01-01"), "F", "Santos", segment, d("2024-01-01"), at(seen))
                for segment, seen in (("low", 1), ("high", 8))]
    rows = [patients + [("P2", *patients[0][1:])],
            [visit("E1", "P1", "emergency", 2, 2), visit("E2", "P1", "outpatient", 5, 5),
             visit("E3", "P1", "outpatient", 9, 9), visit("E1", "P2", "emergency", 2, 7)],
            [("L1", "E2", "P1", at(3), "crp", 1.0, "high", at(5))],
            [("C1", "E1", "P1", "medicare", 10.5, 0, at(4)), ("C1", "E1", "P1", "medicare", 20.0, 0, at(6))]]
    raw = SourceTables(*[spark.createDataFrame(r, S.RAW_SCHEMAS[t]) for t, r in zip(S.SOURCE_TABLES, rows)])
    loaded = loaded_sources(raw)
    flags = mart_readmission_30d(fact_encounter(loaded.encounters, loaded.claims))
    for hot in (None, [("P1", 12)]):
        found = readmission_training_table(raw, loaded.encounters, flags, hot).orderBy("encounter_id").collect()
        assert [tuple(r)[3:] for r in found if r.patient_id == "P1"] == [
            ("low", 1, 1, 1, D("10.50"), 1), ("high", 1, 0, 1, D("20.00"), 0)]


def test_recent_months_are_completed_like_earlier_ones(spark):
    """November doubled after a month, so December is expected to double as well."""
    visits = [(f"E{m}", "P1", "outpatient", "cardiology", f"2025-{m}-02 08:00:00", f"2025-{m}-02 09:00:00", "I10", "home")
              for m in (11, 12)]
    raw = raw_tables(spark, encounters=visits, extracted_at=dt.datetime(2025, 12, 3))
    claim = lambda c, e, amount, seen: (c, e, "P1", "medicare", amount, 0, seen)
    claims = spark.createDataFrame([
        claim("C1", "E11", 100.0, dt.datetime(2025, 11, 5)), claim("C2", "E11", 100.0, dt.datetime(2025, 12, 5)),
        claim("C3", "E12", 70.0, dt.datetime(2025, 12, 6)), claim("C3", "E12", 80.0, dt.datetime(2025, 12, 9)),
        claim("C4", "E12", 999.0, dt.datetime(2026, 1, 1))], S.RAW_SCHEMAS[S.CLAIMS])
    found = unreported_claims_estimate(raw.encounters, claims).orderBy("admit_month").collect()
    assert [tuple(r) for r in found] == [("2025-11", 1, D("200.00"), 1.0, 200.0, 0.0),
                                         ("2025-12", 0, D("80.00"), 2.0, 160.0, 80.0)]


def test_calibration_beats_a_constant_score(spark, small):
    from carelake import jobs

    found = jobs.readmission_risk_by_segment_calibration(spark, small).collect()
    rows, hits = sum(r.index_encounters for r in found), sum(r.readmissions_30d for r in found)
    brier = sum(r.brier_score * r.index_encounters for r in found) / rows
    assert brier <= 1.1 * hits / rows * (1 - hits / rows)
    assert all(abs(r.mean_score - r.observed_rate) <= r.calibration_error + 1e-9 for r in found)
