"""Physical plans: no pair explosions, no row-at-a-time Python, pruned scans."""

import os

import pytest

from carelake import jobs
from carelake.plans import erase, refresh
from carelake.sources.extracts import read_extracts

QUERIES = ["mart_patient_journey", "mart_readmission_30d", "readmission_by_service_line",
           "quality_report", "overlapping_encounters", "care_episodes", "emergency_revisit_72h",
           "patient_timeline", "care_pathway_patterns", "daily_inpatient_census",
           "monthly_volume_cost", "cost_by_payer_month", "time_to_diagnosis"]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python_rows(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned


def test_latest_row_limit_runs_before_the_shuffle(spark, small):
    df = jobs.fact_lab_order(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_as_of_filter_reaches_the_scan(spark, data_dir):
    df = refresh.journey_as_of(spark, os.path.join(data_dir, "sf0.001"), "2025-06-01 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extracted_at), LessThanOrEqual(extracted_at" in plan


def test_erasure_does_not_shuffle_the_extracts(spark, small):
    raw = read_extracts(spark, small)
    patients = erase._listed(spark, ["PAT-0000000001"])
    encounters = erase._encounters_of(patients, raw.encounters)
    for _, rows in raw.items():
        assert "Exchange hashpartitioning" not in _plan(erase._without(rows, patients, encounters))
