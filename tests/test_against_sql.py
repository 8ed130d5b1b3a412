"""Each query against its DuckDB statement over the same small tables."""

import importlib
import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from carelake import jobs
from carelake.operators import (approx, mart, periods
                                )

# Compared on the smallest tables too; the rest run on the odd tables only.
ALSO_SMALL = {"load_sources", "mart_patient_journey", "mart_readmission_30d", "fact_encounter",
              "readmission_by_service_line", "quality_report", "overlapping_encounters",
              "care_episodes", "patient_timeline", "cost_concentration"}


def _norm(rows):
    return sorted(repr(tuple(round(v, 6) if isinstance(v, float) else
                             (tuple(v) if isinstance(v, list) else v) for v in r)) for r in rows)


def _duckdb(folder):
    con = duckdb.connect()
    for t in ("src_patients", "src_encounters", "src_lab_orders", "src_claims"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Rows of the selected cases; several queries run at once, since each is a row of small jobs."""
    pool = ThreadPoolExecutor(6)
    selected = [item.callspec.params for item in request.session.items
                if getattr(item, "originalname", None) == "test_query_matches_sql"]

    def run(table_set, name):
        return getattr(jobs, name)(spark, os.path.join(data_dir, table_set)).collect()

    yield {(c["table_set"], c["name"]): pool.submit(run, c["table_set"], c["name"]) for c in selected}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_merged_summaries_stay_close_to_exact_counts(spark, folder):
    exact = {r[:2]: r[2] for r in _duckdb(folder).execute(periods.DISTINCT_PATIENTS_ANY_PERIOD_EXACT_SQL).fetchall()}
    found = {(r[0], r[1]): r[2] for r in jobs.distinct_patients_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= (0 if n <= 100 else 0.05 * n) for k, n in exact.items())


def test_package_imports_without_entry_module():
    importlib.import_module("carelake.jobs")
