"""Users' own tables on top of the mart: an ordered list of named SQL statements."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import build
from carelake.sources import storage

EMERGENCY_USE_STEPS = (
    ("emergency_use", """
        SELECT patient_id, COUNT(*) AS visits FROM fact_encounter
        WHERE encounter_type = 'emergency' GROUP BY patient_id"""),
    ("emergency_use_by_segment", """
        SELECT p.risk_segment, COUNT(*) AS patients, SUM(e.visits) AS visits, MAX(e.visits) AS most_visits
        FROM emergency_use e JOIN dim_patient p ON p.patient_id = e.patient_id GROUP BY p.risk_segment"""),
)
"""How many patients of each risk segment use the emergency department, and how often."""


def _marker(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/steps/_tables/{name}"


def run_sql_steps(spark: SparkSession, sources: str, root: str,
                  steps: Sequence[tuple[str, str]] = EMERGENCY_USE_STEPS) -> DataFrame:
    """Run ``(name, select)`` steps in order over the latest build and store each result; returns the last one.

    A step may read the ten mart tables and the results of the steps before it.  Its result replaces an earlier
    one of its name once it is complete.  A failing step ends the run; what came before it stays stored.
    """
    taken = [name for name, _ in steps if name in build.ALL_TABLES]
    if taken or not steps:
        raise ValueError(f"steps need names of their own, not those of mart tables: {taken}")
    return _run(spark, root, build.usable_build(spark, sources, root), steps)


def run_again(spark: SparkSession, root: str) -> list[str]:
    """Calculate the stored results anew over the latest build, run by run; returns the names of the steps."""
    runs = _runs(spark, root)
    for steps in runs:
        _run(spark, root, build.latest_build(spark, root) or build.latest_build(spark, root, published_only=False), steps)
    return [name for steps in runs for name, _ in steps]


def _runs(spark: SparkSession, root: str) -> list[list]:
    """The steps of each run of which results are still stored, earliest run first."""
    return json.loads(storage.read_marker(spark, f"{root.rstrip('/')}/steps/_runs") or "[]")


def _run(spark: SparkSession, root: str, build_id: str, steps: Sequence[tuple[str, str]]) -> DataFrame:
    build.mart_sql_session(spark, root, build_id)
    earlier = _runs(spark, root)
    for n, (name, query) in enumerate(steps, 1):
        rows = store_step_table(spark, root, name, spark.sql(query))
        rows.createOrReplaceTempView(name)
        replaced = {name for name, _ in steps[:n]}
        kept = [run for run in earlier if not replaced >= {name for name, _ in run}]
        storage.write_marker(spark, f"{root.rstrip('/')}/steps/_runs", json.dumps([*kept, list(map(list, steps[:n]))]))
    return rows


def step_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Names of the stored results under ``root`` and their folders."""
    names = storage.list_names(spark, f"{root.rstrip('/')}/steps/_tables")
    return {name: storage.read_marker(spark, _marker(root, name)) for name in names}


def store_step_table(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the result of step ``name`` and return them as stored."""
    folder = storage.attempt_path(f"{root.rstrip('/')}/steps/{name}")
    stored = storage.materialize(rows, folder)
    storage.write_marker(spark, _marker(root, name), folder)
    return stored
