"""Lazy access to the loaded sources and the mart of a folder of raw extracts.

Queries that only need a few tables ask for them here; Spark prunes the rest
of the plan, so a query over encounters never scans lab orders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from carelake.operators.mart import Mart, derive_mart
from carelake.operators.sequencing import DEFAULT_HOT_ROWS, hot_keys
from carelake.session import apply_recommended_conf, scratch_path, stored
from carelake.sources import storage
from carelake.sources.extracts import SourceTables, read_extracts
from carelake.sources.loading import current_sources, loaded_sources


def raw_sources(spark: SparkSession, folder: str) -> SourceTables:
    apply_recommended_conf(spark)
    return read_extracts(spark, folder)


def stored_loaded(raw: SourceTables) -> SourceTables:
    """Loaded tables written to the shared folder, for plans that read them several times."""
    root = scratch_path(raw.patients.sparkSession, "loaded")
    return loaded_sources(raw, lambda name, df: storage.materialize(df, f"{root}/{name}"))


def loaded(spark: SparkSession, folder: str) -> SourceTables:
    """The loaded source tables of a folder of raw extracts."""
    return loaded_sources(raw_sources(spark, folder))


def hot_patients(raw: SourceTables, hot_rows: int = DEFAULT_HOT_ROWS,
                 lab_orders: bool = False) -> list[tuple]:
    """Patients whose raw rows exceed ``hot_rows`` (a bounded list).

    Counted on the raw extract's ``patient_id`` column, an upper bound of the
    loaded rows, so detection is one narrow, partially aggregated scan.  With
    ``lab_orders`` the patient's lab rows count too (for timelines).
    """
    ids = raw.encounters.select("patient_id")
    if lab_orders:
        ids = ids.unionByName(raw.lab_orders.select("patient_id"))
    # No key can exceed the threshold when the whole extract does not; a row
    # count reads no columns, so this skips the grouped scan on small inputs.
    if ids.count() <= hot_rows:
        return []
    return hot_keys(ids, ["patient_id"], hot_rows)


def mart_from_raw(raw: SourceTables) -> Mart:
    """The mart over ``raw``, as lazy DataFrames."""
    return derive_mart(loaded_sources(raw), hot_patients(raw))


def stored_mart(raw: SourceTables) -> tuple[SourceTables, Mart]:
    """Loaded tables and mart, each written to the shared folder, for checks over all of them."""
    loaded = stored_loaded(raw)
    return loaded, derive_mart(loaded, hot_patients(raw), reuse=lambda _, df: stored(df))


def mart(spark: SparkSession, folder: str) -> Mart:
    """The six mart tables of a folder of raw extracts, as lazy DataFrames."""
    return mart_from_raw(raw_sources(spark, folder))


def current(spark: SparkSession, folder: str) -> SourceTables:
    """Each key's current raw row (latest extraction), before validation."""
    return current_sources(raw_sources(spark, folder))
