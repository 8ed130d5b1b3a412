"""Erasure requests: removing every trace of listed patients from the extracts and the stored marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.operators.mart import derive_mart
from carelake.plans import build, sql_steps
from carelake.plans.context import hot_patients
from carelake.session import apply_recommended_conf, scratch_path
from carelake.sources import storage
from carelake.sources.extracts import SourceTables, read_extracts

SUPERSEDED = "_superseded_folders"


def _without(rows: DataFrame, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """``rows`` that neither name one of ``patients`` nor carry one of ``encounters``."""
    left = rows
    for keys in (patients, encounters):
        key = keys.columns[0]
        if key in rows.columns:
            left = left.join(keys, key, "left_anti")
    return left.select(*rows.columns)


def _encounters_of(patients: DataFrame, *tables: DataFrame) -> DataFrame:
    """Ids of the encounters that any row of ``tables`` assigns to one of ``patients``.

    They are stored as a table, so that Spark knows their size and can broadcast a short list.
    """
    found = [t.join(patients, "patient_id", "left_semi").select("encounter_id") for t in tables]
    ids = found[0]
    for more in found[1:]:
        ids = ids.unionByName(more)
    return storage.materialize(ids.distinct(), scratch_path(patients.sparkSession, "erased-encounters"))


def _listed(spark: SparkSession, patient_ids: Sequence[str]) -> DataFrame:
    """The given ids as a table that is sent to the rows of other tables instead of shuffling those."""
    return F.broadcast(spark.createDataFrame([(p,) for p in dict.fromkeys(patient_ids)], "patient_id string"))


def erase_patients(spark: SparkSession, sources: str, patient_ids: Sequence[str], output: str,
                   marts: Sequence[str] = ()) -> DataFrame:
    """Write the four extracts to ``output`` without the listed patients, and clear every build under ``marts``.

    Erased is each row that names a listed patient or carries an encounter that any version of the encounter
    extract assigns to one.  Returns the rows read, erased and kept per extract.  The given extracts stay as they
    are.  Mart tables are replaced by new folders; the folders that readers no longer use are listed in
    ``<output>/_superseded_folders`` for their owner to delete, with the given extracts themselves.
    """
    apply_recommended_conf(spark)
    raw = read_extracts(spark, sources)
    patients = _listed(spark, patient_ids)
    encounters = _encounters_of(patients, raw.encounters)
    counts = []
    for name, rows in raw.items():
        kept = storage.materialize(_without(rows, patients, encounters), f"{output.rstrip('/')}/{name}.parquet").count()
        read = rows.count()
        counts.append((name, read, read - kept, kept))
    stored_encounters = [spark.read.parquet(folder) for root in marts for build_id in build.build_ids(spark, root)
                         if (folder := build.build_table(spark, root, build_id, S.ENCOUNTERS))]
    in_marts = _encounters_of(patients, raw.encounters, *stored_encounters) if marts else encounters
    superseded = [folder for root in marts for folder in _clear_mart(spark, root, patients, in_marts)]
    storage.write_marker(spark, f"{output.rstrip('/')}/{SUPERSEDED}", "\n".join(superseded))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_erased bigint, rows_kept bigint")


def _clear_mart(spark: SparkSession, root: str, patients: DataFrame, encounters: DataFrame) -> list[str]:
    """Erase the patients from all builds and SQL step results under ``root``; returns the folders replaced.

    Source tables lose their rows, and the derived tables are derived anew from what is left, so
    that totals of other patients no longer count erased rows either.  SQL steps run again for the same reason.
    """
    replaced = []
    for build_id in build.build_ids(spark, root):
        folders = {t: build.build_table(spark, root, build_id, t)
                   for t in (*build.ALL_TABLES, build.REJECTED, build.SET_ASIDE)}

        def replace(name: str, rows: DataFrame) -> DataFrame:
            if folders[name] is None:  # the build stopped before this table
                return rows
            replaced.append(folders[name])
            return build.store_table(spark, root, build_id, name, rows)

        for name in (build.REJECTED, build.SET_ASIDE):
            if folders[name]:
                rows = spark.read.parquet(folders[name])
                named = rows.select("*", *[F.get_json_object("record", f"$.{k}").alias(k)
                                           for k in ("patient_id", "encounter_id")])
                replace(name, _without(named, patients, encounters).select(*rows.columns))
        cleared = {t: replace(t, _without(spark.read.parquet(folders[t]), patients, encounters))
                   for t in S.SOURCE_TABLES if folders[t]}
        if len(cleared) == len(S.SOURCE_TABLES):
            loaded = SourceTables(*cleared.values())
            derive_mart(loaded, hot_patients(loaded), reuse=replace)
    results = sql_steps.step_tables(spark, root)
    again = sql_steps.run_again(spark, root)
    for name in results.keys() - set(again):  # results whose SQL was not recorded
        sql_steps.store_step_table(spark, root, name, _without(spark.read.parquet(results[name]), patients, encounters))
    return [*replaced, *results.values()]
