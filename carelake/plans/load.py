"""Storing the loaded source tables as one set.

Layout under a root::

    <root>/<table>-<n>/   Parquet, one folder per write attempt
    <root>/_CURRENT       table names and folders of the set that readers use
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake import schemas as S
from carelake.sources import storage
from carelake.sources.extracts import SourceTables
from carelake.sources.loading import load_sources, loaded_sources

REJECTED = "rejected_rows"


def store_sources(raw: SourceTables, root: str) -> DataFrame:
    """Write the four loaded tables and the rejected rows, then let readers see all of them at once.

    A run that stops earlier leaves the earlier set in place.  Returns the counts of each source table.
    """
    spark = raw.patients.sparkSession
    folders = {}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        folders[name] = storage.attempt_path(f"{root}/{name}")
        return storage.materialize(rows, folders[name])

    result = load_sources(raw, loaded_sources(raw, keep))
    keep(REJECTED, result.rejected)
    storage.write_marker(spark, f"{root}/_CURRENT", "\n".join(f"{n}\t{f}" for n, f in folders.items()))
    return result.counts


def stored_sources(spark: SparkSession, root: str) -> SourceTables:
    """The loaded tables that were stored last."""
    folders = dict(line.split("\t") for line in storage.read_marker(spark, f"{root}/_CURRENT").split("\n"))
    return SourceTables(*[spark.read.parquet(folders[t]) for t in S.SOURCE_TABLES])
