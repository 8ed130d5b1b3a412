"""Reading the raw extracts and selecting each key's current row."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import schemas as S


@dataclass(frozen=True)
class SourceTables:
    """The four source tables of one state: raw extracts or loaded rows."""

    patients: DataFrame
    encounters: DataFrame
    lab_orders: DataFrame
    claims: DataFrame

    def table(self, name: str) -> DataFrame:
        return {S.PATIENTS: self.patients, S.ENCOUNTERS: self.encounters,
                S.LAB_ORDERS: self.lab_orders, S.CLAIMS: self.claims}[name]

    def items(self):
        return [(name, self.table(name)) for name in S.SOURCE_TABLES]

    def map(self, fn) -> "SourceTables":
        """Apply ``fn(table_name, df)`` to every table."""
        return SourceTables(*[fn(name, self.table(name)) for name in S.SOURCE_TABLES])


assert [f.name for f in fields(SourceTables)] == ["patients", "encounters", "lab_orders", "claims"]


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw extract with its fixed schema, columns matched by name."""
    schema = S.RAW_SCHEMAS[table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_extracts(spark: SparkSession, folder: str) -> SourceTables:
    """Read ``<folder>/<table>.parquet`` for the four source tables."""
    return SourceTables(*[read_extract(spark, os.path.join(folder, f"{t}.parquet"), t)
                          for t in S.SOURCE_TABLES])


def extracted_up_to(raw: SourceTables, as_of) -> SourceTables:
    """Only the raw rows extracted at or before ``as_of`` (a timestamp literal)."""
    limit = F.lit(as_of).cast("timestamp_ntz")
    return raw.map(lambda _, df: df.where(F.col(S.EXTRACTED_AT) <= limit))


def current_rows(df: DataFrame, key: str) -> DataFrame:
    """Each key's row with the latest ``extracted_at``.

    Rows sharing key and ``extracted_at`` are identical copies, so any one of
    them is the current row.  ``row_number() = 1`` plans as a partial group
    limit before the shuffle, so a key with many copies sends one row per map
    task, not all of its copies, to a single reducer.
    """
    w = Window.partitionBy(key).orderBy(F.col(S.EXTRACTED_AT).desc())
    return (df.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))
