"""Ordered operations within a key (successor row, position) that survive hot keys.

A plain ``Window.partitionBy(key)`` sends all rows of one key to one task.
Most patients have a handful of encounters, but a placeholder patient for
unidentified people can own a large share of all rows.  These operators first
find the keys above ``hot_rows`` rows (a list bounded by
``total_rows / hot_rows``), run the ordinary window for all other keys, and
for the hot keys range-partition their rows by (key, order) into slices of
bounded size.  The window runs per slice; a small per-slice summary then
carries the first row (or the row count) of each slice to its predecessor,
which makes the result identical to one window over the whole key.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per key above which a key is split into slices.
DEFAULT_HOT_ROWS = 250_000
# Target rows per slice of a hot key.
DEFAULT_SLICE_ROWS = 125_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def hot_keys(df: DataFrame, partition: Sequence[str],
             hot_rows: int = DEFAULT_HOT_ROWS) -> list[tuple]:
    """Keys with more than ``hot_rows`` rows, with their row counts.

    The result has at most ``rows / hot_rows`` entries, so it is safe to bring
    to the driver and to broadcast.  Callers count on a cheap upstream column
    (for example the raw extract's ``patient_id``) rather than on a derived
    table, so detection costs one partially aggregated scan.
    """
    rows = (df.groupBy(*partition).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > hot_rows).collect())
    return [tuple(r) for r in rows]


def _split_hot(df: DataFrame, partition: Sequence[str], hot: list[tuple] | None):
    """(cold rows, hot rows, slice count) or None when no key is hot."""
    if not hot:
        return None
    spark = df.sparkSession
    hot_df = spark.createDataFrame([h[:-1] for h in hot],
                                   df.select(*partition).schema)
    total = sum(h[-1] for h in hot)
    slices = max(2, math.ceil(total / DEFAULT_SLICE_ROWS) + len(hot))
    cold = df.join(F.broadcast(hot_df), list(partition), "left_anti")
    hot_rows_df = df.join(F.broadcast(hot_df), list(partition), "left_semi")
    return cold, hot_rows_df, slices


def _sliced(hot_df: DataFrame, partition, order, slices: int) -> DataFrame:
    """Hot rows tagged with ``_slice``: contiguous, ordered ranges of a key.

    Range bounds come from sampling, so the tagged rows are checkpointed to
    the shared checkpoint folder: the per-row window and the per-slice
    summary then read one and the same slice assignment, also after a retry.
    """
    from carelake.session import checkpoint_dir

    checkpoint_dir(hot_df.sparkSession)
    return (hot_df.repartitionByRange(slices, *_cols(partition), *_cols(order))
            .withColumn("_slice", F.spark_partition_id())
            .checkpoint(eager=True))


def with_next(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
              columns: Sequence[str], prefix: str = "next_",
              hot: list[tuple] | None = None) -> DataFrame:
    """Add ``<prefix><c>``: column ``c`` of the following row of the same key.

    Rows are ordered by ``order`` within ``partition``; the last row of a key
    gets nulls.  Keys listed in ``hot`` (from :func:`hot_keys`) are sliced.
    """
    def plain(frame: DataFrame, part, mark_last: bool = False) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*_cols(order))
        for c in columns:
            frame = frame.withColumn(prefix + c, F.lead(c).over(w))
        if mark_last:
            # Same window as the leads, so ties resolve the same way.
            frame = frame.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        return frame

    split = _split_hot(df, partition, hot)
    if split is None:
        return plain(df, partition)
    cold, hot, slices = split
    sliced = _sliced(hot, partition, order, slices)
    part = list(partition) + ["_slice"]
    within = plain(sliced, part, mark_last=True)
    first_of_slice = (sliced.groupBy(*part)
                      .agg(F.min_by(F.struct(*[F.col(c).alias(prefix + c) for c in columns]),
                                    F.struct(*_cols(order))).alias("_first")))
    w_slices = Window.partitionBy(*partition).orderBy("_slice")
    carry = (first_of_slice.withColumn("_carry", F.lead("_first").over(w_slices))
             .select(*part, "_carry"))
    patched = within.join(carry, part, "left")
    for c in columns:
        patched = patched.withColumn(
            prefix + c, F.when(F.col("_is_last"), F.col(f"_carry.{prefix}{c}"))
            .otherwise(F.col(prefix + c)))
    hot_out = patched.drop("_carry", "_is_last", "_slice")
    return plain(cold, partition).unionByName(hot_out)


def with_running(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                 value: Column, name: str, how: str = "sum", exclusive: bool = False,
                 hot: list[tuple] | None = None) -> DataFrame:
    """Add ``name``: running ``sum`` or ``max`` of ``value`` in ``order``.

    With ``exclusive`` the current row is left out (null before the first
    row).  Hot keys are sliced; each slice starts from the aggregate of all
    earlier slices of its key, which is exact because sum and max are
    associative.
    """
    return with_running_all(df, partition, order, {name: value}, how, exclusive, hot)


def with_running_all(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                     values: dict[str, Column], how: str = "sum", exclusive: bool = False,
                     hot: list[tuple] | None = None) -> DataFrame:
    """:func:`with_running` for several ``values`` by name, with one pass over the rows of a key."""
    agg = {"sum": F.sum, "max": F.max}[how]
    upper = -1 if exclusive else Window.currentRow

    def plain(frame: DataFrame, part) -> DataFrame:
        w = (Window.partitionBy(*part).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, upper))
        return frame.withColumns({name: agg(value).over(w) for name, value in values.items()})

    split = _split_hot(df, partition, hot)
    if split is None:
        return plain(df, partition)
    cold, hot_df, slices = split
    sliced = _sliced(hot_df, partition, order, slices)
    part = list(partition) + ["_slice"]
    within = plain(sliced, part)
    totals = sliced.groupBy(*part).agg(*[agg(value).alias(f"_total_{name}") for name, value in values.items()])
    w_before = (Window.partitionBy(*partition).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*part, *[agg(f"_total_{name}").over(w_before).alias(f"_carry_{name}") for name in values])
    joined = within.join(carry, part, "left")
    combined = {}
    for name in values:
        inside, before = F.col(name), F.col(f"_carry_{name}")
        if how == "sum":
            total = F.when(inside.isNull() & before.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0)))
        else:
            total = F.greatest(inside, before)
        combined[name] = total.cast(within.schema[name].dataType)
    hot_out = joined.withColumns(combined).drop(*[f"_carry_{name}" for name in values], "_slice")
    return plain(cold, partition).unionByName(hot_out)


def with_following_first(df: DataFrame, partition: Sequence[str],
                         order: Sequence[str | Column], value: Column, name: str,
                         hot: list[tuple] | None = None) -> DataFrame:
    """Add ``name``: the first non-null ``value`` strictly after the current row.

    It is found as the last one before the row in reversed order: such a frame grows row by row, while Spark
    aggregates a frame up to the last row anew for each row, which is quadratic in the rows of a key.
    """
    def plain(frame: DataFrame, part) -> DataFrame:
        w = (Window.partitionBy(*part).orderBy(*[c.desc() for c in _cols(order)])
             .rowsBetween(Window.unboundedPreceding, -1))
        return frame.withColumn(name, F.last(value, ignorenulls=True).over(w))

    split = _split_hot(df, partition, hot)
    if split is None:
        return plain(df, partition)
    cold, hot_df, slices = split
    sliced = _sliced(hot_df, partition, order, slices).withColumn("_value", value)
    part = list(partition) + ["_slice"]
    within = plain(sliced, part)
    firsts = (sliced.where(F.col("_value").isNotNull()).groupBy(*part)
              .agg(F.min_by("_value", F.struct(*_cols(order))).alias("_first")))
    w_after = (Window.partitionBy(*partition).orderBy(F.desc("_slice"))
               .rowsBetween(Window.unboundedPreceding, -1))
    # Slices without any non-null value still need the carry of later slices.
    all_slices = sliced.select(*part).distinct()
    slice_firsts = all_slices.join(firsts, part, "left")
    carry = (slice_firsts.withColumn("_carry", F.last("_first", ignorenulls=True).over(w_after))
             .select(*part, "_carry"))
    hot_out = (within.join(carry, part, "left")
               .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
               .drop("_carry", "_slice", "_value"))
    return plain(cold, partition).unionByName(hot_out)


def with_position(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                  name: str = "position", hot: list[tuple] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` within ``partition`` (row_number)."""
    split = _split_hot(df, partition, hot)
    if split is None:
        w = Window.partitionBy(*partition).orderBy(*_cols(order))
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    cold, hot, slices = split
    sliced = _sliced(hot, partition, order, slices)
    part = list(partition) + ["_slice"]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    within = sliced.withColumn(name, F.row_number().over(w))
    sizes = sliced.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    w_before = (Window.partitionBy(*partition).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_before), F.lit(0)))
    hot_out = (within.join(offsets.select(*part, "_offset"), part, "left")
               .withColumn(name, (F.col(name) + F.col("_offset")).cast("bigint"))
               .drop("_offset", "_slice"))
    wc = Window.partitionBy(*partition).orderBy(*_cols(order))
    return cold.withColumn(name, F.row_number().over(wc).cast("bigint")).unionByName(hot_out)
