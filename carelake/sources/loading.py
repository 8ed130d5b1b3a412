"""Loading raw extracts into the mart's source tables.

For every key the current row (latest ``extracted_at``) is kept and all other
rows of the key are superseded.  A current row is rejected when any source
column is null or when a parent it names is not loaded; patients are decided
first, then encounters, then lab orders and claims.  Nothing else is
validated: spellings, negative stays and repeated claims load unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.session import scratch_path
from carelake.sources import storage
from carelake.sources.extracts import SourceTables, current_rows


@dataclass(frozen=True)
class LoadResult:
    """Loaded source tables, rejected current rows and per-table counts."""

    loaded: SourceTables
    rejected: DataFrame
    counts: DataFrame


def _null_columns(table: str) -> F.Column:
    """Array of the names of the row's null source columns."""
    cols = S.source_columns(table)
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def _no_nulls(table: str) -> F.Column:
    cond = F.lit(True)
    for c in S.source_columns(table):
        cond = cond & F.col(c).isNotNull()
    return cond


def current_sources(raw: SourceTables) -> SourceTables:
    """Current row of every key, with ``extracted_at`` kept."""
    return raw.map(lambda name, df: current_rows(df, S.KEYS[name]))


def _as_is(_name: str, df: DataFrame) -> DataFrame:
    return df


def _absent(rows: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``column`` that are no ``key`` of ``known``, as ``_absent``.

    They are stored, so that Spark knows their size and can broadcast a short list.
    """
    values = rows.select(F.col(column).alias("_absent")).distinct()
    absent = values.join(known.select(F.col(key).alias("_key")), F.expr("_absent <=> _key"), "left_anti")
    return storage.materialize(absent, scratch_path(rows.sparkSession, f"absent-{column}"))


def validate(current: SourceTables, with_rejected: bool = True, parents: SourceTables | None = None,
             keep: Callable[[str, DataFrame], DataFrame] = _as_is,
             raw: SourceTables | None = None) -> tuple[SourceTables, dict[str, DataFrame]]:
    """Split current rows into loaded tables and annotated rejected rows.

    Returns the loaded tables (source columns only, in source order) and, per
    table, the rejected rows with ``rule`` (``not_null`` or ``foreign_key``)
    and ``detail`` (the null columns or the missing reference); the second
    part is empty unless ``with_rejected``.  References are looked up in ``parents``
    if given, else in the loaded tables themselves.  ``keep(name, df)`` may store a loaded
    table and return it read back, so that the tables after it do not compute it again.  Then ``raw``, the rows
    that ``current`` was taken from, lets references be looked up by their ids alone: only ids without a parent
    meet the whole rows.
    """
    loaded: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for table in S.SOURCE_TABLES:
        cur = current.table(table)
        cols = S.source_columns(table)
        checked = cur
        missing = []
        for column, parent in S.FOREIGN_KEYS.get(table, []):
            # The key is computed, so the join shuffles the parents' keys again.  Adaptive execution can only
            # split a patient with very many rows when both sides of a join come from a shuffle.
            known = parents.table(parent) if parents else loaded[parent]
            if raw:
                orphans = _absent(raw.table(table), column, known, S.KEYS[parent]).select(
                    F.concat(F.col("_absent"), F.lit("")).alias(column), F.lit(True).alias("_orphan"))
                checked = checked.join(orphans, column, "left").withColumn(
                    f"_has_{column}", F.when(F.col("_orphan").isNull(), True)).drop("_orphan")
            else:
                parent_keys = known.select(F.concat(F.col(S.KEYS[parent]), F.lit("")).alias(column),
                                           F.lit(True).alias(f"_has_{column}"))
                # Parents are unique by key, so the left join never multiplies rows.
                checked = checked.join(parent_keys, column, "left")
            missing.append(column)
        ok = _no_nulls(table)
        for column in missing:
            ok = ok & F.col(f"_has_{column}").isNotNull()
        loaded[table] = keep(table, checked.where(ok).select(*cols))
        if not with_rejected:
            continue
        nulls = _null_columns(table)
        fk_detail = F.concat_ws(",", *[F.when(F.col(f"_has_{c}").isNull(),
                                              F.concat(F.lit(f"{c}="), F.col(c)))
                                       for c in missing]) if missing else F.lit("")
        rejected[table] = (checked.where(~ok)
                           .select(F.lit(table).alias("table_name"),
                                   F.col(S.KEYS[table]).alias("row_id"),
                                   F.when(F.size(nulls) > 0, F.lit("not_null"))
                                   .otherwise(F.lit("foreign_key")).alias("rule"),
                                   F.when(F.size(nulls) > 0, F.array_join(nulls, ","))
                                   .otherwise(fk_detail).alias("detail"),
                                   F.to_json(F.struct(*cols, S.EXTRACTED_AT)).alias("record")))
    return SourceTables(*[loaded[t] for t in S.SOURCE_TABLES]), rejected


def load_counts(raw: SourceTables, loaded: SourceTables) -> DataFrame:
    """rows_read, rows_superseded, rows_rejected and rows_loaded per table.

    Current rows are exactly one per distinct key, so their count is a
    distinct count of the key column (a narrow, partially aggregated
    shuffle) rather than a second latest-row pass over whole rows.  All
    counts run as one job.
    """
    parts = []
    for order, table in enumerate(S.SOURCE_TABLES):
        key = S.KEYS[table]
        parts.append(raw.table(table).agg(F.count(F.lit(1)).alias("rows_read"),
                                          F.count_distinct(key).alias("current"))
                     .select(F.lit(order).alias("_order"), F.lit(table).alias("table_name"),
                             "rows_read", "current"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    loaded_parts = [loaded.table(t).agg(F.count(F.lit(1)).alias("rows_loaded"))
                    .select(F.lit(t).alias("table_name"), "rows_loaded") for t in S.SOURCE_TABLES]
    loaded_counts = loaded_parts[0]
    for p in loaded_parts[1:]:
        loaded_counts = loaded_counts.unionByName(p)
    return (counts.join(loaded_counts, "table_name")
            .select("table_name", F.col("rows_read").cast("long"),
                    (F.col("rows_read") - F.col("current")).cast("long").alias("rows_superseded"),
                    (F.col("current") - F.col("rows_loaded")).cast("long").alias("rows_rejected"),
                    F.col("rows_loaded").cast("long"), "_order")
            .orderBy("_order").drop("_order"))


def load_sources(raw: SourceTables, loaded: SourceTables | None = None) -> LoadResult:
    """Current rows of each key, validated against NOT NULL and foreign keys.

    ``loaded`` may pass already stored loaded tables of the same extracts.  Then
    the counts read them, and only keys without a loaded row are looked at for the rejected rows.
    """
    if loaded is None:
        loaded, rejected = validate(current_sources(raw))
    else:
        def not_loaded(table: str, rows: DataFrame) -> DataFrame:
            key = S.KEYS[table]
            return rows.join(_absent(rows, key, loaded.table(table), key), F.expr(f"{key} <=> _absent"), "left_semi")

        others = raw.map(not_loaded)
        rejected = validate(current_sources(others), parents=loaded)[1]
    rejected_all = rejected[S.PATIENTS]
    for t in S.SOURCE_TABLES[1:]:
        rejected_all = rejected_all.unionByName(rejected[t])
    return LoadResult(loaded, rejected_all, load_counts(raw, loaded))


def loaded_sources(raw: SourceTables, keep: Callable[[str, DataFrame], DataFrame] = _as_is) -> SourceTables:
    """Just the loaded tables (the input of every mart table); ``keep`` as in :func:`validate`."""
    return validate(current_sources(raw), with_rejected=False, keep=keep, raw=None if keep is _as_is else raw)[0]


def _loaded_sources_sql() -> str:
    cur = []
    loaded = []
    for table in S.SOURCE_TABLES:
        key = S.KEYS[table]
        short = table[len("src_"):]
        cols = S.source_columns(table)
        cur.append(f"cur_{short} AS (SELECT * FROM {table} QUALIFY row_number() OVER "
                   f"(PARTITION BY {key} ORDER BY extracted_at DESC) = 1)")
        cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        for column, parent in S.FOREIGN_KEYS.get(table, []):
            cond += (f" AND {column} IN (SELECT {S.KEYS[parent]} FROM "
                     f"loaded_{parent[len('src_'):]})")
        loaded.append(f"loaded_{short} AS (SELECT {', '.join(cols)} FROM cur_{short} WHERE {cond})")
    return "WITH\n" + ",\n".join(cur + loaded)


# DuckDB CTEs over the raw extracts (as views named like the tables):
# cur_<table> holds current rows, loaded_<table> the loaded rows.
LOADED_SOURCES_SQL = _loaded_sources_sql()

LOAD_SOURCES_SQL = LOADED_SOURCES_SQL + """
SELECT table_name, rows_read, rows_read - cur AS rows_superseded, cur - loaded AS rows_rejected,
       loaded AS rows_loaded
FROM (
  SELECT 1 AS o, 'src_patients' AS table_name, (SELECT count(*) FROM src_patients) AS rows_read,
         (SELECT count(*) FROM cur_patients) AS cur, (SELECT count(*) FROM loaded_patients) AS loaded
  UNION ALL SELECT 2, 'src_encounters', (SELECT count(*) FROM src_encounters),
         (SELECT count(*) FROM cur_encounters), (SELECT count(*) FROM loaded_encounters)
  UNION ALL SELECT 3, 'src_lab_orders', (SELECT count(*) FROM src_lab_orders),
         (SELECT count(*) FROM cur_lab_orders), (SELECT count(*) FROM loaded_lab_orders)
  UNION ALL SELECT 4, 'src_claims', (SELECT count(*) FROM src_claims),
         (SELECT count(*) FROM cur_claims), (SELECT count(*) FROM loaded_claims)
) ORDER BY o
"""

CURRENT_ENCOUNTERS_SQL = LOADED_SOURCES_SQL + " SELECT * FROM cur_encounters"
