"""Keeping the mart current as new extract rows arrive.

* :func:`journey_as_of` rebuilds the journey from the rows extracted up to
  a past moment, to reproduce an earlier report.
* :func:`journey_changes` lists what differs between two such moments.
* :func:`incremental_refresh` merges a batch of new rows into saved current
  rows and recomputes the mart tables only for the patients the batch touches.
* :func:`merge_source_batches` upserts an extract day by day into a keyed
  table with resumable progress.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.operators.mart import MART_TABLES, Mart, derive_mart, dim_date
from carelake.plans.context import hot_patients, stored_loaded
from carelake.session import apply_recommended_conf, stored
from carelake.sources import storage
from carelake.sources.extracts import (SourceTables, current_rows, extracted_up_to, read_extract,
                                       read_extracts)
from carelake.sources.loading import current_sources, loaded_sources, validate

DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def journey_as_of(spark: SparkSession, sources: str, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """The patient journey over the raw rows extracted at or before ``as_of``."""
    apply_recommended_conf(spark)
    raw = extracted_up_to(read_extracts(spark, sources), as_of)
    return derive_mart(loaded_sources(raw), hot_patients(raw)).mart_patient_journey


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Values that differ between two tables with the same columns and one row per ``key``, as text, one per row.

    ``change`` is ``added`` or ``removed`` where only one table has the key, else ``changed``.  Null equals null.  A null
    in a row that appears or vanishes is no change.
    """
    columns = [c for c in new.columns if c != key]
    side = lambda df, name: df.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), change.alias("change"), F.col("old")[c].alias("old_value"),
                                F.col("new")[c].alias("new_value")) for c in columns])
    differing = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return both.select(key, F.inline(differing))


def journey_changes(spark: SparkSession, sources: str, old_as_of: str = DEFAULT_CUTOFF,
                    new_as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """What changed in the patient journey between two extraction times, patients who appear or vanish included."""
    apply_recommended_conf(spark)

    def journey(as_of: str) -> DataFrame:
        raw = extracted_up_to(read_extracts(spark, sources), as_of)
        return derive_mart(stored_loaded(raw), hot_patients(raw)).mart_patient_journey

    return changed_values(journey(old_as_of), journey(new_as_of), "patient_id")


@dataclass(frozen=True)
class MartState:
    """What an incremental refresh keeps between runs."""

    current: SourceTables
    mart: Mart


def initial_state(raw: SourceTables, root: str) -> MartState:
    """Current rows and mart tables of ``raw``, written under ``root``."""
    keep = lambda name, df: storage.materialize(df, f"{root}/state0/{name}")
    current = current_sources(raw).map(keep)
    loaded = validate(current, with_rejected=False, keep=lambda name, df: keep(f"loaded/{name}", df))[0]
    return MartState(current, derive_mart(loaded, hot_patients(raw), reuse=keep))


def _no_nulls(table: str):
    cond = F.lit(True)
    for c in S.source_columns(table):
        cond = cond & F.col(c).isNotNull()
    return cond


def touched_patients(current: SourceTables, changed: SourceTables) -> DataFrame:
    """Patients whose journey can change when ``changed`` rows (old and new
    versions of the re-decided keys) are applied to ``current`` rows.

    Direct: the patient of every changed patient, encounter or lab row, and
    the patient of every encounter a changed claim bills.  One step of
    closure covers load decisions that cross patients: a claim whose own
    patient changed can flip, which changes its encounter's patient; a lab
    order on a touched patient's encounter can flip, which changes the lab
    order's patient.  Nothing flips further, since those patients' own rows
    did not change.  The work is proportional to the changed rows plus
    key lookups, never a comparison of whole tables.
    """
    enc_patient = current.encounters.select("encounter_id", "patient_id")
    direct = (changed.patients.select("patient_id")
              .unionByName(changed.encounters.select("patient_id"))
              .unionByName(changed.lab_orders.select("patient_id"))
              .unionByName(changed.claims.select("encounter_id")
                           .unionByName(changed.encounters.select("encounter_id"))
                           .join(enc_patient, "encounter_id").select("patient_id"))
              .unionByName(changed.claims.select("encounter_id")
                           .join(changed.encounters.select("encounter_id", "patient_id"), "encounter_id")
                           .select("patient_id"))
              .distinct())
    via_claims = (current.claims.join(direct, "patient_id", "left_semi").select("encounter_id")
                  .join(enc_patient, "encounter_id").select("patient_id"))
    touched_encounters = enc_patient.join(direct, "patient_id", "left_semi").select("encounter_id")
    via_labs = (current.lab_orders.join(touched_encounters, "encounter_id", "left_semi")
                .select("patient_id"))
    return direct.unionByName(via_claims).unionByName(via_labs).distinct()


def loaded_for_patients(current: SourceTables, patients: DataFrame) -> SourceTables:
    """Loaded rows that feed the journey of ``patients``, validated exactly as
    a full load would.  Parents are looked up in the whole current tables,
    but only the parents the scoped rows reference are validated."""
    def loaded_patients(ids: DataFrame) -> DataFrame:
        return (current.patients.join(ids, "patient_id", "left_semi")
                .where(_no_nulls(S.PATIENTS)).select(*S.source_columns(S.PATIENTS)))

    def loaded_encounters(ids: DataFrame) -> DataFrame:
        rows = current.encounters.join(ids, "encounter_id", "left_semi").where(_no_nulls(S.ENCOUNTERS))
        parents = loaded_patients(rows.select("patient_id").distinct()).select("patient_id")
        return rows.join(parents, "patient_id", "left_semi").select(*S.source_columns(S.ENCOUNTERS))

    pats = loaded_patients(patients)
    enc = loaded_encounters(current.encounters.join(patients, "patient_id", "left_semi")
                            .select("encounter_id"))
    lab_rows = current.lab_orders.join(patients, "patient_id", "left_semi").where(_no_nulls(S.LAB_ORDERS))
    lab_parents = loaded_encounters(lab_rows.select("encounter_id").distinct()).select("encounter_id")
    labs = (lab_rows.join(lab_parents, "encounter_id", "left_semi")
            .join(pats.select("patient_id"), "patient_id", "left_semi")
            .select(*S.source_columns(S.LAB_ORDERS)))
    claim_rows = (current.claims.join(enc.select("encounter_id"), "encounter_id", "left_semi")
                  .where(_no_nulls(S.CLAIMS)))
    claim_parents = loaded_patients(claim_rows.select("patient_id").distinct()).select("patient_id")
    claims = (claim_rows.join(claim_parents, "patient_id", "left_semi")
              .select(*S.source_columns(S.CLAIMS)))
    return SourceTables(pats, enc, labs, claims)


def either_state(a: SourceTables, b: SourceTables) -> SourceTables:
    """Rows of two states together, for key lookups that must see both."""
    return SourceTables(*[a.table(t).unionByName(b.table(t)) for t in S.SOURCE_TABLES])


def merge_batch(state: MartState, batch: SourceTables, root: str, step: str) -> MartState:
    """Merge new raw rows into the state; latest extraction wins per key.

    Only keys present in the batch are re-decided.  The mart tables are then
    recomputed for the touched patients only (see :func:`touched_patients`)
    and their rows swapped into the saved tables; the calendar follows from the
    refreshed encounter fact.  Merging the same batch again re-decides the same
    keys to the same rows and changes nothing.
    """
    merged, changed = [], []
    for table in S.SOURCE_TABLES:
        key = S.KEYS[table]
        old = state.current.table(table)
        new_rows = batch.table(table)
        keys = new_rows.select(key).distinct()
        untouched = old.join(keys, key, "left_anti")
        before = old.join(keys, key, "left_semi")
        redecided = current_rows(before.unionByName(new_rows), key)
        merged.append(storage.materialize(untouched.unionByName(redecided),
                                          f"{root}/{step}/{table}"))
        changed.append(before.unionByName(redecided))
    current = SourceTables(*merged)
    changed_rows = SourceTables(*changed)
    touched = storage.materialize(touched_patients(either_state(state.current, current), changed_rows),
                                  f"{root}/{step}/touched")
    loaded = loaded_for_patients(current, touched).map(lambda _, df: stored(df))
    recomputed = derive_mart(loaded, hot_patients(loaded), reuse=lambda _, df: stored(df))
    tables = {}
    for name, rows in recomputed.tables():
        if name != "dim_date":
            kept = getattr(state.mart, name).join(touched, "patient_id", "left_anti")
            tables[name] = storage.materialize(kept.select(*rows.columns).unionByName(rows), f"{root}/{step}/{name}")
    days = tables["fact_encounter"].select(F.col("admit_date").alias("admit_datetime"),
                                           F.col("discharge_date").alias("discharge_datetime"))
    tables["dim_date"] = storage.materialize(dim_date(days), f"{root}/{step}/dim_date")
    return MartState(current, Mart(*[tables[name] for name in MART_TABLES]))


def incremental_refresh(spark: SparkSession, sources: str, root: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build from rows extracted up to ``cutoff``, then merge the later rows.

    The refreshed journey equals a full rebuild over all rows.
    """
    apply_recommended_conf(spark)
    raw = read_extracts(spark, sources)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    before = raw.map(lambda _, df: df.where(F.col(S.EXTRACTED_AT) <= limit))
    after = raw.map(lambda _, df: df.where(F.col(S.EXTRACTED_AT) > limit))
    run = storage.attempt_path(f"{root.rstrip('/')}/run")
    state = initial_state(before, run)
    return merge_batch(state, after, run, "state1").mart.mart_patient_journey


def merge_source_batches(spark: SparkSession, sources: str, target: str) -> DataFrame:
    """Upsert ``src_encounters`` into ``target`` in the order of extraction days; returns the current row of each key.

    Every commit leaves one stored table with one row per key, and a marker with the days merged so far, at which a
    restarted run continues.  A commit takes the next day, and further ones as long as together they have fewer rows than
    the target.  So rewriting the target costs no more than a few reads of the extract, however many days are
    pending.  The last merged day is merged again, as is any day whose number of rows has changed since, so that rows
    which arrive late are included.  Tables that a later commit of the same run replaces are deleted.
    """
    apply_recommended_conf(spark)
    raw = read_extract(spark, f"{sources.rstrip('/')}/{S.ENCOUNTERS}.parquet", S.ENCOUNTERS)
    key, at = S.KEYS[S.ENCOUNTERS], F.col(S.EXTRACTED_AT)
    stored_rows = lambda folder: spark.read.schema(S.RAW_SCHEMAS[S.ENCOUNTERS]).parquet(folder).select(*raw.columns)
    marker = (storage.read_marker(spark, f"{target}/_merged") or "").split("\n")
    done = {day: rest for day, *rest in (line.split("\t") for line in marker if line)}
    folder = next((place for place, _ in done.values()), None)
    current = stored_rows(folder) if folder else spark.createDataFrame([], raw.schema)
    last, size = max(done, default=None), current.count()
    days = raw.groupBy(F.to_date(at).alias("day")).count().orderBy("day").collect()
    name = lambda day: day.isoformat() if day else ""
    pending = [(day, count) for day, count in days if name(day) == last or done.get(name(day), [None])[1:] != [str(count)]]
    if not pending:
        return current
    in_days = lambda some: F.coalesce(F.to_date(at).isin([d for d in some if d]), F.lit(None in some))
    scratch = storage.attempt_path(f"{target}/pending")
    batches = storage.materialize(raw.where(in_days([day for day, _ in pending])).repartitionByRange(at), scratch)
    own = None
    while pending:
        taken, rows = 1, pending[0][1]
        while taken < len(pending) and rows + pending[taken][1] < size:
            rows += pending[taken][1]
            taken += 1
        batch, pending = pending[:taken], pending[taken:]
        known = [day for day, _ in batch if day]
        span = at.isNull() | at.between(F.lit(min(known)).cast("timestamp_ntz"),
                                        F.date_add(F.lit(max(known)), 1).cast("timestamp_ntz")) if known else at.isNull()
        arrived = batches.where(span & in_days([day for day, _ in batch]))
        folder = storage.attempt_path(f"{target}/current")
        current_rows(current.unionByName(arrived), key).write.parquet(folder)
        done |= {name(day): [folder, str(count)] for day, count in batch}
        storage.write_marker(spark, f"{target}/_merged",
                             "\n".join("\t".join([day, folder, count]) for day, (_, count) in sorted(done.items())))
        if own:
            storage.delete_own(spark, own)
        current, own = stored_rows(folder), folder
        size = current.count()
    storage.delete_own(spark, scratch)
    return current
