"""Data-integrity findings on raw extracts and loaded sources.

Each function lists or counts one kind of problem a data steward fixes at the
source: repeated keys, nulls, dangling references, mismatched patients,
impossible stays, overlapping or post-mortem visits, repeated claims, late
registrations, unexpected spellings and late-arriving rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.functions import expressions as X
from carelake.functions.sql_text import money_sql, stay_hours_sql
from carelake.operators.sequencing import with_position, with_running
from carelake.sources.extracts import SourceTables
from carelake.sources.loading import LOADED_SOURCES_SQL

# Canonical vocabulary of each categorical source column.
CANONICAL_VALUES = {
    (S.PATIENTS, "sex"): ("F", "M"),
    (S.PATIENTS, "risk_segment"): ("low", "moderate", "high", "complex"),
    (S.ENCOUNTERS, "encounter_type"): ("outpatient", "emergency", "inpatient"),
    (S.ENCOUNTERS, "service_line"): ("primary_care", "cardiology", "oncology", "orthopedics",
                                     "emergency", "surgery"),
    (S.ENCOUNTERS, "discharge_disposition"): ("home", "home_health", "transfer", "death"),
    (S.LAB_ORDERS, "lab_test"): ("cbc", "creatinine", "troponin", "glucose", "lactate", "crp"),
    (S.LAB_ORDERS, "result_status"): ("normal", "high", "low", "critical"),
    (S.CLAIMS, "payer"): ("commercial", "medicare", "medicaid", "self_pay"),
}

LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(raw: SourceTables) -> DataFrame:
    """Keys seen in more than one raw row, with row and version counts."""
    parts = []
    for table, df in raw.items():
        key = S.KEYS[table]
        parts.append(df.groupBy(F.col(key).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct(S.EXTRACTED_AT).alias("versions"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(table).alias("table_name"), "key_value", "rows", "versions"))
    return _union(parts)


def null_violations(current: SourceTables) -> DataFrame:
    """Null count of every source column over current rows (27 rows)."""
    parts = []
    for table, df in current.items():
        cols = S.source_columns(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "null_rows")
                     .select(F.lit(table).alias("table_name"), "column_name",
                             F.col("null_rows").cast("long")))
    return _union(parts)


def _complete(table: str, df: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in S.source_columns(table)])
    return df.where(cond)


def orphan_references(current: SourceTables, loaded: SourceTables) -> DataFrame:
    """Complete current rows whose patient or encounter is not loaded."""
    parts = []
    for child, refs in S.FOREIGN_KEYS.items():
        rows = _complete(child, current.table(child))
        for column, parent in refs:
            keys = loaded.table(parent).select(F.col(S.KEYS[parent]).alias(column))
            parts.append(rows.join(keys, column, "left_anti")
                         .select(F.lit(child).alias("table_name"),
                                 F.col(S.KEYS[child]).alias("row_id"),
                                 F.lit(column).alias("column_name"),
                                 F.col(column).alias("missing_value")))
    return _union(parts)


def lab_patient_mismatch(loaded: SourceTables) -> DataFrame:
    """Loaded lab orders whose patient differs from their encounter's."""
    enc = loaded.encounters.select("encounter_id", F.col("patient_id").alias("encounter_patient_id"))
    return (loaded.lab_orders.join(enc, "encounter_id")
            .where(F.col("patient_id") != F.col("encounter_patient_id"))
            .select("lab_order_id", "encounter_id", F.col("patient_id").alias("lab_patient_id"),
                    "encounter_patient_id"))


def claim_patient_mismatch(loaded: SourceTables) -> DataFrame:
    """Loaded claims whose patient differs from the billed encounter's."""
    enc = loaded.encounters.select("encounter_id", F.col("patient_id").alias("encounter_patient_id"))
    return (loaded.claims.join(enc, "encounter_id")
            .where(F.col("patient_id") != F.col("encounter_patient_id"))
            .select("claim_id", "encounter_id", F.col("patient_id").alias("claim_patient_id"),
                    "encounter_patient_id"))


def negative_stays(encounters: DataFrame) -> DataFrame:
    """Encounters discharged before they were admitted."""
    return (encounters.where(F.col("discharge_datetime") < F.col("admit_datetime"))
            .select("encounter_id", "patient_id", "admit_datetime", "discharge_datetime",
                    X.stay_hours().alias("stay_hours")))


def encounters_without_claim(loaded: SourceTables) -> DataFrame:
    """Loaded encounters with no loaded claim."""
    return (loaded.encounters.join(loaded.claims.select("encounter_id"), "encounter_id", "left_anti")
            .select("encounter_id", "patient_id", "encounter_type", "service_line",
                    F.to_date("admit_datetime").alias("admit_date"),
                    F.to_date("discharge_datetime").alias("discharge_date")))


def overlapping_encounters(encounters: DataFrame, hot_patients: list | None = None) -> DataFrame:
    """Every pair (a, b) of one patient's encounters where b starts before a ends.

    Output-sensitive: encounters are numbered by (admit, id) within the
    patient; for each a, the encounters starting before a's discharge are the
    positions up to the number of admissions earlier than that discharge.
    That count comes from one ordered pass over admissions merged with
    discharge probes, so only actual pairs are generated, never all pairs of
    a patient, and a patient with very many visits is split into slices.
    """
    order = ["admit_datetime", "encounter_id"]
    base = encounters.select("patient_id", "encounter_id", "admit_datetime", "discharge_datetime")
    numbered = with_position(base, ["patient_id"], order, "position", hot=hot_patients)
    admits = numbered.select("patient_id", F.col("admit_datetime").alias("t"),
                             F.lit(1).alias("kind"), F.lit(None).cast("string").alias("probe_id"))
    probes = numbered.select("patient_id", F.col("discharge_datetime").alias("t"),
                             F.lit(0).alias("kind"), F.col("encounter_id").alias("probe_id"))
    # At equal times a probe sorts first: only admissions strictly earlier count.
    merged = with_running(admits.unionByName(probes), ["patient_id"], ["t", "kind", "probe_id"],
                          F.col("kind"), "admits_before", hot=hot_patients)
    reach = merged.where(F.col("kind") == 0).select(
        "patient_id", F.col("probe_id").alias("encounter_id"),
        F.coalesce(F.col("admits_before"), F.lit(0)).cast("int").alias("last_position"))
    a = numbered.join(reach, ["patient_id", "encounter_id"])
    pairs = (a.where(F.col("last_position") > F.col("position"))
             .select("patient_id", "encounter_id", F.col("discharge_datetime").alias("a_discharge"),
                     F.explode(F.sequence(F.col("position") + 1, F.col("last_position")))
                     .alias("position")))
    b = numbered.select("patient_id", "position",
                        F.col("encounter_id").alias("overlapping_encounter_id"),
                        F.col("admit_datetime").alias("overlap_start"),
                        F.col("discharge_datetime").alias("b_discharge"))
    return (pairs.join(b, ["patient_id", "position"])
            .select("patient_id", "encounter_id", "overlapping_encounter_id", "overlap_start",
                    F.least("a_discharge", "b_discharge").alias("overlap_end")))


def visits_after_death(encounters: DataFrame) -> DataFrame:
    """Encounters admitted after the patient's first recorded death."""
    deaths = (encounters.where(F.col("discharge_disposition") == "death")
              .groupBy("patient_id")
              .agg(F.min_by(F.struct(F.col("encounter_id").alias("death_encounter_id"),
                                     F.col("discharge_datetime").alias("death_discharge_datetime")),
                            F.struct("discharge_datetime", "encounter_id")).alias("d"))
              .select("patient_id", "d.*"))
    return (encounters.join(deaths, "patient_id")
            .where(F.col("admit_datetime") > F.col("death_discharge_datetime"))
            .select("encounter_id", "patient_id", "death_encounter_id",
                    "death_discharge_datetime", "admit_datetime"))


PLACEHOLDER_PATIENT = "PAT-0000000000"
"""Registry id under which activity of unidentified patients is recorded."""


def placeholder_patient_share(raw: SourceTables) -> DataFrame:
    """Per raw table and extraction month, the share of rows that name the placeholder patient."""
    parts = [df.select(F.lit(name).alias("table_name"), X.year_month(S.EXTRACTED_AT).alias("extract_month"),
                       (F.col("patient_id") == PLACEHOLDER_PATIENT).alias("placeholder"))
             for name, df in raw.items()]
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy("table_name", "extract_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("placeholder").alias("placeholder_rows"))
            .withColumn("placeholder_share", X.round_ratio("placeholder_rows", F.col("rows"), 4)))


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Encounters billed by two or more loaded claims."""
    return (claims.groupBy("encounter_id")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sort_array(F.collect_list("claim_id")).alias("claim_ids"),
                 F.sum(X.to_decimal2("allowed_amount")).cast(X.DECIMAL_2).alias("total_allowed"),
                 F.sum("denied_flag").cast("long").alias("denied_claims"))
            .where(F.col("claims") >= 2))


def registration_after_first_visit(loaded: SourceTables) -> DataFrame:
    """Patients registered later than the date of their first admission."""
    first = loaded.encounters.groupBy("patient_id").agg(
        F.to_date(F.min("admit_datetime")).alias("first_admit_date"))
    return (loaded.patients.join(first, "patient_id")
            .where(F.col("registered_date") > F.col("first_admit_date"))
            .select("patient_id", "registered_date", "first_admit_date",
                    X.day_gap("registered_date", "first_admit_date").alias("days_late")))


def category_value_profile(current: SourceTables) -> DataFrame:
    """Every stored spelling of each categorical column, flagged if canonical."""
    parts = []
    for table, df in current.items():
        cols = [c for (t, c) in CANONICAL_VALUES if t == table]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).alias("value")) for c in cols]))
        counted = (df.select(pairs.alias("p")).select("p.*")
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
        canonical = reduce(lambda a, b: a | b, [
            (F.col("column_name") == c) & F.col("value").isin(*CANONICAL_VALUES[(table, c)])
            for c in cols])
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "value",
                                    "rows", F.coalesce(canonical, F.lit(False)).alias("canonical")))
    return _union(parts)


def _lag_summary(table: str, df: DataFrame, event) -> DataFrame:
    lag = X.micros_between(event, S.EXTRACTED_AT)
    return (df.select(X.year_month(S.EXTRACTED_AT).alias("extract_month"), lag.alias("lag"))
            .groupBy("extract_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > LATE_AFTER_DAYS * MICROS_PER_DAY).alias("late_rows"),
                 F.max("lag").alias("max_lag"))
            .select(F.lit(table).alias("table_name"), "extract_month", "rows", "late_rows",
                    # Whole days truncated toward zero, in exact integer arithmetic.
                    F.when(F.col("max_lag") < 0, -((-F.col("max_lag")) / MICROS_PER_DAY).cast("long"))
                    .otherwise((F.col("max_lag") / MICROS_PER_DAY).cast("long")).alias("max_lag_days")))


def late_arrivals(raw: SourceTables, current: SourceTables) -> DataFrame:
    """Rows per table and extraction month, how many came over 30 days late."""
    enc_event = F.coalesce("discharge_datetime", "admit_datetime")
    claim_event = current.encounters.select("encounter_id", enc_event.alias("encounter_event"))
    return _union([
        _lag_summary(S.PATIENTS, raw.patients, F.col("registered_date").cast("timestamp_ntz")),
        _lag_summary(S.ENCOUNTERS, raw.encounters, enc_event),
        _lag_summary(S.LAB_ORDERS, raw.lab_orders, F.col("order_datetime")),
        _lag_summary(S.CLAIMS, raw.claims.join(claim_event, "encounter_id"), F.col("encounter_event")),
    ])


def in_care_encounters(current: SourceTables) -> DataFrame:
    """Encounters whose current row has no discharge yet."""
    return (current.encounters.where(F.col("discharge_datetime").isNull())
            .select("encounter_id", "patient_id", "encounter_type", "service_line",
                    "admit_datetime", F.col(S.EXTRACTED_AT).alias("last_seen_at")))


# ---- DuckDB statements stating each result ----------------------------------

def _key_violations_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, {S.KEYS[t]} AS key_value, count(*) AS rows, "
             f"count(DISTINCT extracted_at) AS versions FROM {t} GROUP BY 2 HAVING count(*) > 1"
             for t in S.SOURCE_TABLES]
    return " UNION ALL ".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()


def _null_violations_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM cur_{t[4:]}"
             for t in S.SOURCE_TABLES for c in S.source_columns(t)]
    return LOADED_SOURCES_SQL + " " + " UNION ALL ".join(parts)


NULL_VIOLATIONS_SQL = _null_violations_sql()


def _orphan_sql() -> str:
    parts = []
    for child, refs in S.FOREIGN_KEYS.items():
        complete = " AND ".join(f"{c} IS NOT NULL" for c in S.source_columns(child))
        for col, parent in refs:
            parts.append(f"SELECT '{child}' AS table_name, {S.KEYS[child]} AS row_id, "
                         f"'{col}' AS column_name, {col} AS missing_value FROM cur_{child[4:]} "
                         f"WHERE {complete} AND {col} NOT IN (SELECT {S.KEYS[parent]} "
                         f"FROM loaded_{parent[4:]})")
    return LOADED_SOURCES_SQL + " " + " UNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()

LAB_PATIENT_MISMATCH_SQL = LOADED_SOURCES_SQL + """
SELECT l.lab_order_id, l.encounter_id, l.patient_id AS lab_patient_id, e.patient_id AS encounter_patient_id
FROM loaded_lab_orders l JOIN loaded_encounters e ON l.encounter_id = e.encounter_id
WHERE l.patient_id <> e.patient_id"""

CLAIM_PATIENT_MISMATCH_SQL = LOADED_SOURCES_SQL + """
SELECT c.claim_id, c.encounter_id, c.patient_id AS claim_patient_id, e.patient_id AS encounter_patient_id
FROM loaded_claims c JOIN loaded_encounters e ON c.encounter_id = e.encounter_id
WHERE c.patient_id <> e.patient_id"""

NEGATIVE_STAYS_SQL = LOADED_SOURCES_SQL + f"""
SELECT encounter_id, patient_id, admit_datetime, discharge_datetime,
       {stay_hours_sql("admit_datetime", "discharge_datetime")} AS stay_hours
FROM loaded_encounters WHERE discharge_datetime < admit_datetime"""

ENCOUNTERS_WITHOUT_CLAIM_SQL = LOADED_SOURCES_SQL + """
SELECT encounter_id, patient_id, encounter_type, service_line, CAST(admit_datetime AS DATE) AS admit_date,
       CAST(discharge_datetime AS DATE) AS discharge_date
FROM loaded_encounters WHERE encounter_id NOT IN (SELECT encounter_id FROM loaded_claims)"""

OVERLAPPING_ENCOUNTERS_SQL = LOADED_SOURCES_SQL + """
SELECT a.patient_id, a.encounter_id, b.encounter_id AS overlapping_encounter_id,
       b.admit_datetime AS overlap_start, least(a.discharge_datetime, b.discharge_datetime) AS overlap_end
FROM loaded_encounters a JOIN loaded_encounters b
  ON a.patient_id = b.patient_id
 AND (a.admit_datetime < b.admit_datetime
      OR (a.admit_datetime = b.admit_datetime AND a.encounter_id < b.encounter_id))
 AND b.admit_datetime < a.discharge_datetime"""

VISITS_AFTER_DEATH_SQL = LOADED_SOURCES_SQL + """,
death AS (
  SELECT patient_id, encounter_id AS death_encounter_id, discharge_datetime AS death_discharge_datetime
  FROM loaded_encounters WHERE discharge_disposition = 'death'
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY discharge_datetime, encounter_id) = 1)
SELECT e.encounter_id, e.patient_id, d.death_encounter_id, d.death_discharge_datetime, e.admit_datetime
FROM loaded_encounters e JOIN death d ON e.patient_id = d.patient_id
WHERE e.admit_datetime > d.death_discharge_datetime"""

DUPLICATE_CLAIMS_SQL = LOADED_SOURCES_SQL + f"""
SELECT encounter_id, count(*) AS claims, list_sort(list(claim_id)) AS claim_ids,
       CAST(sum({money_sql("allowed_amount")}) AS DECIMAL(18,2)) AS total_allowed,
       CAST(sum(denied_flag) AS BIGINT) AS denied_claims
FROM loaded_claims GROUP BY encounter_id HAVING count(*) >= 2"""

REGISTRATION_AFTER_FIRST_VISIT_SQL = LOADED_SOURCES_SQL + """
SELECT p.patient_id, p.registered_date, f.first_admit_date,
       CAST(date_diff('day', f.first_admit_date, p.registered_date) AS INTEGER) AS days_late
FROM loaded_patients p JOIN (SELECT patient_id, CAST(min(admit_datetime) AS DATE) AS first_admit_date
                             FROM loaded_encounters GROUP BY 1) f ON p.patient_id = f.patient_id
WHERE p.registered_date > f.first_admit_date"""


def _category_sql() -> str:
    parts = []
    for (table, col), values in CANONICAL_VALUES.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, "
                     f"count(*) AS rows, coalesce({col} IN ({vals}), false) AS canonical "
                     f"FROM cur_{table[4:]} GROUP BY {col}")
    return LOADED_SOURCES_SQL + " " + " UNION ALL ".join(parts)


CATEGORY_VALUE_PROFILE_SQL = _category_sql()


def _late_sql() -> str:
    def block(table, source, event):
        lag = f"(epoch_us(extracted_at) - epoch_us({event}))"
        return (f"SELECT '{table}' AS table_name, strftime(extracted_at, '%Y-%m') AS extract_month, "
                f"count(*) AS rows, count(*) FILTER (WHERE {lag} > {LATE_AFTER_DAYS * MICROS_PER_DAY}) "
                f"AS late_rows, CAST(trunc(max({lag}) / {MICROS_PER_DAY}) AS BIGINT) AS max_lag_days "
                f"FROM {source} GROUP BY 2")
    claims = ("(SELECT c.extracted_at, coalesce(e.discharge_datetime, e.admit_datetime) AS ev "
              "FROM src_claims c JOIN cur_encounters e ON c.encounter_id = e.encounter_id)")
    return LOADED_SOURCES_SQL + " " + " UNION ALL ".join([
        block("src_patients", "src_patients", "CAST(registered_date AS TIMESTAMP)"),
        block("src_encounters", "src_encounters", "coalesce(discharge_datetime, admit_datetime)"),
        block("src_lab_orders", "src_lab_orders", "order_datetime"),
        block("src_claims", claims, "ev"),
    ])


LATE_ARRIVALS_SQL = _late_sql()

IN_CARE_ENCOUNTERS_SQL = LOADED_SOURCES_SQL + """
SELECT encounter_id, patient_id, encounter_type, service_line, admit_datetime, extracted_at AS last_seen_at
FROM cur_encounters WHERE discharge_datetime IS NULL"""

