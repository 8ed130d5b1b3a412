"""Care pathways: how patients move between encounters over time.

Every ordering is within a patient by (admit time, encounter id).  Ordered
steps use the sequencing operators, which split a patient with a very large
number of rows into range slices instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.functions.sql_text import round_ratio_sql
from carelake.operators.mart import MART_SQL
from carelake.session import stored
from carelake.operators.sequencing import (with_following_first, with_next, with_position,
                                           with_running)

ORDER = ["admit_datetime", "encounter_id"]
EPISODE_GAP_HOURS = 24
REVISIT_HOURS = 72
EMERGENCY_TO_INPATIENT_MAX_GAP_DAYS = 1
# Target diagnosis codes of the time-to-diagnosis measure (exact text).
TARGET_DIAGNOSIS_CODES = ("I50",)
CANONICAL_TYPES = ("outpatient", "emergency", "inpatient")
PATTERN_LENGTH = 3


def encounter_type_transitions(encounters: DataFrame, hot: list | None = None) -> DataFrame:
    """Moves between consecutive encounter types with their mean day gap."""
    seq = with_next(encounters.select("patient_id", "encounter_id", "admit_datetime",
                                      "discharge_datetime", "encounter_type"),
                    ["patient_id"], ORDER, ["encounter_type", "admit_datetime"], hot=hot)
    steps = seq.where(F.col("next_encounter_type").isNotNull()).select(
        "patient_id", F.col("encounter_type").alias("from_type"),
        F.col("next_encounter_type").alias("to_type"),
        X.day_gap(F.to_date("next_admit_datetime"), F.to_date("discharge_datetime")).alias("gap"))
    return (steps.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("gap").alias("_gap"))
        .select("from_type", "to_type", "transitions", "patients",
                X.round_ratio("_gap", "transitions", 2).alias("mean_gap_days")))


def encounter_type_steady_state(transitions: DataFrame) -> DataFrame:
    """Stationary share of each canonical type under observed transition rates.

    Spark counts the transitions; the 3 x 3 matrix (at most nine rows) is
    solved on the driver.
    """
    import numpy as np

    counts = (transitions.where(F.col("from_type").isin(*CANONICAL_TYPES)
                                & F.col("to_type").isin(*CANONICAL_TYPES))
              .select("from_type", "to_type", "transitions").collect())
    k = len(CANONICAL_TYPES)
    idx = {t: i for i, t in enumerate(CANONICAL_TYPES)}
    m = np.zeros((k, k))
    for r in counts:
        m[idx[r["from_type"]], idx[r["to_type"]]] += r["transitions"]
    p = np.zeros((k, k))
    for i in range(k):
        total = m[i].sum()
        p[i] = m[i] / total if total > 0 else np.eye(k)[i]
    # s (P - I) = 0 with sum(s) = 1, solved in the least-squares sense.
    a = np.vstack([(p - np.eye(k)).T, np.ones(k)])
    b = np.concatenate([np.zeros(k), [1.0]])
    s = np.linalg.lstsq(a, b, rcond=None)[0]
    s = np.clip(s, 0.0, None)
    s = s / s.sum()
    spark: SparkSession = transitions.sparkSession
    return spark.createDataFrame([(t, float(s[idx[t]])) for t in CANONICAL_TYPES],
                                 "encounter_type string, share double")


def care_pathway_patterns(encounters: DataFrame) -> DataFrame:
    """Most common sequences of the first three encounter types.

    ``row_number() <= 3`` plans as a group limit applied before the shuffle,
    so each patient contributes at most three rows per map task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("patient_id").orderBy(*ORDER)
    firsts = (encounters.select("patient_id", "encounter_type", *[c for c in ORDER if c != "encounter_type"])
              .withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= PATTERN_LENGTH))
    patterns = (firsts.groupBy("patient_id")
                .agg(F.sort_array(F.collect_list(F.struct("pos", "encounter_type"))).alias("steps"))
                .select(F.array_join(F.transform("steps", lambda s: s["encounter_type"]), " > ")
                        .alias("pattern")))
    # One row per pattern: small, stored so the total and the shares share it.
    counted = stored(patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("patients")))
    total = counted.agg(F.sum("patients")).first()[0] or 0
    return (counted.select("pattern", "patients",
                           X.round_ratio("patients", F.lit(total), 4).alias("share"))
            .orderBy(F.desc("patients"), "pattern"))


def care_episodes(encounters: DataFrame, hot: list | None = None) -> DataFrame:
    """Group encounters into episodes: overlapping or within 24 h of the episode's
    latest discharge so far.

    The latest discharge of all earlier encounters decides every boundary
    exactly as the episode's own latest discharge would: whenever the two
    differ, the encounter starts a new episode under both.
    """
    base = encounters.select("patient_id", "encounter_id", "admit_datetime",
                             "discharge_datetime", "encounter_type")
    prior = with_running(base, ["patient_id"], ORDER, F.col("discharge_datetime"), "_prior_max",
                         how="max", exclusive=True, hot=hot)
    limit = F.timestamp_add("HOUR", F.lit(EPISODE_GAP_HOURS), F.col("_prior_max"))
    starts = prior.withColumn("_start", F.when(F.col("_prior_max").isNull()
                                               | (F.col("admit_datetime") > limit), 1).otherwise(0))
    seq = with_running(starts, ["patient_id"], ORDER, F.col("_start"), "episode_seq", hot=hot)
    return (seq.groupBy("patient_id", F.col("episode_seq").cast("int").alias("episode_seq"))
            .agg(F.min_by("encounter_id", F.struct(*ORDER)).alias("first_encounter_id"),
                 F.count(F.lit(1)).alias("encounters"),
                 F.min("admit_datetime").alias("episode_start"),
                 F.max("discharge_datetime").alias("episode_end"),
                 F.max(F.col("encounter_type") == "inpatient").alias("has_inpatient")))


def emergency_revisit_72h(encounters: DataFrame, hot: list | None = None) -> DataFrame:
    """Emergency visits followed by another emergency visit within 72 hours.

    The first emergency admission strictly after each discharge is found in
    one ordered pass over admissions merged with discharge probes, so no
    pairs of visits are generated.
    """
    er = encounters.where(F.col("encounter_type") == "emergency").select(
        "patient_id", "encounter_id", "admit_datetime", "discharge_datetime")
    admits = er.select("patient_id", F.col("admit_datetime").alias("t"), F.lit(0).alias("kind"),
                       F.col("encounter_id").alias("id"),
                       F.struct(F.col("admit_datetime").alias("at"),
                                F.col("encounter_id").alias("id")).alias("visit"))
    probes = er.select("patient_id", F.col("discharge_datetime").alias("t"), F.lit(1).alias("kind"),
                       F.col("encounter_id").alias("id"),
                       F.lit(None).cast("struct<at:timestamp_ntz,id:string>").alias("visit"))
    # At equal times admissions sort before the probe: only later ones follow it.
    found = with_following_first(admits.unionByName(probes), ["patient_id"], ["t", "kind", "id"],
                                 F.col("visit"), "revisit", hot=hot)
    # A visit discharged before its own admission would find itself; then the
    # answer is the first admission after its own one.
    after_self = found.where(F.col("kind") == 0).select(F.col("id"), F.col("revisit").alias("_after"))
    probed = (found.where(F.col("kind") == 1).join(after_self, "id", "left")
              .withColumn("revisit", F.when(F.col("revisit.id") == F.col("id"), F.col("_after"))
                          .otherwise(F.col("revisit"))))
    hits = probed.where(F.col("revisit").isNotNull()).select(
        F.col("id").alias("encounter_id"), "patient_id", F.col("t").alias("discharge_datetime"),
        F.col("revisit.id").alias("revisit_encounter_id"),
        X.micros_between("t", "revisit.at").alias("_micros"))
    return (hits.where(F.col("_micros") <= REVISIT_HOURS * X.MICROS_PER_HOUR)
            .select("encounter_id", "patient_id", "discharge_datetime", "revisit_encounter_id",
                    X.hours_between_micros("_micros").alias("hours_to_revisit")))


def emergency_to_inpatient(encounters: DataFrame,
                           max_gap_days: int = EMERGENCY_TO_INPATIENT_MAX_GAP_DAYS,
                           hot: list | None = None) -> DataFrame:
    """Emergency visits whose next encounter is an inpatient admission
    0 to ``max_gap_days`` calendar days after the emergency discharge."""
    seq = with_next(encounters.select("patient_id", "encounter_id", "admit_datetime",
                                      "discharge_datetime", "encounter_type"),
                    ["patient_id"], ORDER, ["encounter_id", "encounter_type", "admit_datetime"],
                    hot=hot)
    gap = X.day_gap(F.to_date("next_admit_datetime"), F.to_date("discharge_datetime"))
    return (seq.where((F.col("encounter_type") == "emergency")
                      & (F.col("next_encounter_type") == "inpatient")
                      & gap.between(0, max_gap_days))
            .select("patient_id", F.col("encounter_id").alias("emergency_encounter_id"),
                    F.col("next_encounter_id").alias("inpatient_encounter_id"),
                    F.col("discharge_datetime").alias("emergency_discharge_datetime"),
                    F.col("next_admit_datetime").alias("inpatient_admit_datetime"),
                    gap.alias("gap_days")))


def time_to_diagnosis(encounters: DataFrame, codes=TARGET_DIAGNOSIS_CODES) -> DataFrame:
    """Days from the first outpatient visit to the first encounter, at or after
    it, with one of ``codes``.  Both sides are per-patient aggregates, so the
    join is one row per patient on each side."""
    order = F.struct(*ORDER)
    index = (encounters.where(F.col("encounter_type") == "outpatient").groupBy("patient_id")
             .agg(F.min(order).alias("idx")))
    coded = encounters.where(F.col("primary_diagnosis_code").isin(*codes)).select(
        "patient_id", order.alias("o"))
    dx = (coded.join(index, "patient_id").where(F.col("o") >= F.col("idx"))
          .groupBy("patient_id").agg(F.min("o").alias("dx")))
    return (index.join(dx, "patient_id", "left")
            .select("patient_id", F.to_date("idx.admit_datetime").alias("first_outpatient_date"),
                    F.col("dx.encounter_id").alias("diagnosis_encounter_id"),
                    F.to_date("dx.admit_datetime").alias("diagnosis_date"))
            .withColumn("days_to_diagnosis",
                        X.day_gap("diagnosis_date", "first_outpatient_date")))


def patient_timeline(encounters: DataFrame, lab_orders: DataFrame,
                     hot: list | None = None) -> DataFrame:
    """Admissions, lab orders and discharges numbered per patient in time order."""
    events = (encounters.select("patient_id", F.col("admit_datetime").alias("event_time"),
                                F.lit("admission").alias("event_type"), F.lit(1).alias("_kind"),
                                F.col("encounter_id").alias("source_id"), "encounter_id")
              .unionByName(lab_orders.select("patient_id", F.col("order_datetime").alias("event_time"),
                                             F.lit("lab_order").alias("event_type"), F.lit(2).alias("_kind"),
                                             F.col("lab_order_id").alias("source_id"), "encounter_id"))
              .unionByName(encounters.select("patient_id", F.col("discharge_datetime").alias("event_time"),
                                             F.lit("discharge").alias("event_type"), F.lit(3).alias("_kind"),
                                             F.col("encounter_id").alias("source_id"), "encounter_id")))
    numbered = with_position(events, ["patient_id"], ["event_time", "_kind", "source_id"],
                             "event_seq", hot=hot)
    return numbered.select("patient_id", F.col("event_seq").cast("long"), "event_time",
                           "event_type", "source_id", "encounter_id")


# ---- DuckDB statements stating each result ----------------------------------

_SEQ = "WINDOW w AS (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id)"

ENCOUNTER_TYPE_TRANSITIONS_SQL = MART_SQL + f""",
s AS (SELECT patient_id, encounter_type AS from_type, lead(encounter_type) OVER w AS to_type,
        date_diff('day', CAST(discharge_datetime AS DATE), CAST(lead(admit_datetime) OVER w AS DATE)) AS gap
      FROM loaded_encounters {_SEQ})
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT patient_id) AS patients,
  {round_ratio_sql('sum(gap)', 'count(*)', 2)} AS mean_gap_days
FROM s WHERE to_type IS NOT NULL GROUP BY 1, 2"""

CARE_PATHWAY_PATTERNS_SQL = MART_SQL + f""",
f AS (SELECT patient_id, encounter_type, row_number() OVER w AS pos FROM loaded_encounters {_SEQ}),
p AS (SELECT patient_id, string_agg(encounter_type, ' > ' ORDER BY pos) AS pattern FROM f
      WHERE pos <= 3 GROUP BY 1)
SELECT pattern, count(*) AS patients,
  {round_ratio_sql('count(*)', '(SELECT count(*) FROM p)', 4)} AS share
FROM p GROUP BY 1 ORDER BY patients DESC, pattern"""

CARE_EPISODES_SQL = MART_SQL + f""",
s AS (SELECT *, max(discharge_datetime) OVER (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM loaded_encounters),
t AS (SELECT *, sum(CASE WHEN prior_max IS NULL OR admit_datetime > prior_max + INTERVAL 24 HOUR
                    THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_seq
      FROM s)
SELECT patient_id, CAST(episode_seq AS INTEGER) AS episode_seq,
  arg_min(encounter_id, (admit_datetime, encounter_id)) AS first_encounter_id, count(*) AS encounters,
  min(admit_datetime) AS episode_start, max(discharge_datetime) AS episode_end,
  bool_or(encounter_type = 'inpatient') AS has_inpatient
FROM t GROUP BY 1, 2"""

EMERGENCY_REVISIT_72H_SQL = MART_SQL + f""",
er AS (SELECT * FROM loaded_encounters WHERE encounter_type = 'emergency'),
c AS (SELECT e.encounter_id, e.patient_id, e.discharge_datetime,
        arg_min(r.encounter_id, (r.admit_datetime, r.encounter_id)) AS revisit_encounter_id,
        min(r.admit_datetime) AS revisit_at
      FROM er e JOIN er r ON e.patient_id = r.patient_id AND r.admit_datetime > e.discharge_datetime
       AND r.admit_datetime <= e.discharge_datetime + INTERVAL 72 HOUR AND r.encounter_id <> e.encounter_id
      GROUP BY 1, 2, 3)
SELECT encounter_id, patient_id, discharge_datetime, revisit_encounter_id,
  {round_ratio_sql('(epoch_us(revisit_at) - epoch_us(discharge_datetime))', '3600000000', 2)} AS hours_to_revisit
FROM c"""

EMERGENCY_TO_INPATIENT_SQL = MART_SQL + f""",
s AS (SELECT *, lead(encounter_id) OVER w AS next_id, lead(encounter_type) OVER w AS next_type,
        lead(admit_datetime) OVER w AS next_admit FROM loaded_encounters {_SEQ})
SELECT patient_id, encounter_id AS emergency_encounter_id, next_id AS inpatient_encounter_id,
  discharge_datetime AS emergency_discharge_datetime, next_admit AS inpatient_admit_datetime,
  CAST(date_diff('day', CAST(discharge_datetime AS DATE), CAST(next_admit AS DATE)) AS INTEGER) AS gap_days
FROM s WHERE encounter_type = 'emergency' AND next_type = 'inpatient'
  AND date_diff('day', CAST(discharge_datetime AS DATE), CAST(next_admit AS DATE)) BETWEEN 0 AND 1"""

TIME_TO_DIAGNOSIS_SQL = MART_SQL + """,
idx AS (SELECT patient_id, arg_min(encounter_id, (admit_datetime, encounter_id)) AS idx_id,
          min(admit_datetime) AS idx_at FROM loaded_encounters WHERE encounter_type = 'outpatient' GROUP BY 1),
dx AS (SELECT i.patient_id, arg_min(e.encounter_id, (e.admit_datetime, e.encounter_id)) AS dx_id,
         min(e.admit_datetime) AS dx_at
       FROM idx i JOIN loaded_encounters e ON e.patient_id = i.patient_id
        AND e.primary_diagnosis_code IN ('I50')
        AND (e.admit_datetime > i.idx_at OR (e.admit_datetime = i.idx_at AND e.encounter_id >= i.idx_id))
       GROUP BY 1)
SELECT i.patient_id, CAST(i.idx_at AS DATE) AS first_outpatient_date, dx.dx_id AS diagnosis_encounter_id,
  CAST(dx.dx_at AS DATE) AS diagnosis_date,
  CAST(date_diff('day', CAST(i.idx_at AS DATE), CAST(dx.dx_at AS DATE)) AS INTEGER) AS days_to_diagnosis
FROM idx i LEFT JOIN dx ON i.patient_id = dx.patient_id"""

PATIENT_TIMELINE_SQL = MART_SQL + """,
ev AS (SELECT patient_id, admit_datetime AS event_time, 'admission' AS event_type, 1 AS k,
         encounter_id AS source_id, encounter_id FROM loaded_encounters
       UNION ALL SELECT patient_id, order_datetime, 'lab_order', 2, lab_order_id, encounter_id FROM loaded_lab_orders
       UNION ALL SELECT patient_id, discharge_datetime, 'discharge', 3, encounter_id, encounter_id
       FROM loaded_encounters)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_time, k, source_id) AS event_seq,
  event_time, event_type, source_id, encounter_id FROM ev"""
