"""Training rows for readmission models: what the extracts had shown by each encounter's discharge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.functions import expressions as X
from carelake.operators.mart import ABNORMAL_STATUSES, MART_SQL
from carelake.operators.sequencing import with_running_all
from carelake.sources.extracts import SourceTables

TOTALS = {"encounters": "bigint", "emergency_visits": "bigint", "abnormal_labs": "bigint", "cost": X.DECIMAL_2}


def _with_replaced_at(rows: DataFrame, key: str) -> DataFrame:
    """Each extracted row with the time from which a later row of its key counts instead; null for the latest."""
    later = F.lead(S.EXTRACTED_AT).over(Window.partitionBy(key).orderBy(S.EXTRACTED_AT))
    return rows.withColumn("replaced_at", later)


def _changes(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """What each extracted row adds to its patient's totals, and takes back when a later row replaces it."""
    change = lambda at, sign: F.struct(F.col(at).alias("at"), *[
        (sign * values[t] if t in values else F.lit(0)).cast(kind).alias(t) for t, kind in TOTALS.items()])
    return (_with_replaced_at(rows, key)
            .select("patient_id", F.explode(F.array(change(S.EXTRACTED_AT, 1), change("replaced_at", -1))).alias("c"))
            .select("patient_id", F.lit(None).cast("string").alias("encounter_id"), "c.*").where("at is not null"))


def readmission_training_table(raw: SourceTables, encounters: DataFrame, readmissions: DataFrame,
                               hot_patients: list | None = None) -> DataFrame:
    """One row per loaded encounter: its patient's history as extracted by discharge, and the outcome.

    Every extracted row changes its patient's totals at the time it arrives, so one running sum per patient gives
    the totals at each discharge.  The encounter's own rows are then taken out of the earlier encounters.
    """
    one = F.lit(1)
    discharges = encounters.select("patient_id", "encounter_id", F.col("discharge_datetime").alias("at"),
                                   *[F.lit(0).cast(kind).alias(t) for t, kind in TOTALS.items()])
    line = discharges
    for part in (
            _changes(raw.encounters, "encounter_id", encounters=one,
                     emergency_visits=(F.col("encounter_type") == "emergency").cast("int")),
            _changes(raw.lab_orders, "lab_order_id",
                     abnormal_labs=F.col("result_status").isin(*ABNORMAL_STATUSES).cast("int")),
            _changes(raw.claims, "claim_id", cost=F.coalesce(X.to_decimal2("allowed_amount"), F.lit(0)))):
        line = line.unionByName(part)
    order = ["at", F.col("encounter_id").isNotNull()]  # rows extracted at the very moment of discharge count
    line = with_running_all(line, ["patient_id"], order, {f"known_{t}": F.col(t) for t in TOTALS}, hot=hot_patients)
    known = line.where("encounter_id is not null").select("encounter_id", "patient_id", "at",
                                                          *[f"known_{t}" for t in TOTALS])

    own = (raw.encounters.select(F.col("encounter_id").alias("own_id"), S.EXTRACTED_AT,
                                 F.col("patient_id").alias("own_patient"), "encounter_type")
           .join(encounters.select("encounter_id", "discharge_datetime"), F.col("own_id") == F.col("encounter_id"))
           .where(F.col(S.EXTRACTED_AT) <= F.col("discharge_datetime"))
           .groupBy("own_id").agg(F.max_by(F.struct("own_patient", "encounter_type"), S.EXTRACTED_AT).alias("own")))
    counted = F.coalesce(F.col("own.own_patient") == F.col("patient_id"), F.lit(False))
    emergency = counted & (F.col("own.encounter_type") == "emergency")

    registry = _with_replaced_at(raw.patients, "patient_id").select(
        F.col("patient_id").alias("registered_id"), "risk_segment", S.EXTRACTED_AT, "replaced_at")
    valid = ((F.col("patient_id") == F.col("registered_id")) & (F.col(S.EXTRACTED_AT) <= F.col("at"))
             & (F.col("replaced_at").isNull() | (F.col("at") < F.col("replaced_at"))))
    outcome = readmissions.groupBy(F.col("encounter_id").alias("index_id")).agg(
        F.max("readmitted_30d").cast("int").alias("readmitted_30d"))
    return (known.join(own, F.col("encounter_id") == F.col("own_id"), "left")
            .join(outcome, F.col("encounter_id") == F.col("index_id"), "left")
            .join(registry, valid, "left")
            .select("encounter_id", "patient_id", F.col("at").alias("discharge_datetime"), "risk_segment",
                    (F.col("known_encounters") - counted.cast("int")).cast("bigint").alias("prior_encounters"),
                    (F.col("known_emergency_visits") - emergency.cast("int")).cast("bigint")
                    .alias("prior_emergency_visits"),
                    F.col("known_abnormal_labs").cast("bigint").alias("known_abnormal_labs"),
                    F.col("known_cost").cast(X.DECIMAL_2).alias("known_cost"),
                    F.coalesce("readmitted_30d", F.lit(0)).alias("readmitted_30d")))


def _known_sql(name: str, key: str, values: str) -> str:
    """Latest row at discharge of every key that ever names the encounter's patient, if it still does."""
    return f"""
{name} AS (SELECT index_id, {values} FROM (
    SELECT e.encounter_id AS index_id, e.patient_id AS index_patient, arg_max(r, r.extracted_at) AS r
    FROM loaded_encounters e
    JOIN (SELECT DISTINCT patient_id, {key} FROM src_{name}) k ON k.patient_id = e.patient_id
    JOIN src_{name} r ON r.{key} = k.{key} AND r.extracted_at <= e.discharge_datetime
    GROUP BY e.encounter_id, e.patient_id, k.{key})
  WHERE r.patient_id = index_patient GROUP BY index_id)"""


READMISSION_TRAINING_TABLE_SQL = MART_SQL + "," + ",".join([
    _known_sql("encounters", "encounter_id", "count(*) FILTER (WHERE r.encounter_id <> index_id) AS n, count(*) FILTER "
               "(WHERE r.encounter_id <> index_id AND r.encounter_type = 'emergency') AS emergency"),
    _known_sql("lab_orders", "lab_order_id",
               "count(*) FILTER (WHERE r.result_status IN ('high', 'low', 'critical')) AS abnormal"),
    _known_sql("claims", "claim_id",
               "sum(coalesce(round(CAST(r.allowed_amount AS DECIMAL(38,10)), 2), 0)) AS cost")]) + """
SELECT e.encounter_id, e.patient_id, e.discharge_datetime,
  (SELECT arg_max(p.risk_segment, p.extracted_at) FROM src_patients p
   WHERE p.patient_id = e.patient_id AND p.extracted_at <= e.discharge_datetime) AS risk_segment,
  coalesce(encounters.n, 0) AS prior_encounters, coalesce(emergency, 0) AS prior_emergency_visits,
  coalesce(abnormal, 0) AS known_abnormal_labs, CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS known_cost,
  coalesce((SELECT max(readmitted_30d) FROM mart_readmission_30d m WHERE m.encounter_id = e.encounter_id), 0)
    AS readmitted_30d
FROM loaded_encounters e LEFT JOIN encounters ON encounters.index_id = e.encounter_id
LEFT JOIN lab_orders ON lab_orders.index_id = e.encounter_id LEFT JOIN claims ON claims.index_id = e.encounter_id"""
