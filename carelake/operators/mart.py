"""The six mart tables and the per-patient rollups behind the journey.

Lineage::

    patients                    -> dim_patient
    encounters                  -> dim_date
    encounters + claims         -> fact_encounter -> mart_readmission_30d
    lab orders                  -> fact_lab_order
    dim_patient + fact_encounter + fact_lab_order + mart_readmission_30d
                                -> mart_patient_journey

Rollups aggregate before joining, so encounters and lab orders never multiply
each other, and every rollup is keyed by ``patient_id``: the journey joins are
co-partitioned and the readmission rollup reuses the window's shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.functions.sql_text import money_sql, round_ratio_sql, stay_hours_sql, sum_ratio_sql
from carelake.operators.sequencing import with_next
from carelake.sources.extracts import SourceTables
from carelake.sources.loading import LOADED_SOURCES_SQL

AS_OF_DATE = "2026-01-01"
# Result statuses counted as abnormal, compared as exact text.
ABNORMAL_STATUSES = ("high", "low", "critical")
HIGH_UTILIZER_MIN_ENCOUNTERS = 6
HIGH_UTILIZER_MIN_COST = 45000
READMISSION_MIN_DAYS = 1
READMISSION_MAX_DAYS = 30


def dim_patient(patients: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Patient attributes unchanged plus age in whole years on ``as_of``."""
    return patients.select("patient_id", "birth_date",
                           X.age_years("birth_date", as_of).alias("age_years"),
                           "sex", "city", "risk_segment", "registered_date")


def encounter_date_bounds(encounters: DataFrame) -> DataFrame:
    """One row: date of the earliest admission and of the latest discharge."""
    return encounters.agg(F.to_date(F.min("admit_datetime")).alias("first_admit_date"),
                          F.to_date(F.max("discharge_datetime")).alias("last_discharge_date"))


def dim_date(encounters: DataFrame) -> DataFrame:
    """Every day from the first admission to the last discharge, inclusive.

    The day list is generated from the one-row bounds, so its size is the
    calendar span, independent of data volume.  With no encounters the bounds
    are null and the calendar is empty.
    """
    bounds = encounter_date_bounds(encounters).where(F.col("first_admit_date").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        "first_admit_date",
        F.greatest("first_admit_date", F.coalesce("last_discharge_date", "first_admit_date")),
    )).alias("calendar_date"))
    return days.select("calendar_date",
                       F.year("calendar_date").alias("year"),
                       F.month("calendar_date").alias("month"),
                       X.week_of_year("calendar_date").alias("week_of_year"),
                       X.year_month("calendar_date").alias("year_month"))


def fact_encounter(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Encounters left-joined to claims on ``encounter_id``.

    An encounter with two claims gives two rows (kept on purpose: the fact
    count rule catches it); one without a claim gets amount 0 and flag 0.
    """
    claim_side = claims.select("encounter_id", "allowed_amount", "denied_flag")
    joined = encounters.join(claim_side, "encounter_id", "left")
    return joined.select(
        "encounter_id", "patient_id",
        F.to_date("admit_datetime").alias("admit_date"),
        F.to_date("discharge_datetime").alias("discharge_date"),
        "encounter_type", "service_line", "primary_diagnosis_code", "discharge_disposition",
        X.stay_hours().alias("length_of_stay_hours"),
        F.coalesce(X.to_decimal2("allowed_amount"), F.lit(0).cast(X.DECIMAL_2)).alias("allowed_amount"),
        F.coalesce(F.col("denied_flag"), F.lit(0)).cast("int").alias("denied_flag"),
    )


def fact_lab_order(lab_orders: DataFrame) -> DataFrame:
    """Lab orders with their order date and an exact-text abnormal flag."""
    return lab_orders.select(
        "lab_order_id", "encounter_id", "patient_id",
        F.to_date("order_datetime").alias("order_date"),
        "lab_test", "result_value", "result_status",
        F.when(F.col("result_status").isin(*ABNORMAL_STATUSES), 1).otherwise(0)
        .cast("int").alias("abnormal_flag"),
    )


def readmission_flag(gap_days, lo: int = READMISSION_MIN_DAYS, hi: int = READMISSION_MAX_DAYS):
    return F.when(gap_days.between(lo, hi), 1).otherwise(0).cast("int")


def mart_readmission_30d(fact: DataFrame, hot_patients: list | None = None) -> DataFrame:
    """Flag rows whose patient's next row is admitted 1-30 days after discharge.

    Within a patient, fact rows are ordered by admit date, then encounter id
    as text (time of day ignored); only the immediate successor is tested.
    """
    ordered = with_next(fact.select("encounter_id", "patient_id", "encounter_type", "service_line",
                                    "admit_date", "discharge_date"),
                        ["patient_id"], ["admit_date", "encounter_id"],
                        ["encounter_id", "admit_date"], hot=hot_patients)
    gap = X.day_gap("next_admit_date", "discharge_date")
    return ordered.select("encounter_id", "patient_id", "encounter_type", "service_line",
                          "admit_date", "discharge_date", "next_encounter_id", "next_admit_date",
                          readmission_flag(gap).alias("readmitted_30d"))


def _type_count(word: str):
    return F.count_if(F.col("encounter_type") == word).cast("long")


def encounter_rollup(fact: DataFrame) -> DataFrame:
    """Per patient: dates, counts by type, exact stay hours and cost, death flag."""
    return fact.groupBy("patient_id").agg(
        F.min("admit_date").alias("first_encounter_date"),
        F.max("discharge_date").alias("last_encounter_date"),
        F.count(F.lit(1)).alias("total_encounters"),
        _type_count("emergency").alias("emergency_visits"),
        _type_count("inpatient").alias("inpatient_stays"),
        _type_count("outpatient").alias("outpatient_visits"),
        F.sum("length_of_stay_hours").cast(X.DECIMAL_2).alias("total_los_hours"),
        F.sum("allowed_amount").cast(X.DECIMAL_2).alias("total_cost"),
        F.max(F.when(F.col("discharge_disposition") == "death", 1).otherwise(0))
        .cast("int").alias("mortality_flag"),
    )


def lab_rollup(fact_lab: DataFrame) -> DataFrame:
    """Per lab-order patient: number of orders and of abnormal orders."""
    return fact_lab.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_lab_orders"),
        F.sum("abnormal_flag").cast("long").alias("abnormal_lab_orders"))


def readmission_rollup(readmissions: DataFrame) -> DataFrame:
    """Per patient: ever readmitted within 30 days, and how many times."""
    return readmissions.groupBy("patient_id").agg(
        F.max("readmitted_30d").cast("int").alias("readmitted_30d"),
        F.sum("readmitted_30d").cast("long").alias("readmission_events"))


def high_utilizer_flag(total_encounters, total_cost,
                       min_encounters: int = HIGH_UTILIZER_MIN_ENCOUNTERS,
                       min_cost: int = HIGH_UTILIZER_MIN_COST):
    """1 when either threshold is reached (inclusive), else 0."""
    return F.when((total_encounters >= min_encounters) | (total_cost >= min_cost), 1) \
        .otherwise(0).cast("int")


JOURNEY_COLUMNS = [
    "patient_id", "age_years", "sex", "city", "risk_segment", "first_encounter_date",
    "last_encounter_date", "total_encounters", "emergency_visits", "inpatient_stays",
    "outpatient_visits", "total_los_days", "total_cost", "total_lab_orders",
    "abnormal_lab_orders", "readmitted_30d", "readmission_events", "mortality_flag",
    "high_utilizer_flag",
]


def mart_patient_journey(dim_pat: DataFrame, fact: DataFrame, fact_lab: DataFrame,
                         readmissions: DataFrame) -> DataFrame:
    """One row per patient with at least one encounter: use, cost, labs, outcomes."""
    enc = encounter_rollup(fact)
    labs = lab_rollup(fact_lab)
    readm = readmission_rollup(readmissions)
    j = (dim_pat.join(enc, "patient_id", "inner")
         .join(labs, "patient_id", "left")
         .join(readm, "patient_id", "left"))
    return j.select(
        "patient_id", "age_years", "sex", "city", "risk_segment",
        "first_encounter_date", "last_encounter_date", "total_encounters",
        "emergency_visits", "inpatient_stays", "outpatient_visits",
        X.round_sum_ratio("total_los_hours", F.lit(1), 2, divisor_units=24).alias("total_los_days"),
        "total_cost",
        F.coalesce("total_lab_orders", F.lit(0)).cast("long").alias("total_lab_orders"),
        F.coalesce("abnormal_lab_orders", F.lit(0)).cast("long").alias("abnormal_lab_orders"),
        F.coalesce("readmitted_30d", F.lit(0)).cast("int").alias("readmitted_30d"),
        F.coalesce("readmission_events", F.lit(0)).cast("long").alias("readmission_events"),
        "mortality_flag",
        high_utilizer_flag(F.col("total_encounters"), F.col("total_cost")).alias("high_utilizer_flag"),
    )


@dataclass(frozen=True)
class Mart:
    """The six derived tables of one build (lazy DataFrames or read back)."""

    dim_patient: DataFrame
    dim_date: DataFrame
    fact_encounter: DataFrame
    fact_lab_order: DataFrame
    mart_readmission_30d: DataFrame
    mart_patient_journey: DataFrame

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in MART_TABLES]


MART_TABLES = ("dim_patient", "dim_date", "fact_encounter", "fact_lab_order",
               "mart_readmission_30d", "mart_patient_journey")


def derive_mart(loaded: SourceTables, hot_patients: list | None = None,
                reuse: "callable | None" = None) -> Mart:
    """Derive the six tables from loaded sources.

    ``reuse(name, df)`` may materialize a table and return it read back, so
    later tables (the fact table feeds three of them) are not recomputed.
    """
    keep = reuse or (lambda _name, df: df)
    dim_pat = keep("dim_patient", dim_patient(loaded.patients))
    cal = keep("dim_date", dim_date(loaded.encounters))
    fact = keep("fact_encounter", fact_encounter(loaded.encounters, loaded.claims))
    fact_lab = keep("fact_lab_order", fact_lab_order(loaded.lab_orders))
    readm = keep("mart_readmission_30d", mart_readmission_30d(fact, hot_patients))
    journey = keep("mart_patient_journey", mart_patient_journey(dim_pat, fact, fact_lab, readm))
    return Mart(dim_pat, cal, fact, fact_lab, readm, journey)


# DuckDB CTEs for the six mart tables and the rollups, on top of the loaded
# sources; each query's check appends its own SELECT.
MART_SQL = LOADED_SOURCES_SQL + f""",
dim_patient AS (
  SELECT patient_id, birth_date,
         CAST(trunc(date_diff('day', birth_date, DATE '{AS_OF_DATE}') / 365.25) AS INTEGER) AS age_years,
         sex, city, risk_segment, registered_date
  FROM loaded_patients),
date_bounds AS (
  SELECT CAST(min(admit_datetime) AS DATE) AS first_admit_date,
         CAST(max(discharge_datetime) AS DATE) AS last_discharge_date
  FROM loaded_encounters),
calendar_days AS (
  SELECT CAST(unnest(generate_series(CAST(first_admit_date AS TIMESTAMP),
         CAST(greatest(first_admit_date, coalesce(last_discharge_date, first_admit_date)) AS TIMESTAMP),
         INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM date_bounds WHERE first_admit_date IS NOT NULL),
dim_date AS (
  SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year,
         CAST(month(calendar_date) AS INTEGER) AS month,
         CAST(strftime(calendar_date, '%W') AS INTEGER) AS week_of_year,
         strftime(calendar_date, '%Y-%m') AS year_month
  FROM calendar_days),
fact_encounter AS (
  SELECT e.encounter_id, e.patient_id, CAST(e.admit_datetime AS DATE) AS admit_date,
         CAST(e.discharge_datetime AS DATE) AS discharge_date, e.encounter_type, e.service_line,
         e.primary_diagnosis_code, e.discharge_disposition,
         {stay_hours_sql("e.admit_datetime", "e.discharge_datetime")} AS length_of_stay_hours,
         coalesce({money_sql("c.allowed_amount")}, CAST(0 AS DECIMAL(18,2))) AS allowed_amount,
         CAST(coalesce(c.denied_flag, 0) AS INTEGER) AS denied_flag
  FROM loaded_encounters e LEFT JOIN loaded_claims c ON e.encounter_id = c.encounter_id),
fact_lab_order AS (
  SELECT lab_order_id, encounter_id, patient_id, CAST(order_datetime AS DATE) AS order_date,
         lab_test, result_value, result_status,
         CAST(CASE WHEN result_status IN ('high', 'low', 'critical') THEN 1 ELSE 0 END AS INTEGER)
           AS abnormal_flag
  FROM loaded_lab_orders),
readmission_next AS (
  SELECT encounter_id, patient_id, encounter_type, service_line, admit_date, discharge_date,
         lead(encounter_id) OVER w AS next_encounter_id, lead(admit_date) OVER w AS next_admit_date
  FROM fact_encounter WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, encounter_id)),
mart_readmission_30d AS (
  SELECT *, CAST(CASE WHEN date_diff('day', discharge_date, next_admit_date) BETWEEN 1 AND 30
                 THEN 1 ELSE 0 END AS INTEGER) AS readmitted_30d
  FROM readmission_next),
encounter_rollup AS (
  SELECT patient_id, min(admit_date) AS first_encounter_date, max(discharge_date) AS last_encounter_date,
         count(*) AS total_encounters,
         count(*) FILTER (WHERE encounter_type = 'emergency') AS emergency_visits,
         count(*) FILTER (WHERE encounter_type = 'inpatient') AS inpatient_stays,
         count(*) FILTER (WHERE encounter_type = 'outpatient') AS outpatient_visits,
         CAST(sum(length_of_stay_hours) AS DECIMAL(18,2)) AS total_los_hours,
         CAST(sum(allowed_amount) AS DECIMAL(18,2)) AS total_cost,
         CAST(max(CASE WHEN discharge_disposition = 'death' THEN 1 ELSE 0 END) AS INTEGER) AS mortality_flag
  FROM fact_encounter GROUP BY patient_id),
lab_rollup AS (
  SELECT patient_id, count(*) AS total_lab_orders, CAST(sum(abnormal_flag) AS BIGINT) AS abnormal_lab_orders
  FROM fact_lab_order GROUP BY patient_id),
readmission_rollup AS (
  SELECT patient_id, CAST(max(readmitted_30d) AS INTEGER) AS readmitted_30d,
         CAST(sum(readmitted_30d) AS BIGINT) AS readmission_events
  FROM mart_readmission_30d GROUP BY patient_id),
mart_patient_journey AS (
  SELECT d.patient_id, d.age_years, d.sex, d.city, d.risk_segment, e.first_encounter_date,
         e.last_encounter_date, e.total_encounters, e.emergency_visits, e.inpatient_stays,
         e.outpatient_visits, {sum_ratio_sql("e.total_los_hours", "1", 2, 24)} AS total_los_days,
         e.total_cost, coalesce(l.total_lab_orders, 0) AS total_lab_orders,
         coalesce(l.abnormal_lab_orders, 0) AS abnormal_lab_orders,
         CAST(coalesce(r.readmitted_30d, 0) AS INTEGER) AS readmitted_30d,
         CAST(coalesce(r.readmission_events, 0) AS BIGINT) AS readmission_events,
         e.mortality_flag,
         CAST(CASE WHEN e.total_encounters >= {HIGH_UTILIZER_MIN_ENCOUNTERS}
                     OR e.total_cost >= {HIGH_UTILIZER_MIN_COST} THEN 1 ELSE 0 END AS INTEGER)
           AS high_utilizer_flag
  FROM dim_patient d JOIN encounter_rollup e ON d.patient_id = e.patient_id
  LEFT JOIN lab_rollup l ON d.patient_id = l.patient_id
  LEFT JOIN readmission_rollup r ON d.patient_id = r.patient_id)
"""

DIM_PATIENT_SQL = MART_SQL + "SELECT * FROM dim_patient"
DIM_DATE_SQL = MART_SQL + "SELECT * FROM dim_date"
ENCOUNTER_DATE_BOUNDS_SQL = MART_SQL + "SELECT * FROM date_bounds"
FACT_ENCOUNTER_SQL = MART_SQL + "SELECT * FROM fact_encounter"
FACT_LAB_ORDER_SQL = MART_SQL + "SELECT * FROM fact_lab_order"
MART_READMISSION_30D_SQL = MART_SQL + "SELECT * FROM mart_readmission_30d"
ENCOUNTER_ROLLUP_SQL = MART_SQL + "SELECT * FROM encounter_rollup"
LAB_ROLLUP_SQL = MART_SQL + "SELECT * FROM lab_rollup"
READMISSION_ROLLUP_SQL = MART_SQL + "SELECT * FROM readmission_rollup"
MART_PATIENT_JOURNEY_SQL = MART_SQL + "SELECT * FROM mart_patient_journey"
