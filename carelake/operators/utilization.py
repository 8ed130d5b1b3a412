"""Utilization, cost and outcome analytics over the mart.

Grouped results aggregate before any join (map-side partial aggregation), so
a heavily used service line or patient never concentrates raw rows in one
task.  Global rankings (cost deciles, concentration) use the range-sliced
position operator instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.functions.sql_text import round_ratio_sql, stay_hours_sql, sum_ratio_sql
from carelake.operators.mart import MART_SQL
from carelake.operators.reports import rate_by
from carelake.operators.sequencing import with_position
from carelake.session import stored
from carelake.sources.extracts import SourceTables

MICROS_PER_DAY = 86_400_000_000
COST_SHARES = (1, 5, 10, 20, 50)
# Age bands (label, lowest age, highest age); the first band also takes negatives.
AGE_BANDS = (("0-17", None, 17), ("18-39", 18, 39), ("40-64", 40, 64), ("65-79", 65, 79),
             ("80+", 80, None))


# ---- readmission views --------------------------------------------------------

def readmission_by_risk_segment(readmissions: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """30-day readmission rate by the patient's risk segment."""
    seg = dim_pat.select("patient_id", "risk_segment")
    return rate_by(readmissions.join(seg, "patient_id"), "risk_segment")


def readmission_by_diagnosis(readmissions: DataFrame, encounters: DataFrame) -> DataFrame:
    """30-day readmission rate by the index encounter's diagnosis code."""
    codes = encounters.select("encounter_id", "primary_diagnosis_code")
    return rate_by(readmissions.join(codes, "encounter_id"), "primary_diagnosis_code")


def readmission_rate_by_month(readmissions: DataFrame) -> DataFrame:
    """30-day readmission rate by month of the index discharge."""
    return (rate_by(readmissions.withColumn("discharge_month", X.year_month("discharge_date")),
                    "discharge_month").orderBy("discharge_month"))


def readmission_windows(readmissions: DataFrame) -> DataFrame:
    """Readmissions within 7, 30 and 90 days of discharge per service line."""
    gap = X.day_gap("next_admit_date", "discharge_date")
    return readmissions.groupBy("service_line").agg(
        F.count(F.lit(1)).alias("index_encounters"),
        F.count_if(gap.between(1, 7)).alias("readmit_7d"),
        F.count_if(gap.between(1, 30)).alias("readmit_30d"),
        F.count_if(gap.between(1, 90)).alias("readmit_90d"))


def gap_distribution(readmissions: DataFrame) -> DataFrame:
    """Day gaps from discharge to the next admission in six fixed buckets."""
    gap = X.day_gap("next_admit_date", "discharge_date")
    counts = readmissions.where(F.col("next_admit_date").isNotNull()).agg(
        F.count_if(gap < 0).alias("below_0"), F.count_if(gap == 0).alias("same_day"),
        F.count_if(gap.between(1, 7)).alias("d1_7"), F.count_if(gap.between(8, 30)).alias("d8_30"),
        F.count_if(gap.between(31, 90)).alias("d31_90"), F.count_if(gap > 90).alias("over_90"))
    buckets = ["below_0", "same_day", "d1_7", "d8_30", "d31_90", "over_90"]
    stacked = F.explode(F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(i + 1).alias("bucket_order"),
                                           F.col(b).cast("long").alias("pairs"))
                                  for i, b in enumerate(buckets)]))
    return counts.select(stacked.alias("b")).select("b.*")


# ---- claims and labs ----------------------------------------------------------

def claim_denial_by_payer(claims: DataFrame) -> DataFrame:
    """Claims, denials, denial rate and amounts per payer spelling."""
    amount = X.to_decimal2("allowed_amount")
    return (claims.groupBy("payer").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("denied_flag").cast("long").alias("denied_claims"),
        F.sum(X.to_decimal2("allowed_amount")).cast(X.DECIMAL_2).alias("allowed_amount"),
        F.coalesce(F.sum(F.when(F.col("denied_flag") == 1, amount)), F.lit(0))
        .cast(X.DECIMAL_2).alias("denied_amount"))
        .select("payer", "claims", "denied_claims",
                X.round_ratio("denied_claims", "claims", 4).alias("denial_rate"),
                "allowed_amount", "denied_amount")
        .orderBy("payer"))


def cost_by_payer_month(loaded: SourceTables) -> DataFrame:
    """Claims and allowed amount per payer and month of the encounter's admission."""
    enc = loaded.encounters.select("encounter_id", X.year_month("admit_datetime").alias("admit_month"))
    return (loaded.claims.join(enc, "encounter_id")
            .groupBy("admit_month", "payer")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum(X.to_decimal2("allowed_amount")).cast(X.DECIMAL_2).alias("allowed_amount"))
            .orderBy("admit_month", "payer"))


def abnormal_lab_rate_by_test(fact_lab: DataFrame) -> DataFrame:
    """Orders, abnormal and critical results and the abnormal rate per test."""
    return (fact_lab.groupBy("lab_test").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("abnormal_flag").cast("long").alias("abnormal_orders"),
        F.count_if(F.col("result_status") == "critical").alias("critical_orders"))
        .withColumn("abnormal_rate", X.round_ratio("abnormal_orders", "orders", 4))
        .orderBy("lab_test"))


def lab_result_trends(lab_orders: DataFrame) -> DataFrame:
    """Per patient and test: first and last result, change, abnormal count."""
    order = F.struct("order_datetime", "lab_order_id")
    abnormal = F.when(F.col("result_status").isin("high", "low", "critical"), 1).otherwise(0)
    return (lab_orders.groupBy("patient_id", "lab_test").agg(
        F.count(F.lit(1)).alias("results"),
        F.min_by("result_value", order).alias("first_value"),
        F.max_by("result_value", order).alias("last_value"),
        F.sum(abnormal).cast("long").alias("abnormal_results"),
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"))
        .select("patient_id", "lab_test", "results", "first_value", "last_value",
                (F.col("last_value") - F.col("first_value")).alias("change"),
                "abnormal_results", "first_order_at", "last_order_at"))


# ---- stays and census ---------------------------------------------------------

def los_stats_by_service_line(encounters: DataFrame) -> DataFrame:
    """Stay statistics (hours) per service line and encounter type."""
    stays = encounters.select("service_line", "encounter_type", X.stay_hours().alias("stay"))
    return (stays.groupBy("service_line", "encounter_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.min("stay").alias("min_stay_hours"), F.max("stay").alias("max_stay_hours"),
        F.sum("stay").cast(X.DECIMAL_2).alias("total_stay_hours"))
        .withColumn("mean_stay_hours", X.round_sum_ratio("total_stay_hours", "encounters", 2)))


def stay_hours_double(admit="admit_datetime", discharge="discharge_datetime"):
    return X.micros_between(admit, discharge) / X.MICROS_PER_HOUR


def los_outliers(encounters: DataFrame) -> DataFrame:
    """Encounters staying over three population SDs above their type's mean."""
    stays = encounters.select("encounter_id", "patient_id", "encounter_type",
                              stay_hours_double().alias("stay_hours"))
    stats = stays.groupBy("encounter_type").agg(F.avg("stay_hours").alias("type_mean"),
                                                F.stddev_pop("stay_hours").alias("type_sd"))
    return (stays.join(F.broadcast(stats), "encounter_type")
            .where(F.col("stay_hours") > F.col("type_mean") + 3 * F.col("type_sd"))
            .select("encounter_id", "patient_id", "encounter_type", "stay_hours",
                    "type_mean", "type_sd"))


def daily_inpatient_census(calendar: DataFrame, encounters: DataFrame) -> DataFrame:
    """Inpatient admissions, discharges and midnight census per calendar day.

    A stay counts at the midnight ending day d when it was admitted before
    and discharged at or after that midnight: days from the admit date to
    the day before the discharge date.  Stays become +1/-1 day deltas that
    are pre-aggregated per day; the running total walks the calendar, whose
    size is the number of days, not the number of stays.
    """
    inp = encounters.where(F.col("encounter_type") == "inpatient").select(
        F.to_date("admit_datetime").alias("a"), F.to_date("discharge_datetime").alias("d"))
    events = inp.select(F.explode(F.array(
        F.struct(F.col("a").alias("day"), F.lit(1).alias("adm"), F.lit(0).alias("dis"),
                 F.when(F.col("d") > F.col("a"), 1).otherwise(0).alias("delta")),
        F.struct(F.col("d").alias("day"), F.lit(0).alias("adm"), F.lit(1).alias("dis"),
                 F.when(F.col("d") > F.col("a"), -1).otherwise(0).alias("delta")))).alias("e"))
    per_day = (events.select("e.*").groupBy("day")
               .agg(F.sum("adm").alias("adm"), F.sum("dis").alias("dis"), F.sum("delta").alias("delta")))
    days = calendar.select(F.col("calendar_date").alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(F.broadcast(per_day), "day", "left")
            .select(F.col("day").alias("census_date"),
                    F.coalesce("adm", F.lit(0)).cast("long").alias("admissions"),
                    F.coalesce("dis", F.lit(0)).cast("long").alias("discharges"),
                    F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("midnight_census")))


def bed_days_by_month(encounters: DataFrame) -> DataFrame:
    """Inpatient bed days per month and service line, stays split by month."""
    inp = encounters.where((F.col("encounter_type") == "inpatient")
                           & (F.col("discharge_datetime") > F.col("admit_datetime")))
    months = inp.select("encounter_id", "service_line", "admit_datetime", "discharge_datetime",
                        F.explode(F.sequence(F.trunc(F.to_date("admit_datetime"), "month"),
                                             F.trunc(F.to_date("discharge_datetime"), "month"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    start = F.col("month_start").cast("timestamp_ntz")
    end = F.add_months(F.col("month_start"), 1).cast("timestamp_ntz")
    part = X.micros_between(F.greatest("admit_datetime", start), F.least("discharge_datetime", end))
    return (months.withColumn("part", part).where(F.col("part") > 0)
            .groupBy(X.year_month("month_start").alias("year_month"), "service_line")
            .agg(F.count(F.lit(1)).alias("stays"), F.sum(F.col("part").cast("decimal(20,0)")).alias("micros"))
            .select("year_month", "service_line", "stays",
                    X.round_ratio("micros", F.lit(MICROS_PER_DAY), 2).alias("bed_days"))
            .orderBy("year_month", "service_line"))


def payer_mix_by_service_line(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims and allowed amount per payer within each service line, with the payer's share of the line."""
    mix = (claims.join(encounters.select("encounter_id", "service_line"), "encounter_id")
           .groupBy("service_line", "payer")
           .agg(F.count(F.lit(1)).alias("claims"), F.sum(X.to_decimal2("allowed_amount")).cast(X.DECIMAL_2).alias("allowed_amount")))
    line = Window.partitionBy("service_line")
    return mix.select("service_line", "payer", "claims", "allowed_amount",
                      X.round_ratio("claims", F.sum("claims").over(line), 4).alias("claim_share"),
                      X.round_ratio(100 * F.col("allowed_amount"), 100 * F.sum("allowed_amount").over(line), 4)
                      .alias("amount_share"))


def readmission_by_discharge_disposition(readmissions: DataFrame, encounters: DataFrame) -> DataFrame:
    """30-day readmission rate by how the index encounter ended, highest first."""
    ended = encounters.select("encounter_id", "discharge_disposition")
    return rate_by(readmissions.join(ended, "encounter_id"), "discharge_disposition")


def readmission_observed_expected(readmissions: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """Readmissions of each service line against those that its mix of risk segments and encounter types suggests.

    The expected value of an encounter is the rate among all encounters of its segment and type, on any
    service line.  A ratio above 1 means more readmissions than the mix explains.
    """
    counts = (readmissions.join(dim_pat.select("patient_id", "risk_segment"), "patient_id")
              .groupBy("service_line", "risk_segment", "encounter_type")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").alias("readmitted")))
    alike = Window.partitionBy("risk_segment", "encounter_type")
    expected = F.col("n") * F.sum("readmitted").over(alike) / F.sum("n").over(alike)
    lines = counts.withColumn("expected", expected).groupBy("service_line").agg(
        F.sum("n").alias("index_encounters"), F.sum("readmitted").alias("readmissions_30d"),
        F.sum("expected").alias("expected_readmissions"))
    return lines.withColumn("observed_expected_ratio", F.when(
        F.col("expected_readmissions") > 0, F.col("readmissions_30d") / F.col("expected_readmissions")))


# ---- activity over time ---------------------------------------------------------

def monthly_active_patients(encounters: DataFrame) -> DataFrame:
    """Encounters, distinct patients and first-time patients per admission month."""
    enc = encounters.select("patient_id", X.year_month("admit_datetime").alias("month"))
    active = enc.groupBy("month").agg(F.count(F.lit(1)).alias("encounters"),
                                      F.count_distinct("patient_id").alias("active_patients"))
    first = (encounters.groupBy("patient_id").agg(F.min("admit_datetime").alias("first"))
             .groupBy(X.year_month("first").alias("month")).agg(F.count(F.lit(1)).alias("new_patients")))
    return (active.join(first, "month", "left")
            .select("month", "encounters", "active_patients",
                    F.coalesce("new_patients", F.lit(0)).cast("long").alias("new_patients"))
            .orderBy("month"))


def first_encounter_cohorts(encounters: DataFrame) -> DataFrame:
    """Patients of each first-admission month admitted again n months later."""
    months = (encounters.select("patient_id", F.trunc(F.to_date("admit_datetime"), "month").alias("m"))
              .distinct())
    cohorts = months.groupBy("patient_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("m", "cohort").cast("int")
    return (months.join(cohorts, "patient_id")
            .groupBy("cohort", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("patients"))
            .join(sizes, "cohort")
            .select(X.year_month("cohort").alias("cohort_month"), "months_since", "patients",
                    "cohort_size")
            .orderBy("cohort_month", "months_since"))


def weekly_admissions(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows per calendar year and week number, split by encounter type."""
    days = F.broadcast(calendar.select(F.col("calendar_date").alias("admit_date"), "year", "week_of_year"))
    return (fact.join(days, "admit_date")
            .groupBy("year", "week_of_year").agg(
                F.count(F.lit(1)).alias("encounters"),
                F.count_if(F.col("encounter_type") == "emergency").alias("emergency"),
                F.count_if(F.col("encounter_type") == "inpatient").alias("inpatient"),
                F.count_if(F.col("encounter_type") == "outpatient").alias("outpatient"))
            .orderBy("year", "week_of_year"))


def admissions_by_weekday_hour(encounters: DataFrame) -> DataFrame:
    """Admissions per encounter type, weekday (1 = Monday) and hour."""
    return (encounters.groupBy("encounter_type",
                               (F.weekday("admit_datetime") + 1).alias("weekday"),
                               F.hour("admit_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("admissions")))


# ---- patient-level summaries ------------------------------------------------------

def _band():
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = F.col("age_years") <= hi if lo is None else (
            F.col("age_years") >= lo if hi is None else F.col("age_years").between(lo, hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band_utilization(journey: DataFrame) -> DataFrame:
    """Patients, encounters, cost, high utilizers and deaths per age band and risk."""
    return (journey.groupBy(_band().alias("age_band"), "risk_segment").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_encounters").cast("long").alias("encounters"),
        F.sum("total_cost").cast(X.DECIMAL_2).alias("total_cost"),
        F.sum("high_utilizer_flag").cast("long").alias("high_utilizers"),
        F.sum("mortality_flag").cast("long").alias("deaths")))


def city_utilization(journey: DataFrame) -> DataFrame:
    """Patients, encounters and cost per folded city name.

    Rows are first summed per stored spelling, so the folding function runs
    once per spelling rather than once per patient.
    """
    per_spelling = journey.groupBy("city").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("total_encounters").alias("encounters"),
        F.sum("total_cost").alias("total_cost"))
    return (per_spelling.withColumn("city_key", X.city_key("city"))
            .groupBy("city_key").agg(
                F.sum("patients").cast("long").alias("patients"),
                F.sum("encounters").cast("long").alias("encounters"),
                F.sum("total_cost").cast(X.DECIMAL_2).alias("total_cost"),
                F.count(F.lit(1)).alias("spellings")))


def mortality_by_risk_segment(journey: DataFrame) -> DataFrame:
    """Patients, deaths, mortality rate and inpatients per risk segment."""
    return (journey.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("mortality_flag").cast("long").alias("deaths"),
        F.count_if(F.col("inpatient_stays") > 0).alias("inpatient_patients"))
        .select("risk_segment", "patients", "deaths",
                X.round_ratio("deaths", "patients", 4).alias("mortality_rate"), "inpatient_patients")
        .orderBy("risk_segment"))


def lab_abnormality_burden(journey: DataFrame) -> DataFrame:
    """Share of each patient's lab orders with an abnormal result."""
    return journey.select("patient_id", "total_lab_orders", "abnormal_lab_orders",
                          X.round_ratio("abnormal_lab_orders", "total_lab_orders", 4)
                          .alias("abnormal_share"))


def service_line_outcomes(fact: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Per service line: volume, cost, mean stay, denials, deaths, readmissions."""
    f = fact.groupBy("service_line").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("allowed_amount").cast(X.DECIMAL_2).alias("total_cost"),
        F.sum("length_of_stay_hours").alias("_stay"),
        F.sum("denied_flag").cast("long").alias("denied_claims"),
        F.count_if(F.col("discharge_disposition") == "death").alias("deaths"))
    r = readmissions.groupBy("service_line").agg(
        F.sum("readmitted_30d").cast("long").alias("readmissions_30d"))
    return (f.join(r, "service_line", "left")
            .select("service_line", "encounters", "total_cost",
                    X.round_sum_ratio("_stay", "encounters", 2).alias("mean_stay_hours"),
                    "denied_claims", "deaths",
                    F.coalesce("readmissions_30d", F.lit(0)).cast("long").alias("readmissions_30d"),
                    X.round_ratio(F.coalesce("readmissions_30d", F.lit(0)), "encounters", 4)
                    .alias("readmission_rate")))


def _ranked_by_cost(journey: DataFrame, n: int) -> DataFrame:
    """Journey rows numbered 1..n by cost descending, then patient id.

    The whole table is one ordered sequence, so it is treated as a single
    hot key: rows are range-partitioned into slices and numbered with
    per-slice offsets instead of an unpartitioned window.
    """
    order = [F.col("total_cost").desc(), F.col("patient_id").asc()]
    keyed = journey.select(F.lit(0).alias("_all"), "patient_id", "total_cost")
    return with_position(keyed, ["_all"], order, "cost_rank", hot=[(0, n)]).drop("_all")


def patient_cost_deciles(journey: DataFrame) -> DataFrame:
    """Cost rank and decile (1 = costliest tenth) of every journey patient."""
    journey = stored(journey.select("patient_id", "total_cost"))  # counted, then ranked
    n = journey.count()
    ranked = _ranked_by_cost(journey, n)
    return ranked.select("patient_id", "total_cost", F.col("cost_rank").cast("long"),
                         (F.floor((F.col("cost_rank") - 1) * 10 / F.lit(max(n, 1))) + 1)
                         .cast("int").alias("cost_decile"))


def cost_concentration(journey: DataFrame) -> DataFrame:
    """Share of total cost held by the costliest 1, 5, 10, 20 and 50 percent."""
    journey = stored(journey.select("patient_id", "total_cost"))  # counted, then ranked
    n = journey.count()
    ranked = _ranked_by_cost(journey, n)
    tops = {p: -(-p * n // 100) for p in COST_SHARES}
    sums = ranked.agg(F.sum("total_cost").alias("_all"), *[
        F.coalesce(F.sum(F.when(F.col("cost_rank") <= tops[p], F.col("total_cost"))),
                   F.lit(0)).alias(f"t{p}") for p in COST_SHARES])
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("share_pct"),
                                        F.lit(tops[p]).cast("long").alias("top_patients"),
                                        F.col(f"t{p}").cast(X.DECIMAL_2).alias("top_cost"))
                               for p in COST_SHARES]))
    return (sums.select("_all", rows.alias("r")).select("r.*", "_all")
            .select("share_pct", "top_patients", "top_cost",
                    F.when(F.col("_all") != 0,
                           X.round_ratio((F.col("top_cost") * 100).cast("long"),
                                         (F.col("_all") * 100).cast("long"), 4))
                    .alias("cost_share")))


# ---- DuckDB statements stating each result ----------------------------------

def _rate_sql(source: str, group: str, order: str | None = None) -> str:
    return (f"SELECT {group}, count(*) AS index_encounters, "
            f"CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d, "
            f"{round_ratio_sql('sum(readmitted_30d)', 'count(*)', 4)} AS readmission_rate "
            f"FROM {source} GROUP BY {group} ORDER BY {order or f'readmission_rate DESC, {group}'}")


READMISSION_BY_RISK_SEGMENT_SQL = MART_SQL + _rate_sql(
    "(SELECT r.*, d.risk_segment FROM mart_readmission_30d r JOIN dim_patient d USING (patient_id))",
    "risk_segment")
READMISSION_BY_DIAGNOSIS_SQL = MART_SQL + _rate_sql(
    "(SELECT r.*, e.primary_diagnosis_code FROM mart_readmission_30d r "
    "JOIN loaded_encounters e USING (encounter_id))", "primary_diagnosis_code")
READMISSION_RATE_BY_MONTH_SQL = MART_SQL + _rate_sql(
    "(SELECT *, strftime(discharge_date, '%Y-%m') AS discharge_month FROM mart_readmission_30d)",
    "discharge_month", "discharge_month")
READMISSION_WINDOWS_SQL = MART_SQL + """
SELECT service_line, count(*) AS index_encounters,
  count(*) FILTER (WHERE date_diff('day', discharge_date, next_admit_date) BETWEEN 1 AND 7) AS readmit_7d,
  count(*) FILTER (WHERE date_diff('day', discharge_date, next_admit_date) BETWEEN 1 AND 30) AS readmit_30d,
  count(*) FILTER (WHERE date_diff('day', discharge_date, next_admit_date) BETWEEN 1 AND 90) AS readmit_90d
FROM mart_readmission_30d GROUP BY service_line"""
GAP_DISTRIBUTION_SQL = MART_SQL + """,
g AS (SELECT date_diff('day', discharge_date, next_admit_date) AS gap FROM mart_readmission_30d
      WHERE next_admit_date IS NOT NULL),
b(bucket, bucket_order) AS (VALUES ('below_0', 1), ('same_day', 2), ('d1_7', 3), ('d8_30', 4),
                                   ('d31_90', 5), ('over_90', 6))
SELECT b.bucket, CAST(b.bucket_order AS INTEGER) AS bucket_order,
  (SELECT count(*) FROM g WHERE CASE b.bucket WHEN 'below_0' THEN gap < 0 WHEN 'same_day' THEN gap = 0
     WHEN 'd1_7' THEN gap BETWEEN 1 AND 7 WHEN 'd8_30' THEN gap BETWEEN 8 AND 30
     WHEN 'd31_90' THEN gap BETWEEN 31 AND 90 ELSE gap > 90 END) AS pairs
FROM b"""
CLAIM_DENIAL_BY_PAYER_SQL = MART_SQL + f"""
SELECT payer, count(*) AS claims, CAST(sum(denied_flag) AS BIGINT) AS denied_claims,
  {round_ratio_sql('sum(denied_flag)', 'count(*)', 4)} AS denial_rate,
  CAST(sum(round(CAST(allowed_amount AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS allowed_amount,
  CAST(coalesce(sum(round(CAST(allowed_amount AS DECIMAL(38,10)), 2)) FILTER (WHERE denied_flag = 1), 0)
       AS DECIMAL(18,2)) AS denied_amount
FROM loaded_claims GROUP BY payer ORDER BY payer"""
COST_BY_PAYER_MONTH_SQL = MART_SQL + """
SELECT strftime(e.admit_datetime, '%Y-%m') AS admit_month, c.payer, count(*) AS claims,
  CAST(sum(round(CAST(c.allowed_amount AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS allowed_amount
FROM loaded_claims c JOIN loaded_encounters e ON c.encounter_id = e.encounter_id
GROUP BY 1, 2 ORDER BY 1, 2"""
ABNORMAL_LAB_RATE_BY_TEST_SQL = MART_SQL + f"""
SELECT lab_test, count(*) AS orders, CAST(sum(abnormal_flag) AS BIGINT) AS abnormal_orders,
  count(*) FILTER (WHERE result_status = 'critical') AS critical_orders,
  {round_ratio_sql('sum(abnormal_flag)', 'count(*)', 4)} AS abnormal_rate
FROM fact_lab_order GROUP BY lab_test ORDER BY lab_test"""
LAB_RESULT_TRENDS_SQL = MART_SQL + """
SELECT patient_id, lab_test, count(*) AS results,
  arg_min(result_value, (order_datetime, lab_order_id)) AS first_value,
  arg_max(result_value, (order_datetime, lab_order_id)) AS last_value,
  arg_max(result_value, (order_datetime, lab_order_id)) - arg_min(result_value, (order_datetime, lab_order_id)) AS change,
  CAST(sum(CASE WHEN result_status IN ('high', 'low', 'critical') THEN 1 ELSE 0 END) AS BIGINT) AS abnormal_results,
  min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM loaded_lab_orders GROUP BY patient_id, lab_test"""
LOS_STATS_BY_SERVICE_LINE_SQL = MART_SQL + f"""
SELECT service_line, encounter_type, count(*) AS encounters, min(s) AS min_stay_hours,
  max(s) AS max_stay_hours, CAST(sum(s) AS DECIMAL(18,2)) AS total_stay_hours,
  {sum_ratio_sql('sum(s)', 'count(*)', 2)} AS mean_stay_hours
FROM (SELECT *, {stay_hours_sql('admit_datetime', 'discharge_datetime')} AS s FROM loaded_encounters)
GROUP BY 1, 2"""
LOS_OUTLIERS_SQL = MART_SQL + """,
s AS (SELECT encounter_id, patient_id, encounter_type,
             (epoch_us(discharge_datetime) - epoch_us(admit_datetime)) / 3600000000.0 AS stay_hours
      FROM loaded_encounters),
t AS (SELECT encounter_type, avg(stay_hours) AS type_mean, stddev_pop(stay_hours) AS type_sd
      FROM s GROUP BY 1)
SELECT s.encounter_id, s.patient_id, s.encounter_type, s.stay_hours, t.type_mean, t.type_sd
FROM s JOIN t USING (encounter_type) WHERE s.stay_hours > t.type_mean + 3 * t.type_sd"""
DAILY_INPATIENT_CENSUS_SQL = MART_SQL + """,
inp AS (SELECT * FROM loaded_encounters WHERE encounter_type = 'inpatient')
SELECT d.calendar_date AS census_date,
  (SELECT count(*) FROM inp WHERE CAST(admit_datetime AS DATE) = d.calendar_date) AS admissions,
  (SELECT count(*) FROM inp WHERE CAST(discharge_datetime AS DATE) = d.calendar_date) AS discharges,
  (SELECT count(*) FROM inp WHERE admit_datetime < CAST(d.calendar_date + 1 AS TIMESTAMP)
       AND discharge_datetime >= CAST(d.calendar_date + 1 AS TIMESTAMP)) AS midnight_census
FROM dim_date d"""
BED_DAYS_BY_MONTH_SQL = MART_SQL + f""",
inp AS (SELECT * FROM loaded_encounters WHERE encounter_type = 'inpatient' AND discharge_datetime > admit_datetime),
parts AS (
  SELECT service_line, m AS month_start,
    epoch_us(least(discharge_datetime, m + INTERVAL 1 MONTH)) - epoch_us(greatest(admit_datetime, m)) AS part
  FROM inp, (SELECT unnest(generate_series(date_trunc('month', admit_datetime),
                                           date_trunc('month', discharge_datetime), INTERVAL 1 MONTH)) AS m))
SELECT strftime(month_start, '%Y-%m') AS year_month, service_line, count(*) AS stays,
  {round_ratio_sql('sum(part)', str(MICROS_PER_DAY), 2)} AS bed_days
FROM parts WHERE part > 0 GROUP BY 1, 2 ORDER BY 1, 2"""
MONTHLY_ACTIVE_PATIENTS_SQL = MART_SQL + """,
f AS (SELECT strftime(min(admit_datetime), '%Y-%m') AS month FROM loaded_encounters GROUP BY patient_id),
a AS (SELECT strftime(admit_datetime, '%Y-%m') AS month, count(*) AS encounters,
        count(DISTINCT patient_id) AS active_patients FROM loaded_encounters GROUP BY 1)
SELECT a.month, a.encounters, a.active_patients, coalesce(n.new_patients, 0) AS new_patients
FROM a LEFT JOIN (SELECT month, count(*) AS new_patients FROM f GROUP BY 1) n USING (month) ORDER BY 1"""
FIRST_ENCOUNTER_COHORTS_SQL = MART_SQL + """,
m AS (SELECT DISTINCT patient_id, date_trunc('month', admit_datetime) AS m FROM loaded_encounters),
c AS (SELECT patient_id, min(m) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', c.cohort, m.m) AS INTEGER) AS months_since,
  count(*) AS patients, s.cohort_size
FROM m JOIN c USING (patient_id) JOIN s USING (cohort) GROUP BY 1, 2, 4 ORDER BY 1, 2"""
WEEKLY_ADMISSIONS_SQL = MART_SQL + """
SELECT d.year, d.week_of_year, count(*) AS encounters,
  count(*) FILTER (WHERE f.encounter_type = 'emergency') AS emergency,
  count(*) FILTER (WHERE f.encounter_type = 'inpatient') AS inpatient,
  count(*) FILTER (WHERE f.encounter_type = 'outpatient') AS outpatient
FROM fact_encounter f JOIN dim_date d ON f.admit_date = d.calendar_date GROUP BY 1, 2 ORDER BY 1, 2"""
ADMISSIONS_BY_WEEKDAY_HOUR_SQL = MART_SQL + """
SELECT encounter_type, CAST(isodow(admit_datetime) AS INTEGER) AS weekday,
  CAST(hour(admit_datetime) AS INTEGER) AS hour, count(*) AS admissions
FROM loaded_encounters GROUP BY 1, 2, 3"""
AGE_BAND_UTILIZATION_SQL = MART_SQL + """
SELECT CASE WHEN age_years <= 17 THEN '0-17' WHEN age_years <= 39 THEN '18-39'
            WHEN age_years <= 64 THEN '40-64' WHEN age_years <= 79 THEN '65-79' ELSE '80+' END AS age_band,
  risk_segment, count(*) AS patients, CAST(sum(total_encounters) AS BIGINT) AS encounters,
  CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost,
  CAST(sum(high_utilizer_flag) AS BIGINT) AS high_utilizers, CAST(sum(mortality_flag) AS BIGINT) AS deaths
FROM mart_patient_journey GROUP BY 1, 2"""
MORTALITY_BY_RISK_SEGMENT_SQL = MART_SQL + f"""
SELECT risk_segment, count(*) AS patients, CAST(sum(mortality_flag) AS BIGINT) AS deaths,
  {round_ratio_sql('sum(mortality_flag)', 'count(*)', 4)} AS mortality_rate,
  count(*) FILTER (WHERE inpatient_stays > 0) AS inpatient_patients
FROM mart_patient_journey GROUP BY 1 ORDER BY 1"""
LAB_ABNORMALITY_BURDEN_SQL = MART_SQL + f"""
SELECT patient_id, total_lab_orders, abnormal_lab_orders,
  {round_ratio_sql('abnormal_lab_orders', 'total_lab_orders', 4)} AS abnormal_share
FROM mart_patient_journey"""
SERVICE_LINE_OUTCOMES_SQL = MART_SQL + f""",
f AS (SELECT service_line, count(*) AS encounters, CAST(sum(allowed_amount) AS DECIMAL(18,2)) AS total_cost,
        sum(length_of_stay_hours) AS stay, CAST(sum(denied_flag) AS BIGINT) AS denied_claims,
        count(*) FILTER (WHERE discharge_disposition = 'death') AS deaths
      FROM fact_encounter GROUP BY 1),
r AS (SELECT service_line, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d
      FROM mart_readmission_30d GROUP BY 1)
SELECT f.service_line, encounters, total_cost, {sum_ratio_sql('stay', 'encounters', 2)} AS mean_stay_hours,
  denied_claims, deaths, coalesce(readmissions_30d, 0) AS readmissions_30d,
  {round_ratio_sql('coalesce(readmissions_30d, 0)', 'encounters', 4)} AS readmission_rate
FROM f LEFT JOIN r USING (service_line)"""
PATIENT_COST_DECILES_SQL = MART_SQL + """
SELECT patient_id, total_cost, row_number() OVER w AS cost_rank,
  CAST(1 + floor(10 * (row_number() OVER w - 1) / (SELECT count(*) FROM mart_patient_journey)) AS INTEGER)
    AS cost_decile
FROM mart_patient_journey WINDOW w AS (ORDER BY total_cost DESC, patient_id)"""
COST_CONCENTRATION_SQL = MART_SQL + f""",
r AS (SELECT total_cost, row_number() OVER (ORDER BY total_cost DESC, patient_id) AS rk FROM mart_patient_journey),
n AS (SELECT count(*) AS n, sum(total_cost) AS total FROM mart_patient_journey),
p(share_pct) AS (VALUES (1), (5), (10), (20), (50)),
t AS (SELECT CAST(share_pct AS INTEGER) AS share_pct,
        CAST(ceil(share_pct * n / 100.0) AS BIGINT) AS top_patients, total FROM p, n)
SELECT share_pct, top_patients,
  CAST(coalesce((SELECT sum(total_cost) FROM r WHERE rk <= top_patients), 0) AS DECIMAL(18,2)) AS top_cost,
  CASE WHEN total <> 0 THEN {round_ratio_sql(
      'CAST(coalesce((SELECT sum(total_cost) FROM r WHERE rk <= top_patients), 0) * 100 AS BIGINT)',
      'CAST(total * 100 AS BIGINT)', 4)} END AS cost_share
FROM t"""
READMISSION_OBSERVED_EXPECTED_SQL = MART_SQL + """,
r AS (SELECT m.service_line, m.readmitted_30d, avg(m.readmitted_30d) OVER (PARTITION BY risk_segment, encounter_type) AS rate
      FROM mart_readmission_30d m JOIN dim_patient USING (patient_id))
SELECT service_line, count(*) AS index_encounters, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  sum(rate) AS expected_readmissions,
  CASE WHEN sum(rate) > 0 THEN sum(readmitted_30d) / sum(rate) END AS observed_expected_ratio
FROM r GROUP BY 1"""
