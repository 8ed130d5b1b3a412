"""One-pass approximate summaries for very large encounter tables.

Sketches are merged map-side (partial aggregation), so the shuffle carries a
sketch per group and partition instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.operators.mart import MART_SQL

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error is at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 0.8 %).
DISTINCT_RSD = 0.01
# Groups whose estimate is at most this are recounted exactly.
EXACT_DISTINCT_UP_TO = 1_000
HEAVY_HITTER_SUPPORT = 0.01


def los_quantiles_approx(encounters: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay (hours) per type."""
    stay = X.micros_between("admit_datetime", "discharge_datetime") / X.MICROS_PER_HOUR
    q = F.percentile_approx(stay, list(QUANTILES), QUANTILE_ACCURACY)
    return (encounters.groupBy("encounter_type")
            .agg(F.count(F.lit(1)).alias("encounters"), q.alias("q"))
            .select("encounter_type", "encounters", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours")))


def distinct_patients_approx(encounters: DataFrame) -> DataFrame:
    """Estimated distinct patients per admission month and service line.

    A HyperLogLog sketch per group gives the estimate in one pass.  Groups
    whose estimate is small are recounted exactly from their own rows only
    (a semi-join on the few small groups), so small counts carry no error.
    """
    enc = encounters.select(X.year_month("admit_datetime").alias("month"), "service_line",
                            "patient_id")
    est = enc.groupBy("month", "service_line").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("estimate"))
    small = est.where(F.col("estimate") <= EXACT_DISTINCT_UP_TO).select("month", "service_line")
    # The small groups are bounded by months x service lines.
    exact = (enc.join(F.broadcast(small), ["month", "service_line"], "left_semi")
             .groupBy("month", "service_line")
             .agg(F.count_distinct("patient_id").alias("exact")))
    return (est.join(exact, ["month", "service_line"], "left")
            .select("month", "service_line", "encounters",
                    F.coalesce(F.col("exact"), F.col("estimate")).cast("double")
                    .alias("approx_patients")))


def diagnosis_heavy_hitters(encounters: DataFrame,
                            support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Diagnosis codes on at least ``support`` of encounters, with counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    code and partition), which satisfies any error bound.
    """
    n = encounters.count()
    return (encounters.groupBy("primary_diagnosis_code")
            .agg(F.count(F.lit(1)).cast("double").alias("est_encounters"))
            .where(F.col("est_encounters") >= F.lit(support * n)))


LOS_QUANTILES_EXACT_SQL = MART_SQL + """,
s AS (SELECT encounter_type, (epoch_us(discharge_datetime) - epoch_us(admit_datetime)) / 3600000000.0 AS h
      FROM loaded_encounters)
SELECT encounter_type, count(*) AS encounters, quantile_disc(h, 0.5) AS p50_hours,
       quantile_disc(h, 0.9) AS p90_hours, quantile_disc(h, 0.99) AS p99_hours
FROM s GROUP BY 1"""

DISTINCT_PATIENTS_EXACT_SQL = MART_SQL + """
SELECT strftime(admit_datetime, '%Y-%m') AS month, service_line, count(*) AS encounters,
       CAST(count(DISTINCT patient_id) AS DOUBLE) AS approx_patients
FROM loaded_encounters GROUP BY 1, 2"""

DIAGNOSIS_HEAVY_HITTERS_SQL = MART_SQL + f"""
SELECT primary_diagnosis_code, CAST(count(*) AS DOUBLE) AS est_encounters
FROM loaded_encounters GROUP BY 1
HAVING count(*) >= {HEAVY_HITTER_SUPPORT} * (SELECT count(*) FROM loaded_encounters)"""
