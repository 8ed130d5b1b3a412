"""Claims that are still to come, estimated from how earlier months filled up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.functions import expressions as X
from carelake.operators.mart import AS_OF_DATE
from carelake.sources.extracts import current_rows


def unreported_claims_estimate(encounters: DataFrame, claims: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Per admission month, the amount reported by ``as_of`` and the amount expected in the end.

    Takes raw rows.  A claim's successive versions each change its month's total at the age at which they were
    extracted; from there on only totals by month and age are left.  Ages count whole months since the
    admission month, and a month's growth from one age to the next is that of all months that reached it.
    """
    seen = F.col(S.EXTRACTED_AT) < F.lit(as_of).cast("timestamp_ntz")
    admitted = current_rows(encounters.where(seen), "encounter_id").select(
        F.col("encounter_id").alias("billed_id"), F.trunc("admit_datetime", "month").alias("month"))
    versions = Window.partitionBy("claim_id").orderBy(S.EXTRACTED_AT)
    amount = F.coalesce(X.to_decimal2("allowed_amount"), F.lit(0).cast(X.DECIMAL_2))
    latest = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changes = (claims.where(seen)
               .withColumn("change", amount - F.coalesce(F.lag(amount).over(versions), F.lit(0)))
               .withColumn("billed_id", F.last("encounter_id").over(latest))
               .join(admitted, "billed_id"))
    months = lambda later, earlier: F.months_between(later, earlier).cast("int")
    oldest_age = months(F.trunc(F.lit(as_of).cast("date"), "month"), F.col("month")) - 1
    age = F.greatest(months(F.trunc(S.EXTRACTED_AT, "month"), F.col("month")), F.lit(0))
    by_age = (changes.where(oldest_age >= 0).groupBy("month", age.alias("age"))
              .agg(F.sum("change").alias("change")))

    grid = by_age.select("month").distinct().select(
        "month", oldest_age.alias("age_months"), F.explode(F.sequence(F.lit(0), oldest_age)).alias("age"))
    so_far = Window.partitionBy("month").orderBy("age")
    totals = (grid.join(by_age, ["month", "age"], "left")
              .withColumn("total", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("decimal(28,2)"))
              .withColumn("next_total", F.lead("total").over(so_far)))
    growth = (totals.where("next_total is not null").groupBy("age")
              .agg(F.sum("total").alias("before"), F.sum("next_total").alias("after"))
              .select("age", F.when(F.col("before") == 0, 1.0).otherwise(
                  F.col("after").cast("double") / F.col("before").cast("double")).alias("factor")))
    # One row per month of age, so a single ordered task holds a few hundred rows at most.
    to_come = growth.select(F.col("age").alias("age_months"), F.product("factor").over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("age").desc())).alias("completion_factor"))
    factor = F.coalesce("completion_factor", F.lit(1.0))
    reported = F.col("total").cast("double")
    return (totals.where("age = age_months").join(to_come, "age_months", "left")
            .select(X.year_month("month").alias("admit_month"), "age_months",
                    F.col("total").cast(X.DECIMAL_2).alias("reported_amount"), factor.alias("completion_factor"),
                    (reported * factor).alias("estimated_amount"),
                    (reported * factor - reported).alias("unreported_amount")))


UNREPORTED_CLAIMS_ESTIMATE_SQL = f"""
WITH e AS (SELECT encounter_id, date_trunc('month', arg_max(admit_datetime, extracted_at)) AS m FROM src_encounters
           WHERE extracted_at < DATE '{AS_OF_DATE}' GROUP BY 1),
k AS (SELECT claim_id, arg_max(encounter_id, extracted_at) AS encounter_id FROM src_claims
      WHERE extracted_at < DATE '{AS_OF_DATE}' GROUP BY 1),
b AS (SELECT claim_id, m FROM k JOIN e USING (encounter_id) WHERE m < DATE '{AS_OF_DATE}'),
g AS (SELECT m, CAST(a AS INTEGER) AS a, m + to_months(CAST(a + 1 AS INTEGER)) AS until FROM (SELECT DISTINCT m FROM b), range(600) r(a)
      WHERE m + to_months(CAST(a + 1 AS INTEGER)) <= DATE '{AS_OF_DATE}'),
v AS (SELECT g.m, g.a, b.claim_id,
        arg_max(coalesce(round(CAST(c.allowed_amount AS DECIMAL(28,10)), 2), 0), c.extracted_at) AS amount
      FROM g JOIN b USING (m) JOIN src_claims c ON c.claim_id = b.claim_id AND c.extracted_at < g.until GROUP BY ALL),
c AS (SELECT g.m, g.a, coalesce(sum(amount), 0) AS total FROM g LEFT JOIN v USING (m, a) GROUP BY ALL),
f AS (SELECT x.a, CASE WHEN sum(x.total) = 0 THEN 1 ELSE CAST(sum(y.total) AS DOUBLE) / CAST(sum(x.total) AS DOUBLE) END AS f
      FROM c x JOIN c y ON y.m = x.m AND y.a = x.a + 1 GROUP BY 1),
l AS (SELECT m, max(a) AS age, arg_max(total, a) AS total FROM c GROUP BY 1),
r AS (SELECT l.*, coalesce((SELECT product(f) FROM f WHERE f.a >= l.age), 1) AS factor FROM l)
SELECT strftime(m, '%Y-%m') AS admit_month, age AS age_months, CAST(total AS DECIMAL(18,2)) AS reported_amount,
  factor AS completion_factor, CAST(total AS DOUBLE) * factor AS estimated_amount,
  CAST(total AS DOUBLE) * factor - CAST(total AS DOUBLE) AS unreported_amount
FROM r"""
