"""Time from discharge to readmission, for patients observed for different lengths of time.

Both estimates count rows by day first.  What follows works on one row per day and
combination of traits, so its size depends on the calendar and not on the number of patients.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.operators.mart import MART_SQL
from carelake.session import stored

TERMS = ("risk_moderate", "risk_high", "risk_complex", "type_emergency", "type_inpatient", "age_decades")
NORMAL_95 = 1.96
MAX_STEPS = 50


def discharge_outcomes(readmissions: DataFrame, *by: str) -> DataFrame:
    """``by``, ``time``, ``readmitted`` and ``n``: rows by the days until the next admission or the end of observation.

    ``readmissions`` is the readmission mart, with any further columns named in ``by``.  A row with a
    next encounter ends in a readmission; any other is observed until the latest admission date of all
    rows.  Rows with a time below one day are never at risk and left out.
    """
    again = F.col("next_admit_date").isNotNull()
    days = stored(readmissions.groupBy(
        *by, again.alias("readmitted"), X.day_gap("next_admit_date", "discharge_date").alias("gap"),
        F.when(~again, F.col("discharge_date")).alias("left_on"))
        .agg(F.count("*").alias("n"), F.max("admit_date").alias("admitted")))
    end = days.agg(F.max("admitted")).first()[0]
    time = F.coalesce("gap", F.datediff(F.lit(end).cast("date"), "left_on"))
    return days.withColumn("time", time).where("time >= 1").groupBy(*by, "time", "readmitted").agg(F.sum("n").alias("n"))


def readmission_survival(readmissions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share not yet readmitted, for each service line and day with a readmission."""
    events = F.sum(F.when(F.col("readmitted"), F.col("n")).otherwise(0))
    days = (discharge_outcomes(readmissions, "service_line").groupBy("service_line", F.col("time").alias("day"))
            .agg(F.sum("n").alias("n"), events.alias("readmissions")))
    line = Window.partitionBy("service_line")
    at_risk = F.sum("n").over(line.orderBy(F.desc("day")))
    return (days.withColumn("at_risk", at_risk).where("readmissions > 0")
            .select("service_line", "day", "at_risk", "readmissions",
                    F.product(1 - F.col("readmissions") / F.col("at_risk"))
                    .over(line.orderBy("day")).alias("not_readmitted_share")))


def readmission_hazards(readmissions: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Hazard ratio of each trait with its 95% confidence interval, from a Cox model with Breslow's ties.

    A trait that is constant, or a linear function of those before it, is left out of the model and has nulls.
    """
    traits = dim_patient.select(F.col("patient_id").alias("registered"), "risk_segment", "age_years")
    rows = readmissions.join(traits, F.col("patient_id") == F.col("registered"), "left")
    is_ = lambda column, word: (F.col(column).eqNullSafe(word)).cast("bigint")
    terms = {"risk_moderate": is_("risk_segment", "moderate"), "risk_high": is_("risk_segment", "high"),
             "risk_complex": is_("risk_segment", "complex"), "type_emergency": is_("encounter_type", "emergency"),
             "type_inpatient": is_("encounter_type", "inpatient"), "age_decades": F.col("age_years").cast("bigint")}
    groups = stored(discharge_outcomes(rows.select("*", *[c.alias(name) for name, c in terms.items()]), *terms))
    used = _independent(groups, list(terms))
    scale = np.array([10.0 if name == "age_decades" else 1.0 for name in used])  # ages are whole years until here
    found = _fit(groups, used, scale) if used else {}
    return readmissions.sparkSession.createDataFrame(
        [(name, *found.get(name, (None, None, None))) for name in terms],
        "term string, hazard_ratio double, ci_low double, ci_high double")


def _independent(groups: DataFrame, names: list[str]) -> list[str]:
    """The terms that are no linear function of a constant and the terms before them, by exact elimination."""
    columns = [F.lit(1), *[F.col(n) for n in names]]
    cells = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = groups.agg(*[F.sum((columns[i] * columns[j] * F.col("n")).cast("decimal(38,0)")) for i, j in cells]).first()
    products = {cell: Fraction(int(value or 0)) for cell, value in zip(cells, sums)}
    kept: list[tuple[int, list[Fraction]]] = []
    used = []
    rows = [[products[max(i, j), min(i, j)] for j in range(len(columns))] for i in range(len(columns))]
    for i, row in enumerate(rows):
        for pivot, other in kept:
            factor = row[pivot] / other[pivot]
            row = [a - factor * b for a, b in zip(row, other)]
        if row[i]:
            kept.append((i, row))
            if i:
                used.append(names[i - 1])
    return used


def _fit(groups: DataFrame, names: list[str], scale: np.ndarray) -> dict[str, tuple[float, float, float]]:
    """Newton steps on the partial likelihood; each sums the risk sets by day in Spark."""
    size = len(names)
    values = [F.col(name) / s for name, s in zip(names, scale.tolist())]
    means = groups.agg(*[F.sum(v * F.col("n")) / F.sum("n") for v in values]).first()
    centred = [v - m for v, m in zip(values, means)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    events = F.when(F.col("readmitted"), F.col("n")).otherwise(0)

    def likelihood(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weight = F.exp(sum((c * float(x) for c, x in zip(centred, b)), F.lit(0.0))) * F.col("n")
        days = groups.groupBy("time").agg(
            F.sum(events).alias("d"), *[F.sum(c * events).alias(f"e{i}") for i, c in enumerate(centred)],
            F.sum(weight).alias("w"), *[F.sum(c * weight).alias(f"w{i}") for i, c in enumerate(centred)],
            *[F.sum(centred[i] * centred[j] * weight).alias(f"w{i}_{j}") for i, j in pairs]).toPandas()
        days = days.sort_values("time", ascending=False)
        d, seen = days["d"].to_numpy(float), days[[f"e{i}" for i in range(size)]].to_numpy(float)
        at_risk = days["w"].cumsum().to_numpy()
        mean = days[[f"w{i}" for i in range(size)]].cumsum().to_numpy() / at_risk[:, None]
        squares = np.empty((len(days), size, size))
        for i, j in pairs:
            squares[:, i, j] = squares[:, j, i] = days[f"w{i}_{j}"].cumsum().to_numpy() / at_risk
        spread = squares - mean[:, :, None] * mean[:, None, :]
        return (float(seen.sum(0) @ b - d @ np.log(at_risk)), seen.sum(0) - d @ mean, np.tensordot(d, spread, 1))

    b = np.zeros(size)
    best, slope, information = likelihood(b)
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(information, slope, rcond=None)[0]
        if np.abs(step).max() < 1e-9:
            break
        following = likelihood(b + step)
        while following[0] < best - 1e-9 * abs(best) and np.abs(step).max() > 1e-9:
            step = step / 2
            following = likelihood(b + step)
        b, (best, slope, information) = b + step, following
    error = np.sqrt(np.maximum(np.diag(np.linalg.pinv(information)), 0))
    with np.errstate(over="ignore"):
        return {name: (float(np.exp(x)), float(np.exp(x - NORMAL_95 * s)), float(np.exp(x + NORMAL_95 * s)))
                for name, x, s in zip(names, b, error)}


READMISSION_SURVIVAL_SQL = MART_SQL + """,
outcomes AS (
  SELECT service_line, next_admit_date IS NOT NULL AS readmitted,
         date_diff('day', discharge_date, coalesce(next_admit_date, (SELECT max(admit_date) FROM mart_readmission_30d))) AS time
  FROM mart_readmission_30d),
by_day AS (
  SELECT service_line, time, count(*) AS n, count(*) FILTER (WHERE readmitted) AS readmissions
  FROM outcomes WHERE time >= 1 GROUP BY service_line, time),
risk_sets AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY service_line ORDER BY time DESC) AS BIGINT) AS at_risk FROM by_day)
SELECT service_line, CAST(time AS INTEGER) AS day, at_risk, readmissions,
       product(1 - readmissions / at_risk) OVER (PARTITION BY service_line ORDER BY time) AS not_readmitted_share
FROM risk_sets WHERE readmissions > 0
"""
