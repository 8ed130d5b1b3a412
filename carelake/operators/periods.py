"""Distinct patients of any period, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.loading import LOADED_SOURCES_SQL

SKETCH_BITS = 14
"""Log2 of a sketch's registers: 16 KB at most, a standard error of about 0.8%, and exact for small groups."""

ALL_LINES = "(all)"


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """``month`` (its first day), ``service_line`` and ``patients``, a sketch of the patients admitted then."""
    return (encounters.groupBy(F.trunc("admit_datetime", "month").alias("month"), "service_line")
            .agg(F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS)).alias("patients")))


def distinct_patients(sketches: DataFrame, *by: str) -> DataFrame:
    """``by`` and ``approx_patients``: distinct patients of all summaries in each group, or of all without ``by``.

    Any selection of months and lines can be passed; a patient seen in several of them counts once.
    """
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("approx_patients"))


def quarters_and_years(sketches: DataFrame) -> DataFrame:
    """Distinct patients of every quarter and year, for each service line and for all together."""
    year = F.year("month").cast("string")
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter("month").cast("string")))
    spread = (sketches.withColumn("period", F.explode(periods))
              .withColumn("service_line", F.explode(F.array("service_line", F.lit(ALL_LINES)))))
    return distinct_patients(spread, "period", "service_line")


DISTINCT_PATIENTS_ANY_PERIOD_EXACT_SQL = LOADED_SOURCES_SQL + f"""
SELECT period, line AS service_line, CAST(count(DISTINCT patient_id) AS DOUBLE) AS approx_patients
FROM (SELECT patient_id, line, unnest([strftime(admit_datetime, '%Y'),
                                       strftime(admit_datetime, '%Y') || '-Q' || quarter(admit_datetime)]) AS period
      FROM (SELECT *, unnest([service_line, '{ALL_LINES}']) AS line FROM loaded_encounters))
GROUP BY period, line
"""
