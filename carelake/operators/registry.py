"""The patient registry over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import schemas as S

ATTRIBUTES = ("birth_date", "sex", "city", "risk_segment", "registered_date")


def patient_history(patients: DataFrame) -> DataFrame:
    """One row per version of a patient's attributes, valid from ``valid_from`` until before ``valid_to``.

    ``patients`` holds all raw registry rows.  A version begins where any attribute differs from
    the row extracted before it; nulls are equal to each other.
    """
    in_time = Window.partitionBy("patient_id").orderBy(S.EXTRACTED_AT)
    values = F.struct(*ATTRIBUTES)
    changes = (patients.select("patient_id", *ATTRIBUTES, S.EXTRACTED_AT).distinct()
               .withColumn("before", F.lag(values).over(in_time))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values)))
    return changes.select(
        "patient_id", F.row_number().over(in_time).alias("version_number"), *ATTRIBUTES,
        F.col(S.EXTRACTED_AT).alias("valid_from"), F.lead(S.EXTRACTED_AT).over(in_time).alias("valid_to"))
