"""Care pathways that many patients share, with other visits allowed in between.

Pathways grow by one step at a time.  A step extends a pathway at a visit when the latest end of that pathway
before the visit is recent enough, so a running maximum per patient and pathway finds all extensions, and no pairs of
visits are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sequencing import DEFAULT_HOT_ROWS, hot_keys, with_running
from carelake.session import stored

MAX_GAP_DAYS = 90
MIN_SHARE = 0.01
ARROW = " > "
VISIT = ["admit_datetime", "encounter_id"]


def gapped_care_pathways(encounters: DataFrame, max_gap_days: int = MAX_GAP_DAYS, min_share: float = MIN_SHARE,
                         hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``pathway``, ``steps``, ``patients`` and ``share`` of each sequence of two or more visits that enough patients have.

    A patient has a pathway if visits of these types and service lines follow each other in this order, each admitted
    at most ``max_gap_days`` after the one before it.  Listed are those of at least ``min_share`` of all patients.
    Patients with more than ``hot_rows`` visits are spread over tasks.
    """
    visits = stored(encounters.select("patient_id", *VISIT, F.concat_ws("/", "encounter_type", "service_line").alias("step")))
    everyone = visits.agg(F.count_distinct("patient_id")).first()[0]
    crowded = bool(hot_keys(visits, ["patient_id"], hot_rows))

    def frequent(ends: DataFrame) -> DataFrame:
        patients = ends.select("patient_id", "pathway").distinct().groupBy("pathway").agg(F.count("*").alias("patients"))
        return stored(patients.withColumn("share", F.col("patients") / F.lit(everyone)).where(F.col("share") >= min_share))

    ends = visits.withColumn("pathway", F.array("step"))
    found = frequent(ends)
    listed = found.limit(0)
    while not found.isEmpty():
        ends = ends.join(found, "pathway", "left_semi").select("patient_id", "pathway", *VISIT)
        ends = stored(_extended(ends, visits, _candidates(found), max_gap_days, hot_rows if crowded else None))
        found = frequent(ends)
        listed = listed.unionByName(found)
    return listed.select(F.array_join("pathway", ARROW).alias("pathway"), F.size("pathway").alias("steps"), "patients", "share")


def _candidates(found: DataFrame) -> DataFrame:
    """``pathway``, ``step`` and ``longer`` where all but the first step of ``longer`` are also a frequent pathway.

    Each run of neighbouring steps of a frequent pathway is frequent, so no other extension needs counting.
    """
    size = F.size("pathway")
    heads = found.select("pathway", F.slice("pathway", F.lit(2), size - 1).alias("shared"))
    tails = found.select(F.slice("pathway", F.lit(1), size - 1).alias("shared"), F.element_at("pathway", -1).alias("step"))
    return heads.join(tails, "shared").select(
        "pathway", "step", F.concat("pathway", F.array("step")).alias("longer"))


def _extended(ends: DataFrame, visits: DataFrame, candidates: DataFrame, max_gap_days: int,
              hot_rows: int | None) -> DataFrame:
    """Visits at which a candidate ends: ``patient_id``, ``pathway`` (the longer one) and the visit's columns."""
    tries = (ends.select("patient_id", "pathway").distinct().join(candidates, "pathway")
             .join(visits, ["patient_id", "step"]).select("patient_id", "pathway", *VISIT, "longer"))
    both = tries.unionByName(ends.withColumn("ended", F.col("admit_datetime")), allowMissingColumns=True)
    key = ["patient_id", "pathway"]
    # At one visit the extension comes first: a visit can't follow itself.
    order = [*VISIT, F.col("ended").asc_nulls_first()]
    if hot_rows is not None:
        both = stored(both)
    seen = with_running(both, key, order, F.col("ended"), "latest", how="max",
                        hot=hot_keys(both, key, hot_rows) if hot_rows is not None else None)
    recent = F.col("admit_datetime") <= F.col("latest") + F.make_dt_interval(F.lit(max_gap_days))
    return seen.where(F.col("longer").isNotNull() & recent).select("patient_id", F.col("longer").alias("pathway"), *VISIT)
