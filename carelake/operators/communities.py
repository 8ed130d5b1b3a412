"""Groups of diagnoses that the same patients tend to have, to define cohorts with several illnesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import stored

MIN_PATIENTS = 5
MIN_LIFT = 1.2
MAX_ROUNDS = 50


def diagnosis_category(code: str = "primary_diagnosis_code") -> Column:
    """First three characters of a diagnosis code, such as I50 of ``i50.9``; null where a text doesn't start with a code."""
    return F.nullif(F.regexp_extract(F.upper(F.trim(code)), r"^[A-Z][0-9][0-9A-Z]", 0), F.lit(""))


def _diagnoses(encounters: DataFrame) -> DataFrame:
    return encounters.select("patient_id", diagnosis_category().alias("code")).where("code is not null").distinct()


def diagnosis_links(encounters: DataFrame, min_patients: int = MIN_PATIENTS, min_lift: float = MIN_LIFT) -> DataFrame:
    """``code``, ``other``, ``patients`` and ``lift`` of diagnoses that occur together, each pair in both directions.

    ``lift`` is how many times as many patients have both codes as if the codes were independent.  Codes are
    three-character categories, about 2,000 in all, and each patient counts once per category.  That bounds
    the pairs of a patient with very many encounters.
    """
    had = stored(_diagnoses(encounters))
    everyone = had.agg(F.count_distinct("patient_id")).first()[0]
    sizes = stored(had.groupBy("code").agg(F.count("*").alias("size")))
    together = (had.join(had.withColumnRenamed("code", "other"), "patient_id").where("code <> other")
                .groupBy("code", "other").agg(F.count("*").alias("patients")).where(F.col("patients") >= min_patients))
    lift = F.col("patients") * F.lit(float(everyone)) / (F.col("size") * F.col("other_size"))
    return (together.join(sizes, "code").join(sizes.toDF("other", "other_size"), "other")
            .select("code", "other", "patients", lift.alias("lift")).where(F.col("lift") >= min_lift))


def diagnosis_communities(encounters: DataFrame, min_patients: int = MIN_PATIENTS, min_lift: float = MIN_LIFT,
                          max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``community``, ``code``, ``patients`` and ``strength`` of every diagnosis category.

    Every code starts as its own community.  It then joins the one to which its links are strongest, by summed excess
    lift, until no code moves or ``max_rounds`` are over; its present community wins ties, then the smallest name.
    Only every other code, picked by a hash that changes each time, may move at once, so that two codes
    can't swap places for ever.  A community is named after its smallest code; ``strength`` is the
    part of the code's links that stay inside it, null for codes without links.
    """
    links = stored(diagnosis_links(encounters, min_patients, min_lift).withColumn("weight", F.col("lift") - 1))
    codes = _diagnoses(encounters).groupBy("code").agg(F.count("*").alias("patients"))
    member = stored(codes.withColumn("community", F.col("code")))
    settled = 0
    for turn in range(max_rounds):
        votes = (links.join(member.select(F.col("code").alias("other"), "community"), "other")
                 .groupBy("code", F.col("community").alias("wanted")).agg(F.round(F.sum("weight"), 6).alias("weight")))
        own = member.select("code", "community")
        best = votes.join(own, "code").groupBy("code").agg(
            F.min(F.struct(-F.col("weight"), F.col("wanted") != F.col("community"), "wanted")).alias("best"))
        may_move = F.pmod(F.xxhash64("code", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moved = stored(member.join(best, "code", "left").select(
            "code", "patients", F.when(may_move, F.coalesce("best.wanted", "community")).otherwise(F.col("community"))
            .alias("community"), F.col("community").alias("before")))
        settled = settled + 1 if moved.where("community <> before").isEmpty() else 0
        member = moved.drop("before")
        if settled >= 2 and turn % 2:  # both halves had their turn
            break
    names = member.groupBy("community").agg(F.min("code").alias("name"))
    named = stored(member.join(names, "community").select(F.col("name").alias("community"), "code", "patients"))
    inside = links.join(named.select("code", "community"), "code").join(
        named.select(F.col("code").alias("other"), F.col("community").alias("theirs")), "other").groupBy("code").agg(
        (F.sum(F.when(F.col("community") == F.col("theirs"), F.col("weight")).otherwise(0.0)) / F.sum("weight")).alias("strength"))
    return named.join(inside, "code", "left").select("community", "code", "patients", "strength")
