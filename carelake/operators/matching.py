"""Matched comparison of patients sent home with and without home health care."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import stored

MAX_YEARS_APART = 5
STRATUM = ["service_line", "risk_segment"]


def first_stays(encounters: DataFrame, dim_patient: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Each patient's first inpatient stay, if it ended at home, with ``treated`` 1 for home health care.

    ``readmitted`` is 1 if any readmission row of the stay has its flag set.
    """
    first = F.min(F.struct("admit_datetime", "encounter_id", "service_line", "discharge_disposition"))
    stays = (encounters.where("encounter_type = 'inpatient'").groupBy("patient_id").agg(first.alias("stay"))
             .select("patient_id", "stay.*").where("discharge_disposition in ('home', 'home_health')"))
    flags = readmissions.groupBy(F.col("encounter_id").alias("flagged")).agg(F.max("readmitted_30d").alias("readmitted"))
    return (stays.join(dim_patient.select("patient_id", "risk_segment", "age_years"), "patient_id")
            .join(flags, F.col("encounter_id") == F.col("flagged"))
            .select("encounter_id", *STRATUM, "age_years", "readmitted",
                    (F.col("discharge_disposition") == "home_health").cast("int").alias("treated")))


def matched_controls(stays: DataFrame, years: int = MAX_YEARS_APART) -> DataFrame:
    """One row per case with its control, as many pairs as possible and no control twice.

    A control has the case's service line and risk segment, and its age within ``years``.  Only numbers of cases and
    controls by age decide how many of which age pair up; that plan has a few hundred rows per stratum at
    any size.  Patients then take their places in it by their rank within their age, so no stratum is ever gathered.
    """
    ages = stays.groupBy(*STRATUM, "age_years").agg(F.count_if(F.col("treated") == 1).alias("cases"),
                                                    F.count_if(F.col("treated") == 0).alias("controls"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("age_years")
        left = dict(zip(rows["age_years"], rows["controls"]))
        used = dict.fromkeys(left, 0)
        out = []
        for age, cases in zip(rows["age_years"], rows["cases"]):
            given = 0
            # Ages rise, so the youngest suitable controls are those that later cases need least.
            for other in [a for a in left if abs(a - age) <= years and left[a]]:
                n = min(cases - given, left[other])
                if n:
                    out.append((age, given, other, used[other], n))
                    given, left[other], used[other] = given + n, left[other] - n, used[other] + n
        pairs = pd.DataFrame(out, columns=["case_age", "case_from", "control_age", "control_from", "n"])
        return pairs.assign(**{c: rows[c].iloc[0] for c in STRATUM})[
            [*STRATUM, "case_age", "case_from", "control_age", "control_from", "n"]]

    plans = stored(ages.groupBy(*STRATUM).applyInPandas(
        plan, "service_line string, risk_segment string, case_age int, case_from long, control_age int, control_from long, n long"))
    ranked = stored(_ranked(stays))

    def placed(treated: int, side: str) -> DataFrame:
        """Rows of one side with the plan's row and the place in it that they take."""
        own = plans.select(*STRATUM, F.col(f"{side}_age").alias("age_years"), F.col(f"{side}_from").alias("start"),
                           "n", F.struct("case_age", "case_from").alias("pair"))
        rows = ranked.where(F.col("treated") == treated)
        return (rows.join(own, [*STRATUM, "age_years"], "left" if treated else "inner")
                .withColumn("place", F.col("rank") - F.col("start"))
                .withColumn("taken", F.coalesce(F.col("place").between(0, F.col("n") - 1), F.lit(False))))

    cases = placed(1, "case").groupBy("encounter_id", *STRATUM, "readmitted").agg(
        F.max(F.when(F.col("taken"), F.struct("pair", "place"))).alias("slot"))
    controls = placed(0, "control").where("taken").select(
        F.col("service_line").alias("line"), F.col("risk_segment").alias("risk"), F.struct("pair", "place").alias("control_slot"),
        F.col("encounter_id").alias("control_encounter_id"), F.col("readmitted").alias("control_readmitted"))
    return (cases.join(controls, (F.col("service_line") == F.col("line")) & (F.col("risk_segment") == F.col("risk"))
                       & (F.col("slot") == F.col("control_slot")), "left")
            .select(F.col("encounter_id").alias("case_encounter_id"), *STRATUM, F.col("readmitted").alias("case_readmitted"),
                    "control_encounter_id", "control_readmitted"))


def _ranked(stays: DataFrame) -> DataFrame:
    """``rank`` from 0 within stratum, age and side, counted per bucket of ids first so that a large group is spread."""
    group = [*STRATUM, "age_years", "treated"]
    rows = stays.withColumn("bucket", F.pmod(F.xxhash64("encounter_id"), F.lit(256)))
    sizes = rows.groupBy(*group, "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("size")
    offsets = sizes.select(*group, "bucket", before.alias("offset"))
    within = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy("encounter_id"))
    return (rows.withColumn("within", within).join(offsets, [*group, "bucket"])
            .withColumn("rank", F.col("within") - 1 + F.col("offset")).drop("within", "offset", "bucket"))


def balance(stays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Before and after matching, each side's size, mean age, readmission rate and largest difference in its mix of strata.

    ``mix_difference`` is half the sum of absolute differences between both sides' shares of the strata: 0 if equal, 1 if disjoint.
    """
    matched = pairs.where("control_encounter_id is not null")
    ids = matched.select(F.explode(F.array("case_encounter_id", "control_encounter_id")).alias("encounter_id"))
    rows = stays.withColumn("stage", F.lit("before")).unionByName(
        stays.join(ids, "encounter_id", "left_semi").withColumn("stage", F.lit("after")))
    strata = rows.groupBy("stage", *STRATUM).agg(
        *[F.count_if(F.col("treated") == t).alias(f"n{t}") for t in (0, 1)],
        *[F.sum(F.when(F.col("treated") == t, F.col(c))).alias(f"{c}{t}") for c in ("age_years", "readmitted") for t in (0, 1)])
    whole = Window.partitionBy("stage")
    gap = F.abs(F.col("n1") / F.sum("n1").over(whole) - F.col("n0") / F.sum("n0").over(whole)) / 2
    mean = lambda c, t: F.sum(f"{c}{t}") / F.sum(f"n{t}")
    return strata.withColumn("gap", gap).groupBy("stage").agg(
        F.sum("n1").alias("cases"), F.sum("n0").alias("controls"), mean("age_years", 1).alias("case_age"),
        mean("age_years", 0).alias("control_age"), F.sum("gap").alias("mix_difference"),
        mean("readmitted", 1).alias("case_readmission_rate"), mean("readmitted", 0).alias("control_readmission_rate"))
