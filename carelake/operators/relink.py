"""Lab orders filed under the wrong encounter, and the stay during which each was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sequencing import with_running


def misfiled_lab_orders(encounters: DataFrame, lab_orders: DataFrame, hot_patients: list | None = None) -> DataFrame:
    """Each lab order whose encounter is missing, another patient's or not under way when it was ordered.

    Both inputs hold the current row of each key.  ``candidates`` counts the patient's encounters that cover
    the order's time, ends included; ``relinked_encounter_id`` names the only one.

    Admissions and discharges are put in time order with the orders.  A running count then tells how many
    encounters are open, and a running sum of their hashes identifies the only one; no order is ever
    compared with all encounters of its patient.
    """
    named = encounters.select(F.col("encounter_id").alias("named_id"), F.col("patient_id").alias("named_patient"),
                              "admit_datetime", "discharge_datetime")
    covers = _covers("order_datetime")
    problem = (F.when(F.col("named_id").isNull(), "missing_encounter")
               .when(~F.col("named_patient").eqNullSafe(F.col("patient_id")), "other_patient")
               .when(~covers, "outside_stay"))
    misfiled = (lab_orders.select("lab_order_id", "patient_id", "encounter_id", "order_datetime")
                .join(named, F.col("encounter_id") == F.col("named_id"), "left")
                .withColumn("problem", problem).where("problem is not null")
                .select("patient_id", F.col("order_datetime").alias("at"), F.lit(1).alias("place"), F.lit(0).alias("change"),
                        F.lit(0).cast("decimal(38,0)").alias("mark"), "lab_order_id",
                        F.col("encounter_id").alias("named_encounter_id"), "problem"))
    stays = encounters.where(F.coalesce(F.col("discharge_datetime") >= F.col("admit_datetime"), F.lit(True)))
    mark = F.xxhash64("encounter_id").cast("decimal(38,0)")

    def turns(time: str, place: int, sign: int) -> DataFrame:
        return stays.where(F.col(time).isNotNull()).select(
            "patient_id", F.col(time).alias("at"), F.lit(place).alias("place"), F.lit(sign).alias("change"),
            (mark * sign).cast("decimal(38,0)").alias("mark"))

    events = misfiled.unionByName(turns("admit_datetime", 0, 1).unionByName(turns("discharge_datetime", 2, -1)),
                                  allowMissingColumns=True)
    order = ["at", "place"]
    counted = with_running(events, ["patient_id"], order, F.col("change"), "candidates", hot=hot_patients)
    summed = with_running(counted, ["patient_id"], order, F.col("mark"), "open_mark", hot=hot_patients)
    orders = summed.where("place = 1").select("lab_order_id", "patient_id", "named_encounter_id", "problem",
                                              F.col("candidates").cast("bigint").alias("candidates"), "at",
                                              F.when(F.col("candidates") == 1, F.col("open_mark")).alias("only"))
    found = stays.select("encounter_id", F.col("patient_id").alias("owner"), mark.alias("found_mark"),
                         "admit_datetime", "discharge_datetime")
    return (orders.join(found, (F.col("only") == F.col("found_mark")) & (F.col("patient_id") == F.col("owner"))
                        & _covers("at"), "left")
            .select("lab_order_id", "patient_id", "named_encounter_id", "problem", "candidates",
                    F.col("encounter_id").alias("relinked_encounter_id")))


def _covers(time: str):
    """Whether the encounter is under way at ``time``; one without a discharge has not ended."""
    return F.coalesce((F.col(time) >= F.col("admit_datetime"))
                      & (F.col("discharge_datetime").isNull() | (F.col(time) <= F.col("discharge_datetime"))), F.lit(False))


RELINK_LAB_ORDERS_SQL = """
WITH encounters AS (
  SELECT * FROM src_encounters QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at DESC) = 1),
orders AS (
  SELECT * FROM src_lab_orders QUALIFY row_number() OVER (PARTITION BY lab_order_id ORDER BY extracted_at DESC) = 1),
misfiled AS (
  SELECT o.lab_order_id, o.patient_id, o.encounter_id AS named_encounter_id, o.order_datetime,
         CASE WHEN e.encounter_id IS NULL THEN 'missing_encounter'
              WHEN e.patient_id <> o.patient_id THEN 'other_patient'
              WHEN o.order_datetime < e.admit_datetime OR o.order_datetime > e.discharge_datetime
                OR e.discharge_datetime < e.admit_datetime THEN 'outside_stay' END AS problem
  FROM orders o LEFT JOIN encounters e ON o.encounter_id = e.encounter_id)
SELECT m.lab_order_id, m.patient_id, m.named_encounter_id, m.problem, count(c.encounter_id) AS candidates,
       CASE WHEN count(c.encounter_id) = 1 THEN max(c.encounter_id) END AS relinked_encounter_id
FROM misfiled m LEFT JOIN encounters c
  ON c.patient_id = m.patient_id AND m.order_datetime >= c.admit_datetime
 AND (c.discharge_datetime IS NULL OR m.order_datetime <= c.discharge_datetime)
WHERE m.problem IS NOT NULL GROUP BY ALL
"""
