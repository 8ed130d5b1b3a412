"""Storing repaired lab orders.

Layout under a root::

    <root>/lab_orders-<n>/   every lab order once, in the extract's columns, with the repaired encounter
    <root>/unresolved-<n>/   those that no single encounter fits, for repair by hand
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.operators.relink import misfiled_lab_orders
from carelake.session import stored
from carelake.sources import storage
from carelake.sources.extracts import current_rows


def relink_lab_orders(encounters: DataFrame, lab_orders: DataFrame, root: str, hot_patients: list | None = None) -> DataFrame:
    """Write the repaired lab orders and the unresolved ones; returns every misfiled order.

    The inputs are raw extracts.  A later run over the repaired orders finds the unresolved ones only.
    """
    orders = current_rows(lab_orders, S.KEYS[S.LAB_ORDERS])
    misfiled = stored(misfiled_lab_orders(current_rows(encounters, S.KEYS[S.ENCOUNTERS]), orders, hot_patients))
    repairs = misfiled.select(F.col("lab_order_id").alias("repaired"), "relinked_encounter_id")
    repaired = orders.join(repairs, F.col("lab_order_id") == F.col("repaired"), "left").withColumn(
        "encounter_id", F.coalesce("relinked_encounter_id", "encounter_id")).select(*S.RAW_SCHEMAS[S.LAB_ORDERS].fieldNames())
    storage.materialize(repaired, storage.attempt_path(f"{root}/lab_orders"))
    storage.materialize(misfiled.where("relinked_encounter_id is null"), storage.attempt_path(f"{root}/unresolved"))
    return misfiled
