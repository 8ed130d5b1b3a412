"""Streaming jobs: live volume, patient cost, critical-lab alerts and the
in-care list, each restartable from its checkpoint (readmission flags are in
``carelake.streaming.readmission``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.functions import expressions as X
from carelake.streaming.upserts import (BatchState, KeyedUpsert, extract_stream,
                                        run_until_caught_up)


def _volume_measures(df: DataFrame) -> DataFrame:
    return df.select(F.to_date("admit_datetime").alias("admit_date"), "service_line",
                     F.lit(1).cast("long").alias("encounters"),
                     F.when(F.col("discharge_datetime").isNull(), 1).otherwise(0)
                     .cast("long").alias("in_care"))


def daily_volume(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Encounters and in-care encounters per admission day and service line."""
    handler = KeyedUpsert(spark, f"{root}/state", S.ENCOUNTERS, _volume_measures,
                          ["admit_date", "service_line"])
    run_until_caught_up(extract_stream(spark, landing, S.ENCOUNTERS), handler, f"{root}/checkpoint")
    return (handler.totals("admit_date date, service_line string, encounters long, in_care long")
            .where(F.col("encounters") != 0))


def in_care_encounters(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Encounters whose latest row has no discharge yet."""
    handler = KeyedUpsert(spark, f"{root}/state", S.ENCOUNTERS)
    run_until_caught_up(extract_stream(spark, landing, S.ENCOUNTERS), handler, f"{root}/checkpoint")
    current = handler.current()
    return (current.where(F.col("discharge_datetime").isNull())
            .select("encounter_id", "patient_id", "encounter_type", "service_line",
                    "admit_datetime", F.col(S.EXTRACTED_AT).alias("last_seen_at")))


def _cost_measures(df: DataFrame) -> DataFrame:
    return df.select("patient_id", F.lit(1).cast("long").alias("claims"),
                     F.coalesce(X.to_decimal2("allowed_amount"), F.lit(0)).cast("decimal(28,2)")
                     .alias("allowed_amount"),
                     F.when(F.col("allowed_amount").isNull(), 1).otherwise(0).cast("long")
                     .alias("pending_claims"),
                     F.when(F.col("denied_flag") == 1, 1).otherwise(0).cast("long").alias("denied_claims"))


def patient_cost(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Running claims, allowed amount, pending and denied claims per patient."""
    handler = KeyedUpsert(spark, f"{root}/state", S.CLAIMS, _cost_measures, ["patient_id"])
    run_until_caught_up(extract_stream(spark, landing, S.CLAIMS), handler, f"{root}/checkpoint")
    totals = handler.totals("patient_id string, claims long, allowed_amount decimal(28,2), "
                            "pending_claims long, denied_claims long")
    return totals.where(F.col("claims") != 0).select(
        "patient_id", "claims", F.col("allowed_amount").cast(X.DECIMAL_2).alias("allowed_amount"),
        "pending_claims", "denied_claims")


ALERT_SCHEMA = ("lab_order_id string, patient_id string, encounter_id string, lab_test string, "
                "result_value double, alerted_at timestamp_ntz")


class CriticalAlerts:
    """Keeps one alert per lab order, from the first critical result to land.

    The alert table only grows: a batch appends alerts for lab orders that have
    none yet, and they are committed with the batch id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = BatchState(spark, root)

    def alerts(self) -> DataFrame:
        return self.state.read("alerts", ALERT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.state.committed()
        if done is not None and batch_id <= done:
            return
        critical = (batch.where(F.col("result_status") == "critical")
                    .groupBy("lab_order_id")
                    .agg(F.min_by(F.struct("patient_id", "encounter_id", "lab_test", "result_value",
                                           F.col(S.EXTRACTED_AT).alias("alerted_at")),
                                  F.col(S.EXTRACTED_AT)).alias("a"))
                    .select("lab_order_id", "a.*"))
        fresh = critical.join(self.alerts().select("lab_order_id"), "lab_order_id", "left_anti")
        self.state.append("alerts", fresh, batch_id)
        self.state.commit(batch_id)


def critical_lab_alerts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Every alert raised so far (append-only, one per lab order)."""
    handler = CriticalAlerts(spark, root)
    run_until_caught_up(extract_stream(spark, landing, S.LAB_ORDERS), handler, f"{root}/checkpoint")
    return handler.alerts()
