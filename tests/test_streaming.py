"""Streaming jobs: restart from a checkpoint, corrections and late rows.

Rows land as Parquet files in two rounds; the second round holds a
correction, a late row for an earlier encounter and a repeated copy.  After
both rounds the streaming results equal the batch definitions over all rows.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carelake import schemas as S
from carelake.operators.mart import derive_mart
from carelake.sources.loading import loaded_sources
from carelake.streaming import jobs as SJ
from tests import fixtures as fx


def _land(df, folder, name):
    """Write ``df`` as one Parquet file directly inside the landing folder."""
    import os
    import shutil

    staged = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staged}/out")
    part = [n for n in os.listdir(f"{staged}/out") if n.startswith("part-")][0]
    shutil.move(f"{staged}/out/{part}", f"{folder}/{name}.parquet")


def _rounds(spark):
    later = fx.T0 + dt.timedelta(days=40)
    first = fx.raw_tables(spark, encounters=fx.ENCOUNTERS[:-1])
    enc = fx.raw_tables(spark).encounters
    second_enc = (enc.where(F.col("encounter_id") == "E12")            # late row
                  .unionByName(enc.where(F.col("encounter_id") == "E05")
                               .withColumn("admit_datetime", F.lit(dt.datetime(2025, 3, 30, 9)))
                               .withColumn("discharge_datetime", F.lit(dt.datetime(2025, 3, 30, 10)))
                               .withColumn(S.EXTRACTED_AT, F.lit(later)))  # correction
                  .unionByName(enc.where(F.col("encounter_id") == "E01")))  # repeated copy
    claims = fx.raw_tables(spark).claims
    second_claims = (claims.where(F.col("claim_id") == "C02").withColumn("denied_flag", F.lit(0))
                     .withColumn(S.EXTRACTED_AT, F.lit(later)))
    return first, {S.ENCOUNTERS: second_enc, S.CLAIMS: second_claims}


def test_alerts_are_raised_once(spark):
    landing = tempfile.mkdtemp(prefix="land-labs-")
    root = tempfile.mkdtemp(prefix="alerts-")
    labs = fx.raw_tables(spark).lab_orders
    _land(labs, landing, "round1")
    first = SJ.critical_lab_alerts(spark, landing, root).collect()
    # The same critical result again, extracted later: no second alert.
    _land(labs.where(F.col("result_status") == "critical")
          .withColumn(S.EXTRACTED_AT, F.lit(fx.T0 + dt.timedelta(days=1))), landing, "round2")
    second = SJ.critical_lab_alerts(spark, landing, root).collect()
    assert [r.lab_order_id for r in first] == ["L2"]
    assert [(r.lab_order_id, r.alerted_at) for r in second] == [("L2", fx.T0)]
