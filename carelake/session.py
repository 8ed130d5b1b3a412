"""Spark session settings used by the jobs.

Production jobs receive a session configured by the cluster; the helpers here
only fill settings that are still unset, so cluster-level choices win.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: exact, zone-free timestamps and adaptive
# execution (runtime join strategy, partition coalescing and skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "carelake", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session for development, tests and timing runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # The jobs compare zone-free timestamps; a session zone only matters for
    # conversions, which the jobs avoid, but UTC keeps date casts predictable.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_CHECKPOINT_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a location every executor
    can reach.  A local session without that setting, as in tests, gets a
    private temporary folder once per application; a cluster session without
    it is refused, because executors cannot see each other's local folders.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    app = sc.applicationId
    if app not in _LOCAL_CHECKPOINT_DIRS:
        _LOCAL_CHECKPOINT_DIRS[app] = tempfile.mkdtemp(prefix="carelake-ckpt-")
        sc.setCheckpointDir(_LOCAL_CHECKPOINT_DIRS[app])
    return _LOCAL_CHECKPOINT_DIRS[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for one run's tables."""
    import uuid

    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder and read from there.

    Later steps, and retries after a lost executor, start from the stored
    rows instead of the plan behind them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
