"""Session helpers: a local session for tests and tools, and the shared
folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect a cluster to be.

    Adaptive execution re-plans joins from measured shuffle sizes (broadcast
    only when a side is measured small, skew splitting otherwise), the session
    time zone is UTC and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ebbflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints and staged tables there, never on a machine-local
    disk, so a lost executor or a restarted driver finds them again.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "ebbflow", job, run_id or uuid.uuid4().hex)
