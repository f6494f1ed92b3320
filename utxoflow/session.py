"""Session settings and shared-storage locations for utxoflow jobs."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every utxoflow job relies on: UTC timestamps, adaptive execution
# (runtime broadcast decisions with a measured size, partition coalescing and
# skew-join splitting), Arrow for the one vectorised UDF, and streaming state
# in RocksDB (the current-status stream keeps one entry per height, which must
# not live on the JVM heap) with changelog checkpoints.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "utxoflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Jobs that write tables or cut lineage put everything below this folder,
    which must be visible to every executor. It comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a
    local-mode session without one gets a temporary folder of its own.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="utxoflow-checkpoints-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "utxoflow needs a shared folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running writing jobs")
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/utxoflow-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result below the session's checkpoint folder and read it back.

    The copy cuts the lineage: when an executor is lost, later steps read the
    shared files again instead of repeating the work. Its known size also lets
    the planner decide whether it is small enough to broadcast.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
