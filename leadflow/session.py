"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "leadflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution stays on so that joins and aggregations re-plan from
    runtime sizes: small sides become broadcasts only when their measured size
    is under ``spark.sql.autoBroadcastJoinThreshold``, skewed sort-merge
    partitions are split, and small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Keeps the state of streams on disk, so it may outgrow the executors' memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Persisted state (stream checkpoints, merged tables, graph iterations)
    lives below it so that any executor can reach it after a failure. Where
    it is unset, a local session gets a temporary folder and a cluster fails.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    root = configured or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all machines share")
        root = tempfile.mkdtemp(prefix="leadflow-work-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    # Spark adds a folder of its own; without a setting, later calls find that one.
    return (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
