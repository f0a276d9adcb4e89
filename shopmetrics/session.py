"""Spark session and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None,
    app_name: str = "shopmetrics",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC time.

    ``master`` is left to spark-submit when None. ``conf`` entries override
    the defaults, e.g. ``spark.sql.shuffle.partitions`` sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs, checkpoints and stream progress.

    It is ``spark.checkpoint.dir`` when set, else the context's checkpoint
    folder. In a local run with neither, a fresh folder is made and
    registered as the checkpoint folder, so later calls agree. On a cluster
    the setting is required, because a folder on the driver's disk is not
    visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not base:
        base = context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shopmetrics-"))
        base = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/shopmetrics/{name}-{uuid.uuid4().hex[:12]}"
