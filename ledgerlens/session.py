"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC calendar, adaptive execution with skew
# splitting, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # sizes of a task's share of a table and of a shuffle: compressed rows take some forty times as much in a hash table,
    # and a task should hold its distinct rows in memory
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # adaptive execution joins small shares of a shuffle, but cannot cut those of an aggregate: so a shuffle starts with many,
    # and a task's share keeps its size until one shuffle moves 16 GB
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators assume to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting on a running session is left as it is
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so that every
    executor can reach them and a lost executor does not lose them. A session
    running in local mode without the setting gets a private folder of its
    own; on a cluster the setting is required.
    """
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
                   lambda: spark.sparkContext.getCheckpointDir()):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage.

    The rows are written below the checkpoint folder (see ``shared_dir``), so
    a lost executor does not force recomputation from the sources.
    """
    spark = df.sparkSession
    try:
        has_dir = bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = False
    if not has_dir:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
