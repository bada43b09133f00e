"""Session set-up shared by every job.

All time arithmetic in the lake is defined in UTC, so every job pins the session time
zone.  Scratch space for written intermediate tables and streaming checkpoints comes from
``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "txnlake",
                  shuffle_partitions: int | None = None,
                  initial_shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the lake's jobs.

    Adaptive execution coalesces small shuffles and splits skewed ones at run time; the
    web UI stays off.  For large inputs set ``initial_shuffle_partitions`` to about the
    shuffled bytes over 128 MB; adaptive execution then merges partitions that come out
    small, so one setting serves both small and large days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_shuffle_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(initial_shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; text times and calendar dates depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only when
    neither is set -- a local session, as in tests -- a fresh local folder is made and
    registered, so later calls in the same session share it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, name: str = "stage"):
    """Materialise ``df`` as a Parquet table under the checkpoint root and read it back.

    Used where one intermediate result feeds several branches of a plan, so it is
    computed once.  Unlike an eager RDD checkpoint, which computes its input once to count
    it and again to save it, this runs one job, and the copy is columnar, so later reads
    prune columns.  It lives on the shared checkpoint storage and survives the loss of an
    executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)  # several such tables may exist at once
    return spark.read.parquet(path)
