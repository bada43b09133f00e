"""Rewrites the many small files that refreshes leave in silver into few large ones by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.sources.lake import Lake, current_version, folder_bytes, publish, read_current

TARGET_BYTES = 512 << 20
# A task writes about this much, in several files where these are to be smaller.
TASK_BYTES = 64 << 20
# Spark numbers the files of a task with three digits; beyond them, names are out of order.
FILES_PER_TASK = 500


def compact_silver(spark: SparkSession, lake: Lake, target_bytes: int = TARGET_BYTES) -> str:
    """Publish silver's rows anew, in files of about ``target_bytes`` that follow each other in
    time, and return the new version's path.

    Readers of the version before go on undisturbed, a failed run leaves it current, and later
    refreshes append to the new one.  Do not run it beside a refresh: what that appends to the
    old version meanwhile would be missing here.  Rows of one time may fill several files.
    """
    silver = read_current(spark, lake.silver_dir, lake.fmt)
    stored = folder_bytes(spark, current_version(spark, lake.silver_dir))
    files = -(-stored // target_bytes) or 1
    # Many small partitions would make shuffled rows compress badly.
    tasks = min(files, max(stored // TASK_BYTES, files // FILES_PER_TASK, spark.sparkContext.defaultParallelism))
    order = ["data_transacao", F.xxhash64(*silver.columns)]
    rows = silver.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return publish(spark, rows, lake.silver_dir, lake.fmt, rows_per_file=-(-silver.count() // files) if tasks < files else 0)


def with_file_number(table: DataFrame) -> DataFrame:
    """Add ``file_no``: the place of each row's stored file among all, from 1, by file name."""
    rows = table.select("*", F.col("_metadata.file_name").alias("_file"))
    # One row per file.
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_file"))
    return rows.join(F.broadcast(rows.select("_file").distinct().withColumn("file_no", number)), "_file").drop("_file")
