"""Live counters kept by streaming aggregation instead of rescanning tables.

Each counter is a streaming ``groupBy`` in ``complete`` mode: its state holds one row per
group, and after every micro-batch the whole count table is published as a new version
(see ``txnlake.sources.lake.publish``), so readers always see a complete table.  The
state lives in the checkpoint, so a restarted counter resumes where it stopped.  No
watermark is set: a late row still counts, and the state stays one row per group.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions import fraud_count, rate_percent
from txnlake.schema import LIVE_SCORED_TABLE
from txnlake.sources.landing import MAX_FILE_AGE
from txnlake.sources.lake import Lake, clean_up_versions, is_directory, publish

# Shuffle partitions of a counter's state; fixed by its checkpoint once started.
STATE_PARTITIONS = 8
# How long replaced versions of a count table stay readable.
MIN_VERSION_AGE = datetime.timedelta(hours=1)


def prediction_count_stream(scored: DataFrame) -> DataFrame:
    """Scored rows per predicted value; NULL is its own group."""
    return (scored.groupBy("fraud_prediction").agg(F.count(F.lit(1)).alias("total"))
                  .select("total", "fraud_prediction"))


def windowed_prediction_count_stream(scored: DataFrame, width: str = "1 hour") -> DataFrame:
    """Scored rows per hourly window of ``scored_at`` and predicted value."""
    return (scored.groupBy(F.window("scored_at", width), "fraud_prediction")
                  .agg(F.count(F.lit(1)).alias("total"))
                  .select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "fraud_prediction", "total"))


def category_fraud_rate_stream(bronze: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud rate per raw category, repeats counted each time."""
    return (bronze.groupBy("category")
                  .agg(F.count(F.lit(1)).alias("transactions"), fraud_count(F.col("is_fraud")).alias("frauds"))
                  .withColumn("rate", rate_percent(F.col("frauds"), F.col("transactions"))))


def start_counter(spark: SparkSession, counts: DataFrame, table_dir: str, checkpoint: str,
                  available_now: bool = False, interval: str | None = None,
                  min_age: datetime.timedelta = MIN_VERSION_AGE,
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a streaming aggregate and publish the complete table after each micro-batch, passed
    through ``finish`` if given.

    Versions that this process published are removed once they are ``min_age`` old, so a
    counter on a short trigger does not pile them up and a slow reader can still finish.
    """
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, finish(batch) if finish else batch, table_dir)
        clean_up_versions(batch.sparkSession, table_dir, min_age)

    writer = (counts.writeStream.outputMode("complete")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(publish_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    # The state's partition count is read once, at the first start, and then kept by the
    # checkpoint; the session's own setting is restored right after.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def stream_table(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream: every file under a directory (nested folders
    included), or a single file, which the file source can only watch through its folder."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                   .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_live_prediction_counts(spark: SparkSession, lake: Lake, table: str | None = None,
                                 available_now: bool = False, interval: str | None = "5 seconds") -> StreamingQuery:
    """Keep prediction counts of the live scored table current.

    The scored sink is read as a stream through its commit log, so every committed
    micro-batch is counted once; the counts are published under ``gold/<table>_counts``.
    """
    name = table or LIVE_SCORED_TABLE
    scored_schema = spark.read.format(lake.fmt).load(lake.live_dir(name)).schema
    scored = spark.readStream.schema(scored_schema).format(lake.fmt).load(lake.live_dir(name))
    return start_counter(spark, prediction_count_stream(scored), lake.gold_dir(f"{name}_counts"),
                         lake.checkpoint(f"{name}_counts"), available_now=available_now,
                         interval=None if available_now else interval)


# --- SQL statements of the same final results, for DuckDB ----------------------------------

WINDOWED_PREDICTION_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(scored_at) / 3600) * 3600 + 3600) AS window_end,
       fraud_prediction, count(*) AS total
FROM fraud_scores GROUP BY 1, 2, 3"""

STREAMING_FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       100 * (count(*) FILTER (WHERE is_fraud = 1) / count(*)) AS rate
FROM card_txns GROUP BY category"""
