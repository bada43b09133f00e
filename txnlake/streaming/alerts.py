"""Fraud alerts from the scoring stream: one per card and burst of predicted frauds.

A burst goes on as long as each fraud comes at most a day after the one before it.  The stream
keeps one small row per card, UTC day and transaction.  Frauds of one card on one day always
belong together, so bursts are put together from days: a card has few of those however many
transactions it has, and a late row may close the gap between two alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.schema import LIVE_SCORED_TABLE, PREDICTION
from txnlake.session import reliable_checkpoint
from txnlake.sources.lake import Lake
from txnlake.streaming.counts import start_counter

DAY_SECONDS = 24 * 3600
ALERTS_TABLE = "fraud_alerts"


def predicted_frauds(scored: DataFrame) -> DataFrame:
    """Predicted frauds per card, day and transaction: first and last time (epoch seconds) and
    largest amount.  ``scored`` holds rows as the scoring stream stores them, batch or stream."""
    seconds = F.unix_seconds(F.to_timestamp("unix_time", "yyyy-MM-dd HH:mm:ss"))
    return (scored.where((F.col(PREDICTION) == 1) & F.col("cc_num").isNotNull() & F.col("unix_time").isNotNull())
                  .select("cc_num", "trans_num", "amt", seconds.alias("time"))
                  .groupBy("cc_num", F.floor(F.col("time") / DAY_SECONDS).alias("day"), "trans_num")
                  .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("amt").alias("amount")))


def fraud_alerts(frauds: DataFrame) -> DataFrame:
    """One row per alert: card, first and last time, distinct transactions, largest amount."""
    by_card = Window.partitionBy("cc_num").orderBy("day")
    gap = F.col("first") - F.lag("last").over(by_card)
    days = (frauds.groupBy("cc_num", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .withColumn("opens", F.when(gap.isNull() | (gap > DAY_SECONDS), F.col("first")))
                  .select("cc_num", "day", F.max("opens").over(by_card).alias("alert")))
    return (frauds.join(days, ["cc_num", "day"])
                  .groupBy("cc_num", "alert", "trans_num").agg(F.max("last").alias("last"), F.max("amount").alias("amount"))
                  .groupBy("cc_num", "alert").agg(F.max("last").alias("last"), F.count("trans_num").alias("transactions"),
                                                  F.max("amount").alias("largest_amount"))
                  .select("cc_num", F.timestamp_seconds("alert").alias("first_time"), F.timestamp_seconds("last").alias("last_time"),
                          "transactions", "largest_amount"))


def start_fraud_alerts(spark: SparkSession, lake: Lake, table: str = LIVE_SCORED_TABLE,
                       available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Keep the alerts of a live scored table current, as the table ``gold/fraud_alerts``.

    The whole table is published after each micro-batch, so a restart repeats no alert.  No row
    is too late, so the state keeps every predicted fraud.
    """
    schema = spark.read.format(lake.fmt).load(lake.live_dir(table)).schema
    scored = spark.readStream.schema(schema).format(lake.fmt).load(lake.live_dir(table))
    return start_counter(spark, predicted_frauds(scored), lake.gold_dir(ALERTS_TABLE), lake.checkpoint(ALERTS_TABLE),
                         available_now=available_now, interval=None if available_now else interval,
                         finish=lambda frauds: fraud_alerts(reliable_checkpoint(frauds, "predicted-frauds")))
