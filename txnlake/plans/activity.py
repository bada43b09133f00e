"""Active cards over any span of days, from one small stored summary per day.

A summary is a sketch of the day's distinct cards.  Sketches merge without counting a card
twice, so a span is answered from its days' summaries alone, and rows that come late are merged
into the summary of their day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import utc_date
from txnlake.operators.marts import card_sketch, cards_in
from txnlake.sources.lake import Lake, committed_versions, publish, read_current

DAILY_CARDS_TABLE = "daily_cards"
SPANS = (1, 7, 30)


def daily_cards(silver: DataFrame) -> DataFrame:
    """``day`` and ``cards``, the sketch of its distinct cards; rows without a time are left out."""
    return (silver.where(F.col("data_transacao").isNotNull()).groupBy(utc_date(F.col("data_transacao")).alias("day"))
                  .agg(card_sketch(F.col("numero_cartao")).alias("cards")))


def merge_daily_cards(spark: SparkSession, lake: Lake, new_rows: DataFrame) -> DataFrame:
    """Merge silver rows into the stored summaries and return these; merging rows again changes
    no estimate."""
    table, summaries = lake.gold_dir(DAILY_CARDS_TABLE), daily_cards(new_rows)
    if committed_versions(spark, table):
        summaries = (summaries.union(read_current(spark, table, lake.fmt))
                              .groupBy("day").agg(F.hll_union_agg("cards").alias("cards")))
    publish(spark, summaries, table, lake.fmt, at=lake.run_time)
    return read_current(spark, table, lake.fmt)


def active_cards(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each day with a summary, the estimated number of distinct cards over the ``spans`` of
    calendar days that end with it: ``day``, then ``cards_<span>d`` for each."""
    reached = F.explode(F.sequence("day", F.date_add("day", max(spans) - 1)))
    rows = summaries.select(F.col("day").alias("of"), "cards", reached.alias("day"))
    sketches = [F.hll_union_agg(F.when(F.date_diff("day", "of") < span, F.col("cards"))).alias(f"s{span}") for span in spans]
    return (rows.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*sketches)
                .select("day", *[cards_in(F.col(f"s{span}")).alias(f"cards_{span}d") for span in spans]))
