"""Fraud labels joined to the scores they judge, as both stream in.

A transaction is scored within seconds but only known to be fraud days or weeks later.  The join
remembers scores until no label can match them any more, and labels until no score can, so its
state is bounded by the longest delay however long the streams run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.quality import file_date
from txnlake.session import ensure_utc
from txnlake.sources.lake import Lake, guard_sink

FEEDBACK_TABLE = "score_feedback"
# A label may follow the day of scoring by so many days.
MAX_LABEL_DAYS = 45
# How far rows of one stream may lag behind its newest.  Times are whole days, and a stream may
# end in the middle of one, so this must be at least a day.
MAX_LATENESS = "1 day"


def score_feedback(scores: DataFrame, bronze: DataFrame, max_days: int = MAX_LABEL_DAYS,
                   lateness: str = MAX_LATENESS) -> DataFrame:
    """Scores of transactions that proved to be fraud, once for each day on which a file said so:
    ``score_id``, ``trans_num``, ``model_version``, ``fraud_prediction``, ``label_date`` and ``days``
    from scoring to label.

    Both inputs may be tables or streams.  Repeated scores and labels count once.  As streams,
    each comes in the order of its time, give or take ``lateness``; neither has to keep pace with the
    other, since the slower one decides what is forgotten.
    """
    scored = (scores.where(F.col("trans_num").isNotNull())
                    .select("score_id", "trans_num", "model_version", "fraud_prediction",
                            F.date_trunc("day", "scored_at").alias("scored_day"))
                    .withWatermark("scored_day", lateness).dropDuplicates(["score_id", "scored_day"]))
    labels = (bronze.where((F.col("is_fraud") == 1) & F.col("trans_num").isNotNull())
                    .select(F.col("trans_num").alias("label_trans"), file_date(F.col("source_file")).cast("timestamp").alias("label_day"))
                    .where(F.col("label_day").isNotNull())
                    .withWatermark("label_day", lateness).dropDuplicates(["label_trans", "label_day"]))
    match = ((F.col("trans_num") == F.col("label_trans")) & (F.col("label_day") >= F.col("scored_day"))
             & (F.col("label_day") <= F.col("scored_day") + F.expr(f"INTERVAL {int(max_days)} DAYS")))
    return scored.join(labels, match).select(
        "score_id", "trans_num", "model_version", "fraud_prediction", F.col("label_day").cast("date").alias("label_date"),
        F.datediff("label_day", "scored_day").alias("days"))


def start_score_feedback(spark: SparkSession, lake: Lake, scores: DataFrame, bronze: DataFrame, available_now: bool = False,
                         interval: str = "1 minute", max_days: int = MAX_LABEL_DAYS) -> StreamingQuery:
    """Append the feedback on two streams to the table ``gold/score_feedback``.

    The checkpoint and the sink's commit log go together, so a restart repeats no row.
    """
    ensure_utc(spark)
    target, checkpoint = lake.gold_dir(FEEDBACK_TABLE), lake.checkpoint(FEEDBACK_TABLE)
    guard_sink(spark, target, checkpoint)
    writer = (score_feedback(scores, bronze, max_days).writeStream.format(lake.fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(target)


# --- SQL statement of the same result over the whole tables, for DuckDB ---------------------

SCORE_FEEDBACK_SQL = f"""
WITH labels AS (
  SELECT DISTINCT trans_num, TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS label_date
  FROM card_txns WHERE is_fraud = 1)
SELECT DISTINCT score_id, trans_num, model_version, fraud_prediction, label_date,
       CAST(label_date - CAST(scored_at AS DATE) AS INT) AS days
FROM fraud_scores JOIN labels USING (trans_num)
WHERE label_date - CAST(scored_at AS DATE) BETWEEN 0 AND {MAX_LABEL_DAYS}"""
