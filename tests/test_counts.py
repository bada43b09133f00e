"""Streaming counters: after every micro-batch the published table equals the batch
computation over the rows seen so far, and a restart resumes from the checkpoint."""

import datetime
import tempfile

from pyspark.sql import functions as F

from tests.oracle import normalized
from txnlake.operators import scores
from txnlake.plans import jobs
from txnlake.sources.lake import Lake, committed_versions, read_current
from txnlake.sources.tables import FRAUD_SCORES, read_table
from txnlake.streaming import counts


def _write_part(df, folder, name, part, parts):
    """Write one of ``parts`` hash slices of ``df`` as ``<folder>/<name>-<part>.parquet``."""
    piece = df.where(F.abs(F.xxhash64(*df.columns)) % parts == part)
    piece.coalesce(1).write.parquet(f"{folder}/{name}-{part}")


def test_prediction_counts_after_each_batch_and_restart(spark, sf001):
    scored = read_table(spark, sf001, FRAUD_SCORES)
    folder = tempfile.mkdtemp(prefix="scores-")
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    target, ck = lake.gold_dir("counts"), lake.checkpoint("counts")

    def run():
        stream = counts.stream_table(spark, folder, scored.schema, max_files_per_trigger=1)
        q = counts.start_counter(spark, counts.prediction_count_stream(stream), target, ck, available_now=True)
        q.awaitTermination()

    # first run sees two files, one per micro-batch
    for i in range(2):
        _write_part(scored, folder, "fraud_scores", i, 3)
    run()
    assert len(committed_versions(spark, target)) == 2
    seen = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    assert normalized(read_current(spark, target).collect()) == \
        normalized(scores.prediction_counts(seen).collect())

    # restart on the same checkpoint after the last file lands
    _write_part(scored, folder, "fraud_scores", 2, 3)
    run()
    # the restarted run keeps its own newest version and the first run's two
    assert len(committed_versions(spark, target)) == 3
    assert normalized(read_current(spark, target).collect()) == \
        normalized(scores.prediction_counts(scored).collect())


def test_windowed_counts_match_batch(spark, sf001):
    got = jobs.windowed_prediction_counts(spark, sf001)
    scored = read_table(spark, sf001, FRAUD_SCORES)
    want = (scored.groupBy(F.window("scored_at", "1 hour"), "fraud_prediction").count()
                  .select(F.col("window.start"), F.col("window.end"), "fraud_prediction", "count"))
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.agg(F.sum("total")).first()[0] == scored.count()


def test_streaming_category_rate_matches_batch(spark, odd_dir):
    got = jobs.streaming_fraud_rate_by_category(spark, odd_dir)
    bronze = jobs.read_bronze(spark, odd_dir)
    want = bronze.groupBy("category").agg(
        F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1),
        100 * (F.count_if(F.col("is_fraud") == 1) / F.count(F.lit(1))))
    assert normalized(got.collect()) == normalized(want.collect())


def test_counter_removes_versions_by_age(spark, sf001):
    scored = read_table(spark, sf001, FRAUD_SCORES)
    folder = tempfile.mkdtemp(prefix="scores-")
    for i in range(4):
        _write_part(scored, folder, "fraud_scores", i, 4)
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    stream = counts.stream_table(spark, folder, scored.schema, max_files_per_trigger=1)
    q = counts.start_counter(spark, counts.prediction_count_stream(stream), lake.gold_dir("c"),
                             lake.checkpoint("c"), available_now=True, min_age=datetime.timedelta(0))
    q.awaitTermination()
    assert len(committed_versions(spark, lake.gold_dir("c"))) == 1
    assert normalized(read_current(spark, lake.gold_dir("c")).collect()) == \
        normalized(scores.prediction_counts(scored).collect())
