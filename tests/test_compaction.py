"""Compacted silver: files in time order, also where one task writes several of them."""

import tempfile

from pyspark.sql import functions as F

from txnlake.plans.compaction import compact_silver, with_file_number
from txnlake.sources.lake import Lake, folder_bytes, publish


def test_small_files_in_time_order(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    # Made-up times, in no order, with repeats and NULLs.
    silver = spark.range(3000).select("id", F.timestamp_seconds(F.when(F.col("id") % 50 > 0, F.col("id") * 7919 % 2503)).alias("data_transacao"))
    before = publish(spark, silver, lake.silver_dir)
    after = spark.read.parquet(compact_silver(spark, lake, folder_bytes(spark, before) // 40))
    rows = with_file_number(after).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    files = {}
    for r in rows:
        files.setdefault(r.file_no, []).append(r.data_transacao.timestamp() if r.data_transacao else -1)
    assert sorted(files) == list(range(1, len(files) + 1)) and len(files) >= 40
    assert all(max(files[i]) <= min(files[i + 1]) for i in range(1, len(files)))
    # Few tasks wrote them.
    assert len({f.rsplit("/", 1)[-1].split("-")[1] for f in after.inputFiles()}) <= spark.sparkContext.defaultParallelism


def test_numbering_files_moves_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="table-") + "/rows"
    spark.range(100).write.parquet(folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = with_file_number(spark.read.parquet(folder))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
