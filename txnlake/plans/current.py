"""Keeps the table of current transactions up to date as bronze grows.

Two tables are stored: the first delivery of every version, which is what later deliveries have
to be held against, and the current rows.  Rows stored before ingest began are read once, together
with the first ingested ones; after that, a stream over bronze brings only what has been ingested since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.current import latest_versions, transaction_versions
from txnlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from txnlake.session import ensure_utc
from txnlake.sources.lake import Lake, committed_versions, has_sink_log, path_exists, publish, read_current

CURRENT_TABLE = "current_transactions"
VERSIONS_TABLE = "transaction_versions"


def merge_transactions(spark: SparkSession, lake: Lake, new_rows: DataFrame) -> None:
    """Merge bronze rows into the stored versions and publish the current rows anew.

    Merging the same rows again gives the same tables, so a repeated micro-batch does no harm.
    The versions are published first; if the run stops there, the next merge catches up.
    """
    if committed_versions(spark, lake.silver_table(VERSIONS_TABLE)):
        stored = read_current(spark, lake.silver_table(VERSIONS_TABLE), lake.fmt)
        new_rows = new_rows.union(stored.select(*BRONZE_COLUMNS))
    stored = publish(spark, transaction_versions(new_rows), lake.silver_table(VERSIONS_TABLE), lake.fmt)
    publish(spark, latest_versions(spark.read.format(lake.fmt).load(stored)), lake.silver_table(CURRENT_TABLE), lake.fmt)


def refresh_current_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bring the current transactions up to date with bronze and return them.

    With nothing new in bronze no table is written.
    """
    ensure_utc(spark)

    def started() -> bool:
        return bool(committed_versions(spark, lake.silver_table(CURRENT_TABLE)))

    def earlier(spark: SparkSession) -> DataFrame:
        rows = (spark.read.format(lake.fmt).load(lake.bronze_history_dir) if path_exists(spark, lake.bronze_history_dir)
                else spark.createDataFrame([], BRONZE_SCHEMA))
        return rows.select(*BRONZE_COLUMNS)

    def merge(batch: DataFrame, _: int) -> None:
        rows = batch.select(*BRONZE_COLUMNS)
        merge_transactions(batch.sparkSession, lake, rows if started() else rows.union(earlier(batch.sparkSession)))

    if has_sink_log(spark, lake.bronze_dir):
        bronze = spark.readStream.schema(BRONZE_SCHEMA).format(lake.fmt).load(lake.bronze_dir)
        (bronze.writeStream.option("checkpointLocation", lake.checkpoint(CURRENT_TABLE)).trigger(availableNow=True)
               .foreachBatch(merge).start().awaitTermination())
    if not started():
        merge_transactions(spark, lake, earlier(spark))
    return read_current(spark, lake.silver_table(CURRENT_TABLE), lake.fmt)
