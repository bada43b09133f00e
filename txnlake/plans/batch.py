"""The daily batch: ingest, rebuild silver, rebuild the three gold marts.

Stages run in order in one session; an exception in a stage stops the later ones.  Silver
and the marts are replaced whole through new versions (``publish``), so a failed rebuild
leaves the previous version readable.  Silver is written once and the marts read it
back, instead of each mart recomputing the deduplication.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import utc_date
from txnlake.session import ensure_utc

from txnlake.operators import marts, refine
from txnlake.plans.gold_state import refresh_gold_marts_incrementally
from txnlake.schema import (
    BRONZE_TABLE, MART_AVG_BY_AGE_BAND, MART_COUNT_BY_MERCHANT, MART_FRAUD_RATE, SILVER_TABLE,
)
from txnlake.sources.lake import (
    Lake, committed_versions, current_version, publish, read_bronze, read_current,
)
from txnlake.streaming.ingest import ingest_new_files

MART_BUILDERS = {
    MART_AVG_BY_AGE_BAND: marts.avg_amount_by_age_band,
    MART_COUNT_BY_MERCHANT: marts.count_by_merchant,
    MART_FRAUD_RATE: marts.fraud_rate_by_category,
}

# The group column and the value column of each mart, for the long form.
MART_COLUMNS = {
    MART_AVG_BY_AGE_BAND: ("faixa_etaria", "valor_medio_transacoes"),
    MART_COUNT_BY_MERCHANT: ("comerciante", "total_transacoes"),
    MART_FRAUD_RATE: ("categoria", "taxa_fraude_percentual"),
}


def rebuild_silver(spark: SparkSession, lake: Lake) -> str:
    """Rebuild silver from all of bronze and publish it; returns the new version's path.

    Rows are sorted by transaction time within each output file (no extra shuffle), so
    the Parquet statistics of every row group cover a narrow span of time and a filter on
    ``data_transacao`` skips most of them.
    """
    silver = refine.silver_transactions(read_bronze(spark, lake)).sortWithinPartitions("data_transacao")
    return publish(spark, silver, lake.silver_dir, lake.fmt, at=lake.run_time)


def refresh_gold_marts(spark: SparkSession, lake: Lake, silver: DataFrame | None = None) -> dict[str, str]:
    """Rebuild each mart from silver and publish it whole; returns mart -> version path."""
    if silver is None:
        silver = read_current(spark, lake.silver_dir, lake.fmt)
    return {name: publish(spark, build(silver), lake.gold_dir(name), lake.fmt, at=lake.run_time)
            for name, build in MART_BUILDERS.items()}


def marts_long(spark: SparkSession, lake: Lake, back: int = 0) -> DataFrame:
    """The three marts as one long table: mart, group_value, measure; ``back`` picks an earlier
    version (1 for the one before the current)."""
    parts = []
    for name, (group_col, value_col) in MART_COLUMNS.items():
        mart = spark.read.format(lake.fmt).load(committed_versions(spark, lake.gold_dir(name))[-1 - back])
        parts.append(mart.select(F.lit(name).alias("mart"),
                                 F.col(group_col).cast("string").alias("group_value"),
                                 F.col(value_col).cast("double").alias("measure")))
    return reduce(DataFrame.unionByName, parts)


def mart_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every mart value in the version before the current one and in the current one: mart,
    group_value, before, after.  A value is NULL where its version lacks the group."""
    both = (marts_long(spark, lake, back=1).select("mart", "group_value", F.col("measure").alias("before"), F.lit(None).cast("double").alias("after"))
            .union(marts_long(spark, lake).select("mart", "group_value", F.lit(None).cast("double"), "measure")))
    # A group has one row in each version at most.
    return both.groupBy("mart", "group_value").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def table_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of bronze, silver and each mart, as one lazy table."""
    tables = [(BRONZE_TABLE, read_bronze(spark, lake)),
              (SILVER_TABLE, read_current(spark, lake.silver_dir, lake.fmt))]
    tables += [(name, read_current(spark, lake.gold_dir(name), lake.fmt)) for name in MART_BUILDERS]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_daily_batch(spark: SparkSession, lake: Lake, header: bool = True,
                    incremental: bool = False) -> DataFrame:
    """Ingest new landing files, bring silver up to date, rebuild the marts; then report
    row counts.

    By default silver is rebuilt from all of bronze and the marts from all of silver.
    With ``incremental`` (once a silver version exists) only bronze's newly committed rows
    are deduplicated against silver and appended, and the marts fold in only the new
    silver files (``plans.gold_state``): the same tables, without reading all history
    every day.
    A rerun with no new files ingests nothing and leaves the same silver and marts.
    """
    ingest_new_files(spark, lake, header=header)
    if incremental and committed_versions(spark, lake.silver_dir):
        start_silver_refresh(spark, lake).awaitTermination()
        refresh_gold_marts_incrementally(spark, lake)
    else:
        silver = spark.read.format(lake.fmt).load(rebuild_silver(spark, lake))
        refresh_gold_marts(spark, lake, silver)
    return table_row_counts(spark, lake)


def day_ranges(days: list) -> list[tuple]:
    """Merge calendar days into runs of consecutive days, as [first, last] pairs."""
    runs: list[list] = []
    for day in sorted(days):
        if runs and (day - runs[-1][1]).days == 1:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    return [tuple(r) for r in runs]


def time_filter(days: list, has_null: bool) -> Column | None:
    """A predicate on ``data_transacao`` selecting the given UTC days (and NULL times),
    written as ranges so Parquet row-group statistics can skip everything else."""
    cond = None
    for first, last in day_ranges(days):
        start = F.lit(datetime.datetime.combine(first, datetime.time())).cast("timestamp")
        stop = F.lit(datetime.datetime.combine(last + datetime.timedelta(days=1), datetime.time())).cast("timestamp")
        c = (F.col("data_transacao") >= start) & (F.col("data_transacao") < stop)
        cond = c if cond is None else cond | c
    if has_null:
        c = F.col("data_transacao").isNull()
        cond = c if cond is None else cond | c
    return cond


def refresh_silver(spark: SparkSession, lake: Lake, new_rows: DataFrame) -> None:
    """Append to the current silver only the new rows it lacks; existing rows stay as they are.

    A new row can only equal a silver row with the same transaction time, so silver is
    read only for the calendar days the new rows carry.  The day list is bounded by the
    calendar, not by the data, and is the only thing collected.
    """
    ensure_utc(spark)
    current = current_version(spark, lake.silver_dir, lake.fmt)
    silver = spark.read.format(lake.fmt).load(current)
    fresh = refine.silver_transactions(new_rows)
    days = fresh.select(utc_date(F.col("data_transacao")).alias("d")).distinct().collect()
    known = [r.d for r in days if r.d is not None]
    cond = time_filter(known, has_null=len(known) < len(days))
    if cond is None:
        return
    existing = silver.where(cond)
    keys = [c for c in fresh.columns if c not in ("idade", "faixa_etaria")]
    match = None
    for k in keys:
        c = fresh[k].eqNullSafe(existing[k])
        match = c if match is None else match & c
    added = fresh.join(existing.select(*keys), match, "left_anti").sortWithinPartitions("data_transacao")
    added.write.format(lake.fmt).mode("append").save(current)


def start_silver_refresh(spark: SparkSession, lake: Lake, available_now: bool = True):
    """Keep silver current by streaming bronze's newly committed rows into it.

    Each micro-batch appends only rows silver lacks, so a replayed batch adds nothing.
    """
    from txnlake.schema import BRONZE_SCHEMA
    bronze = spark.readStream.schema(BRONZE_SCHEMA).format(lake.fmt).load(lake.bronze_dir)

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_silver(batch.sparkSession, lake, batch)

    writer = (bronze.writeStream.option("checkpointLocation", lake.checkpoint("silver_refresh"))
                    .foreachBatch(refresh_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
