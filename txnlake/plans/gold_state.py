"""Incremental gold marts: mergeable partial sums kept next to the marts.

The three marts are all functions of per-group sums -- rows, amounts and their count,
frauds -- and sums merge by addition.  The state table holds, per (mart, group), those
sums over every silver file folded in so far, plus one row per folded file and the silver
version it belongs to, all published together as one version (so they never disagree).

A refresh finds silver's current files from the file-name metadata column (on the
executors), aggregates only the files the state has not folded in, adds the result to the state in
one aggregate, publishes the new state and derives the marts from it.  A crash between
steps only means the next refresh folds in what is missing; a full silver rebuild starts
a new silver version and the state is rebuilt from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import fraud_count, rate_percent
from txnlake.schema import MART_AVG_BY_AGE_BAND, MART_COUNT_BY_MERCHANT, MART_FRAUD_RATE
from txnlake.sources.lake import Lake, committed_versions, current_version, publish, read_current

STATE_TABLE = "mart_state"
GROUP_KIND, FILE_KIND = "group", "file"

# The silver column each mart groups by.
MART_GROUPS = {
    MART_AVG_BY_AGE_BAND: "faixa_etaria",
    MART_COUNT_BY_MERCHANT: "comerciante",
    MART_FRAUD_RATE: "categoria",
}

STATE_SCHEMA = ("kind STRING, silver_version STRING, file STRING, mart STRING, group_value STRING, "
                "rows BIGINT, amount_sum DOUBLE, amount_count BIGINT, frauds BIGINT")


def partial_sums(silver_rows: DataFrame) -> DataFrame:
    """Per (mart, group) sums of silver rows, in one scan and one aggregate: every row is
    expanded into one (mart, group) entry per mart before the partial aggregation."""
    entries = F.array(*[F.struct(F.lit(m).alias("mart"), F.col(c).cast("string").alias("group_value"))
                        for m, c in MART_GROUPS.items()])
    expanded = silver_rows.select(F.explode(entries).alias("_e"), "valor", "fraude") \
                          .select("_e.mart", "_e.group_value", "valor", "fraude")
    return expanded.groupBy("mart", "group_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("valor").alias("amount_sum"),
        F.count("valor").alias("amount_count"),
        fraud_count(F.col("fraude")).alias("frauds"))


def marts_from_state(groups: DataFrame) -> dict[str, DataFrame]:
    """The three marts, with their own columns, derived from the merged sums."""
    def of(mart):
        return groups.where(F.col("mart") == mart)
    return {
        MART_AVG_BY_AGE_BAND: of(MART_AVG_BY_AGE_BAND).select(
            F.col("group_value").alias("faixa_etaria"),
            F.try_divide(F.col("amount_sum"), F.col("amount_count")).cast("double").alias("valor_medio_transacoes")),
        MART_COUNT_BY_MERCHANT: of(MART_COUNT_BY_MERCHANT).select(
            F.col("group_value").alias("comerciante"), F.col("rows").alias("total_transacoes")),
        MART_FRAUD_RATE: of(MART_FRAUD_RATE).select(
            F.col("group_value").alias("categoria"),
            rate_percent(F.col("frauds"), F.col("rows")).alias("taxa_fraude_percentual")),
    }


def refresh_gold_marts_incrementally(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """Fold silver files not yet in the state into it, publish state and marts."""
    silver_version = current_version(spark, lake.silver_dir, lake.fmt)
    silver = spark.read.format(lake.fmt).load(silver_version)
    # the file set is computed on the executors from the file-name metadata column; no data
    # columns are read for it.  It comes from the same DataFrame as the folded rows, whose
    # file listing is fixed when the table is loaded, so the files the state records are
    # exactly the files it folded in, even if silver grows meanwhile.
    files_df = silver.select(F.col("_metadata.file_path").alias("file")).distinct()
    state_dir = lake.gold_dir(STATE_TABLE)
    state = None
    if committed_versions(spark, state_dir):
        candidate = read_current(spark, state_dir, lake.fmt)
        known = candidate.select("silver_version").limit(1).collect()
        if known and known[0].silver_version == silver_version:
            state = candidate
    if state is None:
        # a new silver version: fold in all of it
        base = spark.createDataFrame([], STATE_SCHEMA)
        delta = partial_sums(silver)
    else:
        seen = state.where(F.col("kind") == FILE_KIND).select("file")
        # only this refresh's new files come to the driver
        new_files = [r.file for r in files_df.join(seen, "file", "left_anti").collect()]
        marts_exist = all(committed_versions(spark, lake.gold_dir(m)) for m in MART_GROUPS)
        if not new_files and marts_exist:
            # nothing new in silver: state and marts stay as published
            return {m: current_version(spark, lake.gold_dir(m), lake.fmt) for m in MART_GROUPS}
        base = state.where(F.col("kind") == GROUP_KIND)
        delta = partial_sums(spark.read.format(lake.fmt).load(new_files)) if new_files else None
    merged = base.select("mart", "group_value", "rows", "amount_sum", "amount_count", "frauds")
    if delta is not None:
        merged = merged.unionByName(delta)
    groups = merged.groupBy("mart", "group_value").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_count").cast("bigint").alias("amount_count"), F.sum("frauds").cast("bigint").alias("frauds"))
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             [("mart", "string"), ("group_value", "string"), ("rows", "bigint"),
              ("amount_sum", "double"), ("amount_count", "bigint"), ("frauds", "bigint")]]
    new_state = (groups.select(F.lit(GROUP_KIND).alias("kind"), F.lit(silver_version).alias("silver_version"),
                               F.lit(None).cast("string").alias("file"), "mart", "group_value", "rows",
                               "amount_sum", "amount_count", "frauds")
                       .unionByName(files_df.select(F.lit(FILE_KIND).alias("kind"),
                                                    F.lit(silver_version).alias("silver_version"), "file", *nulls)))
    state_path = publish(spark, new_state, state_dir, lake.fmt)
    stored = spark.read.format(lake.fmt).load(state_path).where(F.col("kind") == GROUP_KIND)
    return {name: publish(spark, mart, lake.gold_dir(name), lake.fmt)
            for name, mart in marts_from_state(stored).items()}
