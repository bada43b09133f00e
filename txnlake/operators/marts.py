"""Aggregates over silver: the three gold marts, the dashboard's views and further reports.

Every grouped aggregate here plans as a partial hash aggregate before the shuffle and a
final one after it, so a merchant, card or category that holds a large share of the rows
is reduced on the map side and reaches its reducer as one partial row per task.
Distinct counts use a two-level aggregate (group, value) then (group), which has the same
property.  Grouping keys compare exactly: case and space variants are separate groups,
and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions import distance_band, fraud_count, is_header_row, month_start, rate_percent, utc_date
from txnlake.operators.features import SILVER_FEATURES_SQL_SELECT, with_silver_features
from txnlake.operators.refine import SILVER_TRANSACTIONS_SQL
from txnlake.schema import TRANSACTION_COLUMNS
from txnlake.session import reliable_checkpoint

TOP_K = 10
# Size of the sketches that count distinct cards: 2^14 places, a standard error of 0.8%.
CARD_SKETCH_LOG2 = 14
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def fraud_rate_by(df: DataFrame, *keys, label: str = "fraude") -> DataFrame:
    """Rows, fraud rows and the fraud rate in percent per group of ``keys``."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("transacoes"), fraud_count(F.col(label)).alias("fraudes"))
              .withColumn("taxa_fraude_percentual",
                          rate_percent(F.col("fraudes"), F.col("transacoes"))))


LEVEL_COLUMNS = ["faixa_etaria", "time_category", "categoria", "estado"]


def fraud_rate_all_levels(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate for every combination of age band, day part, category and
    state, with all subtotals; ``grouped_by`` names the columns that a row's level uses.

    Silver is reduced to one row per full combination first, and only those rows are multiplied
    into the 16 levels.
    """
    full = fraud_rate_by(with_silver_features(silver), *LEVEL_COLUMNS)
    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVEL_COLUMNS]
    return (full.cube(*LEVEL_COLUMNS)
                .agg(F.concat_ws(",", *used).alias("grouped_by"), F.sum("transacoes").alias("transacoes"), F.sum("fraudes").alias("fraudes"))
                .select("grouped_by", *LEVEL_COLUMNS, "transacoes", "fraudes",
                        rate_percent(F.col("fraudes"), F.col("transacoes")).alias("taxa_fraude_percentual")))


# --- the three gold marts ------------------------------------------------------------

def avg_amount_by_age_band(silver: DataFrame) -> DataFrame:
    """Mean amount per age band; NULL amounts are ignored, an all-NULL band gives NULL."""
    return silver.groupBy("faixa_etaria").agg(F.avg("valor").alias("valor_medio_transacoes"))


def count_by_merchant(silver: DataFrame) -> DataFrame:
    """Silver rows per merchant."""
    return silver.groupBy("comerciante").agg(F.count(F.lit(1)).alias("total_transacoes"))


def fraud_count_by_category(silver: DataFrame) -> DataFrame:
    """Rows labelled exactly 1 per category: the numerator of the fraud rate."""
    return silver.groupBy("categoria").agg(fraud_count(F.col("fraude")).alias("fraudes"))


def fraud_rate_by_category(silver: DataFrame) -> DataFrame:
    """Percentage of each category's rows labelled fraud; other labels stay in the denominator."""
    return silver.groupBy("categoria").agg(
        rate_percent(fraud_count(F.col("fraude")), F.count(F.lit(1))).alias("taxa_fraude_percentual"))


# --- dashboard views -------------------------------------------------------------------

def fraud_rate_share(rates: DataFrame, materialize: bool = True) -> DataFrame:
    """Each category's rate over the sum of all rates, as the pie chart shows it.

    The total is one number, so it is computed once and divides every rate as a literal:
    no join at all.  ``rates`` is read twice (total and rows); with ``materialize`` its
    rows (one per category) are written once first, so a rate table computed from silver
    does not rebuild silver.  Pass ``False`` for a stored table.  A zero total gives NULL
    shares.
    """
    if materialize:
        rates = reliable_checkpoint(rates)
    total = rates.agg(F.sum("taxa_fraude_percentual")).first()[0]
    share = F.try_divide(F.col("taxa_fraude_percentual"), F.lit(total).cast("double"))
    return rates.select("categoria", "taxa_fraude_percentual", share.alias("share"))


def top_merchants(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` merchants with most transactions; ties go to the merchant name, NULL last.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k, not a global sort.
    """
    return counts.orderBy(F.desc("total_transacoes"), F.asc_nulls_last("comerciante")).limit(k)


# --- further reports over silver ---------------------------------------------------------

def fraud_rate_by_age_band(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per age band."""
    return fraud_rate_by(silver, "faixa_etaria")


def fraud_rate_by_day_part(silver: DataFrame) -> DataFrame:
    """Fraud rate by the scoring path's day part (UTC hour of ``unix_time``)."""
    return fraud_rate_by(with_silver_features(silver), "time_category")


def fraud_rate_by_category_day_part(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per category and scoring day part."""
    return fraud_rate_by(with_silver_features(silver), "categoria", "time_category")


def fraud_rate_by_state(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per holder state."""
    return fraud_rate_by(silver, "estado")


def merchant_fraud_rate(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per merchant."""
    return fraud_rate_by(silver, "comerciante")


def top_fraud_merchants(merchant_rates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` merchants with most frauds, then most rows, then by name with NULL last."""
    return merchant_rates.orderBy(F.desc("fraudes"), F.desc("transacoes"),
                                  F.asc_nulls_last("comerciante")).limit(k)


def hourly_fraud_profile(silver: DataFrame) -> DataFrame:
    """Fraud rate by UTC hour of ``unix_time``; a NULL hour is its own group."""
    return fraud_rate_by(with_silver_features(silver), "hour")


def distance_band_fraud_rate(silver: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per holder-to-merchant distance band."""
    banded = with_silver_features(silver).withColumn(
        "distance_band", distance_band(F.col("distancia_cliente_comerciante")))
    return fraud_rate_by(banded, "distance_band")


def amount_stats_by_category(silver: DataFrame) -> DataFrame:
    """Row count and amount statistics per category; refunds count as they are."""
    return silver.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("transacoes"),
        F.count("valor").alias("amounts"),
        F.sum("valor").alias("total"),
        F.avg("valor").alias("mean"),
        F.min("valor").alias("min_amount"),
        F.max("valor").alias("max_amount"),
    )


def monthly_fraud_trend(silver: DataFrame) -> DataFrame:
    """Rows, frauds, fraud rate and amount per calendar month of the transaction."""
    by_month = silver.withColumn("month", month_start(F.col("data_transacao")))
    return (by_month.groupBy("month")
                    .agg(F.count(F.lit(1)).alias("transacoes"),
                         fraud_count(F.col("fraude")).alias("fraudes"),
                         F.sum("valor").alias("total_amount"))
                    .select("month", "transacoes", "fraudes",
                            rate_percent(F.col("fraudes"), F.col("transacoes")).alias("taxa_fraude_percentual"),
                            "total_amount"))


def daily_transaction_volume(silver: DataFrame) -> DataFrame:
    """Rows, amount and frauds per calendar day of the transaction."""
    by_day = silver.withColumn("day", utc_date(F.col("data_transacao")))
    return by_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("transacoes"),
        F.sum("valor").alias("total_amount"),
        fraud_count(F.col("fraude")).alias("fraudes"),
    )


def card_activity_summary(silver: DataFrame) -> DataFrame:
    """Per card: rows, amount, first and last use, frauds and distinct merchants."""
    return silver.groupBy("numero_cartao").agg(
        F.count(F.lit(1)).alias("transacoes"),
        F.sum("valor").alias("total_amount"),
        F.min("data_transacao").alias("first_time"),
        F.max("data_transacao").alias("last_time"),
        fraud_count(F.col("fraude")).alias("fraudes"),
        F.count_distinct("comerciante").alias("merchants"),
    )


def card_sketch(card: Column) -> Column:
    """A sketch of the distinct non-NULL cards of a group; sketches of groups can be merged."""
    return F.hll_sketch_agg(card, F.lit(CARD_SKETCH_LOG2))


def cards_in(sketch: Column) -> Column:
    """Estimated number of distinct cards in a sketch."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_distinct_cards_per_merchant(silver: DataFrame) -> DataFrame:
    """Exact rows and an estimate of distinct cards per merchant, in one pass.

    A sketch has a bounded size and is merged across partitions, so a merchant with a third of
    all rows costs no more than another.  While it holds few cards it keeps them all, so small
    counts come out exact.
    """
    return silver.groupBy("comerciante").agg(F.count(F.lit(1)).alias("transacoes"),
                                             cards_in(card_sketch(F.col("numero_cartao"))).alias("cards_estimate"))


def approx_amount_quantiles_by_category(silver: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of the non-NULL amounts per category.

    ``percentile_approx`` returns an amount of the category itself, within
    ``rows / accuracy`` ranks of the exact position; small categories come out exact.
    """
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], accuracy)
    return (silver.where(F.col("valor").isNotNull())
                  .groupBy("categoria")
                  .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
                  .select("categoria", "amounts", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def speed_vs_batch_reconciliation(bronze: DataFrame) -> DataFrame:
    """Rows per category as the scoring path sees them (no header rows, repeats kept)
    against the rows silver keeps.

    One scan and one distinct-row aggregate carrying each row's count: whether a row is
    a header line depends only on its transaction columns, so the copies of a distinct row
    are all header or all data.  Summing the counts of data rows gives the speed path's
    rows; counting distinct rows gives silver's.
    """
    distinct_rows = (bronze.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                           .withColumn("_header", is_header_row()))
    return (distinct_rows.groupBy("category")
                         .agg(F.sum(F.when(~F.col("_header"), F.col("_n")).otherwise(0)).cast("bigint")
                              .alias("speed_rows"),
                              F.count(F.lit(1)).alias("silver_rows"))
                         .withColumn("extra_rows", F.col("speed_rows") - F.col("silver_rows")))


__all__ = [
    "amount_stats_by_category", "approx_amount_quantiles_by_category",
    "approx_distinct_cards_per_merchant", "avg_amount_by_age_band", "card_activity_summary",
    "count_by_merchant", "daily_transaction_volume", "distance_band_fraud_rate",
    "fraud_count_by_category", "fraud_rate_by", "fraud_rate_by_age_band",
    "fraud_rate_by_category", "fraud_rate_by_category_day_part", "fraud_rate_by_day_part",
    "fraud_rate_by_state", "fraud_rate_share", "hourly_fraud_profile", "merchant_fraud_rate",
    "monthly_fraud_trend", "speed_vs_batch_reconciliation", "top_fraud_merchants",
    "top_merchants",
]


# --- SQL statements of the same results, for DuckDB over ``card_txns`` -----------------

_WITH_SILVER = f"WITH silver AS ({SILVER_TRANSACTIONS_SQL})"
_WITH_SILVER_FEATURES = f"{_WITH_SILVER}, silver_f AS ({SILVER_FEATURES_SQL_SELECT})"
# Silver with the scoring features, as the CTE ``silver_f``, for other reports' SQL.
WITH_SILVER_FEATURES_SQL = _WITH_SILVER_FEATURES
_RATE_COLUMNS = """count(*) AS transacoes, count(*) FILTER (WHERE fraude = 1) AS fraudes,
       100 * (count(*) FILTER (WHERE fraude = 1) / count(*)) AS taxa_fraude_percentual"""

AVG_AMOUNT_BY_AGE_BAND_SQL = f"""{_WITH_SILVER}
SELECT faixa_etaria, avg(valor) AS valor_medio_transacoes FROM silver GROUP BY faixa_etaria"""

COUNT_BY_MERCHANT_SQL = f"""{_WITH_SILVER}
SELECT comerciante, count(*) AS total_transacoes FROM silver GROUP BY comerciante"""

FRAUD_COUNT_BY_CATEGORY_SQL = f"""{_WITH_SILVER}
SELECT categoria, count(*) FILTER (WHERE fraude = 1) AS fraudes FROM silver GROUP BY categoria"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""{_WITH_SILVER}
SELECT categoria, 100 * (count(*) FILTER (WHERE fraude = 1) / count(*)) AS taxa_fraude_percentual
FROM silver GROUP BY categoria"""

FRAUD_RATE_SHARE_SQL = f"""{_WITH_SILVER}, r AS (
  SELECT categoria, 100 * (count(*) FILTER (WHERE fraude = 1) / count(*)) AS taxa_fraude_percentual
  FROM silver GROUP BY categoria)
SELECT categoria, taxa_fraude_percentual,
       taxa_fraude_percentual / nullif((SELECT sum(taxa_fraude_percentual) FROM r), 0) AS share
FROM r"""

TOP_MERCHANTS_SQL = f"""{_WITH_SILVER}
SELECT comerciante, count(*) AS total_transacoes FROM silver GROUP BY comerciante
ORDER BY total_transacoes DESC, comerciante ASC NULLS LAST LIMIT 10"""

FRAUD_RATE_BY_AGE_BAND_SQL = f"""{_WITH_SILVER}
SELECT faixa_etaria, {_RATE_COLUMNS} FROM silver GROUP BY faixa_etaria"""

FRAUD_RATE_BY_DAY_PART_SQL = f"""{_WITH_SILVER_FEATURES}
SELECT time_category, {_RATE_COLUMNS} FROM silver_f GROUP BY time_category"""

FRAUD_RATE_BY_CATEGORY_DAY_PART_SQL = f"""{_WITH_SILVER_FEATURES}
SELECT categoria, time_category, {_RATE_COLUMNS} FROM silver_f GROUP BY categoria, time_category"""

FRAUD_RATE_BY_STATE_SQL = f"""{_WITH_SILVER}
SELECT estado, {_RATE_COLUMNS} FROM silver GROUP BY estado"""

MERCHANT_FRAUD_RATE_SQL = f"""{_WITH_SILVER}
SELECT comerciante, {_RATE_COLUMNS} FROM silver GROUP BY comerciante"""

TOP_FRAUD_MERCHANTS_SQL = f"""{_WITH_SILVER}
SELECT comerciante, {_RATE_COLUMNS} FROM silver GROUP BY comerciante
ORDER BY fraudes DESC, transacoes DESC, comerciante ASC NULLS LAST LIMIT 10"""

HOURLY_FRAUD_PROFILE_SQL = f"""{_WITH_SILVER_FEATURES}
SELECT hour, {_RATE_COLUMNS} FROM silver_f GROUP BY hour"""

DISTANCE_BAND_FRAUD_RATE_SQL = f"""{_WITH_SILVER_FEATURES}
SELECT distance_band, {_RATE_COLUMNS}
FROM (SELECT *, CASE WHEN distancia_cliente_comerciante IS NULL THEN 'unknown'
                     WHEN distancia_cliente_comerciante < 0.5 THEN '<0.5'
                     WHEN distancia_cliente_comerciante < 1 THEN '0.5-1'
                     WHEN distancia_cliente_comerciante < 2 THEN '1-2' ELSE '2+' END AS distance_band
      FROM silver_f) b
GROUP BY distance_band"""

AMOUNT_STATS_BY_CATEGORY_SQL = f"""{_WITH_SILVER}
SELECT categoria, count(*) AS transacoes, count(valor) AS amounts, sum(valor) AS total,
       avg(valor) AS mean, min(valor) AS min_amount, max(valor) AS max_amount
FROM silver GROUP BY categoria"""

MONTHLY_FRAUD_TREND_SQL = f"""{_WITH_SILVER}
SELECT month, {_RATE_COLUMNS}, sum(valor) AS total_amount
FROM (SELECT *, CAST(date_trunc('month', DATE '1970-01-01'
                 + CAST(floor(epoch(data_transacao) / 86400) AS INTEGER)) AS DATE) AS month
      FROM silver) m
GROUP BY month"""

DAILY_TRANSACTION_VOLUME_SQL = f"""{_WITH_SILVER}
SELECT day, count(*) AS transacoes, sum(valor) AS total_amount,
       count(*) FILTER (WHERE fraude = 1) AS fraudes
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(data_transacao) / 86400) AS INTEGER) AS day
      FROM silver) d
GROUP BY day"""

CARD_ACTIVITY_SUMMARY_SQL = f"""{_WITH_SILVER}
SELECT numero_cartao, count(*) AS transacoes, sum(valor) AS total_amount,
       min(data_transacao) AS first_time, max(data_transacao) AS last_time,
       count(*) FILTER (WHERE fraude = 1) AS fraudes, count(DISTINCT comerciante) AS merchants
FROM silver GROUP BY numero_cartao"""

SPEED_VS_BATCH_RECONCILIATION_SQL = f"""{_WITH_SILVER}, speed AS (
  SELECT category, count(*) AS speed_rows FROM card_txns
  WHERE NOT (cc_num IS NOT DISTINCT FROM 'cc_num' AND merchant IS NOT DISTINCT FROM 'merchant'
    AND category IS NOT DISTINCT FROM 'category' AND "first" IS NOT DISTINCT FROM 'first'
    AND "last" IS NOT DISTINCT FROM 'last' AND gender IS NOT DISTINCT FROM 'gender'
    AND street IS NOT DISTINCT FROM 'street' AND city IS NOT DISTINCT FROM 'city'
    AND state IS NOT DISTINCT FROM 'state' AND zip IS NOT DISTINCT FROM 'zip'
    AND job IS NOT DISTINCT FROM 'job' AND trans_num IS NOT DISTINCT FROM 'trans_num'
    AND merch_zipcode IS NOT DISTINCT FROM 'merch_zipcode' AND "Unnamed" IS NULL
    AND trans_date_trans_time IS NULL AND amt IS NULL AND lat IS NULL AND "long" IS NULL
    AND city_pop IS NULL AND dob IS NULL AND unix_time IS NULL AND merch_lat IS NULL
    AND merch_long IS NULL AND is_fraud IS NULL)
  GROUP BY category
), batch AS (SELECT categoria AS category, count(*) AS silver_rows FROM silver GROUP BY categoria)
SELECT coalesce(s.category, b.category) AS category, coalesce(speed_rows, 0) AS speed_rows,
       coalesce(silver_rows, 0) AS silver_rows,
       coalesce(speed_rows, 0) - coalesce(silver_rows, 0) AS extra_rows
FROM speed s FULL OUTER JOIN batch b ON s.category IS NOT DISTINCT FROM b.category"""

FRAUD_RATE_ALL_LEVELS_SQL = f"""
{WITH_SILVER_FEATURES_SQL}
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in LEVEL_COLUMNS)}) AS grouped_by,
       {", ".join(LEVEL_COLUMNS)}, count(*) AS transacoes, count(*) FILTER (WHERE fraude = 1) AS fraudes,
       100 * (count(*) FILTER (WHERE fraude = 1) / count(*)) AS taxa_fraude_percentual
FROM silver_f GROUP BY CUBE ({", ".join(LEVEL_COLUMNS)})"""
