"""Fraud analytics beyond the marts: card velocity, distance outliers, chargeback latency
and model drift.

All are aggregates that reduce on the map side; none orders a card's or merchant's rows
in one task, so a card or merchant holding a large share of the rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions import count_where, fraud_flag
from txnlake.operators.features import with_silver_features
from txnlake.operators.refine import SILVER_TRANSACTIONS_SQL
from txnlake.operators.quality import file_date
from txnlake.operators.scores import transaction_labels
from txnlake.session import reliable_checkpoint

VELOCITY_WINDOW = "1 hour"
VELOCITY_SLIDE = "15 minutes"
VELOCITY_MAX_TRANSACTIONS = 10
VELOCITY_MAX_AMOUNT = 2000.0
OUTLIER_RATIO = 5.0
OUTLIER_MIN_DISTANCE = 1.0
MEDIAN_ACCURACY = 10_000


def card_velocity_alerts(silver: DataFrame, window: str = VELOCITY_WINDOW, slide: str = VELOCITY_SLIDE,
                         max_transactions: int = VELOCITY_MAX_TRANSACTIONS,
                         max_amount: float = VELOCITY_MAX_AMOUNT) -> DataFrame:
    """Sliding windows of true UTC time (``unix_time``) in which a card made more than
    ``max_transactions`` transactions or spent more than ``max_amount``.

    A sliding-window group-by: each row joins the few windows that cover it and the
    counts are partial-aggregated, so a very active card is no harder than another.
    """
    timed = silver.where(F.col("numero_cartao").isNotNull() & F.col("unix_time").isNotNull()) \
                  .withColumn("_t", F.timestamp_seconds(F.col("unix_time")))
    per_window = (timed.groupBy("numero_cartao", F.window("_t", window, slide).alias("w"))
                       .agg(F.count(F.lit(1)).alias("transacoes"),
                            F.sum("valor").alias("total_amount"),
                            count_where(fraud_flag(F.col("fraude"))).alias("fraudes")))
    return (per_window.where((F.col("transacoes") > max_transactions)
                             | (F.col("total_amount") > max_amount))
                      .select("numero_cartao", F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "transacoes", "total_amount", "fraudes"))


def merchant_distance_outliers(silver: DataFrame, ratio: float = OUTLIER_RATIO,
                               min_distance: float = OUTLIER_MIN_DISTANCE) -> DataFrame:
    """Transactions whose holder-to-merchant distance is more than ``ratio`` times the
    merchant's approximate median distance and at least ``min_distance`` degrees.

    The medians are one row per merchant (a mergeable quantile sketch); joining them back
    lets adaptive execution broadcast them when small or split a hot merchant's partition.
    """
    featured = with_silver_features(silver).where(
        F.col("comerciante").isNotNull() & F.col("distancia_cliente_comerciante").isNotNull()) \
        .select("comerciante", "id_transacao", "data_transacao", "fraude", "distancia_cliente_comerciante")
    # the medians and the rows both read these columns; compute them once
    featured = reliable_checkpoint(featured)
    medians = featured.groupBy("comerciante").agg(
        F.percentile_approx("distancia_cliente_comerciante", 0.5, MEDIAN_ACCURACY).alias("median_distance"))
    far = F.col("distancia_cliente_comerciante") > F.greatest(F.lit(ratio) * F.col("median_distance"),
                                                              F.lit(min_distance))
    return (featured.join(medians, "comerciante").where(far)
                    .select("comerciante", "id_transacao", "data_transacao", "fraude",
                            "distancia_cliente_comerciante", "median_distance"))


def chargeback_latency(bronze: DataFrame) -> DataFrame:
    """Transactions first delivered as not fraud and later relabelled fraud: the landing
    dates of the first clean and the first fraud label, and the delay in days."""
    dated = (bronze.where(F.col("trans_num").isNotNull() & F.col("is_fraud").isin(0, 1))
                   .withColumn("_date", file_date(F.col("source_file")))
                   .where(F.col("_date").isNotNull()))
    per_txn = dated.groupBy("trans_num").agg(
        F.min(F.when(F.col("is_fraud") == 0, F.col("_date"))).alias("first_clean_date"),
        F.min(F.when(F.col("is_fraud") == 1, F.col("_date"))).alias("first_fraud_date"))
    return (per_txn.where(F.col("first_fraud_date") > F.col("first_clean_date"))
                   .withColumn("latency_days",
                               F.datediff("first_fraud_date", "first_clean_date").cast("int")))


def model_drift_by_month(scores: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per model version and month of scoring: distinct scores, the predicted fraud rate,
    and the fraud rate of the labelled transactions among them.

    Scores are reduced to counts per (model, month, transaction, prediction) before the
    label join, so a transaction scored very often joins as a few rows.
    """
    per_score = (scores.groupBy("score_id")
                       .agg(F.first("model_version").alias("model_version"),
                            F.first("trans_num").alias("trans_num"),
                            F.first("scored_at").alias("scored_at"),
                            F.first("fraud_prediction").alias("fraud_prediction")))
    reduced = (per_score.withColumn("month", F.trunc(F.to_date("scored_at"), "month"))
                        .groupBy("model_version", "month", "trans_num", "fraud_prediction")
                        .agg(F.count(F.lit(1)).alias("_n")))
    labelled = reduced.join(transaction_labels(bronze), "trans_num", "left")
    agg = labelled.groupBy("model_version", "month").agg(
        F.sum("_n").cast("bigint").alias("scores"),
        F.sum(F.when(F.col("fraud_prediction") == 1.0, F.col("_n")).otherwise(0)).cast("bigint").alias("_pred"),
        F.sum(F.when(F.col("fraud_prediction").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("_scored"),
        F.sum(F.when(F.col("label") == 1, F.col("_n")).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col("label").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("labelled"))
    return agg.select("model_version", "month", "scores",
                      F.try_divide(F.lit(100.0) * F.col("_pred"), F.col("_scored")).alias("predicted_fraud_rate"),
                      "labelled",
                      F.try_divide(F.lit(100.0) * F.col("_pos"), F.col("labelled")).alias("labelled_fraud_rate"))


# --- SQL statements of the same results, for DuckDB ---------------------------------------

CHARGEBACK_LATENCY_SQL = """
WITH d AS (
  SELECT trans_num, is_fraud,
         TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS day
  FROM card_txns WHERE trans_num IS NOT NULL AND is_fraud IN (0, 1)),
t AS (
  SELECT trans_num, min(day) FILTER (WHERE is_fraud = 0) AS first_clean_date,
         min(day) FILTER (WHERE is_fraud = 1) AS first_fraud_date
  FROM d WHERE day IS NOT NULL GROUP BY trans_num)
SELECT trans_num, first_clean_date, first_fraud_date,
       CAST(first_fraud_date - first_clean_date AS INTEGER) AS latency_days
FROM t WHERE first_fraud_date > first_clean_date"""

MODEL_DRIFT_BY_MONTH_SQL = """
WITH l AS (
  SELECT trans_num,
         CAST(CASE WHEN bool_or(is_fraud = 1) THEN 1 WHEN bool_or(is_fraud = 0) THEN 0 END AS INTEGER) AS label
  FROM card_txns WHERE trans_num IS NOT NULL GROUP BY trans_num),
s AS (SELECT DISTINCT score_id, model_version, trans_num, fraud_prediction,
             CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month
      FROM fraud_scores)
SELECT model_version, month, count(*) AS scores,
       100.0 * count(*) FILTER (WHERE fraud_prediction = 1.0)
         / nullif(count(*) FILTER (WHERE fraud_prediction IS NOT NULL), 0) AS predicted_fraud_rate,
       count(*) FILTER (WHERE label IS NOT NULL) AS labelled,
       100.0 * count(*) FILTER (WHERE label = 1)
         / nullif(count(*) FILTER (WHERE label IS NOT NULL), 0) AS labelled_fraud_rate
FROM s LEFT JOIN l ON s.trans_num = l.trans_num
GROUP BY model_version, month"""


# --- impossible travel between consecutive transactions of a card --------------------------

TRAVEL_MAX_KMH = 900.0
TRAVEL_MIN_KM = 500.0
EARTH_RADIUS_KM = 6371.0
HOUR = 3600


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlam = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def consecutive_pairs(events: DataFrame, key: str, time_col: str, order_col: str,
                      payload: list[str], bucket_seconds: int = HOUR) -> DataFrame:
    """Each event of ``key`` paired with the one before it in (``time_col``, ``order_col``)
    order, as ``prev_<col>`` columns.

    The order is cut into time buckets: inside a (key, bucket) a window finds the
    predecessor; the first event of a bucket takes the last event of the key's previous
    non-empty bucket, found by a window over one summary row per (key, bucket).  So no
    task ever holds all events of one key -- at most one bucket's -- and the summary window
    is bounded by the number of buckets in the calendar.
    """
    cols = [time_col, order_col, *payload]
    ev = events.withColumn("_b", F.floor(F.col(time_col) / bucket_seconds))
    in_bucket = Window.partitionBy(key, "_b").orderBy(time_col, order_col)
    ev = ev.withColumn("_rn", F.row_number().over(in_bucket))
    inner = ev
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(in_bucket))
    inner = inner.where(F.col("_rn") > 1)
    last = F.max_by(F.struct(*cols), F.struct(time_col, order_col))
    summary = ev.groupBy(key, "_b").agg(last.alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    summary = summary.withColumn("_prev", F.lag("_last").over(by_bucket)).where(F.col("_prev").isNotNull())
    firsts = ev.where(F.col("_rn") == 1).join(summary.select(key, "_b", "_prev"), [key, "_b"])
    for c in cols:
        firsts = firsts.withColumn(f"prev_{c}", F.col(f"_prev.{c}"))
    out_cols = [key, *cols, *[f"prev_{c}" for c in cols]]
    return inner.select(*out_cols).unionByName(firsts.select(*out_cols))


def holder_travel_speed(silver: DataFrame, max_kmh: float = TRAVEL_MAX_KMH,
                        min_km: float = TRAVEL_MIN_KM) -> DataFrame:
    """Consecutive transactions of a card (by true UTC time) whose merchant positions are
    at least ``min_km`` apart and would need more than ``max_kmh`` to travel between.

    Versions of one transaction id count as one transaction: at its earliest time and place,
    and a fraud if any version says so."""
    located = silver.where(F.col("numero_cartao").isNotNull() & F.col("unix_time").isNotNull()
                           & F.col("latitude_comerciante").isNotNull()
                           & F.col("longitude_comerciante").isNotNull())
    place = F.struct("unix_time", "latitude_comerciante", "longitude_comerciante")
    events = (located.groupBy("numero_cartao", "id_transacao", F.when(F.col("id_transacao").isNull(), place).alias("_unnamed"))
                     .agg(F.min(place).alias("_place"), F.max("fraude").alias("fraude"))
                     .select("numero_cartao", "_place.*", F.coalesce("id_transacao", F.lit("")).alias("_id"),
                             "id_transacao", "fraude"))
    # the pairs read the events three times; compute the (deduplicated) events once
    events = reliable_checkpoint(events)
    pairs = consecutive_pairs(events, "numero_cartao", "unix_time", "_id",
                              ["id_transacao", "latitude_comerciante", "longitude_comerciante", "fraude"])
    km = haversine_km(F.col("prev_latitude_comerciante"), F.col("prev_longitude_comerciante"),
                      F.col("latitude_comerciante"), F.col("longitude_comerciante"))
    hours = (F.col("unix_time") - F.col("prev_unix_time")) / F.lit(float(HOUR))
    speed = F.when(hours > 0, km / hours)
    flagged = pairs.withColumn("distance_km", km).withColumn("hours", hours) \
                   .withColumn("speed_kmh", speed) \
                   .where((F.col("distance_km") >= min_km)
                          & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > max_kmh)))
    return flagged.select("numero_cartao", F.col("prev_id_transacao").alias("previous_transacao"),
                          "id_transacao", F.timestamp_seconds("prev_unix_time").alias("previous_time"),
                          F.timestamp_seconds("unix_time").alias("time"), "distance_km", "hours",
                          "speed_kmh", "fraude")

# Each event falls in the four one-hour windows, starting on 15-minute marks, that cover it.
CARD_VELOCITY_ALERTS_SQL = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}),
w AS (
  SELECT numero_cartao, valor, fraude,
         unnest([0, 1, 2, 3]) AS k, (unix_time // 900) * 900 AS s
  FROM silver WHERE numero_cartao IS NOT NULL AND unix_time IS NOT NULL)
SELECT numero_cartao, to_timestamp(s - k * 900) AS window_start, to_timestamp(s - k * 900 + 3600) AS window_end,
       count(*) AS transacoes, sum(valor) AS total_amount, count(*) FILTER (WHERE fraude = 1) AS fraudes
FROM w GROUP BY numero_cartao, s - k * 900
HAVING count(*) > {VELOCITY_MAX_TRANSACTIONS} OR sum(valor) > {VELOCITY_MAX_AMOUNT}"""
