"""One job per report or pipeline, each a function of ``(spark, data_dir)``.

``data_dir`` holds the lake's tables as ``<name>.parquet``.  Jobs build lazy DataFrames;
the caller decides whether to collect, write or stream them.  Jobs that write (the batch
pipeline, streams, model training) put their tables and checkpoints under the session's
checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import audit, features, insights, marts, model, quality, refine, scores, scoring
from txnlake.plans import activity, batch, sql
from txnlake.schema import MODEL_INPUTS, SILVER_MODEL_INPUTS
from txnlake.session import ensure_utc, reliable_checkpoint, scratch_path
from txnlake.sources import landing
from txnlake.sources.lake import Lake, publish, read_current
from txnlake.sources.tables import (
    ACCESS_REQUESTS, CARD_TXNS, FRAUD_SCORES, LANDING_FILES, SCORE_INPUTS, read_bronze, read_table,
    table_path,
)
from txnlake.streaming import counts as counts_mod


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return refine.silver_transactions(read_bronze(spark, data_dir))


# --- refine ---------------------------------------------------------------------------

def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with repeats removed: distinct over the 24 transaction columns, source file dropped."""
    ensure_utc(spark)
    return refine.dedup_rows(read_bronze(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows under silver's Portuguese column names, values unchanged."""
    ensure_utc(spark)
    return refine.rename_columns(read_bronze(spark, data_dir))


def age_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's holder age at the transaction and its age band."""
    ensure_utc(spark)
    return refine.age_at_transaction(read_bronze(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with the scoring features: epoch text, hour, day part, distance."""
    ensure_utc(spark)
    return features.derive_features(read_bronze(spark, data_dir))


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as a lazy DataFrame, without writing it."""
    return _silver(spark, data_dir)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the given bronze table, replace the stored silver whole, and
    return the stored table."""
    ensure_utc(spark)
    lake = Lake(scratch_path(spark, "silver"), history=table_path(data_dir, CARD_TXNS))
    return spark.read.parquet(batch.rebuild_silver(spark, lake))


# --- gold marts and dashboard ----------------------------------------------------------

def avg_amount_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold mart: mean amount per age band over silver."""
    return marts.avg_amount_by_age_band(_silver(spark, data_dir))


def count_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold mart: silver transactions per merchant."""
    return marts.count_by_merchant(_silver(spark, data_dir))


def fraud_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows labelled fraud per category."""
    return marts.fraud_count_by_category(_silver(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold mart: percentage of each category's silver rows labelled fraud."""
    return marts.fraud_rate_by_category(_silver(spark, data_dir))


def fraud_rate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's fraud rate as a share of the summed rates (the dashboard's pie)."""
    return marts.fraud_rate_share(marts.fraud_rate_by_category(_silver(spark, data_dir)))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with most silver transactions, ties by name."""
    return marts.top_merchants(marts.count_by_merchant(_silver(spark, data_dir)))


# --- reports over silver ------------------------------------------------------------------

def fraud_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per age band."""
    return marts.fraud_rate_by_age_band(_silver(spark, data_dir))


def fraud_rate_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per day part of the scoring path."""
    return marts.fraud_rate_by_day_part(_silver(spark, data_dir))


def fraud_rate_by_category_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per category and day part."""
    return marts.fraud_rate_by_category_day_part(_silver(spark, data_dir))


def fraud_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per holder state."""
    return marts.fraud_rate_by_state(_silver(spark, data_dir))


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per merchant."""
    return marts.merchant_fraud_rate(_silver(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with most frauds, then most rows, then by name."""
    return marts.top_fraud_merchants(marts.merchant_fraud_rate(_silver(spark, data_dir)))


def fraud_rate_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rates by age band, day part, category and state, with every subtotal."""
    return marts.fraud_rate_all_levels(_silver(spark, data_dir))


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per UTC hour of the transaction epoch."""
    return marts.hourly_fraud_profile(_silver(spark, data_dir))


def distance_band_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per holder-to-merchant distance band."""
    return marts.distance_band_fraud_rate(_silver(spark, data_dir))


def amount_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount count, sum, mean, minimum and maximum per category."""
    return marts.amount_stats_by_category(_silver(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds, fraud rate and amount per calendar month."""
    return marts.monthly_fraud_trend(_silver(spark, data_dir))


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount and frauds per calendar day."""
    return marts.daily_transaction_volume(_silver(spark, data_dir))


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: rows, amount, first and last use, frauds and distinct merchants."""
    return marts.card_activity_summary(_silver(spark, data_dir))


def approx_distinct_cards_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: exact rows and a sketch estimate of distinct cards."""
    return marts.approx_distinct_cards_per_merchant(_silver(spark, data_dir))


def active_cards_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active cards per day, week and month, from daily summaries stored first."""
    lake = Lake(scratch_path(spark, "active-cards"))
    return activity.active_cards(activity.merge_daily_cards(spark, lake, _silver(spark, data_dir)))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate median, 90th and 99th percentile amount."""
    return marts.approx_amount_quantiles_by_category(_silver(spark, data_dir))


def speed_vs_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows the scoring path sees against rows silver keeps."""
    ensure_utc(spark)
    return marts.speed_vs_batch_reconciliation(read_bronze(spark, data_dir))


# --- data quality over bronze and landing lines ------------------------------------------

def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per bronze column, to watch parse failures and missing fields."""
    ensure_utc(spark)
    return quality.column_null_profile(read_bronze(spark, data_dir))


def header_rows_in_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines loaded as data, per landing file."""
    ensure_utc(spark)
    return quality.header_rows_in_bronze(read_bronze(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: rows, rows dated before it, and the largest delay."""
    ensure_utc(spark)
    return quality.late_rows_report(read_bronze(spark, data_dir))


def unix_time_offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the epoch and the wall-clock time disagree, in seconds."""
    ensure_utc(spark)
    return quality.unix_time_offset_profile(read_bronze(spark, data_dir))


def invalid_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-number values that are not 12 to 19 digits, with their counts."""
    ensure_utc(spark)
    return quality.invalid_card_numbers(read_bronze(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only by case or surrounding space."""
    ensure_utc(spark)
    return quality.category_variants(read_bronze(spark, data_dir))


def duplicate_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, distinct rows and repeated rows."""
    ensure_utc(spark)
    return quality.duplicate_lines_by_file(read_bronze(spark, data_dir))


def transactions_with_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids whose rows differ: re-exports, corrections, label changes."""
    ensure_utc(spark)
    return quality.transactions_with_versions(read_bronze(spark, data_dir))


def holder_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose holder details disagree across rows."""
    ensure_utc(spark)
    return quality.holder_profile_conflicts(read_bronze(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file version: lines, header, BOM, line endings, blanks, first version."""
    ensure_utc(spark)
    return quality.landing_file_inventory(read_table(spark, data_dir, LANDING_FILES))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions whose content repeats an earlier version under another path."""
    ensure_utc(spark)
    return quality.redelivered_files(read_table(spark, data_dir, LANDING_FILES))


def csv_bad_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing lines that do not parse cleanly to a quarantine table and return it.

    Bronze is not touched: it keeps its permissive rows.
    """
    ensure_utc(spark)
    lake = Lake(scratch_path(spark, "quarantine"))
    bad = landing.bad_lines(read_table(spark, data_dir, LANDING_FILES))
    return spark.read.parquet(publish(spark, bad, lake.quarantine_dir, lake.fmt))


# --- stored scores ---------------------------------------------------------------------------

def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model outputs per predicted value, copies included."""
    ensure_utc(spark)
    return scores.prediction_counts(read_table(spark, data_dir, FRAUD_SCORES))


def duplicate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions scored more than once, and whether their predictions differ."""
    ensure_utc(spark)
    return scores.duplicate_scores(read_table(spark, data_dir, FRAUD_SCORES))


def scoring_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring micro-batch: rows, rewritten rows, predicted frauds, unscored rows."""
    ensure_utc(spark)
    return scores.scoring_batch_summary(read_table(spark, data_dir, FRAUD_SCORES))


def score_confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scores per model version, transaction label and prediction."""
    ensure_utc(spark)
    return scores.score_confusion_by_model(read_table(spark, data_dir, FRAUD_SCORES),
                                           read_bronze(spark, data_dir))


def model_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per model version."""
    return scores.model_precision_recall(score_confusion_by_model(spark, data_dir))


# --- access audit ------------------------------------------------------------------------------

def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access request with whether the grant rules allow it."""
    ensure_utc(spark)
    return audit.access_audit(read_table(spark, data_dir, ACCESS_REQUESTS))


def access_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed and denied requests per user and table."""
    return audit.access_audit_summary(access_audit(spark, data_dir))


# --- scoring with the stand-in model ---------------------------------------------------------

SCORE_OUTPUT = ["source_file", "Unnamed", "trans_num", "amt", "distancia_cliente_comerciante",
                "category", "time_category", "fraud_prediction"]


def stand_in_model(spark: SparkSession, lake: Lake):
    """Save the stand-in rule model in the lake and load it back once, as a real model is."""
    path = scoring.save_python_model(spark, scoring.RuleModel(), lake.model_dir("rule-model"))
    return scoring.load_python_model(spark, path)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with features, scored by the stand-in model loaded once and broadcast."""
    ensure_utc(spark)
    model = stand_in_model(spark, Lake(scratch_path(spark, "score")))
    featured = features.derive_features(read_bronze(spark, data_dir))
    return scoring.score(featured, model).select(*SCORE_OUTPUT)


def rule_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels against the stand-in rule's predictions over silver, in the JVM."""
    featured = features.with_silver_features(_silver(spark, data_dir))
    pred = scoring.rule_prediction(scoring.RuleModel(), SILVER_MODEL_INPUTS)
    return scores.confusion_counts(featured.withColumn("fraud_prediction", pred), "fraude") \
                 .select("fraude", "fraud_prediction", "total")


# --- model training ------------------------------------------------------------------------------

TRAIN_CUTOFF = "2024-07-01"
# Past scores up to this time serve for retraining, later ones for the comparison.
RETRAIN_CUTOFF = "2024-10-01"


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    featured = features.with_silver_features(_silver(spark, data_dir))
    complete = None
    for c in SILVER_MODEL_INPUTS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return model.as_model_inputs(featured.where(complete), SILVER_MODEL_INPUTS)


def train_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on labelled rows dated before the cut-off, save, reload, and score every
    eligible row with the reloaded model."""
    rows = _model_rows(spark, data_dir).where(F.col("fraude").isin(0, 1)) \
        .withColumn("label", F.col("fraude").cast("double"))
    lake = Lake(scratch_path(spark, "train"))
    path = lake.model_dir("fraud-forest")
    # training reads its input many times: compute the rows once
    rows = reliable_checkpoint(rows, "model-rows")
    train = rows.where(F.col("data_transacao") < F.lit(TRAIN_CUTOFF).cast("timestamp"))
    model.fit_fraud_classifier(train).write().save(path)
    reloaded = PipelineModel.load(path)
    return model.predict(reloaded, rows).select("id_transacao", "data_transacao", "fraude", "fraud_prediction")


def retrained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the logged inputs of scores made before the cut-off, save, reload, and set the
    new prediction beside the stored one for every labelled score."""
    ensure_utc(spark)
    rows = scores.labelled_scores(read_table(spark, data_dir, FRAUD_SCORES), read_table(spark, data_dir, SCORE_INPUTS),
                                  read_bronze(spark, data_dir))
    rows = reliable_checkpoint(model.as_model_inputs(rows, MODEL_INPUTS), "scored-rows")
    path = Lake(scratch_path(spark, "retrain")).model_dir("fraud-forest")
    earlier = rows.where(F.col("scored_at") < F.lit(RETRAIN_CUTOFF).cast("timestamp"))
    model.fit_fraud_classifier(earlier).write().save(path)
    return (model.predict(PipelineModel.load(path), rows, "new_prediction")
                 .select("score_id", "model_version", "scored_at", "label", "stored_prediction", "new_prediction"))


def train_learnable_label_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on a label it can learn exactly and reproduce it on every eligible row."""
    built = ((F.col("categoria") == F.lit(scoring.RULE_CATEGORY))
             & (F.col("time_category") == F.lit("Noite"))).cast("int")
    rows = _model_rows(spark, data_dir).withColumn("label_int", built) \
        .withColumn("label", F.col("label_int").cast("double"))
    lake = Lake(scratch_path(spark, "tree"))
    rows = reliable_checkpoint(rows, "model-rows")
    path = lake.model_dir("learnable-tree")
    model.fit_decision_tree(rows).write().save(path)
    scored = model.predict(PipelineModel.load(path), rows)
    return scored.select("id_transacao", "categoria", "time_category",
                         F.col("label_int").alias("label"), "fraud_prediction")


# --- live counters over stored tables ------------------------------------------------------

def _run_counter(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    lake = Lake(scratch_path(spark, name))
    query = counts_mod.start_counter(spark, counts, lake.gold_dir(name), lake.checkpoint(name),
                                     available_now=True)
    query.awaitTermination()
    return read_current(spark, lake.gold_dir(name), lake.fmt)


def live_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction counts kept by a stream over the stored scores, one file per batch."""
    ensure_utc(spark)
    schema = read_table(spark, data_dir, FRAUD_SCORES).schema
    stream = counts_mod.stream_table(spark, table_path(data_dir, FRAUD_SCORES), schema)
    return _run_counter(spark, counts_mod.prediction_count_stream(stream), "live_prediction_counts")


def windowed_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model outputs per scoring hour and prediction, kept by a stream."""
    ensure_utc(spark)
    schema = read_table(spark, data_dir, FRAUD_SCORES).schema
    stream = counts_mod.stream_table(spark, table_path(data_dir, FRAUD_SCORES), schema)
    return _run_counter(spark, counts_mod.windowed_prediction_count_stream(stream),
                        "windowed_prediction_counts")


def streaming_fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows, frauds and fraud rate per raw category, kept by a stream."""
    ensure_utc(spark)
    schema = read_table(spark, data_dir, CARD_TXNS).schema
    stream = counts_mod.stream_table(spark, table_path(data_dir, CARD_TXNS), schema)
    return _run_counter(spark, counts_mod.category_fraud_rate_stream(stream),
                        "streaming_fraud_rate_by_category")


# --- batch pipeline pieces over the given bronze ---------------------------------------------

def gold_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and the three marts over the given bronze table; return the marts in
    long form."""
    ensure_utc(spark)
    lake = Lake(scratch_path(spark, "gold"), history=table_path(data_dir, CARD_TXNS))
    silver_path = batch.rebuild_silver(spark, lake)
    batch.refresh_gold_marts(spark, lake, spark.read.parquet(silver_path))
    return batch.marts_long(spark, lake)


def lake_sql(spark: SparkSession, data_dir: str, text: str | None = None) -> DataFrame:
    """Build silver and the marts over the given bronze, name the tables, answer ``text``."""
    ensure_utc(spark)
    lake = Lake(scratch_path(spark, "lake"), history=table_path(data_dir, CARD_TXNS))
    silver_path = batch.rebuild_silver(spark, lake)
    batch.refresh_gold_marts(spark, lake, spark.read.parquet(silver_path))
    return sql.lake_sql(spark, lake, text or sql.CATEGORY_OVERVIEW_SQL)


# --- further fraud analytics ----------------------------------------------------------------

def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with bursts of transactions or spend within a sliding hour."""
    return insights.card_velocity_alerts(_silver(spark, data_dir))


def merchant_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far beyond their merchant's usual holder distance."""
    return insights.merchant_distance_outliers(_silver(spark, data_dir))


def holder_travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive transactions of a card too far apart for the time between them."""
    return insights.holder_travel_speed(_silver(spark, data_dir))


def chargeback_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions relabelled fraud after a clean first delivery, and the delay."""
    ensure_utc(spark)
    return insights.chargeback_latency(read_bronze(spark, data_dir))


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and month: predicted against labelled fraud rates."""
    ensure_utc(spark)
    return insights.model_drift_by_month(read_table(spark, data_dir, FRAUD_SCORES), read_bronze(spark, data_dir))


# --- SQL statements of the same results, for DuckDB ----------------------------------------

SCORE_TRANSACTIONS_SQL = f"""
WITH f AS ({features.DERIVE_FEATURES_SQL})
SELECT source_file, "Unnamed", trans_num, amt, distancia_cliente_comerciante, category, time_category,
       {scoring.RULE_PREDICTION_SQL_EXPR.format(amt="amt", dist="distancia_cliente_comerciante",
                                                cat="category", part="time_category")} AS fraud_prediction
FROM f"""

RULE_MODEL_CONFUSION_SQL = f"""
{marts.WITH_SILVER_FEATURES_SQL}
SELECT fraude, fraud_prediction, count(*) AS total
FROM (SELECT fraude, {scoring.RULE_PREDICTION_SQL_EXPR.format(
          amt="valor", dist="distancia_cliente_comerciante", cat="categoria", part="time_category")}
          AS fraud_prediction FROM silver_f) p
GROUP BY fraude, fraud_prediction"""

GOLD_MARTS_REFRESH_SQL = f"""
WITH a AS ({marts.AVG_AMOUNT_BY_AGE_BAND_SQL}),
     c AS ({marts.COUNT_BY_MERCHANT_SQL}),
     r AS ({marts.FRAUD_RATE_BY_CATEGORY_SQL})
SELECT 'valor_medio_por_faixa_etaria' AS mart, CAST(faixa_etaria AS VARCHAR) AS group_value,
       CAST(valor_medio_transacoes AS DOUBLE) AS measure FROM a
UNION ALL
SELECT 'total_transacoes_por_comerciante', comerciante, CAST(total_transacoes AS DOUBLE) FROM c
UNION ALL
SELECT 'taxa_fraude_por_categoria', categoria, CAST(taxa_fraude_percentual AS DOUBLE) FROM r"""
