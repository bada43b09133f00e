"""Reports over the scoring stream's stored outputs (``fraud_scores``-shaped tables).

Failed commits can leave a micro-batch partly written twice; such copies share a
``score_id``, so reports that count scores count distinct ``score_id``.  Copies are
collapsed by a (group, score_id) aggregate first, which also spreads a transaction id
that holds many rows over many keys before the per-group aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import count_where
from txnlake.schema import MODEL_INPUTS, PREDICTION


def prediction_counts(scored: DataFrame) -> DataFrame:
    """Stored rows per predicted value, copies included; NULL is its own group."""
    return (scored.groupBy("fraud_prediction").agg(F.count(F.lit(1)).alias("total"))
                  .select("total", "fraud_prediction"))


def duplicate_scores(scores: DataFrame) -> DataFrame:
    """Transactions scored more than once: distinct scores, files, and whether the
    non-NULL predictions disagree."""
    per_score = (scores.where(F.col("trans_num").isNotNull())
                       .groupBy("trans_num", "score_id")
                       .agg(F.first("source_file").alias("source_file"),
                            F.first("fraud_prediction").alias("fraud_prediction")))
    return (per_score.groupBy("trans_num")
                     .agg(F.count(F.lit(1)).alias("scores"),
                          F.count_distinct("source_file").alias("files"),
                          F.min("fraud_prediction").alias("_lo"),
                          F.max("fraud_prediction").alias("_hi"))
                     .where(F.col("scores") > 1)
                     .select("trans_num", "scores", "files",
                             F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("predictions_differ")))


def scoring_batch_summary(scores: DataFrame) -> DataFrame:
    """Per micro-batch: commit time, rows, distinct scores, rows written twice,
    predicted frauds, unscored rows and files."""
    per_score = scores.groupBy("batch_id", "score_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("scored_at").alias("scored_at"),
        F.first("fraud_prediction").alias("fraud_prediction"),
        F.first("source_file").alias("source_file"),
    )
    return (per_score.groupBy("batch_id")
                     .agg(F.max("scored_at").alias("scored_at"),
                          F.sum("_n").cast("bigint").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_scores"),
                          count_where(F.col("fraud_prediction") == 1.0).alias("predicted_fraud"),
                          count_where(F.col("fraud_prediction").isNull()).alias("null_predictions"),
                          F.count_distinct("source_file").alias("files"))
                     .select("batch_id", "scored_at", "rows", "distinct_scores",
                             (F.col("rows") - F.col("distinct_scores")).alias("rewritten_rows"),
                             "predicted_fraud", "null_predictions", "files"))


def transaction_labels(bronze: DataFrame) -> DataFrame:
    """One label per transaction id: 1 if any row says fraud, else 0 if any says 0."""
    return (bronze.where(F.col("trans_num").isNotNull())
                  .groupBy("trans_num")
                  .agg(F.max(F.when(F.col("is_fraud") == 1, 1)).alias("_pos"),
                       F.max(F.when(F.col("is_fraud") == 0, 1)).alias("_neg"))
                  .select("trans_num",
                          F.when(F.col("_pos") == 1, 1).when(F.col("_neg") == 1, 0).cast("int").alias("label")))


def score_confusion_by_model(scores: DataFrame, bronze: DataFrame) -> DataFrame:
    """Distinct scores per (model version, transaction label, prediction).

    Scores are reduced to counts per (model, transaction, prediction) before the join
    with the labels, so a transaction id with very many scores joins as a few rows.
    """
    per_score = (scores.where(F.col("trans_num").isNotNull())
                       .groupBy("score_id")
                       .agg(F.first("model_version").alias("model_version"),
                            F.first("trans_num").alias("trans_num"),
                            F.first("fraud_prediction").alias("fraud_prediction")))
    reduced = (per_score.groupBy("model_version", "trans_num", "fraud_prediction")
                        .agg(F.count(F.lit(1)).alias("_n")))
    labelled = reduced.join(transaction_labels(bronze), "trans_num", "left")
    return (labelled.groupBy("model_version", "label", "fraud_prediction")
                    .agg(F.sum("_n").cast("bigint").alias("total")))


def labelled_scores(scores: DataFrame, inputs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Distinct scores that a model can be trained on and compared with: ``score_id``,
    ``model_version``, ``scored_at``, ``label`` (0 or 1), ``stored_prediction`` and the four inputs.

    ``inputs`` holds the model's inputs as logged per ``score_id``.  Scores without a label, a
    prediction or one of the inputs are left out.
    """
    per_score = (scores.where(F.col("trans_num").isNotNull() & F.col(PREDICTION).isNotNull())
                       .groupBy("score_id")
                       .agg(F.first(F.struct("model_version", "scored_at", "trans_num", F.col(PREDICTION).alias("stored_prediction"))).alias("s"))
                       .select("score_id", "s.*"))
    logged = inputs.select("score_id", *MODEL_INPUTS).dropna().dropDuplicates(["score_id"])
    labels = transaction_labels(bronze).where(F.col("label").isNotNull())
    return (per_score.join(logged, "score_id").join(labels, "trans_num")
                     .select("score_id", "model_version", "scored_at", "label", "stored_prediction", *MODEL_INPUTS))


def model_precision_recall(confusion: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall per model version over labels 0/1 and
    predictions 0.0/1.0; a ratio with a zero denominator is NULL."""
    def cell(label: int, pred: float):
        hit = (F.col("label") == label) & (F.col("fraud_prediction") == pred)
        return F.coalesce(F.sum(F.when(hit, F.col("total"))), F.lit(0)).cast("bigint")

    counts = confusion.groupBy("model_version").agg(
        cell(1, 1.0).alias("true_pos"), cell(0, 1.0).alias("false_pos"),
        cell(1, 0.0).alias("false_neg"), cell(0, 0.0).alias("true_neg"))
    return counts.withColumns({
        "precision": F.try_divide(F.col("true_pos"), F.col("true_pos") + F.col("false_pos")).cast("double"),
        "recall": F.try_divide(F.col("true_pos"), F.col("true_pos") + F.col("false_neg")).cast("double"),
    })


def confusion_counts(labelled: DataFrame, label: str, prediction: str = "fraud_prediction") -> DataFrame:
    """Rows per (label, prediction) pair, NULLs as their own values."""
    return labelled.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("total"))


# --- SQL statements of the same results, for DuckDB ---------------------------------------

PREDICTION_COUNTS_SQL = """
SELECT count(*) AS total, fraud_prediction FROM fraud_scores GROUP BY fraud_prediction"""

DUPLICATE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT score_id, trans_num, source_file, fraud_prediction
           FROM fraud_scores WHERE trans_num IS NOT NULL)
SELECT trans_num, count(DISTINCT score_id) AS scores, count(DISTINCT source_file) AS files,
       coalesce(count(DISTINCT fraud_prediction) > 1, false) AS predictions_differ
FROM s GROUP BY trans_num HAVING count(DISTINCT score_id) > 1"""

SCORING_BATCH_SUMMARY_SQL = """
SELECT batch_id, max(scored_at) AS scored_at, count(*) AS "rows",
       count(DISTINCT score_id) AS distinct_scores, count(*) - count(DISTINCT score_id) AS rewritten_rows,
       count(DISTINCT score_id) FILTER (WHERE fraud_prediction = 1.0) AS predicted_fraud,
       count(DISTINCT score_id) FILTER (WHERE fraud_prediction IS NULL) AS null_predictions,
       count(DISTINCT source_file) AS files
FROM fraud_scores GROUP BY batch_id"""

_LABELS_SQL = """SELECT trans_num,
         CAST(CASE WHEN bool_or(is_fraud = 1) THEN 1 WHEN bool_or(is_fraud = 0) THEN 0 END AS INTEGER) AS label
  FROM card_txns WHERE trans_num IS NOT NULL GROUP BY trans_num"""

SCORE_CONFUSION_BY_MODEL_SQL = f"""
WITH l AS ({_LABELS_SQL}),
s AS (SELECT DISTINCT score_id, model_version, trans_num, fraud_prediction
      FROM fraud_scores WHERE trans_num IS NOT NULL)
SELECT model_version, label, fraud_prediction, count(DISTINCT score_id) AS total
FROM s LEFT JOIN l USING (trans_num) GROUP BY model_version, label, fraud_prediction"""

MODEL_PRECISION_RECALL_SQL = f"""
WITH c AS ({SCORE_CONFUSION_BY_MODEL_SQL}),
m AS (SELECT model_version,
             coalesce(sum(total) FILTER (WHERE label = 1 AND fraud_prediction = 1.0), 0) AS true_pos,
             coalesce(sum(total) FILTER (WHERE label = 0 AND fraud_prediction = 1.0), 0) AS false_pos,
             coalesce(sum(total) FILTER (WHERE label = 1 AND fraud_prediction = 0.0), 0) AS false_neg,
             coalesce(sum(total) FILTER (WHERE label = 0 AND fraud_prediction = 0.0), 0) AS true_neg
      FROM c GROUP BY model_version)
SELECT model_version, CAST(true_pos AS BIGINT) AS true_pos, CAST(false_pos AS BIGINT) AS false_pos,
       CAST(false_neg AS BIGINT) AS false_neg, CAST(true_neg AS BIGINT) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS "precision",
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM m"""
