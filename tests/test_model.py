"""Model training: an exactly learnable label, held-out quality, and save/load."""

import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from txnlake.operators import model
from txnlake.plans import jobs


def test_tree_reproduces_a_learnable_label(spark, sf001):
    out = jobs.train_learnable_label_tree(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("fraud_prediction") != F.col("label").cast("float")).count() == 0
    assert out.where(F.col("label") == 1).count() > 0


def test_classifier_beats_majority_on_held_out_rows_and_reloads(spark, test_data_root):
    data_dir = f"{test_data_root}/sf0.1"
    out = jobs.train_fraud_classifier(spark, data_dir)
    held = out.where(F.col("data_transacao") >= F.lit(jobs.TRAIN_CUTOFF).cast("timestamp"))
    stats = held.agg(
        F.count_if((F.col("fraude") == 1) & (F.col("fraud_prediction") == 1.0)).alias("tp"),
        F.count_if((F.col("fraude") == 0) & (F.col("fraud_prediction") == 1.0)).alias("fp"),
        F.count_if(F.col("fraude") == 1).alias("pos")).first()
    assert stats.pos >= 50
    assert stats.tp / stats.pos >= 0.6
    assert stats.tp / (stats.tp + stats.fp) >= 0.5


def test_retrained_model_is_compared_on_every_labelled_score(spark, test_data_root):
    data_dir = f"{test_data_root}/sf0.1"
    rows = jobs.retrained_model_comparison(spark, data_dir).cache()
    assert_matches_sql(rows.drop("new_prediction"), """
        WITH labels AS (SELECT trans_num, CAST(bool_or(is_fraud = 1) AS INT) AS label FROM card_txns WHERE is_fraud IN (0, 1) GROUP BY trans_num)
        SELECT DISTINCT score_id, model_version, scored_at, label, fraud_prediction AS stored_prediction
        FROM fraud_scores JOIN labels USING (trans_num) JOIN score_inputs USING (score_id)
        WHERE fraud_prediction IS NOT NULL AND amt IS NOT NULL AND distancia_cliente_comerciante IS NOT NULL
          AND category IS NOT NULL AND time_category IS NOT NULL""", data_dir)
    later = rows.where(F.col("scored_at") >= F.lit(jobs.RETRAIN_CUTOFF).cast("timestamp"))
    stats = later.selectExpr(
        "count_if(label = 1 AND new_prediction = 1) AS tp", "count_if(new_prediction = 1) AS flagged", "count_if(label = 1) AS pos").first()
    assert stats.pos >= 50
    assert stats.tp / stats.pos >= 0.4 and stats.tp / stats.flagged >= 0.5


def test_saved_pipeline_predicts_identically(spark):
    rows = [(float(a), float(d), c, p, float(lbl))
            for a, d, c, p, lbl in [(10, 0.1, "x", "Noite", 0), (500, 2.0, "y", "Noite", 1),
                                    (20, 0.3, "x", "Tarde", 0), (700, 1.5, "y", "Madrugada", 1)] * 25]
    df = spark.createDataFrame(rows, "f0 DOUBLE, f1 DOUBLE, f2 STRING, f3 STRING, label DOUBLE")
    fitted = model.fit_fraud_classifier(df, trees=5)
    path = tempfile.mkdtemp(prefix="model-") + "/gbt"
    fitted.write().save(path)
    a = [r.fraud_prediction for r in model.predict(fitted, df).collect()]
    b = [r.fraud_prediction for r in model.predict(PipelineModel.load(path), df).collect()]
    assert a == b and a[:4] == [0.0, 1.0, 0.0, 1.0]


def test_stream_scoring_agrees_with_batch(spark, sf001):
    rows = jobs._model_rows(spark, sf001).where(F.col("fraude").isin(0, 1)) \
        .withColumn("label", F.col("fraude").cast("double"))
    folder = tempfile.mkdtemp(prefix="rows-")
    rows.write.parquet(folder + "/rows")
    stored = spark.read.parquet(folder + "/rows")
    fitted = model.fit_fraud_classifier(stored, trees=10)
    batch_out = {r.id_transacao: r.fraud_prediction for r in model.predict(fitted, stored).collect()}
    stream = spark.readStream.schema(stored.schema).parquet(folder + "/rows")
    collected = []
    q = (model.predict(fitted, stream).select("id_transacao", "fraud_prediction").writeStream
              .foreachBatch(lambda df, _: collected.extend(df.collect()))
              .option("checkpointLocation", folder + "/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    stream_out = {r.id_transacao: r.fraud_prediction for r in collected}
    assert stream_out == batch_out and len(stream_out) > 0
