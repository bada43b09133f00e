"""Scoring: the broadcast Python path, the JVM expression, NULL handling and plan shape."""

import tempfile

from pyspark.sql import functions as F

from txnlake.operators import scoring
from txnlake.operators.features import derive_features
from txnlake.plans import jobs
from txnlake.schema import MODEL_INPUTS

ROWS = [
    (150.0, 0.2, "dining_out", "Noite"),      # large at night
    (150.0, 0.2, "dining_out", "Tarde"),      # large by day
    (10.0, 1.5, "online_retail", "Tarde"),    # far online purchase
    (10.0, 1.5, "ONLINE_RETAIL", "Tarde"),    # case variant is another category
    (10.0, 0.5, "online_retail", "Madrugada"),
    (None, 1.5, "online_retail", "Noite"),    # NULL input keeps the row
    (500.0, None, "travel", "Noite"),
    (500.0, 2.0, None, "Madrugada"),
]
EXPECTED = [1.0, 0.0, 1.0, 0.0, 0.0, None, None, None]


def _features(spark):
    return spark.createDataFrame(ROWS, "amt DOUBLE, distancia_cliente_comerciante DOUBLE, "
                                       "category STRING, time_category STRING")


def test_python_model_and_expression_agree(spark):
    df = _features(spark)
    model = scoring.RuleModel()
    by_python = [r.fraud_prediction for r in scoring.score(df, model).collect()]
    by_expr = [r.p for r in df.select(scoring.rule_prediction(model).alias("p")).collect()]
    assert by_python == EXPECTED
    assert by_expr == EXPECTED
    assert dict(scoring.score(df, model).dtypes)["fraud_prediction"] == "float"


def test_model_survives_save_and_load(spark):
    path = tempfile.mkdtemp(prefix="model-") + "/rule"
    scoring.save_python_model(spark, scoring.RuleModel(distance=0.1), path)
    loaded = scoring.load_python_model(spark, path)
    assert loaded.distance == 0.1
    got = [r.fraud_prediction for r in scoring.score(_features(spark), loaded).collect()]
    assert got == EXPECTED[:4] + [1.0] + EXPECTED[5:]


def test_scoring_plan_is_arrow_batched_and_has_no_shuffle(spark, sf0001):
    featured = derive_features(jobs.read_bronze(spark, sf0001))
    plan = scoring.score(featured, scoring.RuleModel())._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
    assert "Exchange" not in plan


def test_score_transactions_matches_expression_on_real_rows(spark, sf001):
    scored = jobs.score_transactions(spark, sf001)
    expr = scoring.rule_prediction(scoring.RuleModel(), MODEL_INPUTS)
    mismatches = scored.where(~F.col("fraud_prediction").eqNullSafe(expr)).count()
    assert mismatches == 0
    assert scored.count() == jobs.read_bronze(spark, sf001).count()


def test_select_features_keeps_model_order(spark, sf0001):
    from txnlake.operators.features import select_features
    out = select_features(derive_features(jobs.read_bronze(spark, sf0001)))
    assert out.columns == ["amt", "distancia_cliente_comerciante", "category", "time_category"]


def test_in_jvm_scoring_equals_broadcast_scoring_without_python(spark, sf001):
    featured = derive_features(jobs.read_bronze(spark, sf001))
    jvm = scoring.score(featured, scoring.RuleModel(), in_jvm=True)
    plan = jvm._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    py = scoring.score(featured, scoring.RuleModel())
    a = sorted(map(tuple, jvm.select("trans_num", "Unnamed", "source_file", "fraud_prediction").collect()), key=str)
    b = sorted(map(tuple, py.select("trans_num", "Unnamed", "source_file", "fraud_prediction").collect()), key=str)
    assert a == b
