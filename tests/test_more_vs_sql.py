"""Scoring, counters and the gold refresh against SQL statements of their final results."""

import pytest

from tests.oracle import assert_matches_sql
from txnlake.plans import jobs
from txnlake.streaming import counts

CASES = [
    ("score_transactions", jobs.score_transactions, jobs.SCORE_TRANSACTIONS_SQL),
    ("rule_model_confusion", jobs.rule_model_confusion, jobs.RULE_MODEL_CONFUSION_SQL),
    ("gold_marts_refresh", jobs.gold_marts_refresh, jobs.GOLD_MARTS_REFRESH_SQL),
    ("windowed_prediction_counts", jobs.windowed_prediction_counts, counts.WINDOWED_PREDICTION_COUNTS_SQL),
    ("streaming_fraud_rate_by_category", jobs.streaming_fraud_rate_by_category,
     counts.STREAMING_FRAUD_RATE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
