"""Each silver report against an independent SQL statement of the same result."""

import pytest

from tests.oracle import assert_matches_sql
from txnlake.operators import features, marts, refine
from txnlake.plans import jobs

CASES = [
    ("dedup_rows", jobs.dedup_rows, refine.DEDUP_ROWS_SQL),
    ("rename_columns", jobs.rename_columns, refine.RENAME_COLUMNS_SQL),
    ("age_at_transaction", jobs.age_at_transaction, refine.AGE_AT_TRANSACTION_SQL),
    ("silver_view", jobs.silver_view, refine.SILVER_TRANSACTIONS_SQL),
    ("derive_features", jobs.derive_features, features.DERIVE_FEATURES_SQL),
    ("avg_amount_by_age_band", jobs.avg_amount_by_age_band, marts.AVG_AMOUNT_BY_AGE_BAND_SQL),
    ("count_by_merchant", jobs.count_by_merchant, marts.COUNT_BY_MERCHANT_SQL),
    ("fraud_count_by_category", jobs.fraud_count_by_category, marts.FRAUD_COUNT_BY_CATEGORY_SQL),
    ("fraud_rate_by_category", jobs.fraud_rate_by_category, marts.FRAUD_RATE_BY_CATEGORY_SQL),
    ("fraud_rate_share", jobs.fraud_rate_share, marts.FRAUD_RATE_SHARE_SQL),
    ("fraud_rate_by_age_band", jobs.fraud_rate_by_age_band, marts.FRAUD_RATE_BY_AGE_BAND_SQL),
    ("fraud_rate_by_day_part", jobs.fraud_rate_by_day_part, marts.FRAUD_RATE_BY_DAY_PART_SQL),
    ("fraud_rate_by_category_day_part", jobs.fraud_rate_by_category_day_part,
     marts.FRAUD_RATE_BY_CATEGORY_DAY_PART_SQL),
    ("fraud_rate_all_levels", jobs.fraud_rate_all_levels, marts.FRAUD_RATE_ALL_LEVELS_SQL),
    ("fraud_rate_by_state", jobs.fraud_rate_by_state, marts.FRAUD_RATE_BY_STATE_SQL),
    ("merchant_fraud_rate", jobs.merchant_fraud_rate, marts.MERCHANT_FRAUD_RATE_SQL),
    ("hourly_fraud_profile", jobs.hourly_fraud_profile, marts.HOURLY_FRAUD_PROFILE_SQL),
    ("distance_band_fraud_rate", jobs.distance_band_fraud_rate, marts.DISTANCE_BAND_FRAUD_RATE_SQL),
    ("amount_stats_by_category", jobs.amount_stats_by_category, marts.AMOUNT_STATS_BY_CATEGORY_SQL),
    ("monthly_fraud_trend", jobs.monthly_fraud_trend, marts.MONTHLY_FRAUD_TREND_SQL),
    ("daily_transaction_volume", jobs.daily_transaction_volume, marts.DAILY_TRANSACTION_VOLUME_SQL),
    ("card_activity_summary", jobs.card_activity_summary, marts.CARD_ACTIVITY_SUMMARY_SQL),
    ("speed_vs_batch_reconciliation", jobs.speed_vs_batch_reconciliation,
     marts.SPEED_VS_BATCH_RECONCILIATION_SQL),
]

ORDERED = [
    ("top_merchants", jobs.top_merchants, marts.TOP_MERCHANTS_SQL),
    ("top_fraud_merchants", jobs.top_fraud_merchants, marts.TOP_FRAUD_MERCHANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_top_k_order_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=True)
