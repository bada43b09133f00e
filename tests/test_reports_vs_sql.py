"""Quality, score and audit reports against independent SQL statements of the same result."""

import pytest

from tests.oracle import assert_matches_sql
from txnlake.operators import audit, quality, refine, scores
from txnlake.plans import jobs

CASES = [
    ("silver_transactions", jobs.silver_transactions, refine.SILVER_TRANSACTIONS_SQL),
    ("column_null_profile", jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    ("header_rows_in_bronze", jobs.header_rows_in_bronze, quality.HEADER_ROWS_IN_BRONZE_SQL),
    ("late_rows_report", jobs.late_rows_report, quality.LATE_ROWS_REPORT_SQL),
    ("unix_time_offset_profile", jobs.unix_time_offset_profile, quality.UNIX_TIME_OFFSET_PROFILE_SQL),
    ("invalid_card_numbers", jobs.invalid_card_numbers, quality.INVALID_CARD_NUMBERS_SQL),
    ("category_variants", jobs.category_variants, quality.CATEGORY_VARIANTS_SQL),
    ("duplicate_lines_by_file", jobs.duplicate_lines_by_file, quality.DUPLICATE_LINES_BY_FILE_SQL),
    ("transactions_with_versions", jobs.transactions_with_versions, quality.TRANSACTIONS_WITH_VERSIONS_SQL),
    ("holder_profile_conflicts", jobs.holder_profile_conflicts, quality.HOLDER_PROFILE_CONFLICTS_SQL),
    ("landing_file_inventory", jobs.landing_file_inventory, quality.LANDING_FILE_INVENTORY_SQL),
    ("redelivered_files", jobs.redelivered_files, quality.REDELIVERED_FILES_SQL),
    ("prediction_counts", jobs.prediction_counts, scores.PREDICTION_COUNTS_SQL),
    ("duplicate_scores", jobs.duplicate_scores, scores.DUPLICATE_SCORES_SQL),
    ("scoring_batch_summary", jobs.scoring_batch_summary, scores.SCORING_BATCH_SUMMARY_SQL),
    ("score_confusion_by_model", jobs.score_confusion_by_model, scores.SCORE_CONFUSION_BY_MODEL_SQL),
    ("model_precision_recall", jobs.model_precision_recall, scores.MODEL_PRECISION_RECALL_SQL),
    ("access_audit", jobs.access_audit, audit.ACCESS_AUDIT_SQL),
    ("access_audit_summary", jobs.access_audit_summary, audit.ACCESS_AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
