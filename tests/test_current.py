"""Current transactions and fraud origins: against SQL, and against merging deliveries in any order."""

import random
import tempfile

import pytest

from tests.oracle import assert_matches_sql, normalized
from txnlake.operators import current
from txnlake.plans.current import CURRENT_TABLE, merge_transactions, refresh_current_transactions
from txnlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from txnlake.sources.lake import Lake, committed_versions, read_current
from txnlake.sources.tables import CARD_TXNS, read_bronze, table_path


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = current.current_transactions(read_bronze(spark, data_dir))
    assert_matches_sql(rows, current.CURRENT_TRANSACTIONS_SQL, data_dir)
    assert_matches_sql(current.fraud_origin_merchants(rows), current.FRAUD_ORIGIN_MERCHANTS_SQL, data_dir)


def delivery(day, index, trans_num, **values):
    row = dict.fromkeys(BRONZE_COLUMNS) | {"Unnamed": index, "trans_num": trans_num, "source_file": f"dt=2024-01-{day:02}/a.csv"}
    return tuple((row | values).values())


def test_an_old_version_delivered_again_never_undoes_a_correction(spark):
    rows = [delivery(1, 0, "a", is_fraud=0), delivery(3, 5, "a", is_fraud=1), delivery(9, 2, "a", is_fraud=0),
            delivery(2, 1, "b", amt=1.0), delivery(2, 1, "b", amt=1.0), delivery(4, 1, None, amt=1.0)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        lake = Lake(tempfile.mkdtemp(prefix="lake-"))
        for part in (rows[:3], rows[3:], rows[:2]):  # the last part comes a second time
            merge_transactions(spark, lake, spark.createDataFrame(part, BRONZE_SCHEMA))
        found = {(r.trans_num, r.is_fraud, r.amt, r.source_file[6:10], r.Unnamed)
                 for r in read_current(spark, lake.silver_table(CURRENT_TABLE)).collect()}
        assert found == {("a", 1, None, "4-01", 5), ("b", None, 1.0, "4-01", 1)}


def test_refresh_without_new_rows_writes_nothing(spark, sf0001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf0001, CARD_TXNS))
    first = normalized(refresh_current_transactions(spark, lake).collect())
    assert normalized(refresh_current_transactions(spark, lake).collect()) == first
    assert len(committed_versions(spark, lake.silver_table(CURRENT_TABLE))) == 1


def test_fraud_within_thirty_days_to_the_second(spark):
    """Purchases around span borders, against comparing every purchase with every fraud."""
    rnd = random.Random(5)
    span = current.FRAUD_WITHIN_SECONDS
    times = [k * span + d for k in range(-1, 4) for d in (-1, 0, 1, span // 2)]
    rows = [(rnd.choice("xy"), rnd.choice("mn"), rnd.choice(times), rnd.choice([0, 0, 0, 1, None])) for _ in range(60)]
    df = spark.createDataFrame(rows, "cc_num STRING, merchant STRING, unix_time BIGINT, is_fraud INT")
    want = {}
    for card, merchant, time, label in rows:
        if label == 0:
            hit = any(c == card and f == 1 and 1 <= t - time <= span for c, _, t, f in rows)
            n, hits, cards = want.get(merchant, (0, 0, set()))
            want[merchant] = n + 1, hits + hit, cards | ({card} if hit else set())
    found = {r.merchant: (r.purchases, r.followed, r.cards) for r in current.fraud_origin_merchants(df).collect()}
    assert found == {m: (n, hits, len(cards)) for m, (n, hits, cards) in want.items()}


def test_rows_are_shuffled_once(spark, sf0001):
    plan = current.current_transactions(read_bronze(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_and_first_ingested_rows_are_merged_at_once(spark, sf0001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf0001, CARD_TXNS))
    landed = tempfile.mkdtemp(prefix="landed-")
    spark.createDataFrame([delivery(1, 0, "a", is_fraud=0)], BRONZE_SCHEMA).write.mode("append").parquet(landed)
    (spark.readStream.schema(BRONZE_SCHEMA).parquet(landed).writeStream.format("parquet").trigger(availableNow=True)
          .option("checkpointLocation", lake.bronze_checkpoint).start(lake.bronze_dir).awaitTermination())
    found = refresh_current_transactions(spark, lake)
    assert found.count() == current.current_transactions(read_bronze(spark, sf0001)).count() + 1
    assert len(committed_versions(spark, lake.silver_table(CURRENT_TABLE))) == 1
