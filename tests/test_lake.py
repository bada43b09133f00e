"""Lake layout: whole-table replacement, SQL names, and the batch pipeline's stages."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import normalized
from txnlake.operators import marts, refine
from txnlake.plans import batch, jobs, sql
from txnlake.schema import BRONZE_TABLE, GOLD_MARTS, LAKE_TABLES, SCORED_COLUMNS, SILVER_TABLE
from txnlake.sources.lake import Lake, committed_versions, publish, read_current
from txnlake.sources.tables import CARD_TXNS, read_bronze, table_path


def test_failed_rebuild_leaves_previous_version_readable(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    target = lake.gold_dir("t")
    publish(spark, spark.range(3), target)
    # a rebuild whose query fails at run time never commits a version
    failing = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish(spark, failing, target)
    assert read_current(spark, target).count() == 3
    publish(spark, spark.range(7), target)
    assert read_current(spark, target).count() == 7
    assert len(committed_versions(spark, target)) == 2


def test_gold_refresh_writes_three_marts_equal_to_direct_aggregates(spark, sf001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf001, CARD_TXNS))
    silver = spark.read.parquet(batch.rebuild_silver(spark, lake))
    batch.refresh_gold_marts(spark, lake, silver)
    direct = refine.silver_transactions(read_bronze(spark, sf001))
    for mart, build in batch.MART_BUILDERS.items():
        stored = read_current(spark, lake.gold_dir(mart))
        assert stored.columns == build(direct).columns
        assert normalized(stored.collect()) == normalized(build(direct).collect())
    long = batch.marts_long(spark, lake)
    assert long.columns == ["mart", "group_value", "measure"]
    assert long.count() == sum(read_current(spark, lake.gold_dir(m)).count() for m in GOLD_MARTS)


def test_lake_tables_answer_sql_by_name(spark, sf0001):
    rows = jobs.lake_sql(spark, sf0001).collect()
    assert rows and all(r.transacoes >= r.fraudes for r in rows)
    names = {t.name for t in spark.catalog.listTables()}
    assert {SILVER_TABLE, BRONZE_TABLE, *GOLD_MARTS} <= names
    total = spark.sql(f"SELECT sum(total_transacoes) FROM {GOLD_MARTS[1]}").first()[0]
    assert total == spark.table(SILVER_TABLE).count()


def test_six_tables_answer_in_a_schema_of_their_own(spark, sf0001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf0001, CARD_TXNS))
    batch.refresh_gold_marts(spark, lake, spark.read.parquet(batch.rebuild_silver(spark, lake)))
    names = f"(SELECT count(*) FROM {'), (SELECT count(*) FROM '.join(LAKE_TABLES)})"
    session = spark.newSession()
    counts = sql.lake_sql(session, lake, f"SELECT {names}", database="lake_of_tests").first()
    assert len(counts) == 6 and dict(zip(LAKE_TABLES, counts))[BRONZE_TABLE] == read_bronze(spark, sf0001).count()
    assert session.catalog.currentDatabase() == "default"


def test_live_table_is_empty_before_anything_is_scored(spark, sf0001):
    live = jobs.lake_sql(spark, sf0001, "SELECT * FROM live_deteccao_fraude")
    assert live.columns == SCORED_COLUMNS and live.count() == 0


def test_sql_reads_the_newest_version_after_a_rebuild(spark, sf0001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf0001, CARD_TXNS))
    silver = spark.read.parquet(batch.rebuild_silver(spark, lake))
    batch.refresh_gold_marts(spark, lake, silver)
    before = sql.lake_sql(spark, lake, f"SELECT count(*) AS n FROM {GOLD_MARTS[2]}").first().n
    publish(spark, marts.fraud_rate_by_category(silver).limit(1), lake.gold_dir(GOLD_MARTS[2]))
    after = sql.lake_sql(spark, lake, f"SELECT count(*) AS n FROM {GOLD_MARTS[2]}").first().n
    assert before > 1 and after == 1


def test_incremental_silver_equals_full_rebuild(spark, sf001):
    bronze = read_bronze(spark, sf001)
    old, new = bronze.where(F.col("Unnamed") % 3 != 0), bronze.where(F.col("Unnamed") % 3 == 0)
    # the new rows also repeat some old ones, which must not be added twice
    new = new.unionByName(old.limit(50)).unionByName(new.limit(20))
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    publish(spark, refine.silver_transactions(old), lake.silver_dir)
    batch.refresh_silver(spark, lake, new)
    full = refine.silver_transactions(old.unionByName(new))
    assert normalized(read_current(spark, lake.silver_dir).collect()) == normalized(full.collect())


def test_incremental_refresh_reads_only_the_new_rows_days(spark, sf001):
    from datetime import date
    assert batch.day_ranges([date(2024, 1, 3), date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 9)]) == \
        [(date(2024, 1, 1), date(2024, 1, 3)), (date(2024, 1, 9), date(2024, 1, 9))]
    silver = refine.silver_transactions(read_bronze(spark, sf001))
    cond = batch.time_filter([date(2024, 1, 1)], has_null=True)
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    stored = spark.read.parquet(publish(spark, silver.sortWithinPartitions("data_transacao"), lake.silver_dir))
    pushed = stored.where(cond)._jdf.queryExecution().executedPlan().toString()
    assert "data_transacao" in pushed.split("PushedFilters")[1].split("]")[0]


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from txnlake.__main__ import available_jobs, main
    assert {"fraud_rate_by_category", "silver_transactions", "access_audit"} <= set(available_jobs())
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    assert main(["top_merchants", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_incremental_marts_equal_direct_aggregates_across_appends(spark, sf001):
    from txnlake.plans import gold_state
    bronze = read_bronze(spark, sf001)
    waves = [bronze.where(F.col("Unnamed") % 3 == k) for k in range(3)]
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    publish(spark, refine.silver_transactions(waves[0]), lake.silver_dir)
    seen = waves[0]
    for k in range(3):
        if k:
            batch.refresh_silver(spark, lake, waves[k])
            seen = seen.unionByName(waves[k])
        gold_state.refresh_gold_marts_incrementally(spark, lake)
        direct = refine.silver_transactions(seen)
        for mart, build in batch.MART_BUILDERS.items():
            stored = read_current(spark, lake.gold_dir(mart))
            assert stored.columns == build(direct).columns
            assert normalized(stored.collect()) == normalized(build(direct).collect()), (k, mart)
    # nothing new: no new versions
    counts = {m: len(committed_versions(spark, lake.gold_dir(m))) for m in GOLD_MARTS}
    gold_state.refresh_gold_marts_incrementally(spark, lake)
    assert {m: len(committed_versions(spark, lake.gold_dir(m))) for m in GOLD_MARTS} == counts


def test_tables_can_live_in_a_database(spark, sf0001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf0001, CARD_TXNS))
    batch.refresh_gold_marts(spark, lake, spark.read.parquet(batch.rebuild_silver(spark, lake)))
    n = sql.lake_sql(spark, lake, "SELECT count(*) AS n FROM lakehouse.taxa_fraude_por_categoria",
                     database="lakehouse").first().n
    assert n == read_current(spark, lake.gold_dir(GOLD_MARTS[2])).count()


def test_command_line_daily_run_over_a_lake(spark, sf0001, capsys):
    import os

    from txnlake.__main__ import main
    root = tempfile.mkdtemp(prefix="cli-lake-")
    folder = os.path.join(root, "landing", "transactions", "dt=2024-06-15")
    os.makedirs(folder)
    # a made-up landing file: a header and one transaction
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(",trans_date_trans_time,cc_num,merchant,category,amt\n"
                 "0,2024-06-15 10:00:00,4000000000000001,m,c,12.5\n")
    assert main(["daily", root]) == 0
    out = capsys.readouterr().out
    assert "bronze_transactions" in out and "taxa_fraude_por_categoria" in out


def test_command_line_loads_either_kind_of_model(spark):
    from pyspark.ml import PipelineModel

    from txnlake.__main__ import load_model
    from txnlake.operators import model as mllib
    from txnlake.operators.scoring import RuleModel, save_python_model
    root = tempfile.mkdtemp(prefix="models-")
    save_python_model(spark, RuleModel(), root + "/rule")
    assert isinstance(load_model(spark, root + "/rule"), RuleModel)
    df = spark.createDataFrame([(1.0, 0.1, "a", "Noite", 0.0), (900.0, 2.0, "b", "Noite", 1.0)] * 10,
                               "f0 DOUBLE, f1 DOUBLE, f2 STRING, f3 STRING, label DOUBLE")
    mllib.fit_fraud_classifier(df, trees=3).write().save(root + "/forest")
    assert isinstance(load_model(spark, root + "/forest"), PipelineModel)


def test_dashboard_views_from_the_stored_lake_equal_the_jobs(spark, sf001):
    from txnlake.plans import serving
    lake = Lake(tempfile.mkdtemp(prefix="lake-"), history=table_path(sf001, CARD_TXNS))
    batch.refresh_gold_marts(spark, lake, spark.read.parquet(batch.rebuild_silver(spark, lake)))
    views = serving.dashboard_views(spark, lake)
    assert "prediction_counts" not in views
    assert [tuple(r) for r in views["top_merchants"].collect()] == \
        [tuple(r) for r in jobs.top_merchants(spark, sf001).collect()]
    assert normalized(views["fraud_rate_share"].collect()) == normalized(jobs.fraud_rate_share(spark, sf001).collect())
    assert normalized(views[GOLD_MARTS[0]].collect()) == normalized(jobs.avg_amount_by_age_band(spark, sf001).collect())


def test_mart_refresh_catches_up_after_missed_refreshes(spark, sf001):
    from txnlake.plans import gold_state
    bronze = read_bronze(spark, sf001)
    waves = [bronze.where(F.col("Unnamed") % 4 == k) for k in range(4)]
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    publish(spark, refine.silver_transactions(waves[0]), lake.silver_dir)
    gold_state.refresh_gold_marts_incrementally(spark, lake)
    for k in (1, 2, 3):          # silver grows three times with no mart refresh in between
        batch.refresh_silver(spark, lake, waves[k])
    gold_state.refresh_gold_marts_incrementally(spark, lake)
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2]).unionByName(waves[3])
    direct = refine.silver_transactions(everything)
    for mart, build in batch.MART_BUILDERS.items():
        assert normalized(read_current(spark, lake.gold_dir(mart)).collect()) == normalized(build(direct).collect())
