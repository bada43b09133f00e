"""Edge cases of the row-wise functions and the small aggregates."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from txnlake.functions import age_band, age_years, day_part, epoch_hour, epoch_to_text, planar_distance
from txnlake.operators import marts, refine
from txnlake.schema import BRONZE_COLUMNS, SILVER_COLUMNS, TRANSACTION_DDL


def _one_col(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


AGES = [
    ("2006-06-21", 17, "Menor de 18"),
    ("2006-06-20", 18, "18-29"),
    ("1994-06-24", 29, "18-29"),
    ("1994-06-23", 30, "30-49"),
    ("1974-06-29", 49, "30-49"),
    ("1974-06-28", 50, "50-64"),
    ("1959-07-03", 64, "50-64"),
    ("1959-07-02", 65, "65+"),
    ("2024-09-23", 0, "Menor de 18"),
    ("2025-07-20", -1, "Menor de 18"),
    (None, None, "65+"),
]


def test_age_and_band_edges(spark):
    ts = dt.datetime(2024, 6, 15, 12, 0, 0)
    rows = [(ts, dt.date.fromisoformat(d) if d else None) for d, _, _ in AGES]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, dob DATE")
    out = df.select(age_years(F.col("ts"), F.col("dob")).alias("age")) \
            .select("age", age_band(F.col("age")).alias("band")).collect()
    assert [(r.age, r.band) for r in out] == [(a, b) for _, a, b in AGES]


TIMES = [
    (1718409600, "2024-06-15 00:00:00", 0, "Madrugada"),
    (1718431199, "2024-06-15 05:59:59", 5, "Madrugada"),
    (1718431200, "2024-06-15 06:00:00", 6, "Manhã"),
    (1718452799, "2024-06-15 11:59:59", 11, "Manhã"),
    (1718452800, "2024-06-15 12:00:00", 12, "Tarde"),
    (1718474399, "2024-06-15 17:59:59", 17, "Tarde"),
    (1718474400, "2024-06-15 18:00:00", 18, "Noite"),
    (None, None, None, "Noite"),
]


def test_epoch_text_hour_and_day_part(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMES], "e BIGINT")
    out = df.select(epoch_to_text(F.col("e")).alias("text"), epoch_hour(F.col("e")).alias("h")) \
            .select("text", "h", day_part(F.col("h")).alias("part")).collect()
    assert [(r.text, r.h, r.part) for r in out] == [tuple(x[1:]) for x in TIMES]


def test_planar_distance_has_no_wrap_and_propagates_null(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0), (0.0, 179.0, 0.0, -179.0), (None, 0.0, 1.0, 1.0)],
                               "lat DOUBLE, lon DOUBLE, mlat DOUBLE, mlon DOUBLE")
    out = [r.d for r in df.select(planar_distance(F.col("lat"), F.col("lon"), F.col("mlat"),
                                                  F.col("mlon")).alias("d")).collect()]
    assert out == [5.0, 358.0, None]


def _txn(**kw):
    base = {c: None for c in BRONZE_COLUMNS}
    base.update(kw)
    return Row(**base)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_DDL + ", `source_file` STRING")


def test_dedup_keeps_rows_that_differ_only_in_index(spark):
    a = _txn(Unnamed=1, cc_num="4000", amt=10.0, source_file="f1")
    same_other_file = _txn(Unnamed=1, cc_num="4000", amt=10.0, source_file="f2")
    other_index = _txn(Unnamed=2, cc_num="4000", amt=10.0, source_file="f1")
    all_null = _txn(source_file="f3")
    df = _bronze(spark, [a, same_other_file, other_index, all_null, all_null])
    out = refine.dedup_rows(df)
    assert out.count() == 3
    assert refine.dedup_rows(out).count() == 3


def test_fraud_rate_counts_other_labels_in_denominator(spark):
    rows = [_txn(Unnamed=i, category="x", is_fraud=f) for i, f in enumerate([1, 0, 2, None])]
    silver = refine.silver_transactions(_bronze(spark, rows))
    (r,) = marts.fraud_rate_by_category(silver).collect()
    assert r.taxa_fraude_percentual == 25.0
    (c,) = marts.fraud_count_by_category(silver).collect()
    assert c.fraudes == 1


def test_mean_ignores_null_amounts(spark):
    ts = dt.datetime(2024, 6, 15, 12)
    dob = dt.date(1990, 1, 1)
    rows = [_txn(Unnamed=i, amt=a, trans_date_trans_time=ts, dob=dob) for i, a in enumerate([10.0, 20.0, None])]
    (r,) = marts.avg_amount_by_age_band(refine.silver_transactions(_bronze(spark, rows))).collect()
    assert r.valor_medio_transacoes == 15.0


def test_no_fraud_gives_zero_rates_and_null_shares(spark):
    rows = [_txn(Unnamed=i, category=c, is_fraud=0) for i, c in enumerate(["a", "b"])]
    rates = marts.fraud_rate_by_category(refine.silver_transactions(_bronze(spark, rows)))
    out = marts.fraud_rate_share(rates).collect()
    assert sorted((r.taxa_fraude_percentual, r.share) for r in out) == [(0.0, None), (0.0, None)]


def test_shares_sum_to_one(spark):
    rows = [_txn(Unnamed=i, category=c, is_fraud=f)
            for i, (c, f) in enumerate([("a", 1), ("a", 0), ("b", 1), ("b", 1), ("c", 0)])]
    rates = marts.fraud_rate_by_category(refine.silver_transactions(_bronze(spark, rows)))
    shares = [r.share for r in marts.fraud_rate_share(rates).collect() if r.share is not None]
    assert sum(shares) == pytest.approx(1.0)


def test_empty_silver_gives_empty_marts_with_schemas(spark):
    silver = refine.silver_transactions(_bronze(spark, []))
    assert silver.columns == SILVER_COLUMNS
    for build, cols in [(marts.avg_amount_by_age_band, ["faixa_etaria", "valor_medio_transacoes"]),
                        (marts.count_by_merchant, ["comerciante", "total_transacoes"]),
                        (marts.fraud_rate_by_category, ["categoria", "taxa_fraude_percentual"])]:
        out = build(silver)
        assert out.columns == cols and out.count() == 0


def test_top_merchants_breaks_ties_by_name_with_null_last(spark):
    counts = spark.createDataFrame(
        [(None, 5), ("b", 5), ("a", 5), ("c", 9)] + [(f"m{i:02d}", 1) for i in range(12)],
        "comerciante STRING, total_transacoes BIGINT")
    out = [(r.comerciante, r.total_transacoes) for r in marts.top_merchants(counts).collect()]
    assert out[:4] == [("c", 9), ("a", 5), ("b", 5), (None, 5)]
    assert len(out) == 10 and out[4:] == [(f"m{i:02d}", 1) for i in range(6)]


def test_normalized_text_trims_unicode_space_and_lowers(spark):
    from txnlake.functions import normalized_text
    df = spark.createDataFrame([("  Fuel_Station\t",), (" FUEL_STATION ",), ("fuel station",)], "c STRING")
    out = [r.n for r in df.select(normalized_text(F.col("c")).alias("n")).collect()]
    assert out == ["fuel_station", "fuel_station", "fuel station"]


def test_age_band_can_label_unknown_ages(spark):
    df = spark.createDataFrame([(None,), (17,), (70,)], "age INT")
    out = [r.b for r in df.select(age_band(F.col("age"), null_label="desconhecida").alias("b")).collect()]
    assert out == ["desconhecida", "Menor de 18", "65+"]


def test_card_number_check_rejects_trailing_line_breaks(spark):
    from txnlake.functions import valid_card_number
    df = spark.createDataFrame([("4000000000000001",), ("4000000000000001\n",), ("4000000000000001\r",),
                                ("4000 0000 0000 0001",), ("cc_num",), (None,)], "c STRING")
    out = [r.v for r in df.select(valid_card_number(F.col("c")).alias("v")).collect()]
    assert out == [True, False, False, False, False, False]
