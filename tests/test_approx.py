"""Approximate aggregates against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from txnlake.operators import marts, refine
from txnlake.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_distinct_cards_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    silver = jobs.silver_view(spark, data_dir)
    exact = {r.comerciante: (r.t, r.c) for r in silver.groupBy("comerciante").agg(
        F.count(F.lit(1)).alias("t"), F.count_distinct("numero_cartao").alias("c")).collect()}
    got = marts.approx_distinct_cards_per_merchant(silver).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, cards = exact[r.comerciante]
        assert r.transacoes == rows
        assert abs(r.cards_estimate - cards) <= 0.05 * cards


def test_distinct_cards_of_merchant_without_cards_is_zero(spark):
    df = spark.createDataFrame([("m", None), ("m", None), ("n", "1")], "comerciante STRING, numero_cartao STRING")
    got = {r.comerciante: r.cards_estimate for r in marts.approx_distinct_cards_per_merchant(df).collect()}
    assert got == {"m": 0.0, "n": 1.0}


def _exact_rank_ok(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_quantiles_are_amounts_near_their_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    silver = jobs.silver_view(spark, data_dir)
    amounts = {}
    for r in silver.where(F.col("valor").isNotNull()).select("categoria", "valor").collect():
        amounts.setdefault(r.categoria, []).append(r.valor)
    got = marts.approx_amount_quantiles_by_category(silver).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[r.categoria])
        assert r.amounts == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _exact_rank_ok(values, q, v), (r.categoria, q, v)


def test_small_category_quantiles_are_exact(spark):
    values = [float(v) for v in [5, 1, 4, 2, 3, 3, 9]]
    df = spark.createDataFrame([("c", v) for v in values], "categoria STRING, valor DOUBLE")
    (r,) = marts.approx_amount_quantiles_by_category(df).collect()
    s = sorted(values)
    assert (r.p50, r.p90, r.p99) == (s[math.ceil(0.5 * 7) - 1], s[math.ceil(0.9 * 7) - 1], s[math.ceil(0.99 * 7) - 1])


def test_refine_is_used_by_silver_view(spark, sf0001):
    assert jobs.silver_view(spark, sf0001).columns == refine.silver_transactions(
        jobs.read_bronze(spark, sf0001)).columns


def test_small_merchants_come_out_exact(spark):
    big = spark.range(20000).select(F.lit("big").alias("comerciante"),
                                    (F.col("id") % 5000).cast("string").alias("numero_cartao"))
    small = spark.createDataFrame([("small", str(i % 7)) for i in range(40)] + [(None, "1"), (None, None)],
                                  "comerciante STRING, numero_cartao STRING")
    got = {r.comerciante: (r.transacoes, r.cards_estimate)
           for r in marts.approx_distinct_cards_per_merchant(big.unionByName(small)).collect()}
    assert got["small"] == (40, 7.0) and got[None] == (2, 1.0)
    rows, est = got["big"]
    assert rows == 20000 and abs(est - 5000) <= 0.05 * 5000
