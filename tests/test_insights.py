"""Fraud analytics against SQL or brute-force answers."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from txnlake.operators import insights
from txnlake.operators.features import with_silver_features
from txnlake.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_chargeback_latency_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.chargeback_latency(spark, data_dir), insights.CHARGEBACK_LATENCY_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_model_drift_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.model_drift_by_month(spark, data_dir), insights.MODEL_DRIFT_BY_MONTH_SQL, data_dir)


def test_velocity_alerts_match_brute_force(spark, sf001):
    silver = jobs.silver_view(spark, sf001)
    got = {(r.numero_cartao, r.window_start): (r.transacoes, round(r.total_amount or 0, 6))
           for r in insights.card_velocity_alerts(silver, max_transactions=3, max_amount=800.0).collect()}
    rows = silver.where(F.col("numero_cartao").isNotNull() & F.col("unix_time").isNotNull()) \
                 .select("numero_cartao", "unix_time", "valor").collect()
    windows = {}
    for r in rows:
        start = (r.unix_time // 900) * 900
        for k in range(4):                      # the four 15-minute-sliding hours covering it
            w = start - k * 900
            n, amt = windows.get((r.numero_cartao, w), (0, 0.0))
            windows[(r.numero_cartao, w)] = (n + 1, amt + (r.valor or 0.0))
    want = {(c, dt.datetime.fromtimestamp(w, dt.timezone.utc).replace(tzinfo=None)): (n, round(a, 6))
            for (c, w), (n, a) in windows.items() if n > 3 or a > 800.0}
    assert got == want


def test_distance_outliers_use_each_merchant_median(spark, sf001):
    silver = jobs.silver_view(spark, sf001)
    featured = with_silver_features(silver).where(
        F.col("comerciante").isNotNull() & F.col("distancia_cliente_comerciante").isNotNull())
    by_merchant = {}
    for r in featured.select("comerciante", "distancia_cliente_comerciante").collect():
        by_merchant.setdefault(r.comerciante, []).append(r.distancia_cliente_comerciante)
    got = insights.merchant_distance_outliers(silver).collect()
    assert got
    for r in got:
        values = sorted(by_merchant[r.comerciante])
        assert statistics.median_low(values) * 0.98 <= r.median_distance <= statistics.median_high(values) * 1.02
        assert r.distancia_cliente_comerciante > max(5 * r.median_distance, 1.0)


@pytest.mark.parametrize("bucket", [60, 3600, 86400 * 30])
def test_consecutive_pairs_equal_a_plain_sort(spark, sf001, bucket):
    silver = jobs.silver_view(spark, sf001).where(
        F.col("numero_cartao").isNotNull() & F.col("unix_time").isNotNull()) \
        .withColumn("_id", F.coalesce(F.col("id_transacao"), F.lit("")))
    got = insights.consecutive_pairs(silver, "numero_cartao", "unix_time", "_id", ["valor"], bucket)
    got = sorted((r.numero_cartao, r.prev_unix_time, r.prev__id, r.unix_time, r._id) for r in got.collect())
    by_card = {}
    for r in silver.select("numero_cartao", "unix_time", "_id").collect():
        by_card.setdefault(r.numero_cartao, []).append((r.unix_time, r._id))
    want = []
    for card, events in by_card.items():
        events.sort()
        want += [(card, a[0], a[1], b[0], b[1]) for a, b in zip(events, events[1:])]
    assert got == sorted(want)


def test_travel_speed_flags_only_fast_far_pairs(spark, sf001):
    out = jobs.holder_travel_speed(spark, sf001).collect()
    for r in out:
        assert r.distance_km >= insights.TRAVEL_MIN_KM
        assert r.speed_kmh is None or r.speed_kmh > insights.TRAVEL_MAX_KMH


def test_travel_speed_matches_brute_force(spark, sf001):
    import math
    silver = jobs.silver_view(spark, sf001)
    got = {(r.numero_cartao, r.previous_transacao, r.id_transacao)
           for r in insights.holder_travel_speed(silver, max_kmh=300.0, min_km=50.0).collect()}
    rows = silver.where(F.col("numero_cartao").isNotNull() & F.col("unix_time").isNotNull()
                        & F.col("latitude_comerciante").isNotNull() & F.col("longitude_comerciante").isNotNull()) \
                 .select("numero_cartao", "unix_time", "id_transacao", "latitude_comerciante",
                         "longitude_comerciante").collect()
    by_card = {}
    for r in rows:
        by_card.setdefault(r.numero_cartao, []).append(
            (r.unix_time, r.id_transacao or "", r.id_transacao, r.latitude_comerciante, r.longitude_comerciante))

    def km(a, b):
        p1, p2 = math.radians(a[3]), math.radians(b[3])
        dp, dl = math.radians(b[3] - a[3]), math.radians(b[4] - a[4])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    want = set()
    for card, events in by_card.items():
        events.sort(key=lambda e: (e[0], e[1]))
        for a, b in zip(events, events[1:]):
            d, hours = km(a, b), (b[0] - a[0]) / 3600.0
            if d >= 50.0 and (hours <= 0 or d / hours > 300.0):
                want.add((card, a[2], b[2]))
    assert got == want and got


def test_travel_speed_counts_versions_of_a_transaction_once(spark):
    """Made-up rows: "a" was sent again with another position, which is no journey."""
    rows = spark.createDataFrame(
        [("1", 0, "a", 40.0, -70.0, 0), ("1", 60, "a", 50.0, -70.0, 1), ("1", 600, "b", 40.0, -90.0, 0)],
        "numero_cartao string, unix_time long, id_transacao string, latitude_comerciante double, "
        "longitude_comerciante double, fraude int")
    found = insights.holder_travel_speed(rows).collect()
    assert [(r.previous_transacao, r.id_transacao) for r in found] == [("a", "b")]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_velocity_alerts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.card_velocity_alerts(spark, data_dir), insights.CARD_VELOCITY_ALERTS_SQL, data_dir)
