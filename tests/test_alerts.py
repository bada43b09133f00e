"""Fraud alerts kept by a stream, against putting bursts together in plain Python."""

import random
import tempfile

from pyspark.sql import functions as F

from tests.oracle import normalized
from txnlake.schema import SCORED_DDL
from txnlake.sources.lake import Lake, read_current
from txnlake.streaming.alerts import ALERTS_TABLE, fraud_alerts, predicted_frauds, start_fraud_alerts

DAY = 24 * 3600


def plain_alerts(rows):
    bursts = {}
    for card, trans, time, amount, prediction in sorted((r for r in rows if r[0] and r[2] is not None), key=lambda r: (r[0], r[2])):
        if prediction != 1:
            continue
        of_card = bursts.setdefault(card, [])
        if not of_card or time - of_card[-1][-1][1] > DAY:
            of_card.append([])
        of_card[-1].append((trans, time, amount))
    return sorted((card, b[0][1], b[-1][1], len({t for t, _, _ in b if t}), max((a for *_, a in b if a is not None), default=None))
                  for card, found in bursts.items() for b in found)


def scored_rows(spark, rows):
    df = spark.createDataFrame(rows, "cc_num STRING, trans_num STRING, t BIGINT, amt DOUBLE, p FLOAT")
    df = df.withColumns({"unix_time": F.from_unixtime("t"), "fraud_prediction": F.col("p")})
    empty = spark.createDataFrame([], SCORED_DDL.replace("`unix_time` BIGINT", "`unix_time` STRING"))
    return empty.unionByName(df.drop("t", "p"), allowMissingColumns=True)


def as_seconds(alerts):
    return sorted(tuple(r) for r in alerts.select("cc_num", F.unix_seconds("first_time"), F.unix_seconds("last_time"),
                                                  "transactions", "largest_amount").collect())


def made_up_scores(seed):
    rnd = random.Random(seed)
    times = [k * DAY + d for k in range(0, 40, 3) for d in (0, 1, DAY - 1, DAY, DAY + 1, 2 * DAY)]
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, "t1", "t2", f"x{i}"]), rnd.choice([*times, None]),
             rnd.choice([None, 1.5, float(i)]), rnd.choice([1.0, 1.0, 0.0, None])) for i in range(120)]
    return rows + rows[:20]


def test_alerts_equal_plain_python(spark):
    for seed in range(3):
        rows = made_up_scores(seed)
        assert as_seconds(fraud_alerts(predicted_frauds(scored_rows(spark, rows)))) == plain_alerts(rows)


def test_late_rows_join_alerts_and_restarts_repeat_none(spark):
    """Rows arrive out of order over several runs on one checkpoint; the middle one comes last."""
    rows = [("a", "1", 0, 5.0, 1.0), ("a", "3", 2 * DAY, 7.0, 1.0), ("b", "4", 9, None, 1.0), ("a", "2", DAY, 6.0, 1.0)]
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    for i in range(len(rows)):
        scored_rows(spark, rows[i:i + 1]).write.mode("append").parquet(lake.live_dir())
        start_fraud_alerts(spark, lake, available_now=True).awaitTermination()
        assert as_seconds(read_current(spark, lake.gold_dir(ALERTS_TABLE))) == plain_alerts(rows[:i + 1])
    before = normalized(read_current(spark, lake.gold_dir(ALERTS_TABLE)).collect())
    start_fraud_alerts(spark, lake, available_now=True).awaitTermination()
    assert normalized(read_current(spark, lake.gold_dir(ALERTS_TABLE)).collect()) == before
