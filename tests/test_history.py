"""Card history features: against SQL, and against comparing every pair of made-up transactions."""

import random

import pytest

from tests.oracle import assert_matches_sql
from txnlake.operators import current, history
from txnlake.sources.tables import read_bronze

DAY = history.DAY_SECONDS
SCHEMA = "trans_num STRING, cc_num STRING, merchant STRING, unix_time BIGINT, amt DOUBLE, is_fraud INT"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = current.current_transactions(read_bronze(spark, data_dir))
    assert_matches_sql(history.card_history_features(rows), history.CARD_HISTORY_FEATURES_SQL, data_dir)


def made_up_rows(seed):
    """Times around the borders of days and windows, before 1970 too."""
    rnd = random.Random(seed)
    times = [k * DAY + d for k in (-31, -1, 0, 1, 2, 29, 30, 31) for d in (-1, 0, 1, 5000)]
    return [(str(i), rnd.choice(["x", "x", "y", None]), rnd.choice(["m", "n", None]), rnd.choice([*times, None]),
             rnd.choice([None, 1.25, 10.0, -3.5]), rnd.choice([0, 1, None])) for i in range(150)]


def found(spark, rows):
    return {r[0]: tuple(r)[4:] for r in history.card_history_features(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_windows_to_the_second(spark):
    rows = made_up_rows(1)
    want = {}
    for trans, card, merchant, time, _, _ in rows:
        if card is None or time is None:
            continue
        earlier = [r for r in rows if r[1] == card and r[3] is not None and r[3] < time]
        values = [time - max(r[3] for r in earlier) if earlier else None]
        for days in (1, 30):
            near = [r for r in earlier if time - r[3] <= days * DAY]
            values += [len(near), sum(r[4] or 0 for r in near)]
        want[trans] = (*values, None if merchant is None else any(r[2] == merchant for r in earlier))
    assert found(spark, rows) == want


def test_later_rows_and_labels_change_nothing(spark):
    rows = made_up_rows(2)
    known = [(*r[:5], None) for r in rows if r[3] is not None and r[3] <= 2 * DAY]
    everything = found(spark, rows)
    assert found(spark, known) == {r[0]: everything[r[0]] for r in known if r[1]}
    assert found(spark, []) == {}


def test_few_shuffles(spark):
    plan = history.card_history_features(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 5
