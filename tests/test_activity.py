"""Active cards from stored daily summaries, against exact distinct counts."""

import datetime
import tempfile

import pytest

from txnlake.plans import activity, jobs
from txnlake.sources.lake import Lake


def exact(rows, spans=activity.SPANS):
    cards = {}
    for time, card in rows:
        if time is not None:
            cards.setdefault(time.date(), set()).update({card} - {None})
    return {day: [len(set().union(*(cards.get(day - datetime.timedelta(days=k), set()) for k in range(span)))) for span in spans]
            for day in cards}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = exact([tuple(r) for r in jobs.silver_view(spark, data_dir).select("data_transacao", "numero_cartao").collect()])
    found = {r.day: list(r)[1:] for r in jobs.active_cards_rolling(spark, data_dir).collect()}
    assert found.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for day in want for a, b in zip(found[day], want[day], strict=True))


def test_late_and_repeated_rows_are_merged_into_their_days(spark):
    at = datetime.datetime(2024, 3, 1, 12)
    rows = [(at, "a"), (at, "b"), (at + datetime.timedelta(days=6), "a"), (at + datetime.timedelta(days=7), None), (None, "c")]
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    for part in (rows[2:], rows[:1], rows[:2], rows):
        stored = activity.merge_daily_cards(spark, lake, spark.createDataFrame(part, "data_transacao TIMESTAMP, numero_cartao STRING"))
    found = {r.day: [round(v) for v in list(r)[1:]] for r in activity.active_cards(stored).collect()}
    assert found == exact(rows)
