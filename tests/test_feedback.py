"""Labels joined to scores: the streams against SQL over whole tables, however they are split."""

import datetime
import random
import tempfile

import pytest

from tests.oracle import assert_matches_sql, normalized
from txnlake.schema import BRONZE_SCHEMA
from txnlake.sources.lake import Lake, read_sink
from txnlake.sources.tables import FRAUD_SCORES, read_bronze, read_table
from txnlake.streaming import feedback

SCORES = "score_id BIGINT, trans_num STRING, scored_at TIMESTAMP, model_version STRING, fraud_prediction FLOAT"
FIRST = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = feedback.score_feedback(read_table(spark, data_dir, FRAUD_SCORES), read_bronze(spark, data_dir))
    assert_matches_sql(rows, feedback.SCORE_FEEDBACK_SQL, data_dir)


def made_up_rows():
    """Scores and labels over 120 days, by day: with copies, labels of 0 and ids that are missing."""
    rnd = random.Random(4)
    scores = [(day, (i, rnd.choice(["a", "b", "c", "d", None]), FIRST + datetime.timedelta(days=day, hours=rnd.randrange(24)), "m", 1.0))
              for i, day in enumerate(rnd.choices(range(120), k=60))]
    labels = [(day, {"trans_num": rnd.choice(["a", "b", "c", "d", None]), "is_fraud": rnd.choice([1, 1, 0, None]),
                     "source_file": f"x/dt={(FIRST + datetime.timedelta(days=day)).date()}/f.csv"})
              for day in rnd.choices(range(120), k=60)]
    return scores + scores[:9], labels + labels[:9]


@pytest.mark.parametrize("score_cuts, label_cuts", [([40, 80], [40, 80]), ([100, 101], [3, 60]), ([0, 20], [119, 119])])
def test_any_split_of_the_streams_gives_the_same_rows(spark, score_cuts, label_cuts):
    """Each part is a run of its own on one checkpoint; one stream may be far ahead of the other."""
    scores, labels = made_up_rows()
    as_bronze = [(day, tuple((dict.fromkeys(BRONZE_SCHEMA.names) | row).values())) for day, row in labels]
    want = normalized(feedback.score_feedback(spark.createDataFrame([r for _, r in scores], SCORES),
                                              spark.createDataFrame([r for _, r in as_bronze], BRONZE_SCHEMA)).collect())
    plain = {(s[0], row["source_file"]) for _, s in scores for day, row in labels
             if s[1] and s[1] == row["trans_num"] and row["is_fraud"] == 1 and 0 <= day - (s[2] - FIRST).days <= 45}
    assert len(want) == len(plain) > 0
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    sides = [(scores, SCORES, lake.path("scores"), score_cuts), (as_bronze, BRONZE_SCHEMA, lake.bronze_dir, label_cuts)]
    for part in range(4):  # the last run has nothing new
        for rows, schema, folder, cuts in sides:
            first, last = [0, *cuts, 120, 120][part:part + 2]
            spark.createDataFrame([r for day, r in rows if first <= day < last], schema).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(schema).parquet(folder) for _, schema, folder, _ in sides]
        feedback.start_score_feedback(spark, lake, *streams, available_now=True).awaitTermination()
    assert normalized(read_sink(spark, lake.gold_dir(feedback.FEEDBACK_TABLE)).collect()) == want
