"""Repairing quarantined lines: made-up landing files through ingest, quarantine and repair."""

import datetime
import os
import tempfile

from tests.oracle import normalized
from txnlake.operators.repair import repaired_amount, repaired_time
from txnlake.plans.repair import quarantine_lines, repair_quarantine
from txnlake.plans.sql import lake_sql
from txnlake.sources.lake import Lake, committed_versions, read_bronze, read_current
from txnlake.streaming.ingest import ingest_new_files

PATH = "landing/transactions/dt=2024-05-01/made-up.csv"


def line(time="2024-05-01 10:00:00", amount="1.5", index="1", tail="0,123"):
    return f"{index},{time},42,shop,food,{amount},A,B,F,street,city,ST,1,1.0,2.0,5,job,1990-01-01,t1,1714557600,1.0,2.0,{tail}"


# Made-up lines with the amount and minute that bronze holds after the repair.
LINES = [
    ("header", None), (line(), (1.5, 0)), (line(amount="$40.00"), (40.0, 0)), (line(amount="N/A"), (None, 0)),
    (line(amount='"1.234,56"'), (1234.56, 0)), (line(amount='"1.234,56"'), (1234.56, 0)),
    (line("01/05/2024 10:07", "$7"), (7.0, 7)), (line("31/02/2024 10:07", '"40,00"'), (40.0, None)),
    (line("01/05/2024 10:09", "12.5O"), (None, 9)), (line(amount="$3.5", index="x", tail="0,123,extra"), (3.5, 0)),
    (line(amount=""), (None, 0)), (line("31/02/2024 10:07", "N/A"), (None, None)),
]


def test_texts_in_other_formats(spark):
    amounts = {"$40.00": 40.0, "$5": 5.0, "1.234,56": 1234.56, "40,00": 40.0, "1.234.567,00": 1234567.0, "N/A": None, "12.5O": None,
               "$ 4": None, "$1.234,56": None, "12.34,56": None, "40,0": None, "": None, None: None, "$4\n": None}
    df = spark.createDataFrame([(a,) for a in amounts], "t STRING")
    assert {r.t: r.v for r in df.select("t", repaired_amount(df.t).alias("v")).collect()} == amounts
    times = {"18/11/2024 15:39": 1731944340, "29/02/2023 10:00": None, "11/18/2024 15:39": None, "1/1/2024 10:00": None, "18/11/2024 24:00": None}
    df = spark.createDataFrame([(t,) for t in times], "t STRING")
    assert {r.t: r.v for r in df.select("t", repaired_time(df.t).cast("long").alias("v")).collect()} == times


def test_bronze_holds_repaired_rows_and_a_second_run_changes_nothing(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    os.makedirs(os.path.dirname(lake.path(PATH)))
    with open(lake.path(PATH), "w") as file:
        file.write("\n".join(text for text, _ in LINES))
    ingest_new_files(spark, lake)
    time = datetime.datetime(2024, 5, 1)
    lines = spark.createDataFrame([(i, PATH, time, i, text) for i, (text, _) in enumerate(LINES)],
                                  "line_id BIGINT, file_path STRING, file_time TIMESTAMP, line_no INT, line STRING")
    before = read_bronze(spark, lake).count()
    assert quarantine_lines(spark, lake, lines).count() == 9
    repairs = {r.line_id: (r.repaired, r.still_bad) for r in repair_quarantine(spark, lake).collect()}
    when = "trans_date_trans_time"
    assert repairs == {2: (["amt"], []), 4: (["amt"], []), 5: (["amt"], []), 6: ([when, "amt"], []), 7: (["amt"], [when]),
                       8: ([when], ["amt"]), 9: (["amt"], ["Unnamed"])}

    def bronze():
        return sorted(((r.amt, r.m) for r in read_bronze(spark, lake).selectExpr("amt", f"minute({when}) AS m").collect()), key=str)

    assert bronze() == sorted((values for _, values in LINES[1:]), key=str) and len(bronze()) == before
    named = lake_sql(spark, lake, "SELECT * FROM bronze_transactions", database="repaired_lake")
    assert normalized(named.collect()) == normalized(read_bronze(spark, lake).collect())

    def left():
        return {r.line_id: r.bad_fields for r in read_current(spark, lake.quarantine_dir).collect()}

    faults = {3: ["amt"], 7: [when], 8: ["amt"], 9: ["Unnamed"], 11: [when, "amt"]}
    assert left() == faults
    repair_quarantine(spark, lake)
    assert len(committed_versions(spark, lake.repairs_dir)) == 1 and left() == faults
    quarantine_lines(spark, lake, lines)  # the same lines are set aside again
    assert repair_quarantine(spark, lake).count() == len(repairs)
    assert left() == faults and bronze() == sorted((values for _, values in LINES[1:]), key=str)
