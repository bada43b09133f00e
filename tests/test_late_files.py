"""Landed files are read whatever their name and modification time."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from txnlake.schema import TRANSACTION_FIELDS
from txnlake.sources.landing import bad_lines, read_landing_stream

LINE = ",".join(["7"] + [""] * (len(TRANSACTION_FIELDS) - 1)) + "\n"


def test_no_file_is_too_old_or_badly_named(spark, tmp_path):
    folder = tmp_path / "landing" / "transactions"
    folder.mkdir(parents=True)

    def land(name: str, age_days: float | None) -> None:
        (folder / name).write_text(LINE)
        changed = 0 if age_days is None else time.time() - 86400 * age_days
        os.utime(folder / name, (changed, changed))

    def ingest() -> None:
        (read_landing_stream(spark, str(folder), header=False).writeStream.trigger(availableNow=True)
            .option("checkpointLocation", str(tmp_path / "checkpoint")).format("parquet")
            .start(str(tmp_path / "out")).awaitTermination())

    land("first.csv", 0)
    ingest()
    late = {"epoch.csv": None, "month.csv": 30, "UPPER.CSV": 1, "plain": 1, "sp ace+.csv": 1}
    for name, age in late.items():
        land(name, age)
    ingest()
    found = [r.source_file for r in spark.read.parquet(str(tmp_path / "out")).select("source_file").collect()]
    assert sorted(found) == sorted(f"landing/transactions/{name}" for name in ["first.csv", *late])


def test_bad_lines_splits_as_ingest_does(spark):
    # Made-up lines: a stray quote, a quoted comma, a very long quoted field, a missing field.
    street = [n for n, _ in TRANSACTION_FIELDS].index("street")
    blank = [""] * len(TRANSACTION_FIELDS)

    def line(value: str) -> str:
        return ",".join([*blank[:street], value, *blank[street + 1:]])

    rows = [line('12 Main 5" St'), line('"a, b"'), line('"' + '""' * 20_000 + '"'), line("x")[:-1]]
    lines = spark.createDataFrame([(i, "f", i + 1, text) for i, text in enumerate(rows)], "line_id long, file_path string, line_no long, line string")
    found = bad_lines(lines.withColumn("file_time", F.lit(0)).withColumn("line_no", F.col("line_no") + 1)).collect()
    assert [(r.line_id, r.field_count, r.bad_fields) for r in found] == [(3, len(TRANSACTION_FIELDS) - 1, [])]
