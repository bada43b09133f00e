"""The speed path: stream landing files, derive features, score, append to the live table.

It reads landing directly, not silver: repeated lines are scored as often as they occur,
and names stay raw.  The model is loaded once when the query starts and broadcast to the
executors.  The live table is a streaming file sink with its own checkpoint, apart from
bronze's, so both paths see every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.features import derive_features
from txnlake.operators.scoring import score
from txnlake.schema import LIVE_SCORED_TABLE, SCORED_COLUMNS
from txnlake.sources.lake import Lake, guard_sink
from txnlake.sources.landing import read_landing_stream

TRIGGER_INTERVAL = "2 seconds"


def start_scoring_stream(spark: SparkSession, lake: Lake, model,
                         columns: Sequence[str] = SCORED_COLUMNS,
                         table: str = LIVE_SCORED_TABLE,
                         interval: str = TRIGGER_INTERVAL,
                         max_files_per_trigger: int | None = None,
                         header: bool = True, in_jvm: bool = False) -> StreamingQuery:
    """Start scoring new landing files every ``interval``; returns the running query.

    ``columns`` restricts what the live table stores, e.g. to leave out holder data.
    ``header`` must match the ingest's setting, so both paths read the same rows.
    ``in_jvm`` scores a model that can state itself as a Spark expression without Python.
    """
    sink = lake.live_dir(table)
    checkpoint = lake.speed_checkpoint(table)
    guard_sink(spark, sink, checkpoint)
    raw = read_landing_stream(spark, lake.landing_dir, header=header,
                              max_files_per_trigger=max_files_per_trigger)
    scored = score(derive_features(raw), model, in_jvm=in_jvm).select(*columns)
    return (scored.writeStream.format(lake.fmt).outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .trigger(processingTime=interval)
                  .start(sink))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process every file available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
