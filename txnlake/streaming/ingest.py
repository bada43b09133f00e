"""Incremental ingest: landing CSV files into the bronze table.

Each run loads every file not yet seen and stops (``availableNow``).  The checkpoint
records the files seen, so a rerun reads only new paths and a file rewritten in place is
not read again.  Bronze keeps every parsed line, duplicates and header rows included.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake.sources.lake import Lake, guard_sink, make_folder
from txnlake.sources.landing import read_landing_stream


def ingest_new_files(spark: SparkSession, lake: Lake, header: bool = True,
                     max_files_per_trigger: int | None = None,
                     sink_dir: str | None = None, checkpoint_dir: str | None = None) -> StreamingQuery:
    """Append the rows of every unseen landing file to bronze, then stop.

    ``header`` skips each file's first line; without it every line is data, as the
    original bronze reader had it.  Returns the finished query; its progress reports
    carry the row counts.
    """
    sink = sink_dir or lake.bronze_dir
    checkpoint = checkpoint_dir or lake.bronze_checkpoint
    guard_sink(spark, sink, checkpoint)
    make_folder(spark, lake.landing_dir)  # nothing may have landed yet
    stream = read_landing_stream(spark, lake.landing_dir, header=header,
                                 max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.format(lake.fmt).outputMode("append")
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start(sink))
    query.awaitTermination()
    return query


def rows_ingested(query: StreamingQuery) -> int:
    """Rows a finished ingest run appended, from its progress reports."""
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)
