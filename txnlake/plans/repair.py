"""Keeps lines that do not parse cleanly in quarantine, and brings repaired ones back to bronze.

Bronze's files belong to the stream that appends to them, so they are never rewritten.  Repairs
are a small table beside them, and every batch read of bronze puts the repaired rows in place of
the faulty ones.  Rebuild silver to take them over; streams over bronze deliver rows as ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.repair import repaired_lines, still_quarantined
from txnlake.session import ensure_utc, reliable_checkpoint
from txnlake.sources.lake import Lake, committed_versions, publish, read_current
from txnlake.sources.landing import bad_lines


def quarantine_lines(spark: SparkSession, lake: Lake, lines: DataFrame) -> DataFrame:
    """Replace the quarantine by the lines among ``lines`` that do not parse cleanly."""
    ensure_utc(spark)
    publish(spark, bad_lines(lines, "line"), lake.quarantine_dir, lake.fmt)
    return read_current(spark, lake.quarantine_dir, lake.fmt)


def repair_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Repair what can be repaired in the quarantine and return all repairs made so far.

    Repaired lines leave the quarantine unless another fault remains.  A line is repaired once:
    with nothing new to repair no table is written.  Repairs are stored before the quarantine
    changes, so a run that stops in between is completed by the next.
    """
    ensure_utc(spark)
    quarantined = read_current(spark, lake.quarantine_dir, lake.fmt)
    found = reliable_checkpoint(repaired_lines(quarantined), "repaired-lines")
    if committed_versions(spark, lake.repairs_dir):
        if found.isEmpty():
            return read_current(spark, lake.repairs_dir, lake.fmt)
        stored = read_current(spark, lake.repairs_dir, lake.fmt)
        repairs = stored.unionByName(found.join(stored.select("line_id"), "line_id", "left_anti"))
    else:
        repairs = found
    publish(spark, repairs, lake.repairs_dir, lake.fmt)
    publish(spark, still_quarantined(quarantined, found), lake.quarantine_dir, lake.fmt)
    return read_current(spark, lake.repairs_dir, lake.fmt)
