"""The lake's layout: where each table and checkpoint lives, and how tables are replaced.

Layout under one root (any Hadoop file-system URI)::

    landing/transactions/dt=YYYY-MM-DD/*.csv   files as they land
    bronze/history                             rows loaded before streaming ingest (optional)
    bronze/transactions                        streaming ingest sink (append)
    bronze/repairs/<version>                   rows repaired since, with the faulty rows they replace
    silver/transactions/<version>              silver, one directory per rebuild
    silver/<table>/<version>                   tables kept beside it, such as the current transactions
    gold/<mart>/<version>                      the three marts, one directory per rebuild
    gold/live_deteccao_fraude                  scoring stream sink (append)
    quarantine/transactions/<version>          landing lines that did not parse cleanly
    models/<name>                              saved models
    _checkpoint/<stream>                       one checkpoint per stream

Plain Parquet has no atomic overwrite: a failed overwrite in place leaves an empty
directory.  A rebuild therefore writes a new version directory and is only published
once the write has committed (its ``_SUCCESS`` marker exists); readers take the newest
committed version, so a failed rebuild leaves the previous one readable.  Streaming sinks
keep Spark's own commit log, so a reader of a sink sees only committed micro-batches.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.repair import with_repairs, with_repairs_sql
from txnlake.schema import (
    BRONZE_COLUMNS, BRONZE_SCHEMA, BRONZE_TABLE, GOLD_MARTS, LIVE_SCORED_TABLE, SCORED_DDL, SILVER_TABLE,
)
from txnlake.sources.landing import LANDING_PREFIX


@dataclass(frozen=True)
class Lake:
    root: str
    fmt: str = "parquet"
    # Bronze rows stored before streaming ingest began, if any (e.g. an existing table).
    history: str | None = None
    # The time that new versions of the batch's tables are dated with; the present if None.
    run_time: datetime.datetime | None = None

    def __post_init__(self) -> None:
        if self.fmt == "delta":
            raise ValueError("tables are replaced by versioned directories; Delta tables are not supported")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing_dir(self) -> str:
        return self.path(LANDING_PREFIX)

    @property
    def bronze_history_dir(self) -> str:
        return self.history or self.path("bronze", "history")

    @property
    def bronze_dir(self) -> str:
        return self.path("bronze", "transactions")

    @property
    def repairs_dir(self) -> str:
        return self.path("bronze", "repairs")

    @property
    def bronze_checkpoint(self) -> str:
        return self.path("_checkpoint", "bronze")

    @property
    def silver_dir(self) -> str:
        return self.path("silver", "transactions")

    def silver_table(self, name: str) -> str:
        return self.path("silver", name)

    def gold_dir(self, mart: str) -> str:
        return self.path("gold", mart)

    def live_dir(self, name: str = LIVE_SCORED_TABLE) -> str:
        return self.path("gold", name)

    def speed_checkpoint(self, name: str = LIVE_SCORED_TABLE) -> str:
        return self.path("_checkpoint", name)

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoint", name)

    @property
    def quarantine_dir(self) -> str:
        return self.path("quarantine", "transactions")

    def model_dir(self, name: str) -> str:
        return self.path("models", name)


# --- file-system helpers ------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a directory."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version directories of a table whose write committed, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and path_exists(
                spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
            names.append(name)
    return [f"{table_dir.rstrip('/')}/{n}" for n in sorted(names)]


def new_version_name(at: datetime.datetime | None = None) -> str:
    """Sortable by time (``at``, or the present), unique across writers."""
    at = at or datetime.datetime.now(datetime.timezone.utc)
    return f"v{int(at.timestamp() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_time(version: str) -> datetime.datetime:
    """The time in a version directory's name."""
    return datetime.datetime.fromtimestamp(int(version.rsplit("/v", 1)[1].split("-")[0]) / 1000, datetime.timezone.utc)


# --- replacing and reading whole tables -----------------------------------------------------

# Versions that this process has written.  Only these may be removed again.
_written: set[str] = set()


def publish(spark: SparkSession, df: DataFrame, table_dir: str, fmt: str = "parquet",
            name: str | None = None, partition_by: list[str] | None = None, at: datetime.datetime | None = None,
            rows_per_file: int = 0) -> str:
    """Replace a table whole: write a new version, dated ``at``, then point readers (and
    ``name``) at it.  ``rows_per_file`` limits the files' rows, unless it is 0."""
    target = f"{table_dir.rstrip('/')}/{new_version_name(at)}"
    writer = df.write.format(fmt).mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # replaced versions stay for days
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    _written.add(target)
    if name:
        register_table(spark, name, target, fmt)
    return target


def clean_up_versions(spark: SparkSession, table_dir: str, min_age: datetime.timedelta,
                      now: datetime.datetime | None = None) -> list[str]:
    """Remove versions of a table that are not current and at least ``min_age`` old.

    Young versions stay, since a slow reader may still be using them, and the current one stays
    however old it is.  Only versions written by this process are deleted.  Others that have
    expired are returned, for whoever looks after the storage to remove.
    """
    now = now or datetime.datetime.now(datetime.timezone.utc)
    left = []
    for version in committed_versions(spark, table_dir)[:-1]:
        if now - version_time(version) < min_age:
            continue
        if version in _written:
            fs, hpath = _fs(spark, version)
            fs.delete(hpath, True)
            _written.discard(version)
        else:
            left.append(version)
    return left


def current_version(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> str:
    """Location of the newest committed version of a table."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return versions[-1]


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a replaced-whole table."""
    return spark.read.format(fmt).load(current_version(spark, table_dir, fmt))


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   ddl: str | None = None) -> None:
    """Give a location an SQL name, or move an existing name to a new location.

    ``ddl`` states the columns of a location that may hold no files yet.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {f'({ddl}) ' if ddl else ''}USING {fmt} LOCATION '{location}'")


# --- append-only streaming sinks -------------------------------------------------------------

def has_sink_log(spark: SparkSession, sink_dir: str) -> bool:
    """True when a streaming sink has committed at least one batch."""
    fs, hpath = _fs(spark, f"{sink_dir.rstrip('/')}/_spark_metadata")
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def guard_sink(spark: SparkSession, sink_dir: str, checkpoint_dir: str) -> None:
    """Refuse to start a stream on a sink whose checkpoint is gone.

    A fresh checkpoint would restart batch numbering, and the sink would silently skip
    the batch ids it has already committed.
    """
    if has_sink_log(spark, sink_dir) and not path_exists(spark, checkpoint_dir):
        raise RuntimeError(f"sink {sink_dir} has committed batches but its checkpoint "
                           f"{checkpoint_dir} is missing; restore it or use a new sink")


def read_sink(spark: SparkSession, sink_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every committed row of a streaming sink, read by location.

    Reading the sink directory goes through its commit log, so files of a micro-batch
    that has not committed are never listed; each call lists afresh.
    """
    return spark.read.format(fmt).load(sink_dir)


def bronze_locations(spark: SparkSession, lake: Lake) -> list[str]:
    """Where bronze's rows lie: those loaded before streaming ingest, and the ingest sink."""
    parts = [lake.bronze_history_dir] if path_exists(spark, lake.bronze_history_dir) else []
    return parts + ([lake.bronze_dir] if has_sink_log(spark, lake.bronze_dir) else [])


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze: rows loaded before streaming ingest, plus every committed ingested row, with
    repaired rows in place of faulty ones."""
    out = spark.createDataFrame([], BRONZE_SCHEMA)
    for i, part in enumerate(bronze_locations(spark, lake)):
        rows = read_sink(spark, part, lake.fmt).select(*BRONZE_COLUMNS)
        out = out.unionByName(rows) if i else rows
    if committed_versions(spark, lake.repairs_dir):
        out = with_repairs(out, read_current(spark, lake.repairs_dir, lake.fmt))
    return out


def register_lake_tables(spark: SparkSession, lake: Lake, database: str | None = None) -> list[str]:
    """Give the lake's six tables their SQL names in one schema, idempotently, and refresh them.

    ``database`` is made if missing; without it the session's current one is used.  Bronze may
    span its history and the ingest sink, so its name is a view over both.
    """
    schema = database or spark.catalog.currentDatabase()

    def qualified(name: str) -> str:
        return f"`{schema}`.`{name}`"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    parts = bronze_locations(spark, lake)
    if parts:
        columns = ", ".join(f"`{c}`" for c in BRONZE_COLUMNS)
        # Reading by location lists the files afresh for each query.
        rows = " UNION ALL ".join(f"SELECT {columns} FROM {lake.fmt}.`{part}`" for part in parts)
        if committed_versions(spark, lake.repairs_dir):
            rows = with_repairs_sql(rows, f"{lake.fmt}.`{current_version(spark, lake.repairs_dir)}`")
    else:
        rows = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in BRONZE_SCHEMA) + " WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(BRONZE_TABLE)} AS {rows}")
    names = [BRONZE_TABLE]
    for name, folder in [(SILVER_TABLE, lake.silver_dir), *[(mart, lake.gold_dir(mart)) for mart in GOLD_MARTS]]:
        if committed_versions(spark, folder):
            register_table(spark, qualified(name), current_version(spark, folder, lake.fmt), lake.fmt)
            names.append(name)
    # Empty until a transaction has been scored.
    ddl = None if has_sink_log(spark, lake.live_dir()) else SCORED_DDL
    register_table(spark, qualified(LIVE_SCORED_TABLE), lake.live_dir(), lake.fmt, ddl)
    spark.catalog.refreshTable(qualified(LIVE_SCORED_TABLE))
    return [*names, LIVE_SCORED_TABLE]
