"""Landing CSV files: the streaming reader, and the same parse rules over raw lines.

Files are comma-separated with double-quote quoting (``""`` inside quotes is one quote),
24 fields matched to the transaction columns by position.  The parse is permissive: an
empty field or one its type cannot hold is NULL, missing trailing fields are NULL and
extra fields are dropped.  Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC, dates
``yyyy-MM-dd``.  A byte-order mark and a trailing ``\\r`` are not data; text is kept
exactly, surrounding spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from txnlake.schema import SOURCE_FILE, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

LANDING_PREFIX = "landing/transactions"

CSV_OPTIONS: dict[str, str] = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Files are tracked by path; a late file must still be read whatever its modification time,
# so the age cut-off of the file source lies before the earliest time a file can have.
MAX_FILE_AGE = "100000d"


def source_file_from_path(path: Column, prefix: str = LANDING_PREFIX) -> Column:
    """The lake-relative path of a landing file, e.g. ``landing/transactions/dt=.../x.csv``."""
    # The path comes as a URI, in which a plus sign stands for itself.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit(prefix + "/"), F.regexp_extract(plain, f"(?s).*/{prefix}/(.*)$", 1))


def read_landing_stream(spark: SparkSession, landing_dir: str, header: bool = True,
                        max_files_per_trigger: int | None = None,
                        prefix: str = LANDING_PREFIX) -> DataFrame:
    """Stream every file, whatever its name, under ``landing_dir`` as bronze rows.

    With ``header`` the first line of every file is skipped whatever it holds; without it
    every line is data, so a header line becomes a row of column names and NULLs.  New
    files are found by path; a file rewritten in place is not read again.
    """
    reader = (spark.readStream.schema(TRANSACTION_SCHEMA).options(**CSV_OPTIONS)
                   .option("header", str(header).lower())
                   .option("recursiveFileLookup", "true")
                   .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(landing_dir)
    return raw.select(*[F.col(c) for c, _ in TRANSACTION_FIELDS],
                      source_file_from_path(F.col("_metadata.file_path"), prefix).alias(SOURCE_FILE))


def read_landing_batch(spark: SparkSession, landing_dir: str, header: bool = True,
                       prefix: str = LANDING_PREFIX) -> DataFrame:
    """The same parse as :func:`read_landing_stream`, as a batch read of all files."""
    raw = (spark.read.schema(TRANSACTION_SCHEMA).options(**CSV_OPTIONS)
                .option("header", str(header).lower())
                .option("recursiveFileLookup", "true")
                .csv(landing_dir))
    return raw.select(*[F.col(c) for c, _ in TRANSACTION_FIELDS],
                      source_file_from_path(F.col("_metadata.file_path"), prefix).alias(SOURCE_FILE))


# --- the parse rules over raw lines (``landing_files``-shaped tables) ------------------

# A whole field in double quotes; its commas do not split.  The possessive parts never go
# back, so even a very long field is matched in one pass.
QUOTED_FIELD = r'(?<=^|,)"(?:[^"]++|"")*+"(?=,|$)'

# Clean field shapes, anchored with \z (Java's $ would also accept a trailing line terminator).
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def clean_line(line: Column) -> Column:
    """A line without a leading byte-order mark or trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def field_count(line: Column) -> Column:
    """Number of CSV fields of a cleaned line."""
    return F.regexp_count(F.regexp_replace(line, QUOTED_FIELD, "x"), F.lit(",")) + 1


def text_fields(line: Column) -> Column:
    """The transaction fields of a cleaned line as text, split by the parser that ingest uses."""
    schema = ", ".join(f"`{name}` STRING" for name, _ in TRANSACTION_FIELDS)
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[name] for name, _ in TRANSACTION_FIELDS])


def field_fits(field: Column, sql_type: str) -> Column:
    """True when a non-empty field holds a value of ``sql_type``."""
    if sql_type == "STRING":
        return F.lit(True)
    if sql_type == "INT":
        as_long = field.try_cast("bigint")
        return field.rlike(INT_PATTERN) & as_long.between(-(2 ** 31), 2 ** 31 - 1)
    if sql_type == "BIGINT":
        return field.rlike(INT_PATTERN) & field.try_cast("bigint").isNotNull()
    if sql_type == "DOUBLE":  # ingest ignores white space around these
        return F.regexp_replace(field, r"^[\x00-\x20]+|[\x00-\x20]+\z", "").rlike(DOUBLE_PATTERN)
    if sql_type == "DATE":
        return field.rlike(DATE_PATTERN) & F.try_to_timestamp(field, F.lit("yyyy-MM-dd")).isNotNull()
    if sql_type == "TIMESTAMP":
        return (field.rlike(TIMESTAMP_PATTERN)
                & F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    raise ValueError(sql_type)


def first_versions(lines: DataFrame) -> DataFrame:
    """Lines of the first version of each path -- the only version ingest reads."""
    earliest = lines.groupBy("file_path").agg(F.min("file_time").alias("file_time"))
    return lines.join(earliest, ["file_path", "file_time"], "left_semi")


def ingested_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Lines that ingest turns into rows: first versions, not blank, and (with ``header``) not
    the first such line of a file."""
    kept = first_versions(lines).where(F.regexp_replace("line", r"[\x00-\x20]+", "") != "")
    if header:
        first = kept.groupBy(F.col("file_path").alias("_path")).agg(F.min("line_no").alias("_first"))
        kept = kept.join(first, F.col("file_path") == F.col("_path")).where(F.col("line_no") > F.col("_first")).drop("_path", "_first")
    return kept


def bad_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Ingested lines that do not parse cleanly: a field count other than 24, or a
    non-empty field among the first 24 that its column's type cannot hold.

    ``columns`` names further columns of ``lines`` to keep.

    The line is split once; the 24 checks are one higher-order function over the split
    fields paired with the column names and types, so the split is not repeated per field.
    """
    meta = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"))
                     for n, t in TRANSACTION_FIELDS])

    def check(value: Column, column: Column) -> Column:
        fits = F.lit(True)
        for sql_type in sorted({t for _, t in TRANSACTION_FIELDS} - {"STRING"}):
            fits = F.when(column["type"] == sql_type, field_fits(value, sql_type)).otherwise(fits)
        bad = value.isNotNull() & (value != "") & ~F.coalesce(fits, F.lit(False))
        return F.when(bad, column["name"])

    parsed = (ingested_lines(lines).withColumn("_clean", clean_line(F.col("line")))
                                   .withColumn("_fields", text_fields(F.col("_clean"))))
    flags = F.zip_with("_fields", meta, check)
    return (parsed.select("line_id", "file_path", "line_no",
                          field_count(F.col("_clean")).cast("int").alias("field_count"),
                          F.filter(flags, lambda x: x.isNotNull()).alias("bad_fields"), *columns)
                  .where((F.col("field_count") != len(TRANSACTION_FIELDS)) | (F.size("bad_fields") > 0)))
