"""Data-quality reports over bronze rows and raw landing lines.

They watch what the permissive CSV parse lets through: header lines loaded as data,
NULLs, late rows, malformed card numbers, label drift between re-sends, and repeated or
redelivered files.  Every report is one or two aggregations; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions import count_where, is_header_row, normalized_text, utc_date, valid_card_number
from txnlake.schema import TRANSACTION_COLUMNS
from txnlake.session import reliable_checkpoint

HOLDER_PROFILE = ["first", "last", "gender", "street", "city", "state", "zip", "dob", "job"]
HEADER_PREFIX = ",trans_date_trans_time,cc_num,"
BOM = "﻿"


# --- bronze reports ----------------------------------------------------------------------

def column_null_profile(bronze: DataFrame) -> DataFrame:
    """NULLs per column in one pass: a single global aggregate, then an unpivot.

    NaN is a value, not NULL.
    """
    cols = bronze.columns
    counts = bronze.agg(F.count(F.lit(1)).alias("_rows"),
                        *[count_where(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)", "_rows") \
                 .select("column_name", F.col("_rows").alias("rows"), "nulls")


def header_rows_in_bronze(bronze: DataFrame) -> DataFrame:
    """Header lines loaded as data, per source file."""
    return (bronze.where(is_header_row())
                  .groupBy("source_file").agg(F.count(F.lit(1)).alias("header_rows")))


def file_date(source_file) -> F.Column:
    """The landing date in the ``dt=YYYY-MM-DD`` segment of a landing path, else NULL."""
    text = F.regexp_extract(source_file, r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text).try_cast("date")


def late_rows_report(bronze: DataFrame) -> DataFrame:
    """Per landing date: rows, rows dated before it, and the largest delay in days."""
    dated = (bronze.where(F.col("trans_date_trans_time").isNotNull())
                   .withColumn("file_date", file_date(F.col("source_file")))
                   .withColumn("_late", F.datediff(F.col("file_date"),
                                                   utc_date(F.col("trans_date_trans_time")))))
    return dated.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("_late") > 0).alias("late_rows"),
        F.max(F.when(F.col("_late") > 0, F.col("_late"))).cast("int").alias("max_days_late"),
    )


def unix_time_offset_profile(bronze: DataFrame) -> DataFrame:
    """How far ``unix_time`` is from ``trans_date_trans_time`` read as UTC, in seconds."""
    both = bronze.where(F.col("unix_time").isNotNull() & F.col("trans_date_trans_time").isNotNull())
    offset = F.col("unix_time") - F.unix_seconds(F.col("trans_date_trans_time"))
    return (both.withColumn("offset_seconds", offset)
                .groupBy("offset_seconds")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cc_num").alias("cards")))


def invalid_card_numbers(bronze: DataFrame) -> DataFrame:
    """Card-number values that are not 12 to 19 ASCII digits, NULL included."""
    return (bronze.where(~valid_card_number(F.col("cc_num")))
                  .groupBy("cc_num").agg(F.count(F.lit(1)).alias("rows")))


def category_variants(bronze: DataFrame) -> DataFrame:
    """Raw categories that share a trimmed, lower-cased form with another raw value.

    Aggregates to one row per raw value first; the window then runs over at most a few
    raw spellings per normalised value.
    """
    per_value = (bronze.where(F.col("category").isNotNull())
                       .groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
                       .withColumn("norm", normalized_text(F.col("category"))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return (per_value.withColumn("_spellings", spellings)
                     .where(F.col("_spellings") > 1)
                     .select("norm", "category", "rows"))


def duplicate_lines_by_file(bronze: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all columns, and the difference.

    Two stacked aggregations -- (file, row) then file -- and no join.
    """
    per_row = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("source_file")
                   .agg(F.sum("_n").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
                   .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def transactions_with_versions(bronze: DataFrame) -> DataFrame:
    """Transaction ids whose rows differ: re-exports, corrected amounts, label changes."""
    keyed = bronze.where(F.col("trans_num").isNotNull())
    # "more than one distinct non-NULL value" is min != max, which needs no distinct count
    versions = (keyed.select(*TRANSACTION_COLUMNS).dropDuplicates()
                     .groupBy("trans_num")
                     .agg(F.count(F.lit(1)).alias("versions"),
                          F.min("is_fraud").alias("_l0"), F.max("is_fraud").alias("_l1"),
                          F.min("amt").alias("_a0"), F.max("amt").alias("_a1"))
                     .where(F.col("versions") > 1))
    files = (keyed.select("trans_num", "source_file").dropDuplicates()
                  .groupBy("trans_num").agg(F.count("source_file").alias("files")))
    return (versions.join(files, "trans_num")
                    .select("trans_num", "versions", "files",
                            F.coalesce(F.col("_l0") != F.col("_l1"), F.lit(False)).alias("labels_differ"),
                            F.coalesce(F.col("_a0") != F.col("_a1"), F.lit(False)).alias("amounts_differ")))


def holder_profile_conflicts(bronze: DataFrame) -> DataFrame:
    """Cards whose holder details differ across rows; NULL is a value, text compares exactly."""
    per_profile = (bronze.where(F.col("cc_num").isNotNull())
                         .groupBy("cc_num", *HOLDER_PROFILE).agg(F.count(F.lit(1)).alias("_n")))
    return (per_profile.groupBy("cc_num")
                       .agg(F.count(F.lit(1)).alias("profiles"), F.sum("_n").cast("bigint").alias("rows"))
                       .where(F.col("profiles") > 1))


# --- landing line reports -------------------------------------------------------------------

def _without_cr(line) -> F.Column:
    return F.regexp_replace(line, "\r\\z", "")


def landing_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file version: line counts, header, BOM, CRLF, blanks, and whether
    ingest reads it (the first version of its path)."""
    first_line = F.min_by(F.col("line"), F.col("line_no"))
    versions = lines.groupBy("file_path", "file_time").agg(
        F.count(F.lit(1)).alias("lines"),
        first_line.alias("_first"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        count_where(_without_cr(F.col("line")) == "").alias("blank_lines"),
    )
    first_clean = _without_cr(F.regexp_replace(F.col("_first"), f"^{BOM}", ""))
    has_header = first_clean.startswith(HEADER_PREFIX)
    earliest = F.min("file_time").over(Window.partitionBy("file_path"))
    return versions.select(
        "file_path", "file_time", "lines",
        F.col("_first").startswith(BOM).alias("has_bom"),
        has_header.alias("has_header"),
        "crlf", "blank_lines",
        (F.col("lines") - F.col("blank_lines") - F.when(has_header, 1).otherwise(0)).alias("data_lines"),
        (F.col("file_time") == earliest).alias("first_version"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """File versions whose content equals an earlier version under another path.

    A version's content is fingerprinted without collecting it: the line count and the
    sums of two independent 64-bit hashes of (line_no, line), which partial aggregation
    computes per task.  The fingerprints -- one small row per version -- are checkpointed,
    so the lines are scanned once for them.  Within a class of equal fingerprints, ordered
    by (file_time, file_path), the earliest version ``first`` and the earliest version
    under another path than ``first``'s (``second``) are found by aggregation.  A version's
    copy is ``first`` when its path differs from ``first``'s, else ``second`` when that is
    earlier -- one candidate per version, never all pairs of a class.  Each candidate is
    then confirmed exactly in one more pass over the lines: every line of the two versions
    is tagged with its pair and side, and the pair holds when every line number carries
    the same text on both sides.  A hash collision can therefore never report a false copy.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("second-hash"), F.col("line"), F.col("line_no"))
    versions = reliable_checkpoint(lines.groupBy("file_path", "file_time").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_f1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_f2"),
    ))
    fp = ["lines", "_f1", "_f2"]
    version = F.struct(F.col("file_time"), F.col("file_path"))
    first = versions.groupBy(*fp).agg(F.min(version).alias("_first"))
    second = (versions.join(first, fp)
                      .where(F.col("file_path") != F.col("_first.file_path"))
                      .groupBy(*fp).agg(F.min(version).alias("_second")))
    candidate = F.when(F.col("file_path") != F.col("_first.file_path"), F.col("_first")) \
                 .when(F.col("_second") < version, F.col("_second"))
    pairs = (versions.join(first, fp).join(second, fp, "left")
                     .withColumn("_copy", candidate)
                     .where(F.col("_copy").isNotNull())
                     .select("file_path", "file_time",
                             F.col("_copy.file_path").alias("copy_of_path"),
                             F.col("_copy.file_time").alias("copy_of_time"), "lines"))
    pair_key = ["_pair_path", "_pair_time"]
    sides = (pairs.select(F.col("file_path").alias("_pair_path"), F.col("file_time").alias("_pair_time"),
                          "file_path", "file_time", F.lit(0).alias("_side"))
                  .unionByName(pairs.select(F.col("file_path").alias("_pair_path"),
                                            F.col("file_time").alias("_pair_time"),
                                            F.col("copy_of_path").alias("file_path"),
                                            F.col("copy_of_time").alias("file_time"), F.lit(1).alias("_side"))))
    per_line = (lines.join(sides, ["file_path", "file_time"])
                     .groupBy(*pair_key, "line_no")
                     .agg(F.countDistinct("_side").alias("_sides"),
                          F.min("line").alias("_lo"), F.max("line").alias("_hi")))
    matched = (per_line.groupBy(*pair_key)
                       .agg(count_where((F.col("_sides") == 2) & (F.col("_lo") == F.col("_hi"))).alias("_same")))
    return (pairs.join(matched, (pairs.file_path == matched._pair_path) & (pairs.file_time == matched._pair_time))
                 .where(F.col("_same") == F.col("lines"))
                 .select("file_path", "file_time", "copy_of_path", "copy_of_time", "lines"))


# --- SQL statements of the same results, for DuckDB ---------------------------------------

HEADER_ROW_SQL = """(cc_num IS NOT DISTINCT FROM 'cc_num' AND merchant IS NOT DISTINCT FROM 'merchant'
    AND category IS NOT DISTINCT FROM 'category' AND "first" IS NOT DISTINCT FROM 'first'
    AND "last" IS NOT DISTINCT FROM 'last' AND gender IS NOT DISTINCT FROM 'gender'
    AND street IS NOT DISTINCT FROM 'street' AND city IS NOT DISTINCT FROM 'city'
    AND state IS NOT DISTINCT FROM 'state' AND zip IS NOT DISTINCT FROM 'zip'
    AND job IS NOT DISTINCT FROM 'job' AND trans_num IS NOT DISTINCT FROM 'trans_num'
    AND merch_zipcode IS NOT DISTINCT FROM 'merch_zipcode' AND "Unnamed" IS NULL
    AND trans_date_trans_time IS NULL AND amt IS NULL AND lat IS NULL AND "long" IS NULL
    AND city_pop IS NULL AND dob IS NULL AND unix_time IS NULL AND merch_lat IS NULL
    AND merch_long IS NULL AND is_fraud IS NULL)"""

_BRONZE_COLUMN_NAMES = TRANSACTION_COLUMNS + ["source_file"]

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "{c}" IS NULL) AS nulls
FROM card_txns""" for c in _BRONZE_COLUMN_NAMES)

HEADER_ROWS_IN_BRONZE_SQL = f"""
SELECT source_file, count(*) AS header_rows FROM card_txns WHERE {HEADER_ROW_SQL} GROUP BY source_file"""

LATE_ROWS_REPORT_SQL = """
WITH d AS (
  SELECT TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS file_date,
         DATE '1970-01-01' + CAST(floor(epoch(trans_date_trans_time) / 86400) AS INTEGER) AS day
  FROM card_txns WHERE trans_date_trans_time IS NOT NULL)
SELECT file_date, count(*) AS "rows", count(*) FILTER (WHERE file_date - day > 0) AS late_rows,
       CAST(max(CASE WHEN file_date - day > 0 THEN file_date - day END) AS INTEGER) AS max_days_late
FROM d GROUP BY file_date"""

UNIX_TIME_OFFSET_PROFILE_SQL = """
SELECT unix_time - CAST(floor(epoch(trans_date_trans_time)) AS BIGINT) AS offset_seconds,
       count(*) AS "rows", count(DISTINCT cc_num) AS cards
FROM card_txns WHERE unix_time IS NOT NULL AND trans_date_trans_time IS NOT NULL
GROUP BY offset_seconds"""

INVALID_CARD_NUMBERS_SQL = """
SELECT cc_num, count(*) AS "rows" FROM card_txns
WHERE NOT coalesce(regexp_full_match(cc_num, '[0-9]{12,19}'), false)
GROUP BY cc_num"""

CATEGORY_VARIANTS_SQL = """
WITH v AS (SELECT category, count(*) AS "rows",
                  lower(regexp_replace(category, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS norm
           FROM card_txns WHERE category IS NOT NULL GROUP BY category)
SELECT norm, category, "rows" FROM v
WHERE norm IN (SELECT norm FROM v GROUP BY norm HAVING count(*) > 1)"""

DUPLICATE_LINES_BY_FILE_SQL = """
SELECT source_file, count(*) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns d WHERE d.source_file = t.source_file)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns d WHERE d.source_file = t.source_file))
         AS repeated_rows
FROM card_txns t GROUP BY source_file"""

TRANSACTIONS_WITH_VERSIONS_SQL = f"""
WITH k AS (SELECT * FROM card_txns WHERE trans_num IS NOT NULL),
v AS (SELECT trans_num, count(*) AS versions, count(DISTINCT is_fraud) > 1 AS labels_differ,
             count(DISTINCT amt) > 1 AS amounts_differ
      FROM (SELECT DISTINCT {", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)} FROM k) d
      GROUP BY trans_num HAVING count(*) > 1),
f AS (SELECT trans_num, count(DISTINCT source_file) AS files FROM k GROUP BY trans_num)
SELECT v.trans_num, versions, files, labels_differ, amounts_differ FROM v JOIN f USING (trans_num)"""

HOLDER_PROFILE_CONFLICTS_SQL = """
SELECT cc_num, count(DISTINCT ("first", "last", gender, street, city, state, zip, dob, job)) AS profiles,
       count(*) AS "rows"
FROM card_txns WHERE cc_num IS NOT NULL GROUP BY cc_num
HAVING count(DISTINCT ("first", "last", gender, street, city, state, zip, dob, job)) > 1"""

LANDING_FILE_INVENTORY_SQL = """
WITH v AS (
  SELECT file_path, file_time, count(*) AS lines, arg_min(line, line_no) AS first_line,
         bool_and(suffix(line, chr(13))) AS crlf,
         count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') = '') AS blank_lines
  FROM landing_files GROUP BY file_path, file_time),
h AS (
  SELECT *, prefix(first_line, chr(65279)) AS has_bom,
         prefix(regexp_replace(regexp_replace(first_line, '^' || chr(65279), ''), '\\r$', ''),
                ',trans_date_trans_time,cc_num,') AS has_header
  FROM v)
SELECT file_path, file_time, lines, has_bom, has_header, crlf, blank_lines,
       lines - blank_lines - CASE WHEN has_header THEN 1 ELSE 0 END AS data_lines,
       file_time = min(file_time) OVER (PARTITION BY file_path) AS first_version
FROM h"""

REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT file_path, file_time, count(*) AS lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM landing_files GROUP BY file_path, file_time),
p AS (
  SELECT a.file_path, a.file_time, b.file_path AS copy_of_path, b.file_time AS copy_of_time, a.lines,
         row_number() OVER (PARTITION BY a.file_path, a.file_time ORDER BY b.file_time, b.file_path) AS rn
  FROM c a JOIN c b ON a.content = b.content AND a.lines = b.lines AND a.file_path <> b.file_path
   AND (b.file_time < a.file_time OR (b.file_time = a.file_time AND b.file_path < a.file_path)))
SELECT file_path, file_time, copy_of_path, copy_of_time, lines FROM p WHERE rn = 1"""
