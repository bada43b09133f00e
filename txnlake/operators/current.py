"""Transactions as they stand now, out of every delivery that bronze holds, and what follows
from them.

A transaction is delivered again when its file is re-sent and when it is corrected, for example
by a late chargeback.  Rows of one id that agree in all columns but the row index are deliveries
of one version.  The version whose first delivery came last is current, so an old version that
is delivered again never undoes a correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions import fraud_flag, is_header_row, rate_percent
from txnlake.operators.quality import HEADER_ROW_SQL
from txnlake.schema import BRONZE_COLUMNS, SOURCE_FILE, TRANSACTION_COLUMNS

ROW_INDEX = "Unnamed"
VERSION_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != ROW_INDEX]
# Deliveries in their order: file paths begin with their date.
DELIVERY_ORDER = [SOURCE_FILE, ROW_INDEX, *VERSION_COLUMNS]
# Marks the version of a transaction that counts.
CURRENT = "current"

# How long after a genuine purchase a fraud on the same card may be its consequence.
FRAUD_WITHIN_SECONDS = 30 * 24 * 3600
# Over how many tasks the purchases that one card makes in such a span are spread.
CARD_SALTS = 8


def transaction_versions(bronze: DataFrame) -> DataFrame:
    """The first delivery of every version of every transaction, as bronze rows, and whether it is
    the ``current`` one: the version that was first delivered last.

    Header lines and rows without an id are left out.  Versions of several such tables merge by
    applying this to their union, in any order and any number of times.

    The rows are wide, so they are shuffled once: by their id, which serves to tell versions apart
    as well as to find the last of them.
    """
    earliest = F.min(F.struct(SOURCE_FILE, ROW_INDEX)).alias("earliest")
    last_first = Window.partitionBy("trans_num").orderBy(*[F.desc(c) for c in DELIVERY_ORDER])
    return (bronze.where(F.col("trans_num").isNotNull() & ~is_header_row())
                  .repartition("trans_num")
                  .groupBy(*VERSION_COLUMNS).agg(earliest)
                  .select(*VERSION_COLUMNS, "earliest.*")
                  .select(*BRONZE_COLUMNS, (F.row_number().over(last_first) == 1).alias(CURRENT)))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The current version of each transaction, as bronze rows."""
    return versions.where(CURRENT).select(*BRONZE_COLUMNS)


def current_transactions(bronze: DataFrame) -> DataFrame:
    """One row per transaction id: the first delivery of its current version."""
    return latest_versions(transaction_versions(bronze))


def fraud_origin_merchants(current: DataFrame, within_seconds: int = FRAUD_WITHIN_SECONDS) -> DataFrame:
    """Per merchant: genuine purchases, those followed by fraud on the same card within
    ``within_seconds``, the cards concerned and the rate in percent.

    Time is cut into spans of that length.  A purchase is followed by fraud if its card's last
    fraud in the same span is later, or if its first fraud in the next span is near enough, so
    two times per card and span take the place of a range join, and no card's history has to be
    brought together.
    """
    rows = (current.where(F.col("cc_num").isNotNull() & F.col("unix_time").isNotNull())
                   .select("cc_num", "merchant", "unix_time", "is_fraud",
                           F.floor(F.col("unix_time") / within_seconds).alias("span")))
    frauds = (rows.where(fraud_flag(F.col("is_fraud")))
                  .groupBy("cc_num", "span").agg(F.min("unix_time").alias("first"), F.max("unix_time").alias("last")))
    nothing = F.lit(None).cast("long")
    ahead = (frauds.select("cc_num", "span", F.col("last").alias("in_span"), nothing.alias("in_next"))
                   .union(frauds.select("cc_num", F.col("span") - 1, nothing, "first"))
                   .groupBy("cc_num", "span").agg(F.max("in_span").alias("in_span"), F.max("in_next").alias("in_next"))
                   .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(CARD_SALTS - 1)))))
    purchases = (rows.where((F.col("is_fraud") == 0) & F.col("merchant").isNotNull())
                     .withColumn("salt", F.pmod(F.xxhash64("merchant", "unix_time"), F.lit(CARD_SALTS)).cast("int")))
    followed = (F.coalesce(F.col("in_span") > F.col("unix_time"), F.lit(False))
                | F.coalesce(F.col("in_next") - F.col("unix_time") <= within_seconds, F.lit(False)))
    by_card = (purchases.join(ahead, ["cc_num", "span", "salt"], "left")
                        .groupBy("merchant", "cc_num").agg(F.count(F.lit(1)).alias("n"), F.count_if(followed).alias("hit")))
    return (by_card.groupBy("merchant").agg(F.sum("n").alias("purchases"), F.sum("hit").alias("followed"),
                                            F.count_if(F.col("hit") > 0).alias("cards"))
                   .withColumn("rate", rate_percent(F.col("followed"), F.col("purchases"))))


# --- SQL statements of the same results over ``card_txns``, for DuckDB ---------------------

_COLUMNS = ", ".join(f'"{c}"' for c in VERSION_COLUMNS)
_IN_ORDER = ", ".join(f'"{c}" {{0}} NULLS {{1}}' for c in DELIVERY_ORDER)

CURRENT_TRANSACTIONS_SQL = f"""
WITH first_deliveries AS (
  SELECT * FROM card_txns
  WHERE trans_num IS NOT NULL AND NOT {HEADER_ROW_SQL}
  QUALIFY row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY {_IN_ORDER.format("ASC", "FIRST")}) = 1)
SELECT * FROM first_deliveries
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY {_IN_ORDER.format("DESC", "LAST")}) = 1"""

FRAUD_ORIGIN_MERCHANTS_SQL = f"""
WITH current_rows AS ({CURRENT_TRANSACTIONS_SQL}),
purchases AS (
  SELECT merchant, cc_num, EXISTS (
           SELECT 1 FROM current_rows f
           WHERE f.cc_num = p.cc_num AND f.is_fraud = 1
             AND f.unix_time > p.unix_time AND f.unix_time <= p.unix_time + {FRAUD_WITHIN_SECONDS}) AS followed
  FROM current_rows p
  WHERE is_fraud = 0 AND merchant IS NOT NULL AND cc_num IS NOT NULL AND unix_time IS NOT NULL)
SELECT merchant, count(*) AS purchases, count(*) FILTER (WHERE followed) AS followed,
       count(DISTINCT cc_num) FILTER (WHERE followed) AS cards,
       100 * (count(*) FILTER (WHERE followed) / count(*)) AS rate
FROM purchases GROUP BY merchant"""
