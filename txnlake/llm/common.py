"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.sources.tables import read_table

# A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text that a Python task turns into arrays at a time.
CHUNK_BYTES = 1 << 20

# Over how many tasks the rows of one key may be spread in `spread_join`.
SALTS = 32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sorted_side(table: DataFrame) -> DataFrame:
    """``table`` as one side of a join that must not gather it on the driver.

    A table below Spark's limit for broadcasts takes several times its size there and stays for a
    while, so many such joins in a row fill the driver however small each one is.
    """
    return table.hint("merge")


def spread_join(rows: DataFrame, facts: DataFrame, on: Sequence[str], by: Column,
                how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` with ``facts`` (one row per key) where one key may hold a large part
    of ``rows``: the rows of a key are dealt over ``salts`` tasks by the hash of ``by``,
    and each fact goes to all of them.  ``facts`` should hold few keys beside ``rows``."""
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(sorted_side(copies), [*on, "_salt"], how).drop("_salt")


def running_total(rows: DataFrame, value: str, keys: Sequence[str], slot: str,
                  order: Sequence[Column], out: str, facts: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to and
    including this one in ``order``; and the columns of ``facts``, one row per ``keys``.

    ``slot`` is a column that never falls along ``order``.  Each slot is summed first, the
    sums are added up over the slots, and only the rows within one slot are sorted
    together, so a key with most of the rows is still worked on by many tasks.
    """
    slots = rows.groupBy(*keys, slot).agg(F.sum(value).alias("_in_slot"))
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_before", F.coalesce(F.sum("_in_slot").over(earlier), F.lit(0))).drop("_in_slot")
    if facts is not None:
        slots = slots.join(facts, [*keys])
    within = (Window.partitionBy(*keys, slot).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(slots, [*keys, slot])
                .withColumn(out, F.col("_before") + F.sum(value).over(within)).drop("_before"))


def chunks(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of a batch whose sizes add up to about ``limit`` at most; an item
    over the limit gets a slice of its own."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))
