"""SimHash fingerprints of texts, and the search for all fingerprints within a radius.

A text's terms are its runs of five words.  Each term's 128-bit hash votes on every bit, one
vote for each time the term occurs; a bit of the fingerprint is set where the ayes win.
Similar texts share most terms and so differ in few bits.

Everything is a DataFrame operation.  A sum adds up two bits' votes at once, in the upper and
lower half of a long, which leaves room for four thousand million terms a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import WORD

TERM_WORDS = 5
# Fingerprints are near if they differ in so many of their 128 bits at most.  Texts that share
# four fifths of their terms were measured to differ in 16 bits in the median and in 25 at
# most; unrelated texts rarely differ in fewer than 40.
RADIUS = 25
# Into so many blocks the search cuts a fingerprint.  Fewer make longer keys, which meet fewer
# unrelated fingerprints but must be looked up with more changed bits.
BLOCKS = 9
HALVES = ("high", "low")


def runs(words: Column, length: int, start: Column) -> Column:
    """Hash of the run of ``length`` items from place ``start`` of an array of hashes, built by
    joining runs of half the length."""
    if length == 1:
        return F.get(words, start)
    half = length // 2
    joined = F.xxhash64(runs(words, half, start), runs(words, half, start + half))
    return F.xxhash64(joined, F.get(words, start + (length - 1))) if length % 2 else joined


def term_hashes(texts: DataFrame, keys: Sequence[str], length: int = TERM_WORDS) -> DataFrame:
    """``keys`` and ``high``, the hash of a term, for every term of ``text``.

    A text of fewer words is one term; one without words has a single row without a hash.
    Every term refers to the words several times, so these are hashed in a projection of their own.
    """
    hashed = texts.select(*keys, F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("_words"))
    words, n = F.col("_words"), F.size("_words")
    return (hashed.select("*", F.explode(F.sequence(F.lit(0), F.greatest(n - length, F.lit(0)))).alias("_start"))
                  .select(*keys, F.when(n >= length, runs(words, length, F.col("_start"))).when(n > 0, F.xxhash64(words)).alias("high")))


def fingerprint_texts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` with the fingerprint of ``text`` as two longs, ``high`` and ``low``.

    Rows of equal keys vote together, so repeated rows change nothing.  NULL, empty and
    blank texts have the fingerprint 0.
    """
    pair = F.lit((1 << 32) + 1)
    terms = term_hashes(texts, keys).withColumn("low", F.when(F.col("high").isNotNull(), F.xxhash64(F.lit(1), "high")))
    votes = terms.groupBy(*keys).agg(
        F.count("high").alias("_n"),
        *[F.coalesce(F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(pair)), F.lit(0)).alias(f"_{half}{bit}")
          for half in HALVES for bit in range(32)])

    def won(half: str) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(32):
            for ayes, place in ((F.col(f"_{half}{bit}").bitwiseAND(F.lit((1 << 32) - 1)), bit),
                                (F.shiftrightunsigned(f"_{half}{bit}", 32), bit + 32)):
                value = (1 << place) - (1 << 64 if place == 63 else 0)
                bits = bits.bitwiseOR(F.when(2 * ayes > F.col("_n"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
        return bits

    return votes.select(*keys, *[won(half).alias(half) for half in HALVES])


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(bits: Column) -> Column:
    """Estimated cosine of two texts' terms, from their fingerprints' distance; 0 to 1."""
    return F.greatest(F.cos(bits * F.lit(3.141592653589793 / 128)), F.lit(0.0))


def block(high: Column, low: Column, at: int, size: int) -> Column:
    """Bits ``at`` to ``at + size`` from the left of a fingerprint; ``size`` is under 64."""
    mask = F.lit((1 << size) - 1)
    if at >= 64 or at + size <= 64:
        half, right = (low, 128 - at - size) if at >= 64 else (high, 64 - at - size)
        return F.shiftrightunsigned(half, right).bitwiseAND(mask)
    left = F.shiftleft(high, at + size - 64)
    return left.bitwiseOR(F.shiftrightunsigned(low, 128 - at - size)).bitwiseAND(mask)


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of ``queries`` and ``fingerprints`` (distinct ``high`` and ``low``) at most
    ``radius`` bits apart: ``high``, ``low``, ``other_high``, ``other_low``, ``bits``.

    Each block is allowed some differing bits, such that a pair over the allowance in every
    block is over ``radius`` as a whole.  So near ones are within it in some block, and no
    pair is missed.  There is one table for each block, keyed by it; all are one frame here.
    A query looks up every key within the allowance.  A pair is reported by the first block
    that is within its allowance.
    """
    edges = [128 * i // BLOCKS for i in range(BLOCKS + 1)]
    sizes = [end - at for at, end in zip(edges, edges[1:], strict=False)]
    # The allowances and one more for each block add up to radius + 1; -1 leaves a block out.
    allowed = [(radius + 1 + i) // BLOCKS - 1 for i in range(BLOCKS)]
    used = [i for i in range(BLOCKS) if allowed[i] >= 0]
    # What a look-up changes in the block of each table.
    changes = F.expr("array({})".format(", ".join(
        "array({})".format(", ".join(str(sum(1 << bit for bit in bits)) + "L" for n in range(allowed[i] + 1)
                                     for bits in combinations(range(sizes[i]), n))) for i in used)))

    def blocks(high: Column, low: Column) -> list[Column]:
        return [block(high, low, at, size) for at, size in zip(edges, sizes, strict=False)]

    def tables(rows: DataFrame) -> DataFrame:
        own = blocks(F.col("high"), F.col("low"))
        return rows.select("high", "low", F.posexplode(F.array(*[own[i] for i in used])).alias("table", "key"))

    # Few queries make many look-ups: they are dealt out by number, not by size, and are not
    # broadcast.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q = (tables(queries.repartition(tasks))
         .select("high", "low", "table", "key", F.explode(F.get(changes, F.col("table"))).alias("change"))
         .select("high", "low", "table", F.col("key").bitwiseXOR(F.col("change")).alias("key")).hint("merge").alias("q"))
    o = tables(fingerprints).alias("o")
    bits = distance(F.col("q.high"), F.col("q.low"), F.col("o.high"), F.col("o.low"))
    differing = blocks(F.col("q.high").bitwiseXOR(F.col("o.high")), F.col("q.low").bitwiseXOR(F.col("o.low")))
    first = F.coalesce(*[F.when(F.bit_count(differing[i]) <= allowed[i], F.lit(at)) for at, i in enumerate(used)])
    on = (F.col("q.table") == F.col("o.table")) & (F.col("q.key") == F.col("o.key")) & (bits <= radius) & (first == F.col("q.table"))
    return q.join(o, on).select("q.high", "q.low", F.col("o.high").alias("other_high"),
                                F.col("o.low").alias("other_low"), bits.alias("bits"))


def count_near(fingerprints: DataFrame, queries: Column, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of the rows that ``queries`` selects, ``n_near``: how
    many rows of ``fingerprints`` are within ``radius``, the row itself included.  Equal
    fingerprints are searched once, however many texts share them."""
    distinct = fingerprints.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"))
    asked = fingerprints.where(queries).select("high", "low").distinct()
    others = distinct.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"), "n")
    return (near_fingerprints(asked, distinct, radius).join(others, ["other_high", "other_low"])
            .groupBy("high", "low").agg(F.sum("n").alias("n_near")))
