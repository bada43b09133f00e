"""Packing documents into training sequences, shortest pack first over the length histogram.

Only the histogram of piece lengths, at most one count per length, comes to the driver.
Lengths are placed from the longest to the shortest, each into the packs that are filled
least, whole groups of equal packs at a time.  The plan therefore has a size that depends on
the sequence size and not on the corpus, and is broadcast; pieces find their place in it by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import documents, running_total
from txnlake.llm.tokens import WORD_TOKENIZER, token_pieces, tokenizer_file
from txnlake.session import reliable_checkpoint

SEQUENCE_TOKENS = 4096
END_ID = 2
# Groups into which the pieces of one length are dealt to rank them.
SLOTS = 256


class Placement(NamedTuple):
    """``count`` pieces of one length, from ``first_rank`` on, one to each sequence from
    ``first_sequence`` on, all at the same ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def shortest_pack_first(histogram: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Place ``histogram`` (pieces by length) into sequences of ``size``.

    Packs that are filled alike form a group of consecutive sequences.  Each length, longest
    first, goes to the emptiest groups; where no pack has room, as few packs are opened as
    can hold the rest of that length.
    """
    plan: list[Placement] = []
    groups: list[tuple[int, int, int]] = []  # (filled, first sequence, packs), emptiest first
    sequences = 0
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= size:
            raise ValueError(f"a piece of {length} does not fit into {size}")
        left, rank = histogram[length], 0
        while left:
            if not groups or groups[0][0] + length > size:
                packs = -(-left // (size // length))
                heapq.heappush(groups, (0, sequences, packs))
                sequences += packs
            filled, first, packs = heapq.heappop(groups)
            taken = min(left, packs)
            plan.append(Placement(length, rank, taken, first, filled))
            heapq.heappush(groups, (filled + length, first, taken))
            if taken < packs:
                heapq.heappush(groups, (filled, first + taken, packs - taken))
            left, rank = left - taken, rank + taken
    return plan


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``start``, ``length``).

    ``pieces`` is read more than once and should be stored.  Every piece gets exactly one
    place and sequences have no gaps.  Repeated rows are pieces of their own.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(shortest_pack_first(histogram, size),
                                 "_length long, first_rank long, count long, first_sequence long, _offset long")
    rows = (pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLOTS)))
                  .withColumn("_one", F.lit(1).cast("long")))
    ranked = running_total(rows, "_one", ["length"], "_slot", [F.col("doc_id"), F.col("start")], "_rank")
    placed = (F.col("length") == F.col("_length")) & (F.col("_rank") > F.col("first_rank")) \
        & (F.col("_rank") <= F.col("first_rank") + F.col("count"))
    return (ranked.join(F.broadcast(plan), placed)
                  .select(*pieces.columns,
                          (F.col("first_sequence") + F.col("_rank") - 1 - F.col("first_rank")).alias("sequence_id"),
                          F.col("_offset").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them: one row per piece, with its
    ``ids``, its place in the document and its place in a sequence."""
    pieces = token_pieces(docs, tokenizer or tokenizer_file(WORD_TOKENIZER), size, end_id)
    return pack_pieces(reliable_checkpoint(pieces, "pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its checksum."""
    return (pack_documents(documents(spark, data_dir))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
