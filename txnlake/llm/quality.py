"""Quality rules: single-document checks and lines that many documents of a host share.

Navigation, notices and other boilerplate repeat line by line across a host's documents.
Every line is normalised and hashed, the documents that hold it are counted per host,
and lines above the limit are removed everywhere but in the first document that is itself
kept, so no passage of an acceptable document leaves the corpus for good.  A document that
loses most of its words this way is rejected, unless a line stands in no other document
that is kept: the first to hold such a line stays whole.  Lines that only copies of a single text
hold are left alone: deduplication is another step's work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import WORD, chunks, documents, spread_join, word_count
from txnlake.session import reliable_checkpoint

# A line may stand in so many documents of one host.
MAX_DOCUMENTS = 10
# A document must keep this share of its words.
MIN_KEPT_SHARE = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = re.compile(r"[#*$%&|<>]")
WORDS = re.compile(WORD)


def repeated_words(words: list[list[str]], window: int = WINDOW_WORDS) -> np.ndarray:
    """For each text, how many of its words lie in a run of ``window`` words that occurs at
    least twice in that text.

    The words of all texts form one array.  Runs are named by doubling: equal runs of
    length n and equal runs n further on make equal runs of length 2n, so names never
    collide as hashes might.  The text's number is part of each name.
    """
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    out = np.zeros(len(words), dtype=np.int64)
    total = int(lengths.sum())
    if total < window:
        return out
    names: dict[str, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for text in words for w in text), np.int64, total)
    text = np.repeat(np.arange(len(words)), lengths)
    ids += text * len(names)
    size = 1
    while size < window:
        pairs = ids[:-size] * (int(ids.max()) + 1) + ids[size:]
        ids = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        size *= 2
    inside = text[: len(ids)] == text[window - 1:]
    often = (np.bincount(ids[inside], minlength=int(ids.max()) + 1)[ids] > 1) & inside
    edges = np.zeros(total + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(often), 1)
    np.add.at(edges, np.flatnonzero(often) + window, -1)
    np.add.at(out, text[np.cumsum(edges[:-1]) > 0], 1)
    return out


def text_stats(texts: list[str | None]) -> dict[str, list[int]]:
    """The single-document figures of a list of texts; all 0 for NULL."""
    texts = [t or "" for t in texts]
    words = [WORDS.findall(t) for t in texts]
    repeats = []
    for text in texts:
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        repeats.append(len(lines) - len(set(lines)))
    return {"n_words": [len(w) for w in words],
            "word_chars": [sum(map(len, w)) for w in words],
            "n_symbols": [len(SYMBOLS.findall(t)) for t in texts],
            "n_dup_lines": repeats,
            "n_repeat_words": repeated_words(words).tolist()}


def with_text_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the single-document figures of ``text``, one row per row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes = [len(t) if (t := x.as_py()) else 0 for x in texts]
            for part in chunks(sizes):
                rows = batch.slice(part.start, part.stop - part.start)
                stats = text_stats(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *[pa.array(v, pa.int64()) for v in stats.values()]],
                    names=["doc_id", *stats])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, {STATS_SCHEMA}")


def common_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The lines that more than ``max_documents`` documents of a host hold, once for each place:
    ``doc_id``, ``position`` (among the text's lines, from 0), ``line_hash`` and ``words``.

    Lines are compared in lower case with white space collapsed; lines without a word are
    left alone, and so are lines whose documents are all copies of one text.  Documents without a
    host (NULL ``source``) form a host of their own.
    """
    normal = F.lower(F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")))
    lines = (docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n")).alias("position", "line"))
                 .withColumn("normal", normal).where(F.col("normal") != "")
                 .select("doc_id", "text_hash", "position", F.xxhash64("source", "normal").alias("line_hash"),
                         word_count(F.col("normal")).alias("words")))
    shared = (lines.select("line_hash", "doc_id", "text_hash").distinct()
                   .groupBy("line_hash").agg(F.count(F.lit(1)).alias("documents"),
                                             (F.min("text_hash") != F.max("text_hash")).alias("in_several_texts"))
                   .where((F.col("documents") > max_documents) & F.col("in_several_texts")).select("line_hash"))
    return spread_join(lines, shared, ["line_hash"], F.col("doc_id")).select("doc_id", "position", "line_hash", "words")


def lines_to_remove(common: DataFrame, stats: DataFrame, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Per document with lines to remove: ``doc_id``, ``removed`` (their positions) and
    ``removed_words``.  ``common`` is from `common_lines`; ``stats`` has ``doc_id``,
    ``n_words`` and ``base_failed``.

    A line stays in the first document that is kept even without all its common lines.  If
    there is none, the first that passes the base rules stays whole.
    """
    facts = stats.where(~F.col("base_failed")).select("doc_id", "n_words").dropDuplicates(["doc_id"])
    depleted = F.col("n_words") - F.col("common_words") < min_kept_share * F.col("n_words")
    passed = (common.groupBy("doc_id").agg(F.sum("words").alias("common_words"))
                    .join(facts, "doc_id").select("doc_id", depleted.alias("depleted")))
    keepers = (common.join(passed, "doc_id")
                     .groupBy("line_hash").agg(F.min(F.struct("depleted", "doc_id")).alias("keeper")))
    whole = keepers.where("keeper.depleted").select(F.col("keeper.doc_id").alias("doc_id")).distinct()
    return (spread_join(common, keepers, ["line_hash"], F.col("doc_id"), "left")
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")))
            .join(whole, "doc_id", "left_anti")
            .groupBy("doc_id").agg(F.collect_set("position").alias("removed"),
                                   F.sum("words").alias("removed_words")))


def apply_quality_rules(docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
                        min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, the single-document figures, ``removed`` (positions of removed
    lines, NULL for none), ``removed_words``, ``base_failed`` and ``kept``.  A NULL or empty
    text has no words and fails.  Rows that repeat a ``doc_id`` count as one document and
    should be equal; each gets the same verdict.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    stats = reliable_checkpoint(with_text_stats(docs).withColumn("base_failed", base_failed), "text-stats")
    common = reliable_checkpoint(common_lines(docs, max_documents), "common-lines")
    lost = F.coalesce(F.col("removed_words"), F.lit(0))
    return (stats.join(lines_to_remove(common, stats, min_kept_share), "doc_id", "left")
                 .withColumn("removed_words", lost)
                 .select("doc_id", *[c for c in stats.columns if c not in ("doc_id", "base_failed")],
                         "removed", "removed_words", "base_failed")
                 .withColumn("kept", ~F.col("base_failed") & (n_words - F.col("removed_words") >= min_kept_share * n_words)))


def without_common_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The kept documents, with their common lines cut from ``text``; other columns stay."""
    kept = (verdicts.where("kept").groupBy("doc_id").agg(F.first("removed").alias("removed"))
                    .withColumnRenamed("doc_id", "_id"))
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    rows = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("_id"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return apply_quality_rules(documents(spark, data_dir)).drop("removed")
