"""Ranked lexical search that reads the documents instead of an index of them.

All terms of the searched items go into one Aho-Corasick automaton, each with a space on both
sides, so that one pass over a text counts every term at once and never inside a longer word.
The automaton's outputs are term numbers, which map to the items that hold the term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import chunks, documents
from txnlake.session import reliable_checkpoint
from txnlake.sources.tables import read_table

TOP = 20
# Bytes of item texts whose terms share an automaton; more items take further passes.
AUTOMATON_BYTES = 16 << 20
# Scores held at a time while documents are ranked.
SCORES = 1 << 21

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII: bytes
# that end a term become a space, and A-Z become a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normalised(text: bytes) -> bytes:
    """The terms of a UTF-8 text between single or repeated spaces."""
    return text.translate(TERM_BYTES)


def term_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the numbers of ``terms`` in normalised text that begins and ends with a space."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """For each text with a term of any kind: ``doc_id``, ``n_terms`` and, as 32-bit numbers,
    which of ``terms`` it holds (``found``) and how often (``times``)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(terms) if terms else None
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts]):
                sizes, found, times = [], [], []
                for i in range(part.start, part.stop):
                    text = normalised(texts[i].as_py() or b"")
                    sizes.append(len(text.split()))
                    hits = automaton.iter(f" {text.decode('latin-1')} ") if automaton else ()
                    numbers, counts = np.unique(np.fromiter((number for _, number in hits), np.int32), return_counts=True)
                    found.append(numbers.tobytes())
                    times.append(counts.astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(sizes, pa.int64()), pa.array(found, pa.binary()),
                     pa.array(times, pa.binary())], names=["doc_id", "n_terms", "found", "times"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(work, "doc_id long, n_terms long, found binary, times binary").where("n_terms > 0"))


def documents_with_term(counts: DataFrame, n: int) -> np.ndarray:
    """In how many rows of ``counts`` each of ``n`` terms occurs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            for found in batch.column("found"):
                total[np.frombuffer(found.as_buffer(), np.int32)] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    totals = np.zeros(n, np.int64)
    for row in counts.select("found").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    return totals


def best_documents(counts: DataFrame, n_docs: int, n_all_terms: int, holders: list[np.ndarray],
                   weights: list[np.ndarray], n_items: int, top: int) -> DataFrame:
    """The ``top`` documents of each task for each item: ``item``, ``doc_id``, ``score``.

    Term t is held by the items ``holders[t]``, for which it weighs ``weights[t]``.
    """
    item_of = np.concatenate(holders)
    weight_of = np.concatenate(weights)
    held = np.array([len(h) for h in holders])
    starts = np.cumsum(held) - held

    def add_scores(scores: np.ndarray, row: int, n_terms: int, found: np.ndarray, times: np.ndarray) -> None:
        length = 100 - 25 + 25 * n_terms * n_docs // n_all_terms
        share = 1_000_000_000 * times // (1000 * times + 12 * length)
        sizes = held[found]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts[found] - ends + sizes, sizes)
        np.add.at(scores[row], item_of[places], weight_of[places] * np.repeat(share, sizes))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # item, document, score
        least = np.ones(n_items, np.int64)  # what a document needs to be of interest
        for batch in batches:
            ids, sizes = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            for at in range(0, len(ids), max(1, SCORES // n_items)):
                rows = range(at, min(len(ids), at + max(1, SCORES // n_items)))
                scores = np.zeros((len(rows), n_items), np.int64)
                for i in rows:
                    found = np.frombuffer(batch.column("found")[i].as_buffer(), np.int32)
                    if len(found):
                        times = np.frombuffer(batch.column("times")[i].as_buffer(), np.int32).astype(np.int64)
                        add_scores(scores, i - at, int(sizes[i]), found, times)
                row, item = np.nonzero(scores >= least)
                best = np.concatenate((best, (item, ids[at + row], scores[row, item])), axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                new = np.append(True, best[0][1:] != best[0][:-1])[:best.shape[1]]
                place = np.arange(best.shape[1]) - np.maximum.accumulate(np.where(new, np.arange(best.shape[1]), 0))
                least[best[0][place == top - 1]] = best[2][place == top - 1]
                best = best[:, place < top]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], names=["item", "doc_id", "score"])

    return counts.where(F.col("doc_id").isNotNull()).mapInArrow(work, "item long, doc_id long, score long")


def search_items(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """`search_documents` for as many items as fit one automaton."""
    texts: dict[object, Counter] = {}
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).collect():
        texts.setdefault(row["item_id"], Counter()).update(normalised(bytes(row["text"] or b"")).split())
    names = list(texts)
    terms = sorted(set().union(*texts.values()))
    number = {term: i for i, term in enumerate(terms)}
    counts = reliable_checkpoint(count_terms(docs, terms), "term-counts")
    n_docs, n_all_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, item long"
    if not terms or not n_docs:
        return items.sparkSession.createDataFrame([], f"{schema}, doc_id long, score long").drop("item")
    value = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in documents_with_term(counts, len(terms))]
    held: list[list] = [[] for _ in terms]
    for i, name in enumerate(names):
        for term, repeats in texts[name].items():
            held[number[term]].append((i, repeats * value[number[term]]))
    holders, weights = ([np.array([pair[k] for pair in pairs], np.int64) for pairs in held] for k in (0, 1))
    found = best_documents(counts, n_docs, n_all_terms, holders, weights, len(names), top)
    named = items.sparkSession.createDataFrame([(name, i) for i, name in enumerate(names)], schema)
    # As many rows as items in the automaton, whose size is bounded.
    return found.join(F.broadcast(named), "item").drop("item")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP,
                     automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The ``top`` documents (``doc_id``, an integer; ``text``) for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document's score adds up the item's terms: rare ones weigh more, and further
    occurrences count less and less, the more so in a long document.  Documents that share no
    term have no rank; equal scores rank by ``doc_id``.  Rows that repeat an ``item_id`` are
    read as one item, rows that repeat a ``doc_id`` as documents of their own.  NULL texts are
    empty.  A document without an id counts in the statistics but is not returned.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // automaton_bytes + 1
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = None
    for i in range(passes):
        part = search_items(docs, items.where(dealt == i), top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                 .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return search_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH cleaned AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark),
terms AS (
  SELECT kind, id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM cleaned),
counts AS (SELECT kind, id, term, count(*) AS tf FROM terms GROUP BY ALL),
sizes AS (SELECT id, sum(tf)::BIGINT AS n FROM counts WHERE kind = 'document' GROUP BY id),
totals AS (SELECT count(*)::BIGINT AS all_docs, sum(n)::BIGINT AS all_terms FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(all_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals WHERE kind = 'document' GROUP BY term),
scores AS (
  SELECT i.id AS item_id, d.id AS doc_id,
         sum(i.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 12 * (75 + (25 * n * all_docs) // all_terms))))::BIGINT AS score
  FROM counts i JOIN counts d ON i.term = d.term AND i.kind = 'item' AND d.kind = 'document'
       JOIN weights ON weights.term = i.term JOIN sizes ON sizes.id = d.id, totals
  GROUP BY ALL),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
  FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 20"""
