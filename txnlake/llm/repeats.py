"""Exact removal of repeated passages with suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts earlier in the corpus.

1. Every window of ``length`` bytes has an anchor: its smallest hash of 32 bytes.  Windows
   that follow each other with the same anchor form a run, and the run with the bytes its
   windows cover is its context.  Equal windows have equal anchors, so only anchors that
   occur again can hold repeats; that leaves a small part of the text.
2. Contexts that occur again as a whole are repeats, all but the first.
3. Different contexts of one anchor may still share windows, as at the ends of a repeated
   passage.  They are sorted by anchor into shards of bounded size, each with all contexts of
   its anchors.  Each shard gets a suffix array, by refining the order of its still equal
   suffixes with twice the length each time, and the common prefixes of neighbours, which show
   the equal windows.
4. An anchor whose contexts are too many for one shard is split into parts.  Only its windows
   that are new in their part are merged over the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import chunks, documents
from txnlake.session import reliable_checkpoint

MIN_LENGTH = 100
GRAM = 32
# Bytes hashed at a time, and bytes of contexts in a shard or a part of an anchor.
SEGMENT_BYTES = 1 << 18
SHARD_BYTES = 1 << 19
FACTOR = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(6).integers(0, 2 ** 64, 256, np.uint64, endpoint=False)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def window_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Hashes of all strings of each of ``sizes`` bytes in ``data``, from strings of half the
    length; ``sizes`` rise."""
    powers, found, out = {1: BYTE_HASHES[data]}, 1, []
    while found * 2 <= sizes[-1]:
        half, step = powers[found], np.uint64(pow(FACTOR, found, 2 ** 64))
        powers[found * 2] = half[:-found] * step + half[found:]
        found *= 2
    for size in sizes:
        total, at = None, 0
        for length in sorted(powers, reverse=True):
            if size & length:
                n = len(data) - size + 1
                part = powers[length][at:at + n]
                total = part if total is None else total * np.uint64(pow(FACTOR, length, 2 ** 64)) + part
                at += length
        out.append(total)
    return out


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in a text: first window, number of windows, anchor
    and a hash of the context."""
    grams, windows = window_hashes(data, [GRAM, length])
    value, span, wanted = mixed(grams), 1, length - GRAM + 1
    offset = np.zeros(len(grams), np.min_scalar_type(wanted))

    def combine(step: int) -> None:
        """Take the smaller of two neighbouring spans' minima, the right one if equal."""
        nonlocal value, offset
        right = value[step:] <= value[:-step]
        offset = np.where(right, offset[step:] + offset.dtype.type(step), offset[:-step])
        value = np.minimum(value[step:], value[:-step])

    while span * 2 <= wanted:
        combine(span)
        span *= 2
    if span < wanted:
        combine(wanted - span)
    place = np.arange(len(value)) + offset
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    count = np.diff(np.append(first, len(value)))
    context = mixed(np.add.reduceat(mixed(windows), first) + windows[first] + count.astype(np.uint64))
    return first, count, value[first], context


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts: ``anchor``, ``context``, ``doc_id``, ``start``, ``windows``."""
    names = ["anchor", "context", "doc_id", "start", "windows"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts], SEGMENT_BYTES):
                rows = []
                for i in range(part.start, part.stop):
                    text = np.frombuffer(texts[i].as_py() or b"", np.uint8)
                    for at in range(0, len(text) - length + 1, SEGMENT_BYTES):
                        first, count, anchor, context = anchor_runs(text[at:at + SEGMENT_BYTES + length - 1], length)
                        rows.append((anchor, context, np.full(len(first), i), first + at, count))
                if rows:
                    anchor, context, which, start, count = map(np.concatenate, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), ids.take(pa.array(which)),
                         pa.array(start, pa.int64()), pa.array(count.astype(np.int32))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"anchor long, context long, doc_id {kind}, start long, windows int")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``, whose strings are ended by 0; ends count as
    different letters, rising from left to right.

    Larsson and Sadakane's refinement: suffixes sorted by their first h letters are sorted by
    2h with the ranks of the suffixes h further on, and groups of one are left alone.
    """
    n = len(text)
    ends = text == 0
    letter = text.astype(np.int64)
    letter[ends] = 0
    padded = np.concatenate((letter, np.zeros(8, np.int64)))
    alive = np.ones(n, bool)
    key = np.zeros(n, np.int64)
    depth = 6
    for i in range(depth):  # six letters of nine bits; nothing counts behind an end
        key = (key << 9) | np.where(alive, padded[i:i + n], 0)
        alive &= padded[i:i + n] != 0
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    # Where a string ends within h letters, equal suffixes are equal to their ends, and the
    # ends' order is that of their places, which stable sorting has kept.
    to_end = next_end(ends)
    while True:
        tied = ~(new & np.append(new[1:], True))
        places = np.flatnonzero(tied)
        places = places[to_end[order[places]] >= depth]
        if not len(places):
            return order
        suffixes = order[places]
        second = rank[np.minimum(suffixes + depth, n)]
        by = np.lexsort((second, rank[suffixes]))
        suffixes, second, group = suffixes[by], second[by], rank[suffixes][by]
        order[places] = suffixes
        fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (second[1:] != second[:-1])))
        new[places] |= fresh
        rank[suffixes] = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
        depth *= 2


def next_end(ends: np.ndarray) -> np.ndarray:
    """For each place, how many letters stand before the next end."""
    places = np.where(ends, np.arange(len(ends)), len(ends))
    return np.minimum.accumulate(places[::-1])[::-1] - np.arange(len(ends))


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Letters that each suffix, by its place in ``text``, shares with the one before it in
    ``order``.

    Kasai's rule: if the letters before two neighbours are equal, the suffixes that start
    with those letters are neighbours too and share one letter more.  So only the others are
    compared, eight letters at a time, and the rest is counted down from them.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    direct = (before <= 0) | (place == 0)
    direct[1:] |= (text[:-1] != text[before[1:] - 1]) | (text[:-1] == 0)
    left = next_end(text == 0)
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(direct & (before >= 0))
    limit = np.minimum(left[active], left[before[active]])
    while len(active):
        at = shared[active]
        more = (at < limit) & (text[np.minimum(active + at, n - 1)] == text[np.minimum(before[active] + at, n - 1)])
        active, limit = active[more], limit[more]
        shared[active] += 1
    last = np.maximum.accumulate(np.where(direct, place, 0))
    return np.maximum(shared[last] - (place - last), 0)


def repeated_windows(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Over the contexts in their order: which context and offset each window has, and
    whether an equal window stands before it."""
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order]
    group = np.cumsum(shared < length) - 1
    first = np.full(group[-1] + 1, len(text))
    np.minimum.at(first, group, order)
    is_window = next_end(text == 0) >= length
    repeated = np.zeros(len(text), bool)
    repeated[order] = order > first[group]
    return np.flatnonzero(is_window), repeated[is_window]


def repeats_in_shards(contexts: DataFrame, length: int) -> DataFrame:
    """Repeats among sorted ``contexts`` (``anchor``, ``part``, ``doc_id``, ``start``, ``bytes``).

    ``part`` is NULL unless the anchor is split; all rows of an anchor and part stand together.
    Returns ``doc_id``, ``start``, ``end`` of repeated stretches.  Contexts of split anchors also
    get a row with ``anchor`` and ``windows``: the places and hashes of their windows that are
    new in the part but may repeat one of another part.
    """
    def shard(ids: list, anchors: list, parts: list, starts: list, contexts: list[bytes]) -> pa.RecordBatch:
        places, repeated = repeated_windows(contexts, length)
        begins = np.cumsum([0] + [len(c) + 1 for c in contexts])[:-1]
        which = np.searchsorted(begins, places, "right") - 1
        at = places - begins[which]
        hits = np.flatnonzero(repeated)
        joins = (np.diff(hits) == 1) & (which[hits][1:] == which[hits][:-1])
        firsts, lasts = hits[np.append(True, ~joins)[:len(hits)]], hits[np.append(~joins, True)[:len(hits)]]
        rows = [(which[a], int(starts[which[a]] + at[a]), int(starts[which[a]] + at[b]) + length, None, None)
                for a, b in zip(firsts, lasts, strict=True)]
        for i in (i for i, part in enumerate(parts) if part is not None):
            own = slice(*np.searchsorted(which, (i, i + 1)))
            new = [{"at": starts[i] + int(p), "digest": xxhash.xxh3_64_intdigest(contexts[i][p:p + length]) - (1 << 63)}
                   for p in at[own][~repeated[own]]]
            rows.append((i, None, None, anchors[i], new))
        owner, start, end, anchor, windows = zip(*rows, strict=True) if rows else [()] * 5
        kinds = pa.list_(pa.struct([("at", pa.int64()), ("digest", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
             pa.array(anchor, pa.int64()), pa.array(windows, kinds)], names=["doc_id", "start", "end", "anchor", "windows"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "anchor", "part", "start", "bytes")], strict=True):
                # Parts of one anchor share windows, which only the merge over parts can settle.
                if held and row[1:3] != held[-1][1:3] and (size >= SHARD_BYTES or row[1] == held[-1][1]):
                    yield shard(*zip(*held, strict=True))
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield shard(*zip(*held, strict=True))

    kind = contexts.schema["doc_id"].dataType.simpleString()
    return contexts.mapInArrow(work, f"doc_id {kind}, start long, end long, anchor long, "
                                      "windows array<struct<at: long, digest: long>>")


def cut_contexts(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of contexts at ``places`` (``doc_id``, ``anchor``, ``part``, ``start``, ``windows``)."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "part", "start", "windows")).alias("places"))
    found = docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(wanted, "doc_id")
    return (found.select("doc_id", "data", F.explode("places").alias("place"))
                 .select("doc_id", "place.anchor", "place.part", "place.start",
                         F.expr(f"substring(data, CAST(place.start + 1 AS INT), place.windows + {length - 1})").alias("bytes")))


def repeated_spans(docs: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """Stretches to remove from ``docs`` (``doc_id``, unique; ``text``): ``doc_id``,
    ``start``, ``end`` in bytes.  Stretches of one document may overlap."""
    runs = find_runs(docs, length)
    again = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("anchor")
    candidates = reliable_checkpoint(runs.join(again, "anchor"), "candidates")
    firsts = reliable_checkpoint(
        candidates.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"),
                                                    F.count(F.lit(1)).alias("n")), "contexts")
    copies = (candidates.join(firsts.where(F.col("n") > 1), ["anchor", "context"])
                        .where(F.struct("doc_id", "start", "windows") != F.col("first"))
                        .select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")))
    varied = (firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("first.windows") + length).alias("size"))
                    .where(F.col("n") > 1).select("anchor", F.ceil(F.col("size") / SHARD_BYTES).alias("parts")))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("first.doc_id", "first.start"), "parts"))
    places = firsts.join(varied, "anchor").select("anchor", part.alias("part"), "first.*")
    contexts = reliable_checkpoint(cut_contexts(docs, places, length), "varied")
    found = reliable_checkpoint(repeats_in_shards(
        contexts.repartitionByRange("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "start"), length), "repeats")
    # Contexts of one part stand in one partition here; they are dealt out before they grow.
    single = (found.where(F.col("anchor").isNotNull()).select("doc_id", "anchor", "windows").repartition("doc_id", "anchor")
                   .select("doc_id", "anchor", F.inline("windows")))
    window = ["anchor", "digest"]
    earliest = single.groupBy(*window).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    merged = (single.join(earliest.where(F.col("n") > 1), window)
                    .where(F.struct("doc_id", "at") != F.col("first"))
                    .select("doc_id", F.col("at").alias("start"), (F.col("at") + length).alias("end")))
    return copies.union(found.where(F.col("anchor").isNull()).select("doc_id", "start", "end")).union(merged)


def without_spans(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside ``spans``, and how many separate stretches went."""
    kept, at, stretches = [], 0, 0
    end = -1
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > end:
            stretches += 1
            kept.append(data[at:span["start"]])
            end = span["end"]
        end = max(end, span["end"])
        at = end
    kept.append(data[at:])
    return b"".join(kept), stretches


def remove_repeats(docs: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """What is left of each text: ``doc_id``, ``n_bytes``, ``n_spans`` and ``remaining``.

    ``docs`` needs ``doc_id``, unique, and ``text``; a NULL text is empty.  Repeats are
    judged on the input, not on what is left, and never cross documents.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("data")
            for part in chunks([len(d.as_buffer()) if d.is_valid else 0 for d in data]):
                rows = []
                for i in range(part.start, part.stop):
                    text = data[i].as_py() or b""
                    left, stretches = without_spans(text, batch.column("spans")[i].as_py() or [])
                    rows.append((len(text), stretches, left))
                n_bytes, n_spans, remaining = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(n_bytes, pa.int64()), pa.array(n_spans, pa.int64()),
                     pa.array(remaining, pa.binary())], names=["doc_id", "n_bytes", "n_spans", "remaining"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(spans, "doc_id", "left")
                .mapInArrow(work, f"doc_id {kind}, n_bytes long, n_spans long, remaining binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    left = remove_repeats(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("remaining")).alias("n_removed"), "n_spans",
                       F.sha2("remaining", 256).alias("kept_sha256"))
