"""Exact hard-negative mining with an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own; a pair of codewords is a cell.
The score of an anchor with any vector of a cell is at most the sum of two half scores: anchor
times codeword plus the anchor's length times the codeword's radius.  A heap walks through both
sorted lists of half scores and yields the cells by falling sums, until no further cell can
change what has been found.

The index is dealt into shards of bounded size by the hash of the ids, and every anchor visits
every shard.  Codebooks are fitted on a bounded sample; they only order the visits, so the
result does not depend on them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.session import reliable_checkpoint

POSITIVES = 5
NEGATIVES = 10
CODEWORDS = 16
# Vectors that the codebooks are fitted on.
SAMPLE = 8192
# Vectors in a shard, and anchors that visit it in one task.
SHARD = 16_384
VISITORS = 65_536
# Vectors scored in the first visit of a shard; each further visit doubles what has been seen.
FIRST_VISIT = 256


def fit_codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, started on evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(axis=0)
    return centres


def nearest_codeword(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmin((codebook ** 2).sum(axis=1) - 2 * points @ codebook.T, axis=1)


class MultiIndex:
    """The vectors of one shard, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = vectors[:, :self.half], vectors[:, self.half:]
        codes = [nearest_codeword(half, book) for half, book in zip(halves, codebooks, strict=True)]
        self.codebooks, self.radii = codebooks, []
        for half, book, code in zip(halves, codebooks, codes, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells with vectors by falling bounds on their scores with ``anchor``."""
        bounds = [book @ part + np.sqrt(part @ part) * radius for part, book, radius
                  in zip((anchor[:self.half], anchor[self.half:]), self.codebooks, self.radii, strict=True)]
        first, second = (np.argsort(-b) for b in bounds)
        one, two = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = int(first[i]) * len(two) + int(second[j])
            if self.ends[cell] < self.ends[cell + 1]:
                # Scores are whole numbers; half a point covers rounding in the bound.
                yield -bound * (1 + 1e-12 * np.sign(-bound)) + 0.5, cell

    def search(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores (lowest, highest), its first ``k`` usable vectors by
        falling score, then by id: (score, id)."""
        found = [np.zeros((2, 0), np.int64) for _ in windows]
        needed = [low for low, _ in windows]  # scores below this change nothing
        cells, rows, seen, limit = self.cells(anchor), [], 0, FIRST_VISIT
        bound, cell = next(cells, (None, 0))
        while bound is not None and bound >= min(needed):
            rows.append(np.arange(self.ends[cell], self.ends[cell + 1]))
            seen += len(rows[-1])
            bound, cell = next(cells, (None, 0))
            if seen < limit and bound is not None and bound >= min(needed):
                continue
            visited = np.concatenate(rows)
            visited = visited[usable[visited]]
            scores = (self.vectors[visited] @ anchor).astype(np.int64)
            for i, (_, high) in enumerate(windows):
                fit = np.flatnonzero((scores >= needed[i]) & (scores <= high))
                both = np.concatenate((found[i], (scores[fit], self.ids[visited[fit]])), axis=1)
                found[i] = both[:, np.lexsort((both[1], -both[0]))[:k]]
                if found[i].shape[1] == k:
                    needed[i] = max(needed[i], int(found[i][0, -1]))
            rows, limit = [], 2 * seen
        return [list(zip(*f.tolist(), strict=True)) for f in found]


def as_matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(-1, size)


def prepare(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers as 64-bit floats) of usable rows."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.array(v.values, np.float64)).tobytes() for v in batch.column("embedding")]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(whole, pa.binary())],
                                             names=["vec_id", "label", "vector"])

    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                   .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                   .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                                       F.col("embedding").cast("array<double>").alias("embedding"))).alias("row")))
    return rows.select("vec_id", "row.*").mapInArrow(work, "vec_id long, label long, vector binary")


def visit_shards(index: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], k: int,
                 shards: int, groups: int, band: tuple[int, int] | None = None) -> DataFrame:
    """What each of ``anchors`` finds in each shard of ``index``: ``vec_id``, ``window``,
    ``found``, ``score``.

    Without ``band`` that is the best ``k`` other vectors of the anchor's label; with it, for
    each of ``positive_scores``, the best ``k`` of other labels whose score lies between these
    percentages of it.
    """
    size = sum(book.shape[1] for book in codebooks)
    schema = "vec_id long, window int, found long, score long"

    def work(key: tuple, rows: pa.Table, visitors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and visitors.num_rows:
            labels = rows["label"].to_numpy()
            shard = MultiIndex(rows["vec_id"].to_numpy(), labels, as_matrix(rows["vector"], size), codebooks)
            same = {label: shard.labels == label for label in set(visitors["anchor_label"].to_pylist())}
            names = ["anchor_id", "anchor_label", *(["positive_scores"] if band else [])]
            for anchor, row in zip(as_matrix(visitors["anchor"], size), visitors.select(names).to_pylist(), strict=True):
                own = same[row["anchor_label"]]
                if band:
                    # The lowest whole score is rounded up, the highest down.
                    windows = [(-(-band[0] * s // 100), band[1] * s // 100) for s in row["positive_scores"]]
                    usable = ~own
                else:
                    windows = [(-(1 << 62), 1 << 62)]
                    usable = own & (shard.ids != row["anchor_id"])
                for i, found in enumerate(shard.search(anchor, usable, windows, k)):
                    out += [(row["anchor_id"], i, vec_id, score) for score, vec_id in found]
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["vec_id", "window", "found", "score"])

    def dealt(ids: str, n: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = index.withColumn("shard", dealt("vec_id", shards)).withColumn("visitors", every(groups))
    right = (anchors.withColumnsRenamed({"vec_id": "anchor_id", "label": "anchor_label", "vector": "anchor"})
                    .withColumn("visitors", dealt("anchor_id", groups)).withColumn("shard", every(shards)))
    return left.groupBy("shard", "visitors").cogroup(right.groupBy("shard", "visitors")).applyInArrow(work, schema)


def first_of(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each anchor's window over all shards, with their ``rank``."""
    order = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest vectors of the same label, the
    nearest ``negatives`` vectors of other labels that score between the two percentages of
    ``band`` of the positive's score.

    ``vectors`` has ``vec_id`` and ``label`` (integers) and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  Components are multiplied by ``scale`` and rounded down; a score
    is the inner product of what results, exact below 2^53, and equal scores go by ``vec_id``.
    Rows with a NULL or a component that is NULL or not finite are left out, shorter vectors are
    filled up with zeros, and of rows that repeat a ``vec_id`` the smallest counts.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without negatives has no row.
    """
    index = reliable_checkpoint(prepare(vectors, scale), "vectors")
    count, width = index.agg(F.count(F.lit(1)), F.coalesce(F.max(F.length("vector")), F.lit(0))).first()
    width = max(width, 16)  # a component for each half at least
    index = index.withColumn("vector", F.rpad("vector", width, F.lit(b"\0")))
    sample = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    if not count:
        sample = pa.chunked_array([[bytes(width)]])
    points = as_matrix(sample, width // 8)
    codebooks = [fit_codebook(half) for half in np.split(points, [width // 16], axis=1)]
    anchors = index.where(is_anchor)
    shards, groups = -(-count // SHARD) or 1, -(-anchors.count() // VISITORS) or 1

    near = first_of(visit_shards(index, anchors, codebooks, positives, shards, groups), positives)
    chosen = reliable_checkpoint(near.select("vec_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"),
                                             (F.col("rank") - 1).alias("window")), "positives")
    # At most ``positives`` of each anchor.
    scores = chosen.groupBy("vec_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("window", "positive_score"))),
                                                      lambda p: p["positive_score"]).alias("positive_scores"))
    far = first_of(visit_shards(index, anchors.join(scores, "vec_id"), codebooks, negatives, shards, groups, band), negatives)
    return far.join(chosen, ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
