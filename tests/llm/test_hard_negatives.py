"""Hard negatives against scoring all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from txnlake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def brute_force(rows: list[tuple], anchor_step: int, positives: int, negatives: int) -> set[tuple]:
    usable = {}
    for vec_id, label, vector, _ in sorted((r for r in rows if r[1] is not None and r[2] is not None
                                            and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[:3]):
        usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, (lab, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, lab in scored if lab != label and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out |= {(anchor, positive, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fit)}
    return out


def made_up_vectors(n: int, size: int) -> list[tuple]:
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    rows = [(i, rnd.randrange(4), [c + rnd.gauss(0, 0.4) for c in rnd.choice(centres)], "x") for i in range(n)]
    rows += [(n + i, rnd.randrange(4), rows[7][2], "x") for i in range(200)]  # equal vectors, so equal scores
    rows += rows[:20] + [(5, 3, [9.0] * size, "x")]  # repeated rows, and one id twice
    rows += [(-5, None, [1.0] * size, "x"), (-10, 1, None, "x"), (-15, 1, [None] * size, "x"),
             (-20, 1, [float("nan")] * size, "x"), (-25, 1, [float("inf")] * size, "x"), (-30, 1, [2.0], "x"), (-35, 1, [], "x")]
    return rows


@pytest.mark.parametrize("size", [1, 5, 8])
def test_equals_scoring_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "SHARD", 400)
    monkeypatch.setattr(hard_negatives, "VISITORS", 60)
    monkeypatch.setattr(hard_negatives, "FIRST_VISIT", 16)
    rows = made_up_vectors(900, size)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 3, 4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 5, 3, 4)


def test_few_or_no_vectors(spark):
    for rows in ([], [(0, 1, [1.0, 1.0], "x")], [(0, 1, [1.0], "x"), (1, 1, [1.0], "x")], [(0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.5], "x")]):
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
        assert {tuple(r) for r in found.collect()} == brute_force(rows, 100, 5, 10)


def test_search_stops_early():
    """Cells that cannot matter any more are not visited."""
    import numpy as np

    rnd = np.random.default_rng(1)
    vectors = np.floor(np.repeat(np.eye(8) * 1000, 500, axis=0) + rnd.normal(0, 5, (4000, 8)))
    books = [hard_negatives.fit_codebook(half) for half in (vectors[:, :4], vectors[:, 4:])]
    index = hard_negatives.MultiIndex(np.arange(4000), np.zeros(4000), vectors, books)
    visited = []
    cells = index.cells
    index.cells = lambda anchor: (visited.append(cell) or cell for cell in cells(anchor))
    (found,) = index.search(vectors[0], np.ones(4000, bool), [(-(1 << 62), 1 << 62)], 10)
    scores = vectors @ vectors[0]
    assert [score for score, _ in found] == sorted(scores.tolist(), reverse=True)[:10]
    assert sum(index.ends[c + 1] - index.ends[c] for _, c in visited) < 2000
