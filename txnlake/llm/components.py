"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import spread_join
from txnlake.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component_id``.

    ``links`` holds pairs ``a``, ``b`` in any order; loops and repeats do no harm.  Each
    round points every id's neighbours at the smallest of them (once for larger neighbours,
    once for smaller ones), until only stars around the smallest ids are left; the number
    of rounds grows with the logarithm of a component's size.  A node with very many links
    is reduced to its minimum before any shuffle, and its links are dealt over many tasks.
    """
    def hook(edges: DataFrame, to_larger: bool) -> DataFrame:
        """From (b, a) with b > a, the same components with edges moved to minima."""
        if to_larger:
            near = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).union(edges.select("a", "b"))
        else:
            near = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        lowest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = spread_join(near, lowest, ["u"], F.col("v"), salts=8)
        if to_larger:
            moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("b"), F.col("m").alias("a"))
        else:
            moved = (moved.select(F.col("v").alias("b"), F.col("m").alias("a"))
                          .union(lowest.select(F.col("u").alias("b"), F.col("m").alias("a"))))
        return moved.where(F.col("b") > F.col("a")).distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = reliable_checkpoint(links.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a"))
                                     .where(F.col("b") > F.col("a")).distinct(), "links")
    before = mark(edges)
    while before[0]:
        edges = reliable_checkpoint(hook(hook(edges, True), False), "links")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct())
