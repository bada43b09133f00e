"""Labelling a numeric value by half-open ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_bucket(value: Column, edges: Sequence[float | None], labels: Sequence[str],
                 default: str, null_label: str | None = None) -> Column:
    """Label ``value`` by the ranges ``[edges[i], edges[i + 1])``.

    ``edges`` has one more entry than ``labels``; ``None`` at either end leaves that side
    open.  A value in no range gets ``default``.  A NULL value also gets ``default`` -- the
    comparisons are NULL and fall through -- unless ``null_label`` is given.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("edges must have exactly one more entry than labels")
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = None
        if lo is not None:
            cond = value >= F.lit(lo)
        if hi is not None:
            upper = value < F.lit(hi)
            cond = upper if cond is None else cond & upper
        if cond is None:
            cond = value.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
