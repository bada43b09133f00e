"""Fraud label predicates and rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraud_flag(label: Column) -> Column:
    """True only for label 1; 0, 2 and NULL are not fraud."""
    return label == F.lit(1)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false), as BIGINT."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def fraud_count(label: Column) -> Column:
    """Rows labelled fraud."""
    return count_where(fraud_flag(label))


def rate_percent(part: Column, whole: Column) -> Column:
    """``100 * (part / whole)``; the division comes first, as the marts define it."""
    return F.lit(100) * (part / whole)
