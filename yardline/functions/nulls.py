"""Aggregates and predicates whose NULL handling differs from Spark's default.

Spark's ``sum`` skips NULL.  Season totals are *strict*: one missing game
value makes the season total missing, so a season with an unknown statistic
is not silently under-counted.  Both helpers below stay inside partial
(map-side) aggregation: they are built from ``count`` and ``sum``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL when any input value of the group is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_count_equal(c: str | Column, value) -> Column:
    """Rows where ``c == value``; NULL when any ``c`` of the group is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)),
                  F.count_if(c == F.lit(value))).cast("long")


def in_set_or_false(c: str | Column, values: Iterable) -> Column:
    """Membership that is False, never NULL, for a missing value."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def not_in_keep_null(c: str | Column, values: Iterable) -> Column:
    """Negated membership that keeps missing values (they are 'not in' the set)."""
    c = _col(c)
    return c.isNull() | ~c.isin(list(values))
