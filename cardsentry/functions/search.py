"""Binary search over a sorted array column, as a built-in expression.

``count_at_most(bounds, v)`` is the number of elements ``<= v`` of an
ascending array: a fold over halving step sizes, so each row does
``log2(len)`` comparisons in the JVM instead of scanning every bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _steps(max_len: int) -> list:
    s, out = 1, []
    while s <= max(1, max_len):
        out.append(s)
        s *= 2
    return list(reversed(out))


def count_at_most(bounds: Column, value: Column, max_len: int) -> Column:
    """Elements of the ascending array ``bounds`` that are ``<= value`` (0 for NULL arrays)."""
    n = F.coalesce(F.size(bounds), F.lit(0))
    steps = F.array(*[F.lit(s) for s in _steps(max_len)])
    return F.aggregate(
        steps, F.lit(0),
        lambda acc, s: F.when((acc + s <= n) & (F.element_at(bounds, acc + s) <= value), acc + s).otherwise(acc),
    )


def count_below(bounds: Column, value: Column, max_len: int) -> Column:
    """Elements of the ascending array ``bounds`` that are ``< value``."""
    n = F.coalesce(F.size(bounds), F.lit(0))
    steps = F.array(*[F.lit(s) for s in _steps(max_len)])
    return F.aggregate(
        steps, F.lit(0),
        lambda acc, s: F.when((acc + s <= n) & (F.element_at(bounds, acc + s) < value), acc + s).otherwise(acc),
    )
