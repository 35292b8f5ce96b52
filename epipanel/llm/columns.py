"""Column helpers for operators that stay within Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used inside lambdas."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def positions(count: Column) -> Column:
    """The array 1 to ``count``; empty if there are none."""
    return F.when(count >= 1, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most ``limit`` rows.

    A larger one is returned as it is, and Spark shuffles both sides of its joins.
    """
    return F.broadcast(df) if df.count() <= limit else df
