"""Grouped aggregates: sums, means, last values, centroids.

All of them are plain ``groupBy().agg()`` expressions, so Spark aggregates
partially on the map side before the shuffle; a key that holds a large share
of the rows is reduced to one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..functions.text import as_column


def sum_or_zero(col) -> Column:
    """Sum skipping null and NaN; 0 when every value is missing."""
    return F.coalesce(F.sum(nan_to_null(col)), F.lit(0.0))


def mean_skipping_missing(col) -> Column:
    """Mean in double precision, skipping null and NaN; null when none."""
    return F.avg(nan_to_null(as_column(col).cast("double")))


def last_by_order(col, order) -> Column:
    """Last non-null value of ``col`` by ``order`` (the greatest order wins)."""
    c = as_column(col)
    return F.max_by(c, F.when(c.isNotNull(), as_column(order)))


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-group sums; an all-missing group sums to 0."""
    return df.groupBy(*keys).agg(*[sum_or_zero(c).alias(c) for c in cols])


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-group unweighted means, skipping missing values."""
    return df.groupBy(*keys).agg(*[mean_skipping_missing(c).alias(c) for c in cols])


def group_last(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str) -> DataFrame:
    """Per-group last non-missing value of each column in ``order``."""
    return df.groupBy(*keys).agg(*[last_by_order(c, order).alias(c) for c in cols])


def group_centroid(df: DataFrame, keys: Sequence[str], lat: str = "lat", lon: str = "long_") -> DataFrame:
    """Plain means of latitude and longitude in double; not spherical, not weighted."""
    return df.groupBy(*keys).agg(
        mean_skipping_missing(lat).alias("latitude"),
        mean_skipping_missing(lon).alias("longitude"),
    )


_SPEC = {"sum": sum_or_zero, "mean": mean_skipping_missing}


def aggregate_by_spec(df: DataFrame, keys: Sequence[str], spec: Mapping[str, str],
                      order: str | None = None) -> DataFrame:
    """One grouping driven by a ``{column: 'sum' | 'mean' | 'last'}`` spec.

    ``last`` needs ``order``, an explicit order column, because a table has
    no row order of its own.  Unknown columns and aggregates are rejected
    before anything is read.
    """
    unknown = [c for c in (*keys, *spec) if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    exprs = []
    for col, how in spec.items():
        if how == "last":
            if order is None:
                raise ValueError("'last' needs an order column")
            exprs.append(last_by_order(col, order).alias(col))
        elif how in _SPEC:
            exprs.append(_SPEC[how](col).alias(col))
        else:
            raise ValueError(f"unknown aggregate {how!r} for {col}")
    return df.groupBy(*keys).agg(*exprs)
