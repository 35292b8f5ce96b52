"""Numeric expressions: missing-value handling and rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_column


def nan_to_null(col) -> Column:
    """NaN as SQL NULL, so that sums and means skip it."""
    return F.nanvl(as_column(col), F.lit(None).cast("double"))


def rate_to_count(population, rate, per: float = 100.0) -> Column:
    """``population * (rate / per)``, unrounded, in that order of operations."""
    return as_column(population) * (as_column(rate) / F.lit(float(per)))


def per_capita(count, population, per: float = 100_000.0) -> Column:
    """``count / population * per``; null when population is 0 or either is null."""
    pop = as_column(population)
    return F.when(pop != 0, as_column(count) / pop * F.lit(float(per)))


def safe_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale``; null when the denominator is 0."""
    den = as_column(denominator)
    return F.when(den != 0, as_column(numerator) / den * F.lit(float(scale)))


def differs(a: Column, b: Column, tolerance: float) -> Column:
    """True when only one number is present, or they are further apart than ``tolerance`` times the larger one."""
    apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))
