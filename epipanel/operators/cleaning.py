"""Projections, filters and row checks.

Each operator is a thin ``DataFrame -> DataFrame`` function so that pipelines
read as a chain of named steps; Catalyst fuses them into one projection and
pushes filters to the scan.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_column


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a dictionary; every source column must exist."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename absent columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; naming an absent column is an error, not a no-op."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed or constant columns."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in exprs.items()})


def filter_in(df: DataFrame, col, allowed) -> DataFrame:
    """Keep rows whose value is allowed; nulls never pass.

    ``allowed`` is a list of literals, or a one-column DataFrame, which is
    then applied as a semi join.
    """
    if isinstance(allowed, DataFrame):
        (key,) = allowed.columns
        values = allowed.select(F.col(key).alias("_allowed")).where("_allowed is not null").distinct()
        return df.join(values, as_column(col) == F.col("_allowed"), "left_semi")
    return df.where(as_column(col).isin(list(allowed)))


def filter_in_ignore_case(df: DataFrame, col, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose lower-cased value is allowed; the column is unchanged."""
    return df.where(F.lower(as_column(col)).isin([a.lower() for a in allowed]))


def filter_equals(df: DataFrame, col, value) -> DataFrame:
    """Keep one stratum, compared exactly (case-sensitive for text)."""
    return df.where(as_column(col) == F.lit(value))


def filter_date_range(df: DataFrame, col, start, stop) -> DataFrame:
    """Keep dates from ``start`` to ``stop``, both ends included."""
    return df.where(as_column(col).between(F.lit(start).cast("date"), F.lit(stop).cast("date")))


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any (or the given) column.

    Written as ANDed ``isNotNull`` tests so the optimizer can use them to turn
    outer joins below into inner ones and push them down.
    """
    cols = list(cols) if cols is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_missing(df: DataFrame, value=0) -> DataFrame:
    """Fill nulls in every column: numbers with ``value``, text with its string form."""
    return df.fillna(value).fillna(str(value))


_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_window(start, stop) -> tuple[_dt.date, _dt.date]:
    """Validate job parameters before anything is read.

    Both ends must be ``YYYY-MM-DD`` text naming real dates and start must
    not come after stop; equal ends pass.  Returns the two dates.
    """
    if start is None or stop is None:
        raise ValueError("start and stop are required")
    parsed = []
    for text in (start, stop):
        if isinstance(text, _dt.date):
            text = text.isoformat()
        if not isinstance(text, str) or not _ISO_DATE.match(text):
            raise ValueError(f"not an ISO date: {text!r}")
        parsed.append(_dt.date.fromisoformat(text))
    if parsed[0] > parsed[1]:
        raise ValueError(f"start {start} is after stop {stop}")
    return parsed[0], parsed[1]


def window_reason(start, stop) -> Column:
    """Why a (start, stop) pair of date texts is rejected, or ``'ok'``.

    ``missing`` when either is null; ``format`` when either is not exactly
    ``YYYY-MM-DD`` naming a real date; ``order`` when start is after stop.
    """
    s, e = as_column(start), as_column(stop)

    def well_formed(c):
        return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()

    return (
        F.when(s.isNull() | e.isNull(), F.lit("missing"))
        .when(~(well_formed(s) & well_formed(e)), F.lit("format"))
        .when(F.to_date(s) > F.to_date(e), F.lit("order"))
        .otherwise(F.lit("ok"))
    )


def validate_date_ranges(df: DataFrame, start, stop, on_error: str = "flag") -> DataFrame:
    """Check a table of date ranges: adds ``reason`` and ``valid``.

    With ``on_error='raise'`` the first rejected row fails the job instead.
    """
    reason = window_reason(start, stop)
    out = df.withColumn("reason", reason).withColumn("valid", F.col("reason") == "ok")
    if on_error == "raise":
        out = out.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid date range: "), F.col("reason")))
            ),
        )
    elif on_error != "flag":
        raise ValueError("on_error must be 'flag' or 'raise'")
    return out
