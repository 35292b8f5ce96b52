"""Text expressions: case folding, place codes, record ids, point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def fold_case(col, case: str = "upper") -> Column:
    """Upper- or lower-case text."""
    if case not in ("upper", "lower"):
        raise ValueError("case must be 'upper' or 'lower'")
    return F.upper(as_column(col)) if case == "upper" else F.lower(as_column(col))


def subdivision_code(col, prefix: str = "US-", case: str | None = None) -> Column:
    """A place code with a country prefix, such as ``US-CA``.

    ``case`` optionally folds the code first; by default it is kept as given.
    """
    code = as_column(col) if case is None else fold_case(col, case)
    return F.concat(F.lit(prefix), code)


def record_id(place, period) -> Column:
    """Place and period text joined with no separator: ``US-CA2021-01-04``.

    ``concat`` keeps the id null when either part is null, unlike
    ``concat_ws``, which would silently drop the missing part.
    """
    return F.concat(as_column(place), as_column(period))


def geo_point_text(lat, lon) -> Column:
    """``"lat,lon"`` text; a missing part is written ``nan``."""
    def part(c):
        return F.coalesce(as_column(c).cast("double").cast("string"), F.lit("nan"))

    return F.concat_ws(",", part(lat), part(lon))


def stripped(col) -> Column:
    """Text without white space at its ends, tabs and no-break spaces included."""
    return F.regexp_replace(as_column(col), r"(?U)^\s+|\s+$", "")


def is_blank(col) -> Column:
    """True when text is empty or all white space."""
    return stripped(col) == F.lit("")
