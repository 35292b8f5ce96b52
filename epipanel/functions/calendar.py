"""Calendar expressions: ISO weeks, epidemiological weeks, report dates.

Everything here returns a ``Column`` built from Spark's own date functions,
so it runs inside whole-stage code generation on every row of a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_column

ISO_DATETIME = "yyyy-MM-dd'T'HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"


def iso_text(col, with_time: bool = False) -> Column:
    """A date rendered as ISO text, optionally with ``T00:00:00``."""
    return F.date_format(as_column(col), ISO_DATETIME if with_time else ISO_DATE)


def compact_date(col) -> Column:
    """An integer day written ``yyyyMMdd`` (such as 20210104) as a date."""
    return F.to_date(as_column(col).cast("string"), "yyyyMMdd")


def report_date_from_file_name(col) -> Column:
    """The ``MM-DD-YYYY`` date that names a daily report file."""
    return F.to_date(F.regexp_extract(as_column(col), r"(\d{2}-\d{2}-\d{4})", 1), "MM-dd-yyyy")


def week_year_start(year) -> Column:
    """Monday of the ISO week that holds 4 January of ``year``."""
    return F.trunc(F.make_date(as_column(year), F.lit(1), F.lit(4)), "week")


def sunday_year_start(year) -> Column:
    """The Sunday on or before 4 January of ``year``."""
    jan4 = F.make_date(as_column(year), F.lit(1), F.lit(4))
    return F.date_sub(jan4, F.dayofweek(jan4) - 1)


def date_from_week_parts(year, week, day=1) -> Column:
    """ISO year, week and weekday (1 = Monday) as a date.

    There is no range check: week 53 of a 52-week year, or week 0, rolls
    into the neighbouring year, as plain day arithmetic does.
    """
    offset = (as_column(week) - 1) * 7 + as_column(day) - 1
    return F.date_add(week_year_start(year), offset.cast("int"))


def _epiweek_parts(epiweek) -> tuple[Column, Column]:
    text = as_column(epiweek).cast("string")
    return F.substring(text, 1, 4).cast("int"), F.substring(text, -2, 2).cast("int")


def week_start_date(epiweek) -> Column:
    """``YYYYWW`` as the Monday of that ISO week.

    The year is the first four characters and the week the last two.
    """
    year, week = _epiweek_parts(epiweek)
    return date_from_week_parts(year, week, F.lit(1))


def week_start_sunday(epiweek) -> Column:
    """``YYYYWW`` as the Sunday that starts that epidemiological week.

    Sunday-based weeks keep week 53 of one year and week 1 of the next on
    different dates, which the ISO reading does not.
    """
    year, week = _epiweek_parts(epiweek)
    return F.date_add(sunday_year_start(year), ((week - 1) * 7).cast("int"))


def year_week(col) -> Column:
    """A date as ``YYYYWW`` text: ISO week-year and two-digit ISO week."""
    date = as_column(col)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), date).cast("string"),
        F.lpad(F.weekofyear(date).cast("string"), 2, "0"),
    )


def week_monday(col) -> Column:
    """The Monday of the ISO week holding a date."""
    return F.trunc(as_column(col), "week")


def week_range(start, stop) -> Column:
    """Two dates as the ``YYYYWW-YYYYWW`` range the weekly feeds take."""
    return F.concat(year_week(start), F.lit("-"), year_week(stop))


def lookback_start(as_of, days: int = 0, weeks: int = 0) -> Column:
    """First day of a lookback window that ends on ``as_of``, both included."""
    return F.date_sub(as_column(as_of), days + 7 * weeks)


def lookback_window(as_of, days: int = 0, weeks: int = 0) -> Column:
    """``struct(start, stop)`` for a lookback window ending on ``as_of``."""
    stop = as_column(as_of)
    return F.struct(lookback_start(stop, days, weeks).alias("start"), stop.alias("stop"))


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double; both may be dates or timestamps."""
    micros = F.timestamp_diff(
        "MICROSECOND",
        as_column(start).cast("timestamp_ntz"),
        as_column(end).cast("timestamp_ntz"),
    )
    return micros.cast("double") / F.lit(3_600_000_000.0)


def season_of(epiweek) -> Column:
    """Season year of an epiweek: its year from week 40 on, else the year before."""
    year, week = _epiweek_parts(epiweek)
    return F.when(week >= 40, year).otherwise(year - 1)
