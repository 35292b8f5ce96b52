"""Column expressions used by the pipelines."""

from .calendar import (
    compact_date,
    date_from_week_parts,
    hours_between,
    iso_text,
    lookback_start,
    lookback_window,
    report_date_from_file_name,
    season_of,
    sunday_year_start,
    week_monday,
    week_range,
    week_start_date,
    week_start_sunday,
    week_year_start,
    year_week,
)
from .numeric import nan_to_null, per_capita, rate_to_count, safe_ratio
from .text import as_column, fold_case, geo_point_text, is_blank, record_id, subdivision_code

__all__ = [
    "as_column",
    "compact_date",
    "date_from_week_parts",
    "fold_case",
    "geo_point_text",
    "hours_between",
    "is_blank",
    "iso_text",
    "lookback_start",
    "lookback_window",
    "nan_to_null",
    "per_capita",
    "rate_to_count",
    "record_id",
    "report_date_from_file_name",
    "safe_ratio",
    "season_of",
    "subdivision_code",
    "sunday_year_start",
    "week_monday",
    "week_range",
    "week_start_date",
    "week_start_sunday",
    "week_year_start",
    "year_week",
]
