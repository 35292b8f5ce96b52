"""Table operators: ``DataFrame -> DataFrame`` steps the pipelines are made of."""

from .aggregate import (
    aggregate_by_spec,
    group_centroid,
    group_last,
    group_mean,
    group_sum,
    last_by_order,
    mean_skipping_missing,
    sum_or_zero,
)
from .cleaning import (
    check_window,
    derive_columns,
    drop_columns,
    drop_incomplete,
    fill_missing,
    filter_date_range,
    filter_equals,
    filter_in,
    filter_in_ignore_case,
    rename_columns,
    validate_date_ranges,
    window_reason,
)
from .ordered import date_spine, forward_fill, last_k, latest_per_key, order_bucket, sort_rows

__all__ = [
    "aggregate_by_spec",
    "check_window",
    "date_spine",
    "derive_columns",
    "drop_columns",
    "drop_incomplete",
    "fill_missing",
    "filter_date_range",
    "filter_equals",
    "filter_in",
    "filter_in_ignore_case",
    "forward_fill",
    "group_centroid",
    "group_last",
    "group_mean",
    "group_sum",
    "last_by_order",
    "last_k",
    "latest_per_key",
    "mean_skipping_missing",
    "order_bucket",
    "rename_columns",
    "sort_rows",
    "sum_or_zero",
    "validate_date_ranges",
    "window_reason",
]
