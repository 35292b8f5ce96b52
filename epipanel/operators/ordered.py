"""Order-dependent operators: forward fill, newest row per key, sorts, top-k.

A table has no row order, so every operator here takes an explicit order.

Forward fill over a whole table (no partition key) is the hard case: a
window without ``partitionBy`` moves every row into one task.  Instead the
order is cut into contiguous buckets (``order_bucket``), the fill runs inside
each bucket, and a small per-bucket table of "last non-null so far" values
carries each column across bucket boundaries.  With a unique integer order
and bucket width ``w``, no task ever holds more than ``w`` rows of one
partition key, however the data is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import as_column

# Rows per fill bucket for a unique integer order column: few enough that
# buckets spread over many tasks, and one summary row for each stays cheap.
DEFAULT_BUCKET_WIDTH = 1 << 17


def order_bucket(col, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Contiguous buckets of an integer order column: ``floor(col / width)``.

    For a unique order column a bucket never holds more than ``width`` rows.
    """
    return F.floor(as_column(col) / F.lit(int(width))).cast("long")


def _as_list(x) -> list:
    if x is None:
        return []
    if isinstance(x, (list, tuple)):
        return list(x)
    return [x]


def forward_fill(df: DataFrame, cols: Sequence[str], order, partition_by: Sequence[str] = (),
                 bucket: Column | None = None, include_current: bool = True,
                 suffix: str = "") -> DataFrame:
    """Carry the last non-null value of each column forward in ``order``.

    ``order`` is a column name or a list of them.  Leading gaps stay null;
    there is no distance limit.  ``partition_by``
    restarts the fill per key (null keys form their own series).  With a
    ``bucket`` (see ``order_bucket``) rows are ordered by it first, then by
    ``order``; it is required when there is no key.  With ``include_current=False``
    each row gets the last non-null value strictly before it.  Results go to
    ``c + suffix`` (the input columns themselves when ``suffix`` is empty).
    """
    order = _as_list(order)
    keys = list(partition_by)
    cols = list(cols)
    upto_end = 0 if include_current else -1

    if bucket is None:
        if not keys:
            raise ValueError("a fill over the whole table needs a bucket column (order_bucket)")
        w = Window.partitionBy(*keys).orderBy(*[as_column(o) for o in order]).rowsBetween(
            Window.unboundedPreceding, upto_end)
        return df.withColumns({c + suffix: F.last(c, ignorenulls=True).over(w) for c in cols})

    # Window columns are written as SQL expressions and added in one
    # selectExpr each: the same plan, with far fewer driver round trips.
    part = ["_ff_key", "_ff_bucket"] if keys else ["_ff_bucket"]
    key_col = [F.struct(*keys).alias("_ff_key")] if keys else []
    tmp = df.select("*", *key_col, bucket.alias("_ff_bucket"))
    order_sql = ", ".join(_sql(o) for o in order)
    upto_sql = "CURRENT ROW" if include_current else "1 PRECEDING"
    over_local = (f"OVER (PARTITION BY {', '.join(part)} ORDER BY {order_sql} "
                  f"ROWS BETWEEN UNBOUNDED PRECEDING AND {upto_sql})")
    local_sql = [f"last(`{c}`, true) {over_local} AS _ff_local{i}" for i, c in enumerate(cols)]

    if len(order) == 1:
        # Last non-null per bucket straight from the input: a hash aggregate
        # that combines on the map side, so only one row per bucket moves.
        local = tmp.selectExpr("*", *local_sql)
        summary = tmp.groupBy(*part).agg(*[
            F.expr(f"max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN {order_sql} END)").alias(f"_ff_last{i}")
            for i, c in enumerate(cols)])
    else:
        over_whole = (f"OVER (PARTITION BY {', '.join(part)} ORDER BY {order_sql} "
                      "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)")
        both = tmp.selectExpr("*", *local_sql,
                              *[f"last(`{c}`, true) {over_whole} AS _ff_last{i}" for i, c in enumerate(cols)])
        summary = both.groupBy(*part).agg(*[F.max(f"_ff_last{i}").alias(f"_ff_last{i}") for i in range(len(cols))])
        local = both.select(*tmp.columns, *[f"_ff_local{i}" for i in range(len(cols))])
    carry_part = "PARTITION BY _ff_key " if keys else ""
    over_carry = f"OVER ({carry_part}ORDER BY _ff_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carry = summary.selectExpr(*part, *[f"last(_ff_last{i}, true) {over_carry} AS _ff_carry{i}"
                                        for i in range(len(cols))])

    joined = local.join(carry, part, "left")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    filled = {c + suffix: f"CAST(coalesce(_ff_local{i}, _ff_carry{i}) AS {types[c]}) AS `{c + suffix}`"
              for i, c in enumerate(cols)}
    kept = [f"`{c}`" if c not in filled else filled[c] for c in df.columns]
    extra = [v for k, v in filled.items() if k not in df.columns]
    return joined.selectExpr(*kept, *extra)


def _sql(col) -> str:
    """SQL text of an order column, given by name."""
    if not isinstance(col, str):
        raise TypeError("order columns of a bucketed fill are given by name")
    return f"`{col}`"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (pass descending columns for "newest").

    Planned as a ranked window with a group limit, so each map task keeps
    only its best row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def sort_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Global ascending sort with missing values last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in _as_list(by)])


def last_k(df: DataFrame, by: Sequence[str], k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The last ``k`` rows of an ascending, nulls-last sort.

    Planned as a top-k (``TakeOrderedAndProject``), never a full sort; the
    tie-break columns make the choice deterministic.
    """
    order = [F.desc_nulls_first(c) for c in _as_list(by)] + [F.desc_nulls_first(c) for c in _as_list(tiebreak)]
    return df.orderBy(*order).limit(int(k))


def date_spine(windows: DataFrame, start: str = "start", stop: str = "stop", out: str = "day") -> DataFrame:
    """One row per day of each window, both ends included.

    ``windows`` holds date columns ``start`` and ``stop`` (one or more
    rows); the days are generated on the executors with ``sequence``.
    Validate the windows first (``validate_date_ranges``): an inverted
    window would count backwards.
    """
    return windows.select("*", F.explode(F.sequence(F.col(start), F.col(stop))).alias(out))
