"""Replays of scheduled refreshes, computed as one Spark job each.

A scheduled refresh rebuilds a lookback window on every run and upserts the
rows by id into one table, so after a series of runs each id holds the row
from the *last run that produced it*.  Running hundreds of rebuilds one
after another would re-read the inputs every time; instead each replay
works out, per input row, which runs see it, and computes the final table
directly:

* Weekly illness refresh: a run on Monday ``a`` sees payloads fetched
  before ``a`` and region-weeks ``t`` with ``a - 100 weeks <= t <= a``.  The
  runs covering ``t`` form a range of Mondays and visibility only grows with
  ``a``, so the last run producing an id is the last covering Monday, and
  its row is the latest record fetched before that Monday.
* Daily panel refresh: the policy forward fill restarts at each window's
  start, so one policy line can get different values in different runs.
  Within a stretch of the file whose dates only rise, the fill is the same
  for every run, up to the age of the value: one fill that remembers each
  value's date serves them all.  Only what a stretch takes over from the lines
  before it depends on the run, and that is one row for each stretch and
  run.  Each (code, day) keeps the values of the last run in which its row is
  complete; earlier runs are worked out only for days incomplete in the last.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import CASE_COUNTS, DAILY_LOOKBACK_DAYS, MEASURE_INPUTS, MEASURE_OUTPUTS, POLICY_MEASURES, WEEKLY_LOOKBACK_WEEKS
from ..functions.calendar import compact_date
from ..functions.numeric import nan_to_null
from ..operators.aggregate import sum_or_zero
from ..operators.cleaning import drop_incomplete
from ..operators.ordered import DEFAULT_BUCKET_WIDTH, forward_fill, latest_per_key, order_bucket
from ..session import work_table
from ..sources.feeds import usable_records
from ..sources.tables import read_table
from .cases import build_country_day_cases, map_country_codes
from .illness import build_illness_rows, newest_first
from .jobs import ILI_TABLE_COLUMNS
from .panel import build_country_day_panel, country_day_panel
from .policy import allowed_codes
from .population import build_country_population_last
from .reports import LINE_KEY, current_lines, with_report_date


def last_covering_run(period: Column, first_run: str, last_run: str, step_days: int, lookback_days: int) -> Column:
    """The last scheduled run whose lookback window holds ``period``, or null.

    Runs fall every ``step_days`` from ``first_run`` to ``last_run``; a run
    on day ``a`` covers ``a - lookback_days .. a``.
    """
    first = F.lit(first_run).cast("date")
    last = F.lit(last_run).cast("date")
    bound = F.least(F.date_add(period, lookback_days), last)
    steps = F.floor(F.datediff(bound, first) / F.lit(step_days)).cast("int")
    run = F.date_add(first, steps * F.lit(step_days))
    return F.when((steps >= 0) & (run >= period), run)


def weekly_refresh_replay(spark: SparkSession, tables_dir: str, first_run: str = "2020-06-08",
                          last_run: str = "2023-03-27", lookback_weeks: int = WEEKLY_LOOKBACK_WEEKS) -> DataFrame:
    """Final illness table after weekly runs from ``first_run`` to ``last_run`` (Mondays)."""
    rows = build_illness_rows(usable_records(read_table(spark, tables_dir, "feed_payloads"), "ili"), keep_order=True)
    run = last_covering_run(F.to_date("timestamp"), first_run, last_run, 7, 7 * lookback_weeks)
    visible = rows.withColumn("_run", run).where(
        F.col("_run").isNotNull() & (F.col("fetched_at") < F.col("_run").cast("timestamp_ntz"))
    )
    return latest_per_key(visible, ["id_"], newest_first()).select(*ILI_TABLE_COLUMNS)


def _with_stretches(lines: DataFrame, bucket_width: int) -> DataFrame:
    """Add ``bucket`` and ``stretch`` to policy lines.

    A stretch is a run of lines whose dates never fall, cut at buckets of
    ``bucket_width`` lines; ``stretch`` is its first line number.  Copies of
    a line may differ in their date; no other line joins the stretch of one without a date.
    """
    file_order = Window.partitionBy("bucket").orderBy("line_no", F.asc_nulls_last("date"))
    falls = F.coalesce(F.col("date") < F.lag("date").over(file_order), F.lit(True))
    lines = lines.withColumn("bucket", order_bucket("line_no", bucket_width)).withColumn("start", F.when(falls, F.col("line_no")))
    return lines.withColumn("stretch", F.max("start").over(file_order.rowsBetween(Window.unboundedPreceding, 0))).drop("start")


def _stretches(policy: DataFrame, bucket_width: int) -> DataFrame:
    """Policy lines with measures filled inside their stretch, each with the date of the line its value stands in.

    ``next`` is the date of the stretch's next line.
    """
    lines = _with_stretches(policy.select("line_no", "country_code", "date", *MEASURE_INPUTS), bucket_width)
    over = "OVER (PARTITION BY bucket, stretch ORDER BY line_no"
    # Dates never fall here, so the latest date with a value is that of the last value.
    filled = [f"last({m}, true) {over} ROWS UNBOUNDED PRECEDING) AS {m}" for m in MEASURE_INPUTS]
    dated = [f"max(IF({m} IS NULL, NULL, date)) {over} ROWS UNBOUNDED PRECEDING) AS {m}_day" for m in MEASURE_INPUTS]
    return lines.selectExpr("line_no", "country_code", "date", "stretch", f"lead(date) {over}) AS next", *filled, *dated)


def _replayed_means(lines: DataFrame, carried: DataFrame, lookback_days: int) -> DataFrame:
    """Mean measures per run, code and day, for lines with the run that fills them in ``as_of``."""
    known = lines.join(carried, ["stretch", "as_of"], "left")
    return known.groupBy("as_of", "country_code", "date").agg(*[
        F.expr(f"avg(CAST(IF({src}_day >= date_sub(as_of, {lookback_days}), {src}, {src}_before) AS DOUBLE))").alias(dst)
        for src, dst in POLICY_MEASURES])


def last_complete_policy(policy: DataFrame, lookup: DataFrame, first_run: str, last_run: str, lookback_days: int,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Mean measures per code and day from the last daily run in which all of them have a value."""
    first, last = F.lit(first_run).cast("date"), F.lit(last_run).cast("date")
    policy = policy.withColumn("date", compact_date("date")).where(F.col("date").between(F.date_sub(first, lookback_days), last))
    lines = work_table(_stretches(policy, bucket_width), "policy-stretches")

    # What a run finds at the end of each stretch: the last line up to its date, as far as its values are not too old.
    last_seen = F.least(F.date_add("date", lookback_days), last, F.date_sub("next", 1))
    first_seen = F.greatest("date", first)
    ends = (lines.where("next IS NULL OR next > date").withColumn("until", last_seen).where(F.col("until") >= first_seen)
            .select("stretch", F.explode(F.sequence(first_seen, F.col("until"))).alias("as_of"), *MEASURE_INPUTS, *[f"{m}_day" for m in MEASURE_INPUTS]))
    ends = ends.selectExpr("stretch", "as_of", *[f"IF({m}_day >= date_sub(as_of, {lookback_days}), {m}, NULL) AS {m}" for m in MEASURE_INPUTS])
    carried = forward_fill(ends, MEASURE_INPUTS, "stretch", partition_by=("as_of",), bucket=order_bucket("stretch", bucket_width),
                           include_current=False, suffix="_before").select("stretch", "as_of", *[f"{m}_before" for m in MEASURE_INPUTS])
    carried = work_table(carried, "carried-measures")

    kept = lines.join(allowed_codes(lookup), "country_code", "left_semi")
    final_run = F.least(F.date_add("date", lookback_days), last)
    final = work_table(_replayed_means(kept.withColumn("as_of", final_run), carried, lookback_days), "final-measures")
    complete = drop_incomplete(final, MEASURE_OUTPUTS)
    open_days = final.join(complete, ["country_code", "date"], "left_anti").select("country_code", "date")
    runs = F.explode(F.filter(F.sequence(first_seen, final_run), lambda run: run < final_run))
    retried = kept.join(open_days, ["country_code", "date"], "left_semi").withColumn("as_of", runs)
    earlier = drop_incomplete(_replayed_means(retried, carried, lookback_days), MEASURE_OUTPUTS)
    found = complete.unionByName(latest_per_key(earlier, ["country_code", "date"], [F.col("as_of").desc()]))
    return found.drop("as_of")


def country_day_refresh_replay(spark: SparkSession, tables_dir: str, first_run: str = "2020-07-01",
                               last_run: str = "2022-12-31", lookback_days: int = DAILY_LOOKBACK_DAYS,
                               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Final panel table after one lookback rebuild per day from ``first_run`` to ``last_run``."""
    lookup = read_table(spark, tables_dir, "country_lookup")
    policy = last_complete_policy(read_table(spark, tables_dir, "policy_records"), lookup, first_run, last_run, lookback_days, bucket_width)
    window_start = _dt.date.fromisoformat(first_run) - _dt.timedelta(days=lookback_days)
    lines = current_lines(read_table(spark, tables_dir, "case_reports"), window_start.isoformat(), last_run)
    pop = build_country_population_last(read_table(spark, tables_dir, "country_population"), lookup)
    return build_country_day_panel(build_country_day_cases(lines, lookup), policy, pop)


def _known_runs(copies: DataFrame, keys: Sequence[str], arrival: str, day: str, first_run: str, last_run: str, lookback_days: int) -> DataFrame:
    """Copies of lines with the daily runs that know them as the latest and cover their ``day``: ``from_run`` to ``to_run``.

    A run knows what arrived before its midnight.
    """
    since = F.date_add(F.col(arrival).cast("date"), 1)
    replaced = F.lead(since).over(Window.partitionBy(*keys).orderBy(arrival))
    runs = copies.withColumns({
        "from_run": F.greatest(since, F.col(day), F.lit(first_run).cast("date")),
        "to_run": F.least(F.date_sub(replaced, 1), F.date_add(day, lookback_days), F.lit(last_run).cast("date"))})
    return runs.where("from_run <= to_run")


def _complete_means(lines: DataFrame, lookup: DataFrame, bucket_width: int) -> DataFrame:
    """Mean measures per run, code and day, where all have a value, from the policy lines of each run ``as_of``."""
    filled = forward_fill(lines, MEASURE_INPUTS, "line_no", partition_by=("as_of",), bucket=order_bucket("line_no", bucket_width))
    means = (filled.join(allowed_codes(lookup), "country_code", "left_semi").groupBy("as_of", "country_code", "date")
             .agg(*[F.avg(F.col(src).cast("double")).alias(dst) for src, dst in POLICY_MEASURES]))
    return drop_incomplete(means, MEASURE_OUTPUTS)


def country_day_known_replay(spark: SparkSession, tables_dir: str, first_run: str = "2020-07-01", last_run: str = "2023-01-30",
                             lookback_days: int = DAILY_LOOKBACK_DAYS, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Final panel table of daily runs that each knew only the report and policy lines that had arrived by then.

    A day keeps the row of the last run that covers it, if that run has one.
    In most runs these are the lines of the window's first day, and they come
    first in their stretch of the file.  So the fill needs only them and, for each
    stretch, one row with the last values of its later lines.  Whole runs
    are filled only for days without a row in their last run, and only up
    to the last line of such a day.
    """
    lookup = read_table(spark, tables_dir, "country_lookup")
    span = (first_run, last_run, lookback_days)
    day = ["country_code", "date"]
    final_run = F.least(F.date_add("date", lookback_days), F.lit(last_run).cast("date"))
    every_run = F.explode(F.sequence("from_run", "to_run")).alias("as_of")
    earlier_run = F.explode(F.filter(F.sequence("from_run", "to_run"), lambda run: run < final_run)).alias("as_of")

    # Each line is repeated for up to lookback_days + 1 runs, so a task gets that many times fewer lines.
    policy = _with_stretches(read_table(spark, tables_dir, "policy_downloads").withColumn("date", compact_date("date")),
                             max(1, bucket_width // (lookback_days + 1)))
    policy = _known_runs(policy, ["bucket", "line_no"], "downloaded_at", "date", *span)
    policy = work_table(policy.select("line_no", *day, "stretch", "from_run", "to_run", *MEASURE_INPUTS), "known-policy")

    lines = with_report_date(read_table(spark, tables_dir, "case_reports"))
    lines = map_country_codes(_known_runs(lines, LINE_KEY, "landed_at", "report_date", *span), lookup)
    places = {"lat": "latitude", "long_": "longitude"}
    # Lines known to the same runs are summed before anything is repeated for a run.
    alike = work_table(lines.groupBy("country_code", F.col("report_date").alias("date"), "from_run", "to_run").agg(
        *[sum_or_zero(c).alias(c) for c in CASE_COUNTS],
        *[F.sum(nan_to_null(F.col(c).cast("double"))).alias(c) for c in places],
        *[F.count(nan_to_null(F.col(c).cast("double"))).alias(f"{c}_count") for c in places]), "known-cases")

    def with_cases(means: DataFrame, known: DataFrame) -> DataFrame:
        cases = known.groupBy("as_of", *day).agg(
            *[F.sum(c).alias(c) for c in CASE_COUNTS], *[F.try_divide(F.sum(c), F.sum(f"{c}_count")).alias(name) for c, name in places.items()])
        return means.join(cases, ["as_of", *day])

    in_final_run = F.col("to_run") == final_run
    passed_on = policy.select("stretch", "line_no", *MEASURE_INPUTS, earlier_run).groupBy("stretch", "as_of").agg(
        F.max("line_no").alias("line_no"), *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("line_no"))).alias(m) for m in MEASURE_INPUTS])
    needed = policy.where(in_final_run).select("line_no", *day, *MEASURE_INPUTS, final_run.alias("as_of"))
    means = _complete_means(needed.unionByName(passed_on.drop("stretch"), allowMissingColumns=True), lookup, bucket_width)
    final = work_table(with_cases(means, alike.where(in_final_run).withColumn("as_of", final_run)), "final-runs")

    open_days = policy.select(*day).distinct().join(final, day, "left_anti")
    open_cases = alike.join(open_days, day, "left_semi").select("*", earlier_run)
    asked = (policy.join(open_cases, day, "left_semi").select("line_no", earlier_run)
             .groupBy("as_of").agg(F.max("line_no").alias("last_line")))
    # One row for each run, however many lines there are, so it is broadcast.
    whole = policy.select("line_no", *day, *MEASURE_INPUTS, every_run).join(F.broadcast(asked), "as_of").where("line_no <= last_line").drop("last_line")
    earlier = with_cases(_complete_means(whole, lookup, bucket_width), open_cases)
    last_rows = final.unionByName(work_table(latest_per_key(earlier, day, [F.col("as_of").desc()]), "earlier-runs"))
    return build_country_day_panel(
        last_rows.select("country_code", F.col("date").alias("report_date"), *CASE_COUNTS, *places.values()),
        last_rows.select(*day, *MEASURE_OUTPUTS),
        build_country_population_last(read_table(spark, tables_dir, "country_population"), lookup))


def country_day_replay_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy measures that differ between the replayed daily refresh and one rebuild over the whole period.

    One row per panel id and measure; an id that only one side has gives a
    row for each measure.  Differences within rounding do not count.
    """
    sides = {"replay": country_day_refresh_replay(spark, tables_dir), "rebuild": country_day_panel(spark, tables_dir)}
    replayed, rebuilt = (rows.select("id_", F.struct(*MEASURE_OUTPUTS).alias(side)) for side, rows in sides.items())
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"replay.{m}").alias("replay_value"), F.col(f"rebuild.{m}").alias("rebuild_value"))
        for m in MEASURE_OUTPUTS])
    a, b = F.col("replay_value"), F.col("rebuild_value")
    same = F.abs(a - b) <= 1e-12 * F.greatest(F.abs(a), F.abs(b))
    return replayed.join(rebuilt, "id_", "full").select("id_", F.inline(measures)).where(~F.coalesce(same, F.lit(False)))
