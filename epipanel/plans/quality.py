"""Validation of landed report lines and date parameters, and calendar reports.

Validation never drops data silently: failing lines are written with the
names of every rule they break to a quarantine folder, and the others pass
on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import CASE_COUNTS, DAILY_LOOKBACK_DAYS, WEEKLY_LOOKBACK_WEEKS
from ..functions.calendar import iso_text, lookback_start, report_date_from_file_name, week_monday, week_range, year_week
from ..functions.text import is_blank
from ..operators.cleaning import window_reason
from ..session import new_run_dir, work_table
from ..sinks.quarantine import write_quarantine
from ..sources.tables import read_table
from .reports import CURRENT_LINES_CTE, current_lines

ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
SHORT_TIME = r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}$"


def valid_update_time(col) -> Column:
    """True when text is ``YYYY-MM-DD HH:MM:SS`` or ``M/D/YY H:MM`` naming a real moment.

    Month, day and hour may drop their leading zero in the short form, whose
    two-digit year means 20YY.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = c.rlike(ISO_TIME) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    short = c.rlike(SHORT_TIME) & F.try_to_timestamp(c, F.lit("M/d/yy H:mm")).isNotNull()
    return iso | short


def line_failures(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed rule names in rule order, comma-joined (null when none).

    Rules: ``country_missing`` (blank name), ``unmapped`` (no exact lookup
    name), ``bad_count`` (a count is NaN or negative; null passes),
    ``bad_time`` (a non-null update time in neither accepted format).
    """
    names = lookup.select(F.col("name").alias("_known")).distinct()
    checked = lines.join(names, F.col("country_region") == F.col("_known"), "left")
    bad_count = F.lit(False)
    for c in CASE_COUNTS:
        bad_count = bad_count | F.coalesce(F.isnan(c) | (F.col(c) < 0), F.lit(False))
    rules = [
        ("country_missing", F.coalesce(is_blank("country_region"), F.lit(True))),
        ("unmapped", F.col("_known").isNull()),
        ("bad_count", bad_count),
        ("bad_time", F.col("last_update").isNotNull() & ~F.coalesce(valid_update_time("last_update"), F.lit(False))),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return checked.withColumn("reasons", F.when(reasons != "", reasons)).drop("_known")


def report_line_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                           passed_dir: str | None = None) -> DataFrame:
    """Current report lines that fail validation, with every failed rule named.

    The failing lines (all columns and reasons) are added to
    ``quarantine_dir``; the others go on unchanged to ``passed_dir``, which
    they replace.  Both default to fresh folders below the work root.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    checked = work_table(line_failures(current_lines(reports), lookup), "checked-lines")
    failing = checked.where(F.col("reasons").isNotNull())
    write_quarantine(failing, quarantine_dir or new_run_dir(spark, "line-quarantine"))
    passed = checked.where(F.col("reasons").isNull()).drop("reasons")
    passed.write.mode("overwrite").parquet(passed_dir or f"{new_run_dir(spark, 'passed-lines')}/table")
    return failing.select("file_name", "line_no", "reasons")


def window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (start, stop) candidate from report rows, checked as a date window.

    ``start`` is the first ten characters of the source's update time and
    ``stop`` the report file's date.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    pairs = reports.select(
        F.substring("last_update", 1, 10).alias("start"),
        iso_text(report_date_from_file_name("file_name")).alias("stop"),
    ).distinct()
    reason = window_reason("start", "stop")
    return pairs.select("start", "stop", (reason == "ok").alias("valid"), reason.alias("reason"))


def _report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "case_reports")
    return reports.select(report_date_from_file_name("file_name").alias("report_date")).distinct()


def refresh_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default daily and weekly lookback windows for each report date taken as run date."""
    days = _report_dates(spark, tables_dir).select(F.col("report_date").alias("as_of"))
    weekly_start = lookback_start("as_of", weeks=WEEKLY_LOOKBACK_WEEKS)
    return days.select(
        "as_of",
        lookback_start("as_of", days=DAILY_LOOKBACK_DAYS).alias("daily_start"),
        weekly_start.alias("weekly_start"),
        week_range(weekly_start, F.col("as_of")).alias("epiweeks"),
    )


def report_day_year_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report date with its ISO year-week text and that week's Monday."""
    days = _report_dates(spark, tables_dir)
    return days.select("report_date", year_week("report_date").alias("year_week"),
                       week_monday("report_date").alias("week_monday"))


def report_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last report date, with its current line count.

    The span is computed as one aggregate row and exploded on an executor,
    so days without lines appear with 0.
    """
    lines = current_lines(read_table(spark, tables_dir, "case_reports"))
    per_day = lines.groupBy(F.col("report_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(per_day, "day", "left").select("day", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

REPORT_LINE_VALIDATION_SQL = "WITH " + CURRENT_LINES_CTE + """
, checked AS (
    SELECT file_name, line_no,
           regexp_replace(country_region, '^\\s+|\\s+$', '', 'g') = '' AS country_missing,
           country_region NOT IN (SELECT name FROM country_lookup) AS unmapped,
           coalesce(isnan(confirmed) OR confirmed < 0, false) OR coalesce(isnan(deaths) OR deaths < 0, false)
             OR coalesce(isnan(recovered) OR recovered < 0, false) OR coalesce(isnan(active) OR active < 0, false)
             AS bad_count,
           last_update IS NOT NULL AND NOT coalesce(
               (regexp_matches(last_update, '""" + ISO_TIME + """')
                AND try_strptime(last_update, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
               OR (regexp_matches(last_update, '""" + SHORT_TIME + """')
                AND try_strptime(last_update, '%m/%d/%y %H:%M') IS NOT NULL), false) AS bad_time
    FROM current_lines)
SELECT file_name, line_no,
       concat_ws(',', CASE WHEN country_missing THEN 'country_missing' END, CASE WHEN unmapped THEN 'unmapped' END,
                 CASE WHEN bad_count THEN 'bad_count' END, CASE WHEN bad_time THEN 'bad_time' END) AS reasons
FROM checked WHERE country_missing OR unmapped OR bad_count OR bad_time
"""

WINDOW_CHECK_SQL = """
WITH pairs AS (
    SELECT DISTINCT left(last_update, 10) AS start,
           strftime(strptime(left(file_name, 10), '%m-%d-%Y'), '%Y-%m-%d') AS stop
    FROM case_reports),
checked AS (
    SELECT start, stop,
           CASE WHEN start IS NULL OR stop IS NULL THEN 'missing'
                WHEN NOT (regexp_matches(start, '^\\d{4}-\\d{2}-\\d{2}$') AND try_strptime(start, '%Y-%m-%d') IS NOT NULL
                          AND regexp_matches(stop, '^\\d{4}-\\d{2}-\\d{2}$') AND try_strptime(stop, '%Y-%m-%d') IS NOT NULL)
                     THEN 'format'
                WHEN CAST(start AS DATE) > CAST(stop AS DATE) THEN 'order'
                ELSE 'ok' END AS reason
    FROM pairs)
SELECT start, stop, reason = 'ok' AS valid, reason FROM checked
"""

_DAYS_SQL = "SELECT DISTINCT strptime(left(file_name, 10), '%m-%d-%Y')::DATE AS d FROM case_reports"

REFRESH_WINDOWS_SQL = """
SELECT d AS as_of, (d - INTERVAL 30 DAY)::DATE AS daily_start, (d - INTERVAL 700 DAY)::DATE AS weekly_start,
       CAST(yearweek((d - INTERVAL 700 DAY)::DATE) AS VARCHAR) || '-' || CAST(yearweek(d) AS VARCHAR) AS epiweeks
FROM (""" + _DAYS_SQL + """)
"""

REPORT_DAY_YEAR_WEEK_SQL = """
SELECT d AS report_date, CAST(yearweek(d) AS VARCHAR) AS year_week, date_trunc('week', d)::DATE AS week_monday
FROM (""" + _DAYS_SQL + """)
"""

REPORT_DATE_SPINE_SQL = "WITH " + CURRENT_LINES_CTE + """
, per_day AS (SELECT report_date AS day, count(*) AS lines FROM current_lines GROUP BY 1),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM per_day)
SELECT s.day, coalesce(p.lines, 0) AS lines FROM span s LEFT JOIN per_day p USING (day)
"""
