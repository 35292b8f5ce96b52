"""Landed case report lines: current content, snapshots and landing audits.

Daily report files land line by line; a line can land again later with
revised counts (same file and line number, later landing time), and some
rows are stored twice.  The *current* content of a file is the latest
landed copy of each of its lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import hours_between, report_date_from_file_name
from ..operators.ordered import latest_per_key
from ..session import new_run_dir
from ..sinks.ordered_files import read_ordered, write_ordered
from ..sources.tables import read_table
from ..sources.text_files import snapshot_file_name

LINE_KEY = ("file_name", "line_no")


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add ``report_date``: the date that names the line's report file."""
    return reports.withColumn("report_date", report_date_from_file_name("file_name"))


def windowed_lines(reports: DataFrame, start=None, stop=None) -> DataFrame:
    """Every landed copy of the lines of report files dated in the window, with ``report_date``."""
    if start is not None and stop is not None:
        # The same window as file names, which the scan can compare.
        first, last = (_dt.date.fromisoformat(str(day)[:10]) for day in (start, stop))
        days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
        reports = reports.where(F.col("file_name").isin([snapshot_file_name(day) for day in days]))
    lines = with_report_date(reports)
    if start is not None:
        lines = lines.where(F.col("report_date") >= F.lit(start).cast("date"))
    if stop is not None:
        lines = lines.where(F.col("report_date") <= F.lit(stop).cast("date"))
    return lines


def current_lines(reports: DataFrame, start=None, stop=None) -> DataFrame:
    """One row per (file_name, line_no): the copy with the latest landed_at.

    Exact repeats are one row.  With ``start``/``stop`` only report files
    dated inside the window are kept, before anything is shuffled.
    """
    return latest_per_key(windowed_lines(reports, start, stop), LINE_KEY, [F.col("landed_at").desc()])


def snapshot_as_of(reports: DataFrame, moment) -> DataFrame:
    """Report lines as known at ``moment``: latest copy landed at or before it."""
    known = reports.where(F.col("landed_at") <= F.lit(moment).cast("timestamp_ntz"))
    return latest_per_key(known, LINE_KEY, [F.col("landed_at").desc()])


def latest_report_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current content of each report file, with how many versions each line had.

    One shuffle by line: within a line, the dense rank of the landing time
    counts distinct landings, and the first row is the newest copy.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    newest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("landed_at").desc())
    ranked = reports.select("*", F.row_number().over(newest_first).alias("_rank"),
                            F.dense_rank().over(newest_first).alias("_landing"))
    counted = ranked.withColumn("versions", F.max("_landing").over(Window.partitionBy(*LINE_KEY)).cast("long"))
    return counted.where(F.col("_rank") == 1).drop("_rank", "_landing")


def report_snapshot_as_of(spark: SparkSession, tables_dir: str, moment: str = "2022-01-01 00:00:00") -> DataFrame:
    """Report files as they were known at ``moment``, for reproducible reruns."""
    return snapshot_as_of(read_table(spark, tables_dir, "case_reports"), moment)


def line_arrivals(reports: DataFrame) -> DataFrame:
    """First landing of every line and its delay after report-date midnight, in hours."""
    first = reports.groupBy(*LINE_KEY).agg(F.min("landed_at").alias("arrival"))
    return with_report_date(first).withColumn("delay_hours", hours_between(F.col("report_date"), F.col("arrival")))


def late_report_lines(spark: SparkSession, tables_dir: str, late_after_hours: float = 48.0) -> DataFrame:
    """Per report file: lines, lines that first landed over 48 hours late, worst delay."""
    arrivals = line_arrivals(read_table(spark, tables_dir, "case_reports"))
    return arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay_hours") > late_after_hours, 1)).alias("late_lines"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def duplicate_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: stored rows, distinct rows, exact repeats, lines and revised lines.

    Whole rows are compared by grouping on every column, where NaN equals
    NaN and null equals null.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    distinct_rows = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_line = distinct_rows.groupBy(*LINE_KEY).agg(
        F.sum("_copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("landed_at") < F.max("landed_at")).alias("revised"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("stored_rows").cast("long").alias("stored_rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        (F.sum("stored_rows") - F.sum("distinct_rows")).cast("long").alias("repeats"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("revised"), 1)).alias("revised_lines"),
    )


def report_revision_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landed more than once: first and latest landed counts side by side.

    Copies sharing a landing time are exact repeats, so the value on the
    earliest (latest) landing is well defined; one aggregation per line.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    per_line = reports.groupBy(*LINE_KEY).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("confirmed", "landed_at").alias("first_confirmed"),
        F.max_by("confirmed", "landed_at").alias("last_confirmed"),
        F.min_by("deaths", "landed_at").alias("first_deaths"),
        F.max_by("deaths", "landed_at").alias("last_deaths"),
    ).where(F.col("first_landed_at") < F.col("last_landed_at"))
    return per_line.select(
        *LINE_KEY, "first_landed_at", "last_landed_at",
        "first_confirmed", "last_confirmed",
        (F.col("last_confirmed") - F.col("first_confirmed")).alias("confirmed_change"),
        "first_deaths", "last_deaths",
        (F.col("last_deaths") - F.col("first_deaths")).alias("deaths_change"),
    )


AREA_ORDER = ("country_region", "province_state", "admin2", "report_date", "line_no")


def area_history_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All current report lines as one history, area by area and day by day, in files with known key ranges.

    ``read_ordered`` reads one country from ``out_dir`` by opening only the
    files that can hold it.
    """
    lines = current_lines(read_table(spark, tables_dir, "case_reports"))
    columns = ["file_name", "line_no", "report_date", *AREA_ORDER[:3], "confirmed", "deaths", "recovered", "active"]
    out_dir = out_dir or new_run_dir(spark, "area-history")
    write_ordered(lines.select(*columns), out_dir, AREA_ORDER)
    return read_ordered(spark, out_dir)


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

CURRENT_LINES_CTE = """current_lines AS (
    SELECT * EXCLUDE (rn), strptime(left(file_name, 10), '%m-%d-%Y')::DATE AS report_date
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC) AS rn
          FROM case_reports)
    WHERE rn = 1)"""

LATEST_REPORT_LANDING_SQL = """
SELECT c.* EXCLUDE (report_date), v.versions
FROM (WITH """ + CURRENT_LINES_CTE + """ SELECT * FROM current_lines) c
JOIN (SELECT file_name, line_no, count(DISTINCT landed_at) AS versions FROM case_reports GROUP BY 1, 2) v
USING (file_name, line_no)
"""

REPORT_SNAPSHOT_AS_OF_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC) AS rn
    FROM case_reports WHERE landed_at <= TIMESTAMP '2022-01-01 00:00:00')
WHERE rn = 1
"""

LATE_REPORT_LINES_SQL = """
WITH arrivals AS (
    SELECT file_name, line_no, min(landed_at) AS arrival FROM case_reports GROUP BY 1, 2),
delays AS (
    SELECT file_name,
           epoch_us(arrival - strptime(left(file_name, 10), '%m-%d-%Y')) / 3600000000.0 AS delay_hours
    FROM arrivals)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE delay_hours > 48) AS late_lines,
       max(delay_hours) AS max_delay_hours
FROM delays GROUP BY 1
"""

DUPLICATE_REPORT_LINES_SQL = """
WITH stored AS (
    SELECT file_name, count(*) AS stored_rows, count(DISTINCT line_no) AS lines FROM case_reports GROUP BY 1),
distinct_rows AS (
    SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM case_reports) GROUP BY 1),
revised AS (
    SELECT file_name, count(*) AS revised_lines
    FROM (SELECT file_name, line_no FROM case_reports GROUP BY 1, 2 HAVING count(DISTINCT landed_at) >= 2)
    GROUP BY 1)
SELECT s.file_name, s.stored_rows, d.distinct_rows, s.stored_rows - d.distinct_rows AS repeats, s.lines,
       coalesce(r.revised_lines, 0) AS revised_lines
FROM stored s JOIN distinct_rows d USING (file_name) LEFT JOIN revised r USING (file_name)
"""

REPORT_REVISION_DIFFS_SQL = """
WITH copies AS (SELECT DISTINCT file_name, line_no, landed_at, confirmed, deaths FROM case_reports),
per_line AS (
    SELECT file_name, line_no, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM copies GROUP BY 1, 2 HAVING count(DISTINCT landed_at) >= 2)
SELECT p.file_name, p.line_no, p.first_landed_at, p.last_landed_at,
       f.confirmed AS first_confirmed, l.confirmed AS last_confirmed, l.confirmed - f.confirmed AS confirmed_change,
       f.deaths AS first_deaths, l.deaths AS last_deaths, l.deaths - f.deaths AS deaths_change
FROM per_line p
JOIN copies f ON f.file_name = p.file_name AND f.line_no = p.line_no AND f.landed_at = p.first_landed_at
JOIN copies l ON l.file_name = p.file_name AND l.line_no = p.line_no AND l.landed_at = p.last_landed_at
"""

AREA_HISTORY_EXPORT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT row_number() OVER (ORDER BY country_region NULLS LAST, province_state NULLS LAST, admin2 NULLS LAST, report_date, line_no) AS position,
       file_name, line_no, report_date, country_region, province_state, admin2, confirmed, deaths, recovered, active
FROM current_lines
"""
