"""Scheduled jobs: build a pipeline's rows for a window and upsert them by id.

Each job validates its window before reading anything, builds its rows as
one Spark plan and upserts them into a keyed table partitioned by period
(see ``sinks.keyed``).  Rerunning a job with the same inputs leaves the
table unchanged; a later run replaces whole rows by id and never deletes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import DAILY_LOOKBACK_DAYS, PANEL_COLUMNS, WEEKLY_LOOKBACK_WEEKS
from ..functions.calendar import year_week
from ..operators.cleaning import check_window
from ..operators.ordered import latest_per_key
from ..session import new_run_dir, work_table
from ..sinks.keyed import read_keyed_table, table_exists, write_keyed_table
from ..sinks.quarantine import write_quarantine
from ..sources.feeds import (
    RECORD_FIELDS,
    distinct_payloads,
    open_records,
    parse_payloads,
    served_fields,
    typed_records,
    unwrap_records,
)
from ..sources.tables import read_table
from .illness import FEED_RECORDS_CTE, ILI_COLUMNS, week_start_sql, build_hosp_rows, build_illness_rows, newest_first
from .panel import build_country_day_panel
from .cases import build_country_day_cases
from .patients import OUTPUT_COLUMNS as ESTIMATE_COLUMNS
from .patients import build_patient_estimates
from .policy import build_country_day_policy
from .population import STATE_POPULATION_LATEST_SQL, build_country_population_last, build_state_population_latest
from .reports import current_lines

ILI_TABLE_COLUMNS = tuple(c for c in ILI_COLUMNS if c != "payload_id")
ESTIMATE_TABLE_COLUMNS = tuple(c for c in ESTIMATE_COLUMNS if c not in ("payload_id", "pop_line_no"))


# Partition columns of the job tables.  The id fixes the period, so an upsert
# only rewrites the months (daily panel) or years (weekly tables) it touches,
# and a table holds a few dozen partitions instead of one per day or week.
MONTH = "month"
YEAR = "year"


def with_period(df: DataFrame, period: str) -> DataFrame:
    """Add the partition column for ``period`` (``month`` or ``year``) from ``timestamp``."""
    width = {MONTH: 7, YEAR: 4}[period]
    return df.withColumn(period, F.substring("timestamp", 1, width))


def _target(spark: SparkSession, target: str | None, label: str) -> str:
    """The caller's table path, or a new one below the work root."""
    return target or f"{new_run_dir(spark, label)}/table"


def _read_or_empty(spark: SparkSession, path: str, written: bool, columns, partition_by, schema_of: DataFrame):
    """The table's rows after a run, or an empty frame of the same columns when nothing exists yet."""
    if written or table_exists(spark, path):
        return read_keyed_table(spark, path, partition_by).select(*columns)
    return spark.createDataFrame([], schema_of.select(*columns).schema)


def country_day_panel_job(spark: SparkSession, tables_dir: str, start: str, stop: str,
                          target: str | None = None) -> DataFrame:
    """Build the country-day panel for [start, stop] and upsert it by id into ``target``.

    Returns the table's rows after the run.
    """
    check_window(start, stop)
    path = _target(spark, target, "country-day-panel")
    reports = read_table(spark, tables_dir, "case_reports")
    policy = read_table(spark, tables_dir, "policy_records")
    pop = read_table(spark, tables_dir, "country_population")
    lookup = read_table(spark, tables_dir, "country_lookup")
    panel = build_country_day_panel(
        build_country_day_cases(current_lines(reports, start, stop), lookup),
        build_country_day_policy(policy, lookup, start, stop),
        build_country_population_last(pop, lookup),
    )
    written = write_keyed_table(with_period(panel, MONTH), path, "id_", [MONTH])
    return _read_or_empty(spark, path, written, PANEL_COLUMNS, [MONTH], panel)


def _weekly_records(spark: SparkSession, tables_dir: str, start, stop, quarantine: str | None):
    payloads = distinct_payloads(read_table(spark, tables_dir, "feed_payloads"))
    parsed = parse_payloads(payloads)
    if quarantine is not None:
        bad = parsed.where(F.col("status").isin("http_error", "malformed")).drop("records", "record_count")
        write_quarantine(bad, quarantine)
    records = unwrap_records(parsed)
    if start is not None:
        lo, hi = year_week(F.lit(start).cast("date")).cast("int"), year_week(F.lit(stop).cast("date")).cast("int")
        records = records.where(F.col("epiweek").between(lo, hi))
    return records


def _check_optional_window(start, stop) -> None:
    if start is not None or stop is not None:
        check_window(start, stop)


def ili_region_week_job(spark: SparkSession, tables_dir: str, start: str | None = None, stop: str | None = None,
                        target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Turn stored illness payloads into one row per region-week, upserted by id.

    The latest issue wins (then the later fetch, then the higher payload id).
    Payloads that are not JSON objects or not status 200 go to
    ``quarantine``.  With no window every stored payload is used; with one,
    records whose epiweek lies in its year-week range.
    """
    _check_optional_window(start, stop)
    path = _target(spark, target, "ili-region-week")
    quarantine = quarantine or f"{path}-quarantine"
    records = _weekly_records(spark, tables_dir, start, stop, quarantine)
    rows = build_illness_rows(records, keep_order=True)
    written = write_keyed_table(with_period(rows, YEAR), path, "id_", [YEAR], order=newest_first())
    return _read_or_empty(spark, path, written, ILI_TABLE_COLUMNS, [YEAR], rows)


def served_illness_job(payloads: DataFrame, target: str, quarantine: str) -> tuple[list[str], list[str]]:
    """Load illness payloads with whatever fields their records carry, and report how these changed.

    New fields join the table at ``target``; fields that no record carries
    any more are null in the rows of this run.  Payloads that can't be read
    and elements that are no records go to ``quarantine``.  Returns the
    fields that the table did not have before, and those of the table that
    were not served.
    """
    spark = payloads.sparkSession
    records = work_table(open_records(distinct_payloads(payloads.where("endpoint = 'ili'"))), "illness-records")
    write_quarantine(records.where("odd_element is not null or status in ('http_error', 'malformed')").drop("record"), quarantine)
    served = served_fields(records)
    known = {name for name, _ in RECORD_FIELDS}
    new = [(name, kind) for name, kind in served if name not in known]
    rows = build_illness_rows(typed_records(records, (*RECORD_FIELDS, *new)), keep_order=True, more_fields=[name for name, _ in new])
    latest = latest_per_key(rows, ["id_"], newest_first()).drop("payload_id", "issue", "fetched_at")
    before = read_keyed_table(spark, target, [YEAR], all_columns=True).columns if table_exists(spark, target) else []
    write_keyed_table(with_period(latest, YEAR), target, "id_", [YEAR], new_columns=True)
    names = {name for name, _ in served} - {"issue", "release_date"}
    return sorted(names - set(before)), sorted(set(before) - names - {"timestamp", "id_", YEAR})


def read_served_illness(spark: SparkSession, target: str) -> DataFrame:
    """The rows of ``served_illness_job``, the fields added later after the usual ones."""
    table = read_keyed_table(spark, target, [YEAR], all_columns=True).drop(YEAR)
    more = [f"`{name}`" for name in table.columns if name not in ILI_TABLE_COLUMNS]
    return table.select(*ILI_TABLE_COLUMNS[:-2], *more, *ILI_TABLE_COLUMNS[-2:])


def estimate_order() -> list[Column]:
    """Winner among estimate rows of one id.

    Zero-filled rows (id ``'0'``) keep the greatest location; rows from
    records keep the highest issue, then later fetch, higher payload id and
    greater population line.
    """
    zero_location = F.when(F.col("id_") == "0", F.col("location"))
    return [zero_location.desc_nulls_last(), *newest_first(), F.col("pop_line_no").desc_nulls_last()]


def patient_estimate_job(spark: SparkSession, tables_dir: str, start: str | None = None, stop: str | None = None,
                         target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Combine hospitalisation rates with state populations and upsert estimates by id.

    Nothing is written when no rate record arrives.
    """
    _check_optional_window(start, stop)
    path = _target(spark, target, "patient-estimates")
    quarantine = quarantine or f"{path}-quarantine"
    records = _weekly_records(spark, tables_dir, start, stop, quarantine)
    rates = build_hosp_rows(records, keep_order=True)
    pop = build_state_population_latest(read_table(spark, tables_dir, "state_population"))
    estimates = build_patient_estimates(rates, pop)
    if rates.isEmpty():
        return spark.createDataFrame([], estimates.select(*ESTIMATE_TABLE_COLUMNS).schema)
    written = write_keyed_table(with_period(estimates, YEAR), path, "id_", [YEAR], order=estimate_order())
    return _read_or_empty(spark, path, written, ESTIMATE_TABLE_COLUMNS, [YEAR], estimates)


def national_patient_totals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Weekly national totals from the upserted patient-estimate table (zero id left out)."""
    table = patient_estimate_job(spark, tables_dir, target=target)
    rows = table.where(F.col("id_") != "0")
    return rows.groupBy("epiweek").agg(
        F.count(F.lit(1)).alias("places"),
        F.count(F.when(F.col("population") != 0, 1)).alias("places_with_population"),
        F.sum("num_patients").alias("num_patients"),
        F.count(F.when(F.col("rate_overall") == 0, 1)).alias("zero_rate"),
    )


JOBS = {
    "country_day_panel": (country_day_panel_job, {"days": DAILY_LOOKBACK_DAYS}),
    "ili_region_week": (ili_region_week_job, {"weeks": WEEKLY_LOOKBACK_WEEKS}),
    "patient_estimates": (patient_estimate_job, {"weeks": WEEKLY_LOOKBACK_WEEKS}),
}


def refresh_window(build, target: str, as_of: _dt.date, days: int = 0, weeks: int = 0,
                   start: str | None = None, stop: str | None = None, key: str = "id_",
                   partition_by=(), order=None) -> bool:
    """Rebuild a lookback window and upsert it into ``target``; older rows stay.

    ``build(start, stop)`` returns the rows for a window.  Without explicit
    ``start`` and ``stop`` the window ends at ``as_of``; explicit dates make
    the run a backfill.  Returns whether anything was written.
    """
    if start is None and stop is None:
        start, stop = default_window(as_of, days=days, weeks=weeks)
    check_window(start, stop)
    return write_keyed_table(build(start, stop), target, key, partition_by, order=order)


def default_window(as_of: _dt.date, days: int = 0, weeks: int = 0) -> tuple[str, str]:
    """The lookback window ending on ``as_of``, both ends included, as ISO text."""
    start = as_of - _dt.timedelta(days=days, weeks=weeks)
    return start.isoformat(), as_of.isoformat()


def run_named_feed(spark: SparkSession, name: str, tables_dir: str, start: str | None = None,
                   stop: str | None = None, as_of: _dt.date | None = None, target: str | None = None) -> DataFrame:
    """Run one feed job by name.

    Without ``start`` and ``stop`` the window is the job's default lookback
    (30 days, or 100 weeks) ending at ``as_of``, which defaults to the run's
    UTC date, taken anew on every run.
    """
    if name not in JOBS:
        raise ValueError(f"unknown feed {name!r}; choose one of {sorted(JOBS)}")
    job, lookback = JOBS[name]
    if start is None and stop is None:
        as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
        start, stop = default_window(as_of, **lookback)
    return job(spark, tables_dir, start, stop, target=target)


# Reference SQL (DuckDB) for the job results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

ILI_REGION_WEEK_JOB_SQL = "WITH " + FEED_RECORDS_CTE + """
, rows AS (
    SELECT payload_id, issue, fetched_at, 'US-' || upper(region) AS region, epiweek, lag, num_ili, num_patients,
           num_providers, wili, ili, strftime(""" + week_start_sql("epiweek") + """, '%Y-%m-%d') AS timestamp
    FROM flat WHERE endpoint = 'ili')
SELECT region, epiweek, lag, num_ili, num_patients, num_providers, wili, ili, timestamp, region || timestamp AS id_
FROM (SELECT *, row_number() OVER (PARTITION BY region || timestamp
                                   ORDER BY issue DESC NULLS LAST, fetched_at DESC, payload_id DESC) AS rn
      FROM rows)
WHERE rn = 1
"""


def named_feed_run(spark: SparkSession, tables_dir: str, name: str = "ili_region_week") -> DataFrame:
    """Run a feed job by name with its default lookback, as of the feed's last fetch date.

    The run date is the UTC date of the latest stored payload, so the
    default window covers the data the feed actually holds.
    """
    payloads = read_table(spark, tables_dir, "feed_payloads")
    (as_of,) = payloads.agg(F.to_date(F.max("fetched_at"))).first()
    return run_named_feed(spark, name, tables_dir, as_of=as_of)

_ESTIMATE_ROWS_SQL = "WITH " + FEED_RECORDS_CTE + """
, hosp AS (
    SELECT payload_id, issue, fetched_at, 'US-' || location AS location, epiweek, lag, rate_age_0, rate_age_1,
           rate_age_2, rate_age_3, rate_age_4, rate_overall,
           strftime(""" + week_start_sql("epiweek") + """, '%Y-%m-%d') AS timestamp
    FROM flat WHERE endpoint = 'hosp'),
pop AS (""" + STATE_POPULATION_LATEST_SQL + """),
joined AS (
    SELECT coalesce(h.payload_id, 0) AS payload_id, coalesce(h.issue, 0) AS issue, h.fetched_at,
           coalesce(h.location, p.location, '0') AS location, coalesce(h.epiweek, 0) AS epiweek,
           coalesce(h.lag, 0) AS lag, coalesce(h.rate_age_0, 0) AS rate_age_0, coalesce(h.rate_age_1, 0) AS rate_age_1,
           coalesce(h.rate_age_2, 0) AS rate_age_2, coalesce(h.rate_age_3, 0) AS rate_age_3,
           coalesce(h.rate_age_4, 0) AS rate_age_4, coalesce(h.rate_overall, 0) AS rate_overall,
           coalesce(h.timestamp, '0') AS timestamp, coalesce(h.location || h.timestamp, '0') AS id_,
           coalesce(p.population, 0) AS population, coalesce(p.line_no, 0) AS pop_line_no
    FROM hosp h FULL OUTER JOIN pop p ON h.location = p.location)"""

PATIENT_ESTIMATE_JOB_SQL = _ESTIMATE_ROWS_SQL + """
SELECT location, epiweek, lag, rate_age_0, rate_age_1, rate_age_2, rate_age_3, rate_age_4, rate_overall,
       timestamp, id_, population, population * (rate_overall / 100) AS num_patients
FROM (SELECT *, row_number() OVER (
          PARTITION BY id_
          ORDER BY CASE WHEN id_ = '0' THEN location END DESC NULLS LAST, issue DESC NULLS LAST,
                   fetched_at DESC NULLS LAST, payload_id DESC NULLS LAST, pop_line_no DESC NULLS LAST) AS rn
      FROM joined)
WHERE rn = 1
"""

NATIONAL_PATIENT_TOTALS_SQL = "WITH estimates AS (" + PATIENT_ESTIMATE_JOB_SQL + """)
SELECT epiweek, count(*) AS places, count(*) FILTER (WHERE population <> 0) AS places_with_population,
       sum(num_patients) AS num_patients, count(*) FILTER (WHERE rate_overall = 0) AS zero_rate
FROM estimates WHERE id_ <> '0' GROUP BY 1
"""
