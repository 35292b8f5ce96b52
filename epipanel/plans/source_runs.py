"""Runs that start at the sources: dated report files, or the weekly feed service.

Each run checks its window first, reads or fetches its inputs, builds its
rows with the same functions as the jobs over stored tables, and then sends
them to two places: a keyed table, by whole-row upsert, and bulk index
actions, one for each row.  Running again changes nothing in the table.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import CASE_COUNTS, MEASURE_INPUTS, PANEL_COLUMNS, STATE_CODES
from ..operators.cleaning import check_window
from ..operators.ordered import latest_per_key
from ..session import new_run_dir, work_table
from ..sinks.documents import to_documents, write_bulk
from ..sinks.keyed import read_keyed_table, table_exists, write_keyed_table
from ..sinks.quarantine import write_quarantine
from ..sources.feeds import (
    RECORD_FIELDS,
    fetch_payloads,
    http_get,
    open_records,
    parse_payloads,
    region_week_requests,
    served_fields,
    unwrap_records,
)
from ..sources.text_files import read_daily_snapshots, read_inferred_csv, read_typed_csv, with_source_order
from .cases import build_country_day_cases
from .illness import build_hosp_rows, build_illness_rows, newest_first
from .jobs import ESTIMATE_TABLE_COLUMNS, ILI_TABLE_COLUMNS, MONTH, YEAR, estimate_order, with_period
from .panel import build_country_day_panel
from .patients import build_patient_estimates
from .policy import build_country_day_policy
from .population import build_country_population_last, build_state_population_latest

# Columns read from the files of the daily run.
REPORT_FIELDS = {"country_region": "string", **dict.fromkeys(CASE_COUNTS, "double"), "lat": "float", "long_": "float"}
POLICY_FIELDS = {"country_code": "string", "date": "bigint", **dict.fromkeys(MEASURE_INPUTS, "float")}
POPULATION_FIELDS = {"country_code": "string", "value": "bigint"}


def load_rows(rows: DataFrame, columns: Sequence[str], period: str, index: str, target: str | None,
              bulk_dir: str | None) -> DataFrame:
    """Upsert rows by id, write one index action for each, and return the table's rows.

    Rows have different ids.  Without rows nothing is written.
    """
    spark = rows.sparkSession
    rows = work_table(rows.select(*columns), f"rows-{index}")
    path = target or f"{new_run_dir(spark, index)}/table"
    if write_keyed_table(with_period(rows, period), path, "id_", [period]):
        write_bulk(to_documents(rows), index, bulk_dir or new_run_dir(spark, f"bulk-{index}"))
    return read_keyed_table(spark, path, [period]).select(*columns) if table_exists(spark, path) else rows


def daily_report_run(spark: SparkSession, report_folder: str, policy_file: str, population_file: str,
                     lookup: DataFrame, start: str, stop: str, target: str | None = None,
                     bulk_dir: str | None = None, index: str = "covid19", multi_line: bool = True) -> DataFrame:
    """Build the country-day panel from report, policy and population files and load it.

    Only report files dated in the window are opened; a warning tells of
    days without one.  A missing column stops the run before it writes.
    Turn ``multi_line`` off if no quoted field of the policy file holds a
    line break: the file is then read by many tasks.
    """
    check_window(start, stop)
    reports = read_daily_snapshots(spark, report_folder, start, stop, REPORT_FIELDS)
    policy = read_typed_csv(spark, policy_file, POLICY_FIELDS, source_order="line_no", multi_line=multi_line)
    population = read_typed_csv(spark, population_file, POPULATION_FIELDS, source_order="line_no")
    panel = build_country_day_panel(
        build_country_day_cases(reports, lookup),
        build_country_day_policy(work_table(policy, "policy-lines"), lookup, start, stop),
        build_country_population_last(population, lookup),
    )
    return load_rows(panel, PANEL_COLUMNS, MONTH, index, target, bulk_dir)


def fetch_answers(spark: SparkSession, endpoint: str, base_url: str, start: str, stop: str,
                  states: Sequence[str] = STATE_CODES, states_per_request: int = 1, place_param: str = "regions",
                  transport: Callable[[str], tuple[int, str]] = http_get, tasks: int = 8) -> DataFrame:
    """Ask the feed service for some states and the weeks of a window, and store the raw answers."""
    check_window(start, stop)
    window = spark.range(1).select(F.lit(start).cast("date").alias("start"), F.lit(stop).cast("date").alias("stop"))
    requests = region_week_requests(window, endpoint, base_url, states, states_per_request, place_param)
    numbered = requests.withColumn("payload_id", F.xxhash64("request_url"))
    return work_table(fetch_payloads(numbered, transport, tasks), f"answers-{endpoint}")


def answered_records(answers: DataFrame, fields: Sequence[tuple[str, str]] = RECORD_FIELDS) -> DataFrame:
    """The records of stored answers; those that cannot be read go to quarantine, with a warning."""
    parsed = parse_payloads(answers, fields)
    unreadable = work_table(parsed.where(F.col("status").isin("http_error", "malformed")).drop("records", "record_count"),
                            "unreadable-answers")
    if count := unreadable.count():
        folder = new_run_dir(answers.sparkSession, "answer-quarantine")
        write_quarantine(unreadable, folder)
        warnings.warn(f"{count} answer(s) of the feed service could not be read, see {folder}", stacklevel=2)
    return unwrap_records(parsed, fields)


def weekly_illness_run(spark: SparkSession, base_url: str, start: str, stop: str, target: str | None = None,
                       bulk_dir: str | None = None, index: str = "flu_a", **request) -> DataFrame:
    """Fetch illness visits and load one row per region and week, with every field the service sends.

    ``request`` holds further settings of ``fetch_answers``.
    """
    answers = fetch_answers(spark, "ili", base_url, start, stop, **request)
    known = dict(RECORD_FIELDS)
    new = [(name, kind) for name, kind in served_fields(open_records(answers)) if name not in known]
    more = [name for name, _ in new]
    rows = build_illness_rows(answered_records(answers, (*RECORD_FIELDS, *new)), keep_order=True, more_fields=more)
    columns = [*ILI_TABLE_COLUMNS[:-2], *more, *ILI_TABLE_COLUMNS[-2:]]
    latest = latest_per_key(rows, ["id_"], newest_first())
    return load_rows(latest, columns, YEAR, index, target, bulk_dir)


def weekly_patient_run(spark: SparkSession, base_url: str, population_file: str, start: str, stop: str,
                       target: str | None = None, bulk_dir: str | None = None, index: str = "flu_b",
                       **request) -> DataFrame:
    """Fetch hospitalisation rates, estimate patients with the state populations of a CSV file, and load them.

    Without any rate nothing is written.
    """
    answers = fetch_answers(spark, "hosp", base_url, start, stop, place_param="locations", **request)
    rates = build_hosp_rows(answered_records(answers), keep_order=True)
    people = (with_source_order(read_inferred_csv(spark, population_file))
              .withColumnsRenamed({"state/region": "state_region", "source_order": "line_no"}))
    estimates = build_patient_estimates(rates, build_state_population_latest(people))
    latest = latest_per_key(estimates, ["id_"], estimate_order())
    if rates.isEmpty():
        latest = latest.limit(0)
    return load_rows(latest, ESTIMATE_TABLE_COLUMNS, YEAR, index, target, bulk_dir)
