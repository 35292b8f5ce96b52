"""Streams that have not met a usable record yet."""

from __future__ import annotations

import datetime as dt

from epipanel.plans.cases import build_country_day_cases
from epipanel.plans.jobs import ESTIMATE_TABLE_COLUMNS, ILI_TABLE_COLUMNS
from epipanel.session import new_run_dir
from epipanel.sources.feeds import PAYLOAD_TYPE
from epipanel.sources.tables import read_table
from epipanel.streaming import closing, refresh


def test_batches_without_records_leave_empty_tables(spark, small_dir):
    work = new_run_dir(spark, "stream-test")
    # A made-up answer that is no JSON.
    batch = spark.createDataFrame([(1, "ili", "x", dt.datetime(2021, 1, 1), 200, "<html>")], PAYLOAD_TYPE)
    illness = refresh.illness_batch_handler(spark, f"{work}/a", f"{work}/illness")
    for _ in range(2):
        illness(batch, 0)
    assert spark.read.parquet(f"{work}/a/quarantine").count() == 1
    refresh.patient_batch_handler(spark, small_dir, f"{work}/b", f"{work}/patients")(batch, 0)
    for table, columns in ((refresh.read_illness(spark, f"{work}/illness"), ILI_TABLE_COLUMNS),
                           (refresh.read_patient_estimates(spark, f"{work}/patients", f"{work}/b"), ESTIMATE_TABLE_COLUMNS)):
        assert table.columns == list(columns) and table.isEmpty()
    assert refresh.read_records(spark, f"{work}/records").isEmpty()


def test_closing_days_are_never_broadcast(spark, small_dir, monkeypatch):
    plans = []

    def noted(batch, lookup):
        totals = build_country_day_cases(batch, lookup)
        plans.append(totals._jdf.queryExecution().executedPlan().toString())
        return totals

    monkeypatch.setattr(closing, "build_country_day_cases", noted)
    work = new_run_dir(spark, "closing-plan")
    reports = read_table(spark, small_dir, "case_reports")
    reports.write.parquet(f"{work}/source")
    stream = refresh.file_stream(spark, f"{work}/source", reports.schema, 100)
    closing.publish_closed_days(stream, read_table(spark, small_dir, "country_lookup"), f"{work}/published", f"{work}/a").awaitTermination()
    # The second batch has no new input and closes most days.
    assert len(plans) == 2 and all("BuildRight" in plan and "BuildLeft" not in plan for plan in plans)


def test_days_are_published_once_and_late_lines_set_aside(spark):
    def line(day: int, number: int, landed: dt.datetime, confirmed: float):
        return (f"01-{day:02d}-2021.csv", number, landed, "A", confirmed, 1.0, None, None, 1.0, 1.0, "extra")

    schema = ("file_name string, line_no bigint, landed_at timestamp_ntz, country_region string, confirmed double, deaths double, "
              "recovered double, active double, lat float, long_ float, note string")
    late = line(1, 1, dt.datetime(2021, 1, 9), 9.0)
    turns = [[line(1, 1, dt.datetime(2021, 1, 2), 1.0), line(1, 2, dt.datetime(2021, 1, 3), 2.0), line(2, 1, dt.datetime(2021, 1, 3), 3.0)],
             [line(1, 1, dt.datetime(2021, 1, 8, 23), 5.0), late, late, line(3, 1, dt.datetime(2021, 1, 10, 1), 4.0)]]
    lookup = spark.createDataFrame([("A", "AAA")], "name string, code string")
    work = new_run_dir(spark, "closing-test")
    for rows in turns:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = refresh.file_stream(spark, f"{work}/source", spark.createDataFrame([], schema).schema, 100)
        closing.publish_closed_days(stream, lookup, f"{work}/published", f"{work}/a").awaitTermination()
        closing.set_late_lines_aside(stream, f"{work}/late", f"{work}/b").awaitTermination()
    found = closing.read_closed_days(spark, f"{work}/published").orderBy("report_date").collect()
    assert [(r.report_date.day, r.confirmed, r.lines) for r in found] == [(1, 7.0, 2), (2, 3.0, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{work}/late").collect()] == [late]
