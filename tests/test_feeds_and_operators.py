"""Feed parsing, window filters and table operators on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epipanel.operators import aggregate_by_spec
from epipanel.plans import cases
from epipanel.plans.policy import windowed_policy
from epipanel.plans.publish import record_version
from epipanel.plans.reports import current_lines
from epipanel.sources.feeds import fetch_payloads, open_records, parse_payloads, usable_records
from epipanel.sources.tables import read_table
from tests.compare import assert_same_rows

PAYLOADS = "payload_id bigint, endpoint string, request_url string, fetched_at timestamp_ntz, http_status int, body string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_odd_numbers_cost_only_their_own_field(spark):
    record = {"region": "ca", "epiweek": 202101, "issue": "202102", "num_ili": 12.0, "num_patients": "x", "wili": "1.5"}
    good = json.dumps({"result": 1, "epidata": [record, {"region": "ny", "num_ili": 2.5}]})
    bodies = [good, good + " <html>error</html>", '{"epidata": "none"}', "[1]", '{"epidata": []}', good[:-4]]
    rows = [(i, "ili", "u", dt.datetime(2021, 1, 1), 200, body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    statuses = [r.status for r in parse_payloads(payloads).orderBy("payload_id").collect()]
    assert statuses == ["ok", "malformed", "malformed", "malformed", "empty", "malformed"]
    found = usable_records(payloads).orderBy("position").select("region", "issue", "num_ili", "num_patients", "wili").collect()
    assert [tuple(r) for r in found] == [("ca", 202102, 12, None, 1.5), ("ny", None, None, None, None)]


def test_bodies_are_parsed_once_and_only_for_the_endpoint(spark, small_dir):
    plan = plan_of(usable_records(read_table(spark, small_dir, "feed_payloads"), "ili"))
    assert "EqualTo(endpoint,ili)" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "parse_json" in line]


def test_odd_elements_cost_only_themselves(spark):
    bodies = ['{"epidata": [5, {"region": "ca", "epiweek": 202101}, null, "x", {"region": "ny", "more": {"a": 1}}]}', "{'epidata': [{'region': 'ca'}]}"]
    rows = [(i, "ili", "u", dt.datetime(2021, 1, 1), 200, body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    parsed = parse_payloads(payloads).orderBy("payload_id").collect()
    assert [(r.status, r.record_count) for r in parsed] == [("ok", 5), ("malformed", 0)]
    assert [(r.position, r.region) for r in usable_records(payloads).orderBy("position").collect()] == [(1, "ca"), (4, "ny")]
    assert usable_records(payloads, odd_elements=True).count() == 5
    found = open_records(payloads).where("payload_id = 0").orderBy("position").collect()
    assert [r.odd_element for r in found] == ["5", None, "null", '"x"', None]
    assert found[4].record == {"region": "ny", "more": '{"a":1}'}


def test_a_request_without_answer_costs_only_itself(spark):
    def service(url):
        # Made up: one address never answers.
        if url == "down":
            raise ConnectionRefusedError(url)
        return 200, "{}"

    requests = spark.createDataFrame([(1, "ili", "up"), (2, "ili", "down")], "payload_id bigint, endpoint string, request_url string")
    found = fetch_payloads(requests, service, tries=2, pause=0.0).orderBy("payload_id").collect()
    assert [(r.http_status, r.body) for r in found] == [(200, "{}"), (0, "")]


def test_windows_reach_the_scan(spark, small_dir):
    policy = plan_of(windowed_policy(read_table(spark, small_dir, "policy_records"), "2021-01-01", "2021-01-31"))
    assert "GreaterThanOrEqual(date,20210101)" in policy
    reports = plan_of(current_lines(read_table(spark, small_dir, "case_reports"), "2021-01-01", "2021-01-03"))
    assert "In(file_name, [01-01-2021.csv" in reports


def test_versions_rank_tied_issues(spark):
    day = dt.datetime(2021, 1, 1)
    rows = [("a", 202101, day, 2), ("a", 202101, day, 1), ("a", 202101, day + dt.timedelta(seconds=1), 0), ("a", 202102, day, 0)]
    docs = spark.createDataFrame(rows, "_id string, issue int, fetched_at timestamp_ntz, payload_id bigint")
    ranked = docs.select("*", record_version().alias("version")).orderBy("version").collect()
    assert [tuple(r)[:4] for r in ranked] == sorted(rows, key=lambda r: r[1:])
    assert len({r.version for r in ranked}) == 4


def test_rollup_by_declared_columns(spark, small_dir):
    assert_same_rows(cases.province_day_rollup(spark, small_dir), cases.PROVINCE_DAY_ROLLUP_SQL, small_dir)
    lines = spark.createDataFrame([(1, 1.0, "p"), (2, float("nan"), None)], "line_no int, n double, t string")
    found = aggregate_by_spec(lines.withColumn("k", F.lit(0)), ["k"], {"n": "sum", "t": "last"}, order="line_no").first()
    assert tuple(found) == (0, 1.0, "p")
    with pytest.raises(ValueError, match="unknown columns: x"):
        aggregate_by_spec(lines, ["line_no"], {"x": "sum"})
