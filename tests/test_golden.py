"""The three pipelines on small hand-built inputs with hand-derived expected rows.

All places, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epipanel.catalog import MEASURE_INPUTS
from epipanel.plans.cases import build_country_day_cases
from epipanel.plans.illness import build_hosp_rows, build_illness_rows
from epipanel.plans.panel import build_country_day_panel
from epipanel.plans.patients import build_patient_estimates
from epipanel.plans.policy import build_country_day_policy
from epipanel.plans.population import build_country_population_last, build_state_population_latest
from epipanel.plans.reports import current_lines
from epipanel.sources.feeds import parse_payloads, usable_records

LOOKUP = [("US", "USA"), ("Niger", "NGA"), ("Nigeria", "NGA"), ("Korea, South", "KOR"),
          ("Albania", "ALB"), ("France", "FRA"), ("Kenya", "KEN")]

REPORT_SCHEMA = ("file_name string, line_no long, landed_at timestamp_ntz, country_region string, lat float, "
                 "long_ float, confirmed double, deaths double, recovered double, active double")


def landed(day):
    return dt.datetime(2021, 1, day + 1, 6, 0)


REPORTS = [
    ("01-01-2021.csv", 1, landed(1), "US", 40.0, -100.0, 100.0, 10.0, None, 60.0),
    ("01-01-2021.csv", 2, landed(1), "US", 30.0, -90.0, 50.0, 5.0, None, 30.0),
    ("01-01-2021.csv", 3, landed(1), "Niger", 18.0, 8.0, 10.0, 1.0, 4.0, 5.0),
    ("01-01-2021.csv", 4, landed(1), "Nigeria", 9.0, 9.0, 30.0, 3.0, 12.0, 15.0),
    ("01-01-2021.csv", 5, landed(1), "Korea, South", None, None, 20.0, 2.0, 8.0, 10.0),
    ("01-01-2021.csv", 6, landed(1), "Atlantis", 1.0, 1.0, 7.0, 0.0, 0.0, 7.0),
    ("01-01-2021.csv", 7, landed(1), "Albania", 41.0, 20.0, 5.0, 0.0, 1.0, 4.0),
    ("01-01-2021.csv", 8, landed(1), "France", 46.0, 2.0, 9.0, 1.0, 1.0, 7.0),
    ("01-01-2021.csv", 9, landed(1), "Kenya", 0.5, 38.0, 3.0, 0.0, 0.0, 3.0),
    ("01-02-2021.csv", 1, landed(2), "US", 35.25, -95.5, 170.0, 20.0, 50.0, 100.0),
    # An exact repeat and an older copy of a revised line: neither may count.
    ("01-02-2021.csv", 1, landed(2), "US", 35.25, -95.5, 170.0, 20.0, 50.0, 100.0),
    ("01-02-2021.csv", 1, landed(1), "US", 35.25, -95.5, 999.0, 99.0, 99.0, 999.0),
]

POLICY = [  # (code, yyyymmdd, every measure) in file order
    ("ALB", 20201231, 9.0), ("ALB", 20210101, None), ("KEN", 20210101, 1.0), ("XXX", 20210101, 3.0),
    ("KOR", 20210101, None), ("NGA", 20210101, 2.0), ("NGA", 20210102, 4.0), ("USA", 20210101, 1.0),
    ("USA", 20210101, 2.0), ("USA", 20210102, None),
]

POPULATION = [("ALB", 2018, 30), ("FRA", 2018, 670), ("KOR", 2018, 510), ("NGA", 2018, 1950),
              ("NGA", 2017, 1900), ("USA", 2017, 3250), ("USA", 2018, 3270), ("WLD", 2018, 75000)]


@pytest.fixture()
def panel_inputs(spark):
    lookup = spark.createDataFrame(LOOKUP, "name string, code string")
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    measures = ", ".join(f"{m} float" for m in MEASURE_INPUTS)
    policy = spark.createDataFrame(
        [(i + 1, code, None, date, *([m] * len(MEASURE_INPUTS))) for i, (code, date, m) in enumerate(POLICY)],
        f"line_no long, country_code string, region_code string, date long, {measures}")
    pop = spark.createDataFrame([(i + 1, c, y, v) for i, (c, y, v) in enumerate(POPULATION)],
                                "line_no long, country_code string, year long, value long")
    return reports, policy, pop, lookup


def test_country_day_panel_golden(spark, panel_inputs):
    reports, policy, pop, lookup = panel_inputs
    start, stop = "2021-01-01", "2021-01-02"
    cases = build_country_day_cases(current_lines(reports, start, stop), lookup)
    panel = build_country_day_panel(
        cases, build_country_day_policy(policy, lookup, start, stop, bucket_width=2),
        build_country_population_last(pop, lookup))
    got = {r["id_"]: r for r in panel.collect()}
    assert set(got) == {"KOR2021-01-01T00:00:00", "NGA2021-01-01T00:00:00",
                        "USA2021-01-01T00:00:00", "USA2021-01-02T00:00:00"}
    expect = {
        "KOR2021-01-01T00:00:00": (10.0, 2.0, 20.0, 8.0, "nan,nan", 3.0, 510),
        "NGA2021-01-01T00:00:00": (20.0, 4.0, 40.0, 16.0, "13.5,8.5", 2.0, 1900),
        "USA2021-01-01T00:00:00": (90.0, 15.0, 150.0, 0.0, "35.0,-95.0", 1.5, 3270),
        "USA2021-01-02T00:00:00": (100.0, 20.0, 170.0, 50.0, "35.25,-95.5", 2.0, 3270),
    }
    for key, (active, deaths, confirmed, recovered, location, measure, population) in expect.items():
        r = got[key]
        assert (r["active"], r["deaths"], r["confirmed"], r["recovered"]) == (active, deaths, confirmed, recovered)
        assert r["location"] == location
        assert r["stringency"] == pytest.approx(measure) and r["school_closing"] == pytest.approx(measure)
        assert r["population"] == population
        assert r["timestamp"] == key[3:]


def payload_rows(spark, bodies, endpoint):
    rows = [(i + 1, endpoint, "https://feeds.example.invalid/api", dt.datetime(2021, 2, 1, 12, i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "payload_id long, endpoint string, request_url string, fetched_at timestamp_ntz, "
              "http_status int, body string")


def test_illness_rows_golden(spark):
    records = [
        {"region": "ca", "epiweek": 202053, "issue": 202101, "release_date": "2021-01-15", "wili": 1.5},
        {"region": "ny", "epiweek": 202001, "issue": 202002, "release_date": "2020-01-17", "wili": None},
        {"region": "tx", "epiweek": 201453, "issue": 201502, "release_date": "2015-01-23", "wili": 3.0},
        {"region": "tx", "epiweek": 201501, "issue": 201502, "release_date": "2015-01-23", "wili": 4.0},
    ]
    payloads = payload_rows(spark, [(200, json.dumps({"epidata": records}))], "ili")
    got = sorted((r["region"], r["epiweek"], r["wili"], r["timestamp"], r["id_"])
                 for r in build_illness_rows(usable_records(payloads)).collect())
    assert got == sorted([
        ("US-CA", 202053, 1.5, "2020-12-28", "US-CA2020-12-28"),
        ("US-NY", 202001, None, "2019-12-30", "US-NY2019-12-30"),
        ("US-TX", 201453, 3.0, "2014-12-29", "US-TX2014-12-29"),
        ("US-TX", 201501, 4.0, "2014-12-29", "US-TX2014-12-29"),
    ])


def test_unusable_payloads_give_no_rows(spark):
    # Made-up bodies: empty envelopes, an HTML error page, a body cut short, a server error.
    bodies = [(200, "{}"), (200, '{"epidata": null}'), (200, '{"epidata": []}'), (200, "<html>oops</html>"),
              (200, '{"epidata": [{"region": "ca"'), (503, '{"epidata": [{"region": "ca", "epiweek": 202101}]}'),
              (200, "[1, 2]")]
    payloads = payload_rows(spark, bodies, "ili")
    statuses = [r["status"] for r in parse_payloads(payloads).orderBy("payload_id").collect()]
    assert statuses == ["empty", "empty", "empty", "malformed", "malformed", "http_error", "malformed"]
    assert usable_records(payloads).count() == 0


def test_patient_estimates_golden(spark):
    rates = [
        {"location": "CA", "epiweek": 202101, "issue": 202102, "release_date": "2021-01-22", "rate_overall": 2.5},
        {"location": "GA", "epiweek": 202101, "issue": 202102, "release_date": "2021-01-22", "rate_overall": None},
        {"location": "ny", "epiweek": 202101, "issue": 202102, "release_date": "2021-01-22", "rate_overall": 1.0},
    ]
    payloads = payload_rows(spark, [(200, json.dumps({"epidata": rates}))], "hosp")
    pop = spark.createDataFrame(
        [(1, "CA", "total", 2012, 900.0), (2, "CA", "total", 2013, 1000.0), (3, "CA", "under18", 2013, 200.0),
         (4, "GA", "total", 2013, 400.0), (5, "NY", "total", 2013, 800.0), (6, "NY", "total", 2011, 700.0),
         (7, "PR", "total", 2013, 50.0)],
        "line_no long, state_region string, ages string, year long, population double")
    states = ("ca", "ga", "ny")
    est = build_patient_estimates(build_hosp_rows(usable_records(payloads)),
                                  build_state_population_latest(pop, states))
    got = sorted((r["location"], r["epiweek"], r["rate_overall"], r["timestamp"], r["id_"], r["population"],
                  r["num_patients"]) for r in est.collect())
    assert got == sorted([
        ("US-CA", 202101, 2.5, "2021-01-04", "US-CA2021-01-04", 1000.0, 25.0),
        ("US-GA", 202101, 0.0, "2021-01-04", "US-GA2021-01-04", 400.0, 0.0),
        ("US-ny", 202101, 1.0, "2021-01-04", "US-ny2021-01-04", 0.0, 0.0),
        ("US-NY", 0, 0.0, "0", "0", 800.0, 0.0),
    ])


def test_state_population_last_rows_can_repeat_a_state(spark):
    pop = spark.createDataFrame(
        [(1, "CA", "total", 2012, 900.0), (2, "CA", "total", 2013, 1000.0), (4, "GA", "total", 2013, 400.0),
         (6, "NY", "total", 2011, 700.0)],
        "line_no long, state_region string, ages string, year long, population double")
    got = sorted(r["location"] for r in build_state_population_latest(pop, ("ca", "ga", "ny")).collect())
    assert got == ["US-CA", "US-CA", "US-GA"]


def test_country_day_cases_sum_to_zero_when_all_missing(spark, panel_inputs):
    reports, _, _, lookup = panel_inputs
    cases = build_country_day_cases(current_lines(reports), lookup).where(F.col("country_code") == "USA")
    rec = {r["report_date"]: r["recovered"] for r in cases.collect()}
    assert rec[dt.date(2021, 1, 1)] == 0.0
