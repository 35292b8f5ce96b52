"""Calendar and text expressions on hand-checked cases and exhaustive round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.functions import (
    date_from_week_parts,
    geo_point_text,
    iso_text,
    lookback_window,
    rate_to_count,
    record_id,
    season_of,
    week_range,
    week_start_date,
    week_start_sunday,
    week_year_start,
    year_week,
)
from epipanel.operators import check_window, validate_date_ranges


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_week_year_start(spark):
    assert one(spark, week_year_start(F.lit(2020))) == dt.date(2019, 12, 30)
    assert one(spark, week_year_start(F.lit(2021))) == dt.date(2021, 1, 4)


def test_date_from_week_parts(spark):
    assert one(spark, date_from_week_parts(F.lit(2020), F.lit(53), F.lit(7))) == dt.date(2021, 1, 3)


@pytest.mark.parametrize("epiweek, monday", [
    (202153, dt.date(2022, 1, 3)),   # no such week: rolls into the next year
    (202100, dt.date(2020, 12, 28)),  # week 0 rolls back
    (20215, dt.date(2021, 4, 12)),    # five digits: year 2021, week 15
    (201453, dt.date(2014, 12, 29)),
    (201501, dt.date(2014, 12, 29)),
])
def test_week_start_date(spark, epiweek, monday):
    assert one(spark, week_start_date(F.lit(epiweek))) == monday


@pytest.mark.parametrize("epiweek, sunday", [(201453, dt.date(2014, 12, 28)), (201501, dt.date(2015, 1, 4))])
def test_week_start_sunday(spark, epiweek, sunday):
    assert one(spark, week_start_sunday(F.lit(epiweek))) == sunday


def test_year_week_and_range(spark):
    assert one(spark, year_week(F.lit("2021-01-03").cast("date"))) == "202053"
    assert one(spark, year_week(F.lit("2019-12-30").cast("date"))) == "202001"
    assert one(spark, week_range(F.lit("2021-01-03").cast("date"), F.lit("2021-01-04").cast("date"))) == "202053-202101"


def test_week_round_trip_matches_python_calendar(spark):
    """Every day 1990-2040: Spark's year-week and week Monday equal Python's ISO calendar."""
    days = spark.range(0, 18628).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    got = days.select("d", year_week("d").alias("yw"), week_start_date(year_week("d")).alias("monday")).collect()
    for row in got:
        year, week, weekday = row["d"].isocalendar()
        assert row["yw"] == f"{year}{week:02d}"
        assert row["monday"] == row["d"] - dt.timedelta(days=weekday - 1)


def test_season_of(spark):
    assert one(spark, season_of(F.lit(202140))) == 2021
    assert one(spark, season_of(F.lit(202139))) == 2020


def test_iso_text_and_ids(spark):
    day = F.lit("2021-01-04").cast("date")
    assert one(spark, iso_text(day, with_time=True)) == "2021-01-04T00:00:00"
    assert one(spark, record_id(F.lit("US-CA"), iso_text(day))) == "US-CA2021-01-04"
    assert one(spark, record_id(F.lit(None).cast("string"), iso_text(day))) is None


def test_geo_point_text(spark):
    assert one(spark, geo_point_text(F.lit(13.5), F.lit(8.5))) == "13.5,8.5"
    assert one(spark, geo_point_text(F.lit(None).cast("double"), F.lit(None).cast("double"))) == "nan,nan"


def test_rate_to_count(spark):
    assert one(spark, rate_to_count(F.lit(1000.0), F.lit(2.5))) == pytest.approx(25.0)


def test_lookback_window_spans_31_days(spark):
    w = one(spark, lookback_window(F.lit("2021-01-31").cast("date"), days=30))
    assert w["start"] == dt.date(2021, 1, 1) and w["stop"] == dt.date(2021, 1, 31)


def test_check_window():
    assert check_window("2021-01-01", "2021-01-01")
    for start, stop in [("2021-01-05", "2021-01-04"), ("2021-1-3", "2021-01-04"), ("2021-02-30", "2021-03-01"),
                        (None, "2021-01-01")]:
        with pytest.raises(ValueError):
            check_window(start, stop)


def test_validate_date_ranges_table(spark):
    rows = [("2021-01-01", "2021-01-01"), ("2021-01-05", "2021-01-04"), ("2021-1-3", "2021-01-04"),
            ("2021-02-30", "2021-03-01"), (None, "2021-01-01")]
    df = spark.createDataFrame(rows, "start string, stop string")
    got = {(r["start"], r["stop"]): r["reason"] for r in validate_date_ranges(df, "start", "stop").collect()}
    assert got == {
        ("2021-01-01", "2021-01-01"): "ok",
        ("2021-01-05", "2021-01-04"): "order",
        ("2021-1-3", "2021-01-04"): "format",
        ("2021-02-30", "2021-03-01"): "format",
        (None, "2021-01-01"): "missing",
    }
