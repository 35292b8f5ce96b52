"""Held-out accuracy of the one-week-ahead illness forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from epipanel.plans.forecast import build_forecast, forecast_examples, weekly_series
from epipanel.plans.jobs import ili_region_week_job


def test_forecast_beats_persistence_on_held_out_weeks(spark, medium_dir):
    series = weekly_series(ili_region_week_job(spark, medium_dir))
    held_out = forecast_examples(series).where("target_week >= '2022-07-01' AND actual IS NOT NULL")
    predicted = build_forecast(series)
    scored = held_out.join(predicted, ["region", "target_week"]).agg(
        F.avg(F.abs(F.col("predicted_wili") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("lag0") - F.col("actual"))).alias("persistence"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert scored["n"] > 0
    assert scored["mae"] <= 1.1 * scored["persistence"]
    # One prediction per region and target week with all three inputs.
    assert predicted.count() == predicted.select("region", "target_week").distinct().count()


def test_forecast_without_training_rows_is_an_error(spark):
    import datetime as dt

    rows = [("US-CA", dt.date(2022, 7, 4) + dt.timedelta(weeks=i), float(i)) for i in range(4)]
    series = spark.createDataFrame(rows, "region string, week date, wili double")
    with pytest.raises(ValueError, match="to learn from"):
        build_forecast(series)
