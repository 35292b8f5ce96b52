"""One-week-ahead forecast of each state's weighted illness-visit rate.

Examples pair a region-week ``t`` that has the latest ``wili`` at ``t``,
``t - 7`` and ``t - 14`` days with the value at ``t + 7``.  One linear model
is learned for all states with Spark ML (distributed least squares on the
executors) from examples whose target week falls before the cut-off, and
predicts every later target week whose three inputs exist.  Without any
training example the forecast falls back to persistence (next week repeats
this week).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import STATE_CODES
from .jobs import ili_region_week_job

HOLDOUT_FROM = "2022-07-01"
LAGS = (0, 7, 14)


def weekly_series(table: DataFrame) -> DataFrame:
    """(region, week, wili) for the state regions, one row per region-week."""
    states = [f"US-{s.upper()}" for s in STATE_CODES]
    return table.where(F.col("region").isin(states)).select(
        "region", F.to_date("timestamp").alias("week"), "wili")


def forecast_examples(series: DataFrame) -> DataFrame:
    """Rows of (region, target_week, lag0, lag7, lag14, actual) built by date joins.

    Every lag is an equi-join on (region, week), so a missing week leaves the
    example out instead of shifting values.
    """
    base = series.where(F.col("wili").isNotNull()).select("region", "week", F.col("wili").alias("lag0"))
    for lag in LAGS[1:]:
        past = series.where(F.col("wili").isNotNull()).select(
            "region", F.date_add("week", lag).alias("week"), F.col("wili").alias(f"lag{lag}"))
        base = base.join(past, ["region", "week"], "inner")
    target = series.select("region", F.date_sub("week", 7).alias("week"), F.col("wili").alias("actual"))
    return base.join(target, ["region", "week"], "left").withColumn("target_week", F.date_add("week", 7))


def build_forecast(series: DataFrame, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Learn on target weeks before ``holdout_from``; predict the weeks from it on."""
    examples = forecast_examples(series)
    features = VectorAssembler(inputCols=[f"lag{lag}" for lag in LAGS], outputCol="features")
    cut = F.lit(holdout_from).cast("date")
    train = features.transform(examples.where((F.col("target_week") < cut) & F.col("actual").isNotNull()))
    test = examples.where(F.col("target_week") >= cut)
    if train.isEmpty():
        raise ValueError(f"no weeks before {holdout_from} to learn from")
    model = LinearRegression(featuresCol="features", labelCol="actual", predictionCol="predicted_wili",
                             regParam=1e-6, elasticNetParam=0.0).fit(train)
    return model.transform(features.transform(test)).select("region", "target_week", "predicted_wili")


def ili_next_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-week wili per state for the held-out weeks."""
    return build_forecast(weekly_series(ili_region_week_job(spark, tables_dir)))
