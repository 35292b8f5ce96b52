"""Fetching a long list of feed requests over several runs.

A request that fails costs only itself: its run goes on, and the next run asks
for what is still missing.  Every run writes one row for each request that it
asked for, also for those that failed, in a folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.keyed import table_exists
from .feeds import ask, http_get

# Functions of this module run inside Python tasks; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_TYPE = "payload_id bigint, endpoint string, request_url string, fetched_at timestamp_ntz, http_status int, body string, attempts int"


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """What all runs stored, with the number of the run."""
    if table_exists(spark, answers_dir):
        return spark.read.schema(f"{ANSWER_TYPE}, run int").parquet(answers_dir)
    return spark.createDataFrame([], f"{ANSWER_TYPE}, run int")


def fetch_missing(requests: DataFrame, answers_dir: str, run: int, transport: Callable[[str], tuple[int, str]] = http_get,
                  tries: int = 2, tasks: int = 8, pause: float = 0.0) -> int:
    """Ask for every request that no earlier run has an answer for; returns how many are still open.

    ``requests`` has ``payload_id`` (unique), ``endpoint`` and
    ``request_url``.  Only status 200 is an answer.  A failed request is asked
    again at once, ``tries`` times in all with ``pause`` seconds between.
    ``tasks`` bounds how many requests run at the same time.  A run that is
    repeated replaces what it stored.
    """
    spark = requests.sparkSession
    answered = read_answers(spark, answers_dir).where((F.col("run") < run) & (F.col("http_status") == 200))
    # Requests are dealt out before the answers are known, so a task holds its share of a run and no more.
    missing = requests.join(answered.select("payload_id"), "payload_id", "left_anti").repartition(int(tasks))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for one in pdf.itertuples(index=False):
                status, body, attempts = ask(one.request_url, transport, tries, pause)
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame({
                    "payload_id": [one.payload_id], "endpoint": [one.endpoint], "request_url": [one.request_url],
                    "fetched_at": pd.Series([now], dtype="datetime64[us]"), "http_status": pd.Series([status], dtype="Int32"),
                    "body": [body], "attempts": pd.Series([attempts], dtype="int32")})

    asked = missing.select("payload_id", "endpoint", "request_url").mapInPandas(fetch, ANSWER_TYPE)
    asked.write.mode("overwrite").parquet(f"{answers_dir}/run={run}")
    return spark.read.schema(ANSWER_TYPE).parquet(f"{answers_dir}/run={run}").where("http_status is distinct from 200").count()


def fetch_report(requests: DataFrame, answers_dir: str) -> DataFrame:
    """One row per request: the run that got its answer, how often it was asked for, its last status, and the answer."""
    good = F.col("http_status") == 200
    told = read_answers(requests.sparkSession, answers_dir).groupBy("payload_id").agg(
        F.min(F.when(good, F.col("run"))).alias("answered_run"),
        F.sum("attempts").cast("int").alias("attempts"),
        F.max_by("http_status", F.when(F.col("http_status").isNotNull(), F.col("run"))).alias("last_status"),
        F.max(F.when(good, F.col("body"))).alias("body"))
    found = requests.select("payload_id").join(told, "payload_id", "left")
    return found.withColumn("attempts", F.coalesce("attempts", F.lit(0)))
