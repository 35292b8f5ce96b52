"""Physical plans: no Python in transforms, pruned scans, bounded windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipanel.catalog import MEASURE_INPUTS
from epipanel.plans import cases, illness, panel, patients, policy, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [panel.country_day_panel, cases.country_day_cases, policy.country_day_policy,
                                reports.latest_report_landing, illness.ili_region_week,
                                patients.patient_estimates, illness.ili_per_100k])
def test_no_python_in_transforms(spark, small_dir, fn):
    plan = physical(fn(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(cases.country_day_cases(spark, small_dir))
    assert "combined_key" not in plan and "incident_rate" not in plan


def test_policy_fill_window_is_bucketed(spark, small_dir):
    plan = physical(policy.policy_forward_fill(spark, small_dir))
    assert "_ff_bucket" in plan


def test_newest_copy_is_limited_before_the_shuffle(spark, small_dir):
    plan = physical(cases.country_day_cases(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_latest_landing_shuffles_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(reports.latest_report_landing(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1


def test_level_changes_of_one_country_spread_over_tasks(spark, tmp_path):
    days = spark.range(1000).select(
        F.col("id").alias("line_no"), F.lit("A").alias("country_code"), F.lit(None).cast("string").alias("region_code"),
        F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 2).cast("int")), "yyyyMMdd").cast("long").alias("date"),
        *[(F.col("id") if m == "stringency_index" else F.lit(None)).cast("float").alias(m) for m in MEASURE_INPUTS])
    days.write.parquet(f"{tmp_path}/policy_records.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = policy.policy_level_changes(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.line_no, r.measure, r.previous_value, r.new_value) for r in found) == [
        (i, "stringency_index", i - 1.0, float(i)) for i in range(1, 1000)]
    assert len({r.task for r in found}) >= 4
    split = policy.policy_level_changes(spark, str(tmp_path), bucket_width=1)  # two lines a day, in different buckets
    assert split.where("new_value = previous_value + 1").count() == split.count() == 999
