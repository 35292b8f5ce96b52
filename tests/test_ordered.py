"""Order-dependent operators against brute-force Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from epipanel.operators import forward_fill, last_k, latest_per_key, order_bucket


def brute_fill(rows, cols, key=None, include_current=True):
    """Carry the last non-null value per column in line order (optionally per key)."""
    last = {}
    out = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        k = r.get(key) if key else None
        filled = {}
        for c in cols:
            prev = last.get((k, c))
            filled[c] = (r[c] if r[c] is not None else prev) if include_current else prev
            if r[c] is not None:
                last[(k, c)] = r[c]
        out[r["line_no"]] = filled
    return out


def make_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    line = 0
    for _ in range(n):
        line += rng.randint(1, 5)
        rows.append({
            "line_no": line,
            "jur": rng.choice(["A", "B", None, "C"]),
            "x": rng.choice([None, None, 1.0, 2.0, 3.5]),
            "y": rng.choice([None, 10.0, None, None]),
        })
    # Leading gaps and an all-null column stretch at the start.
    rows[0]["x"] = None
    rows[0]["y"] = None
    return rows


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 20])
@pytest.mark.parametrize("partitions", [1, 5])
def test_global_fill_matches_brute_force(spark, width, partitions):
    rows = make_rows(width)
    df = spark.createDataFrame(rows, "line_no long, jur string, x double, y double").repartition(partitions)
    got = forward_fill(df, ["x", "y"], "line_no", bucket=order_bucket("line_no", width)).collect()
    want = brute_fill(rows, ["x", "y"])
    assert len(got) == len(rows)
    for r in got:
        assert (r["x"], r["y"]) == (want[r["line_no"]]["x"], want[r["line_no"]]["y"])


@pytest.mark.parametrize("width", [3, 1 << 20])
def test_keyed_fill_matches_brute_force(spark, width):
    rows = make_rows(99)
    df = spark.createDataFrame(rows, "line_no long, jur string, x double, y double").repartition(3)
    got = forward_fill(df, ["x", "y"], "line_no", partition_by=("jur",),
                       bucket=order_bucket("line_no", width)).collect()
    want = brute_fill(rows, ["x", "y"], key="jur")
    for r in got:
        assert (r["x"], r["y"]) == (want[r["line_no"]]["x"], want[r["line_no"]]["y"])


def test_previous_non_null_excludes_current_row(spark):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, "line_no long, jur string, x double, y double")
    got = forward_fill(df, ["x"], "line_no", partition_by=("jur",), bucket=order_bucket("line_no", 4),
                       include_current=False, suffix="_prev").collect()
    want = brute_fill(rows, ["x"], key="jur", include_current=False)
    for r in got:
        assert r["x_prev"] == want[r["line_no"]]["x"]


def test_unkeyed_fill_needs_a_bucket(spark):
    df = spark.createDataFrame([(1, 1.0)], "line_no long, x double")
    with pytest.raises(ValueError):
        forward_fill(df, ["x"], "line_no")


def test_fill_has_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame(make_rows(1), "line_no long, jur string, x double, y double")
    plan = forward_fill(df, ["x"], "line_no", bucket=order_bucket("line_no", 8))._jdf.queryExecution() \
        .executedPlan().toString()
    # The only ordered window without a partition key runs over the per-bucket summary.
    assert "_ff_bucket" in plan


def test_latest_per_key_and_last_k(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 3, 30), ("a", 3, 31), ("b", 2, 20), ("c", None, 5)],
                               "k string, v int, tie int")
    latest = {r["k"]: (r["v"], r["tie"]) for r in
              latest_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("tie").desc()]).collect()}
    assert latest == {"a": (3, 31), "b": (2, 20), "c": (None, 5)}
    top = [(r["v"], r["tie"]) for r in last_k(df, ["v"], 2, tiebreak=["tie"]).collect()]
    # An ascending, nulls-last sort ends with the null row, then the largest value.
    assert top == [(None, 5), (3, 31)]
