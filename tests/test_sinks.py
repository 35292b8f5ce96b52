"""Keyed upserts, partitioned keyed tables and documents."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from epipanel.session import new_run_dir
from epipanel.sinks.delivery import deliver_documents, delivery_counts
from epipanel.sinks.keyed import read_keyed_table, upsert_by_key, write_keyed_table
from epipanel.sinks.ordered_files import read_ordered, write_ordered

SCHEMA = "id_ string, a long, b long, c long, day string"


def rows(df):
    return sorted(tuple(r) for r in df.select("id_", "a", "b", "c", "day").collect())


def test_upsert_replaces_whole_rows(spark):
    current = spark.createDataFrame([("x", 1, 1, None, "d1"), ("y", 5, 5, 5, "d2")], SCHEMA)
    updates = spark.createDataFrame([("x", None, None, 3, "d1"), ("z", 7, 7, 7, "d3")], SCHEMA)
    got = rows(upsert_by_key(current, updates))
    assert got == sorted([("x", None, None, 3, "d1"), ("y", 5, 5, 5, "d2"), ("z", 7, 7, 7, "d3")])
    again = rows(upsert_by_key(upsert_by_key(current, updates), updates))
    assert again == got
    assert rows(upsert_by_key(current, updates.limit(0))) == rows(current)


def test_upsert_rejects_null_ids(spark):
    current = spark.createDataFrame([("x", 1, 1, 1, "d1")], SCHEMA)
    updates = spark.createDataFrame([(None, 2, 2, 2, "d1")], SCHEMA)
    with pytest.raises(Exception):
        upsert_by_key(current, updates).collect()


def test_keyed_table_rewrites_only_touched_partitions(spark):
    path = f"{new_run_dir(spark, 'keyed-test')}/table"
    first = spark.createDataFrame([("x", 1, 1, 1, "d1"), ("y", 2, 2, 2, "d2")], SCHEMA)
    assert write_keyed_table(first, path, "id_", ["day"])
    untouched = sorted(os.listdir(os.path.join(path, "day=d2")))
    update = spark.createDataFrame([("x", 9, None, 9, "d1"), ("w", 4, 4, 4, "d1")], SCHEMA)
    assert write_keyed_table(update, path, "id_", ["day"])
    assert sorted(os.listdir(os.path.join(path, "day=d2"))) == untouched
    want = sorted([("x", 9, None, 9, "d1"), ("w", 4, 4, 4, "d1"), ("y", 2, 2, 2, "d2")])
    assert rows(read_keyed_table(spark, path, ["day"])) == want
    assert write_keyed_table(update, path, "id_", ["day"])
    assert rows(read_keyed_table(spark, path, ["day"])) == want
    assert not write_keyed_table(update.limit(0), path, "id_", ["day"])
    assert rows(read_keyed_table(spark, path, ["day"])) == want


def test_keep_best_ignores_arrival_order(spark):
    path = f"{new_run_dir(spark, 'keep-best')}/table"
    newer = spark.createDataFrame([("x", 2, 0, 0, "d1")], SCHEMA)
    older = spark.createDataFrame([("x", 1, 0, 0, "d1")], SCHEMA)
    order = [F.col("a").desc()]
    write_keyed_table(newer, path, "id_", ["day"], order=order, keep_best=True)
    write_keyed_table(older, path, "id_", ["day"], order=order, keep_best=True)
    assert rows(read_keyed_table(spark, path, ["day"])) == [("x", 2, 0, 0, "d1")]


def test_delivery_resends_only_busy_documents(spark):
    def index(url, body):
        # A made-up index: "b" is busy for as long as anything else comes along, "r" is refused, "f" fails its whole request.
        keys = [json.loads(line)["index"]["_id"] for line in body.decode().strip().split("\n")[::2]]
        if "f" in keys:
            return 503, "down"
        return 200, json.dumps({"items": [{"index": {"status": {"b": 429 if len(keys) > 1 else 201, "r": 400}.get(key[0], 201)}} for key in keys]})

    docs = spark.createDataFrame([("i", key, "{}") for key in ("a1", "b1", "r1", "a2")], "index_name string, _id string, _source string").coalesce(1)
    sent = deliver_documents(docs, "https://index.example.invalid/_bulk", index)
    assert {r["_id"]: (r.attempts, r.status) for r in sent.collect()} == {"a1": (1, 201), "b1": (2, 201), "r1": (1, 400), "a2": (1, 201)}
    assert tuple(delivery_counts(sent).first()) == ("i", 3, 1, 0, 1)
    down = deliver_documents(docs.withColumn("_id", F.lit("f")), "https://index.example.invalid/_bulk", index, tries=3)
    assert [tuple(r) for r in down.distinct().collect()] == [("i", "f", 3, 429)]


def test_ordered_files_cover_ranges_that_do_not_overlap(spark):
    rows = [(name, i) for i in range(300) for name in ("b", "a", "é", None, "B")]
    path = f"{new_run_dir(spark, 'ordered')}/table"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share one file
    try:
        write_ordered(spark.createDataFrame(rows, "name string, n int").repartition(6), path, ["name", "n"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1]))
    assert [tuple(r) for r in read_ordered(spark, path).orderBy("position").collect()] == [(i, *r) for i, r in enumerate(want, start=1)]
    part = read_ordered(spark, path, "name", "b")
    assert [tuple(r) for r in part.orderBy("position").collect()] == [(i, *r) for i, r in enumerate(want, start=1) if r[0] == "b"]
    assert len(part.inputFiles()) < len(read_ordered(spark, path).inputFiles())
    assert read_ordered(spark, path, "name", "0").isEmpty()
