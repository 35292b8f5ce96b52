"""Header-bound CSV reading, dated snapshot scans and file order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from epipanel.session import new_run_dir
from epipanel.sources.text_files import read_daily_snapshots, read_typed_csv, with_source_order

DECLARED = {"country_region": "string", "confirmed": "double", "lat": "float", "line_no": "bigint"}


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_columns_bind_by_header_name(spark):
    folder = new_run_dir(spark, "csv-test")
    # Made-up places; the second file lists its columns in another order.
    write(folder, "01-01-2021.csv", 'line_no,country_region,lat,confirmed,extra\n1,"Korea, South",37.5,20,x\n2,Alba,,NaN,y\n')
    write(folder, "01-02-2021.csv", "confirmed,extra,lat,country_region,line_no\n170,z,35.25,Alba,1\nNA,w,nan,Beta,2\n")
    got = sorted((tuple(r) for r in read_typed_csv(spark, f"{folder}/*.csv", DECLARED).collect()), key=str)
    assert got == sorted([
        ("Korea, South", 20.0, 37.5, 1), ("Alba", None, None, 2),
        ("Alba", 170.0, 35.25, 1), ("Beta", None, None, 2),
    ], key=str)


def test_missing_declared_column_fails(spark):
    folder = new_run_dir(spark, "csv-missing")
    write(folder, "a.csv", "country_region,lat,line_no\nAlba,1.0,1\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, f"{folder}/*.csv", DECLARED).collect()


def test_unparsable_number_fails(spark):
    folder = new_run_dir(spark, "csv-bad")
    write(folder, "a.csv", "country_region,lat,line_no,confirmed\nAlba,1.0,1,lots\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, f"{folder}/*.csv", DECLARED).collect()


def test_daily_snapshots_read_only_the_window_and_report_gaps(spark):
    folder = new_run_dir(spark, "snapshots")
    for day in ("01-01-2021", "01-03-2021", "02-01-2021"):
        write(folder, f"{day}.csv", "country_region,confirmed,lat,line_no\nAlba,1,1.0,1\n")
    with pytest.warns(UserWarning):
        df = read_daily_snapshots(spark, folder, "2021-01-01", "2021-01-03", DECLARED)
    assert sorted(r["report_date"] for r in df.collect()) == [dt.date(2021, 1, 1), dt.date(2021, 1, 3)]
    with pytest.raises(FileNotFoundError):
        read_daily_snapshots(spark, folder, "2021-01-01", "2021-01-03", DECLARED, on_missing="raise")


def test_source_order_follows_file_names_then_lines(spark):
    folder = new_run_dir(spark, "order")
    line = 0
    for part in range(4):
        body = ["line_no,v"]
        for _ in range(25):
            line += 1
            body.append(f"{line},{line % 7}")
        write(folder, f"part-{part}.csv", "\n".join(body) + "\n")
    # Stamping happens at the scan, before any shuffle.
    df = spark.read.option("header", True).csv(f"{folder}/*.csv")
    got = [int(r["line_no"]) for r in with_source_order(df).orderBy("source_order").collect()]
    assert got == list(range(1, 101))


def test_wide_and_split_files(spark):
    folder = new_run_dir(spark, "csv-wide")
    extra = ",".join(f"x{i}" for i in range(80))
    rows = "".join(f"{i},{','.join('0' * 80)},Alba\n" for i in range(5000))
    write(folder, "a.csv", f"line_no,{extra},country_region\n{rows}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got = read_typed_csv(spark, folder, {"line_no": "bigint", "country_region": "string"}, multi_line=False, source_order="at")
        assert got.rdd.getNumPartitions() > 1
        assert [tuple(r) for r in got.orderBy("at").collect()] == [(i, "Alba", i) for i in range(5000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_column_fails_without_rows_or_use(spark):
    folder = new_run_dir(spark, "csv-header-only")
    write(folder, "a.csv", "country_region,lat\n")
    with pytest.raises(ValueError, match="line_no"):
        read_typed_csv(spark, folder, DECLARED)
