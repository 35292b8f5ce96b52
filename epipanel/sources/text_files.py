"""Delimited text files: typed reads bound by header name, dated snapshots, file order.

Report files drift: the same columns arrive in different orders on
different days.  Spark's CSV reader binds a schema by position and applies
one header to every file, which would silently swap values.  Instead the
first line of every file is read up front, files with the same header are
scanned together under that header, and the scans are united by column
name.  A missing column is found before any row is read, and Spark still
prunes the columns nobody asked for.
"""

from __future__ import annotations

import csv
import datetime as _dt
import warnings
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.calendar import report_date_from_file_name
from ..operators.combine import union_snapshots

# Text that reads as a missing value, as in the feeds' CSV files.
NULL_TOKENS = ("", "NaN", "NA", "nan")

# Headers read at the same time; each costs one short request to the file system.
HEADER_READERS = 32


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names on the first line of a CSV file, compressed or not (none if the file is empty)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    location = jvm.org.apache.hadoop.fs.Path(path)
    stream = location.getFileSystem(conf).open(location)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(location)
        content = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def header_layouts(spark: SparkSession, paths) -> dict[tuple[str, ...], list[str]]:
    """The files behind ``paths`` (files, folders or patterns), grouped by header."""
    files = sorted(unquote(path) for path in spark.read.text(paths).inputFiles())
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for path, header in zip(files, pool.map(lambda path: read_header(spark, path), files)):
            layouts.setdefault(header, []).append(path)
    return layouts


def typed_value(text: Column, type_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Cast text to a declared type; missing-value tokens become null.

    Under ANSI mode any other unparsable number fails the job.
    """
    missing = text.isNull() | text.isin(list(null_tokens))
    value = text if type_name == "string" else text.cast(type_name)
    return F.when(~missing, value)


def read_typed_csv(spark: SparkSession, paths, schema: Mapping[str, str],
                   null_tokens: Sequence[str] = NULL_TOKENS, keep_file: bool = False,
                   source_order: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read the declared columns of CSV files with headers, bound by header name.

    ``schema`` maps column names to Spark type names.  Undeclared columns
    are ignored and file column order never matters.  A declared column
    missing from a file's header is an error, raised before rows are read.
    With ``keep_file`` the source file name and path stay as ``_file_name``
    and ``_file_path``; ``source_order`` names a column to hold each row's
    place (see ``with_source_order``).  Turn ``multi_line`` off for files
    whose quoted fields hold no line breaks: large files are then split.
    """
    scans = []
    for header, files in header_layouts(spark, paths).items():
        missing = [name for name in schema if name not in header]
        if missing:
            raise ValueError(f"declared column {', '.join(missing)} missing from header of {files[0]}")
        # Positions stand in for names that are blank or differ only by case.
        folded = [name.lower() for name in header]
        names = [n if n and folded.count(n.lower()) == 1 else f"_column_{i}" for i, n in enumerate(header)]
        rows = (spark.read.schema(StructType([StructField(name, StringType()) for name in names]))
                .option("header", True).option("multiLine", multi_line).option("escape", '"').csv(files))
        values = [typed_value(F.col(f"`{names[header.index(name)]}`"), kind, null_tokens).alias(name)
                  for name, kind in schema.items()]
        origin = [F.col("_metadata.file_name").alias("_file_name"), F.col("_metadata.file_path").alias("_file_path")]
        scans.append(rows.select(*values, *(origin if keep_file else []), *(scan_position() if source_order else [])))
    rows = union_snapshots(scans)
    return number_rows(rows, source_order) if source_order else rows


def read_inferred_csv(spark: SparkSession, path) -> DataFrame:
    """Read every column of CSV files with a header, inferring types."""
    return spark.read.option("header", True).option("multiLine", True).option("inferSchema", True).option("escape", '"').csv(path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """File names directly below ``folder`` (names only, through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isFile()]


def snapshot_file_name(day: _dt.date) -> str:
    """Name of the daily report file for ``day``: ``MM-DD-YYYY.csv``."""
    return f"{day:%m-%d-%Y}.csv"


def snapshot_files(spark: SparkSession, folder: str, start, stop) -> tuple[list[str], list[_dt.date]]:
    """Paths of the daily files dated in [start, stop] and the days that have none."""
    start = _dt.date.fromisoformat(str(start))
    stop = _dt.date.fromisoformat(str(stop))
    present = set(list_files(spark, folder))
    paths, missing = [], []
    day = start
    while day <= stop:
        name = snapshot_file_name(day)
        if name in present:
            paths.append(f"{folder.rstrip('/')}/{name}")
        else:
            missing.append(day)
        day += _dt.timedelta(days=1)
    return paths, missing


def read_daily_snapshots(spark: SparkSession, folder: str, start, stop, schema: Mapping[str, str],
                         on_missing: str = "warn") -> DataFrame:
    """Read only the daily files dated in the window, stamping each line with its file's date.

    Days without a file are reported (``on_missing='warn'``) or fail the
    read (``'raise'``); they are never skipped silently.
    """
    paths, missing = snapshot_files(spark, folder, start, stop)
    if missing:
        message = f"{len(missing)} day(s) without a report file, first {missing[0].isoformat()}"
        if on_missing == "raise":
            raise FileNotFoundError(message)
        warnings.warn(message, stacklevel=2)
    if not paths:
        fields = ", ".join(f"`{n}` {t}" for n, t in schema.items())
        return spark.createDataFrame([], f"report_date date, {fields}")
    rows = read_typed_csv(spark, paths, schema, keep_file=True)
    return rows.select(report_date_from_file_name("_file_name").alias("report_date"), *schema.keys())


def scan_position() -> list[Column]:
    """Columns that tell where a file scan found a row: file, split, and a number that grows within the split."""
    return [
        F.col("_metadata.file_path").alias("_order_path"),
        F.col("_metadata.file_block_start").alias("_order_block"),
        F.monotonically_increasing_id().alias("_order_row"),
    ]


def number_rows(scanned: DataFrame, name: str = "source_order") -> DataFrame:
    """Replace the columns of ``scan_position`` by the row's place among all rows, in file order."""
    splits = scanned.groupBy("_order_path", "_order_block").agg(
        F.min("_order_row").alias("_order_first"), F.count(F.lit(1)).alias("_order_rows"))
    # One row for each split, so a single task can add up the sizes.
    w = Window.orderBy("_order_path", "_order_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_order_path", "_order_block", "_order_first",
                            F.coalesce(F.sum("_order_rows").over(w), F.lit(0)).alias("_order_offset"))
    joined = scanned.join(offsets, ["_order_path", "_order_block"], "inner")
    order = (F.col("_order_offset") + F.col("_order_row") - F.col("_order_first")).cast("long")
    return joined.withColumn(name, order).drop(
        "_order_path", "_order_block", "_order_row", "_order_first", "_order_offset")


def with_source_order(df: DataFrame) -> DataFrame:
    """Add ``source_order``: a bigint that sorts rows in file-name order, then file position.

    ``df`` must come straight from a file scan (no shuffle before this
    call), because the order is taken from the scan: each split's rows keep
    their position, and splits are ranked by (file name, byte offset).
    """
    return number_rows(df.select("*", *scan_position()))
