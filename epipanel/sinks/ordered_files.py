"""Sorted tables in files with known key ranges, so that a range read opens few of them.

Rows are sorted over all tasks and each file holds one stretch of the order.
The catalogue beside the files has a row for each: its first and last key, and
how many rows come before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import sort_rows

ROW = "_row"


def write_ordered(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``df`` sorted by ``by`` (ascending, nulls last) to ``path``/rows, and the catalogue to ``path``/catalogue.

    The columns should tell all rows apart; equal rows have no fixed order.
    """
    spark = df.sparkSession
    sort_rows(df, by).withColumn(ROW, F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").select(ROW, F.struct(*by).alias("key"), F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy("file").agg(F.min(ROW).alias("first_row"), F.count("*").alias("count"),
                                     F.min_by("key", ROW).alias("first_key"), F.max_by("key", ROW).alias("last_key"))
    before = Window.orderBy("first_row").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files.withColumn("rows_before", F.coalesce(F.sum("count").over(before), F.lit(0))).write.parquet(f"{path}/catalogue")


def read_ordered(spark: SparkSession, path: str, first_column: str | None = None, value: str | None = None) -> DataFrame:
    """The rows of ``write_ordered`` with ``position``, their place in the order from 1.

    With ``first_column``, the first of the sort columns, only rows with that
    ``value`` are read, from the files whose range can hold it.
    """
    files = spark.read.parquet(f"{path}/catalogue")
    if first_column is None:
        rows = spark.read.parquet(f"{path}/rows")
    else:
        low, high = F.col(f"first_key.{first_column}"), F.col(f"last_key.{first_column}")
        files = files.where((low <= value) & ((high >= value) | high.isNull()))
        names = [row.file for row in files.select("file").collect()]  # only files that can hold the value
        source = spark.read.parquet(f"{path}/rows")
        rows = spark.read.schema(source.schema).parquet(*names) if names else source.limit(0)
        rows = rows.where(F.col(first_column) == value)
    places = files.select("file", (F.col("rows_before") - F.col("first_row") + 1).alias("shift"))
    placed = rows.withColumn("file", F.col("_metadata.file_path")).join(places, "file")
    return placed.select((F.col(ROW) + F.col("shift")).alias("position"), *[c for c in rows.columns if c != ROW])
