"""Keyed tables: whole-row upserts by id, persisted as partitioned Parquet.

A repeated id replaces the whole row, new ids are added and nothing is ever
deleted.  The table is partitioned by a column the key determines (the day
of a place-day id), so an upsert only rewrites the partitions its batch
touches: the batch is merged with those partitions' current rows and written
back with dynamic partition overwrite, which replaces the old files only when
all new ones are complete.
One writer per table is assumed; there is no transaction log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import latest_per_key
from ..session import work_table


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def reject_null_keys(df: DataFrame, key) -> DataFrame:
    """Fail the job at run time if any row has a null key column."""
    for k in _keys(key):
        message = F.lit(f"null {k} in keyed batch")
        df = df.withColumn(k, F.coalesce(F.col(k), F.raise_error(message).cast(df.schema[k].dataType)))
    return df


def upsert_by_key(current: DataFrame, updates: DataFrame, key="id_",
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Merge ``updates`` into ``current`` by ``key``; whole rows, never deletes.

    ``key`` is a column name or a list of them.  With ``order`` several
    updates of one key are reduced to the first under that order; without
    it the batch must hold each key once.
    """
    keys = _keys(key)
    batch = reject_null_keys(updates, keys)
    if order is not None:
        batch = latest_per_key(batch, keys, list(order))
    kept = current.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*current.columns))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (checked through Hadoop's file system).

    A committed write leaves ``_SUCCESS``; without it, data files or
    partition folders count, but the ``_temporary`` leftovers of a failed
    write do not.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
        return True
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return any(not n.startswith(("_", ".")) for n in names)


def read_keyed_table(spark: SparkSession, path: str, partition_by: Sequence[str] = (), all_columns: bool = False) -> DataFrame:
    """Read a keyed table; partition columns come back as text, as written.

    ``all_columns`` looks into every file for columns that were added later.
    """
    df = spark.read.option("mergeSchema", all_columns).parquet(path)
    return df.withColumns({p: F.col(p).cast("string") for p in partition_by})


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one partition value together, so a table partition gets few files; large ones are split over tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _same_columns(current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns of either, null where one lacks them; a column keeps the type it is stored with."""
    for field in batch.schema:
        if field.name not in current.columns:
            current = current.withColumn(field.name, F.lit(None).cast(field.dataType))
    stored = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in current.schema]
    return current, batch.select(*stored)


def write_keyed_table(df: DataFrame, path: str, key="id_", partition_by: Sequence[str] = (),
                      order: Sequence[Column] | None = None, keep_best: bool = False, new_columns: bool = False) -> bool:
    """Upsert ``df`` into the keyed table at ``path``; returns whether anything was written.

    An empty batch is a no-op.  Partitions the batch does not touch keep
    their files; touched partitions are rewritten with the merged rows.  The
    key must determine the partition values.  ``order`` picks one row per
    key within the batch; with ``keep_best`` a stored row also competes
    under that order (a newer batch does not win by arriving later), which
    makes replays and out-of-order arrivals converge.  With ``new_columns``
    the batch may bring columns that the table lacks, and lack some of its own.
    """
    spark = df.sparkSession
    keys = _keys(key)
    partition_by = list(partition_by)
    if keep_best and order is None:
        raise ValueError("keep_best needs an order")
    batch = reject_null_keys(df.withColumns({p: F.col(p).cast("string") for p in partition_by}), keys)
    if order is not None:
        batch = latest_per_key(batch, keys, list(order))
    # The emptiness check and the merge read the stored batch instead of computing it again.
    batch = work_table(batch, "batch")
    if batch.isEmpty():
        return False
    if not table_exists(spark, path):
        _clustered(batch, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return True
    current = read_keyed_table(spark, path, partition_by, new_columns)
    if new_columns:
        current, batch = _same_columns(current, batch)
    if partition_by:
        touched = batch.select(*partition_by).distinct()
        current = current.join(touched, partition_by, "left_semi")
    if keep_best:
        merged = latest_per_key(current.unionByName(batch.select(*current.columns)), keys, list(order))
    else:
        merged = upsert_by_key(current, batch.select(*current.columns), keys)
    if not partition_by:
        # Overwriting a table without partitions removes its files first, so they must not be read any more.
        merged = work_table(merged, "staging")
    (_clustered(merged, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return True
