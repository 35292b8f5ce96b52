"""Helpers shared by the text operators: Arrow batches, work tables and files.

Python runs in Spark tasks over bounded slices of Arrow batches, so one very
long text or a batch of many long texts never needs more than a slice of
memory at a time.
"""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_run_dir

SLICE_BYTES = 1 << 20
PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SHIPPED_TO: set[str] = set()
LOADED: dict = {}


def loaded(load: Callable, *arguments):
    """``load(*arguments)``, kept in this Python process for later tasks until something else is loaded."""
    if (load, arguments) not in LOADED:
        LOADED.clear()
        LOADED[load, arguments] = load(*arguments)
    return LOADED[load, arguments]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Tasks import it there, so what they load (a tokenizer, say) stays in their
    process for later tasks.  A package that was itself sent as an archive is
    on every executor already.
    """
    context = spark.sparkContext
    if context.applicationId in SHIPPED_TO or not os.path.isdir(PACKAGE_DIR):
        return
    name, parent = os.path.basename(PACKAGE_DIR), os.path.dirname(PACKAGE_DIR)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(PACKAGE_DIR):
            for file in files:
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    out.write(path, os.path.relpath(path, parent))
    context.addPyFile(archive)
    SHIPPED_TO.add(context.applicationId)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the tasks, and their spare memory given back at the end."""
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def release_memory() -> None:
    """Return freed memory to the system; Spark keeps Python processes for later tasks, and idle ones would hold it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes, one row at least."""
    rows = batch.num_rows
    if rows == 0:
        return
    step = max(1, int(rows * limit / max(batch.nbytes, 1)))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def map_rows(df: DataFrame, prepare: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """Turn each row into one output row with a Python function, in Arrow batches.

    ``prepare`` runs once in each task and returns the function; that takes
    the row's values in column order and returns the output values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for batch in batches:
            for part in slices(batch):
                rows = [apply(*row) for row in zip(*(c.to_pylist() for c in part.columns))]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow_schema)], schema=arrow_schema)

    return map_batches(df, run, schema)


def work_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    The written table cuts lineage and survives lost executors; later steps
    read it as often as they need without computing it again.
    """
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_per_task(files: DataFrame) -> DataFrame:
    """Deal out the rows of a stored manifest; each stands for a large file, so each gets a task, up to 10,000 tasks."""
    return files.repartition(max(1, min(files.count(), 10_000)))


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if "://" in path or path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_file(path: str, blocks: Iterator[bytes]) -> int:
    """Write blocks of bytes to a new file; returns the file's size."""
    fs, inner = file_system(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    size = 0
    with fs.open_output_stream(inner) as out:
        for block in blocks:
            out.write(block)
            size += len(block)
    return size


def read_file(path: str) -> bytes:
    """The bytes of one file; the writers here bound the size of each file."""
    fs, inner = file_system(path)
    with fs.open_input_stream(inner) as source:
        return source.read()


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows of a sorted partition that are equal in their first ``keys`` columns: (key, remaining values)."""
    rows = (row for batch in batches for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns)))
    for key, run in groupby(rows, key=lambda row: row[:keys]):
        yield key, [row[keys:] for row in run]
