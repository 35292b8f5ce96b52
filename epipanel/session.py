"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables (upsert targets, staging, quarantine,
stream checkpoints) write below one shared folder.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; it must be visible to every
executor.  Only a local-mode session without that setting gets a fresh
folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "epipanel", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write themselves.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a private temporary folder, which is
    also set as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return plain_path(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="epipanel-")
    sc.setCheckpointDir(root)
    return root


def plain_path(path: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    """True for a path on the local file system (no URI scheme)."""
    return "://" not in path and not path.startswith("file:")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name below the work root that no earlier run has used."""
    base = work_root(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if is_local(path):
        os.makedirs(path, exist_ok=True)
    return path


def work_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the work root and read it back.

    Later steps read the stored rows instead of computing them again, also
    after an executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
