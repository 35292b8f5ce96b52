"""Quarantine folders for inputs that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rejected: DataFrame, path: str, replay: bool = False) -> None:
    """Add rejected rows (with their reasons) to the quarantine folder at ``path``.

    Rows are appended; nothing already in the folder is removed.  With
    ``replay`` the folder belongs to one batch, and a batch that runs again
    replaces what it wrote before.
    """
    rejected.write.mode("overwrite" if replay else "append").parquet(path)
