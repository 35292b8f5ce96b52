"""Compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        # pandas holds a null in a numeric column as NaN on either side.
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        # DuckDB returns DATE columns as midnight timestamps.
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, ignore=(), rel: float = 1e-9, abs_: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets (floats within tolerance)."""
    got = spark_df.toPandas()
    con = duckdb_over(tables_dir)
    want = con.execute(sql).df()
    columns = [c for c in got.columns if c not in ignore]
    assert sorted(columns) == sorted(c for c in want.columns if c not in ignore), (list(got.columns), list(want.columns))
    g = sorted(_rows(got, columns), key=_sort_key)
    w = sorted(_rows(want, columns), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(columns, rg, rw):
            assert _close(a, b, rel, abs_), f"row {i} column {c}: spark {a!r} vs duckdb {b!r}\n{rg}\n{rw}"
