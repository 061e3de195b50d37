"""Comparing result tables: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (isinstance(a, str) or isinstance(b, str)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Compare two row lists as multisets; returns (equal, first difference)."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y):
                return False, f"column {c}: {x!r} vs {y!r}\n  row {a}\n  sql {b}"
    return True, ""


def compare_with_sql(df, sql: str, folder: str) -> tuple[bool, str]:
    """Run ``df`` on Spark and ``sql`` on DuckDB over the folder; compare."""
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    if names != df.columns:
        return False, f"columns differ: {df.columns} vs {names}"
    return same_rows(got, want, names)
