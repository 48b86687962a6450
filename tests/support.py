"""Helpers shared by the tests: DuckDB over the Parquet tables and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, x if not isinstance(x, float) else float(f'{x:.6g}')) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(str(k) for k in _key(r)))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql_df: pd.DataFrame, tol: float = 1e-6) -> None:
    """Both results hold the same multiset of rows over the Spark result's columns."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(sql_df.columns), (columns, list(sql_df.columns))
    a = rows_of(got, columns)
    b = rows_of(sql_df, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close_row(x, y, tol)]
    if diffs:
        # Sorting may pair rows differently when floats differ in the last digits; match the rest by search.
        remaining = [y for _, y in diffs]
        unmatched = []
        for x, _ in diffs:
            for i, y in enumerate(remaining):
                if _close_row(x, y, tol):
                    remaining.pop(i)
                    break
            else:
                unmatched.append(x)
        assert not unmatched, f"{len(unmatched)} rows differ, e.g. spark {unmatched[:3]} vs sql {remaining[:3]}"


def _close_row(a, b, tol):
    return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
