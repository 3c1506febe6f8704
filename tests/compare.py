"""Helpers to compare a Spark result with a DuckDB statement over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(base_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, file)}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return list(sdf.columns), [tuple(_norm_value(v) for v in row) for row in sdf.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm_value(v) for v in row) for row in rel.fetchall()]


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= max(rel * max(abs(a), abs(b)), abs_tol)
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "",
                     abs_tol: float = 1e-6) -> None:
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert len(a) == len(b), f"{label}: width differs"
        for x, y in zip(a, b):
            if not close(x, y, abs_tol=abs_tol):
                raise AssertionError(f"{label}: row {i} differs\n spark {a}\n duck  {b}")


def assert_matches_sql(sdf, base_dir: str, sql: str, label: str = "",
                       abs_tol: float = 1e-6) -> None:
    s_cols, s_rows = spark_rows(sdf)
    con = duck(base_dir)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"{label}: columns {s_cols} vs {d_cols}"
    assert_same_rows(s_rows, d_rows, label, abs_tol)
