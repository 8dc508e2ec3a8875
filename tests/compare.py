"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["order_lines", "order_batches", "holiday_pages", "holiday_calendar"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted == d_sorted:
        return None
    only_s = [r for r in s_sorted if r not in set(d_sorted)][:limit]
    only_d = [r for r in d_sorted if r not in set(s_sorted)][:limit]
    return f"rows {len(s_rows)} vs {len(d_rows)}; spark only {only_s}; sql only {only_d}"
