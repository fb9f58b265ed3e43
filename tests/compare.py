"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "access_logs",
    "log_messages",
    "raw_logs",
    "endpoint_metrics",
    "landed_files",
    "kmeans_centres",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(df, con, sql):
    expected, cols = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalise_rows(spark_rows(df), cols)
    want = normalise_rows(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
