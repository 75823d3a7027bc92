"""Comparing a Spark job's rows with rows from a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hits", "tracked_events", "event_props", "sites", "salts", "geo_ranges", "trusted_proxies", "funnels",
          "hourly_stats", "daily_dims"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_same_rows(actual, expected, rel=1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
