"""Comparing DataFrames with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "movie_ratings",
    "rating_feed",
    "title_basics",
    "stored_movies",
    "stored_users",
    "timing_runs",
    "movie_links",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return norm_rows([tuple(r) for r in df.collect()])


def sql_rows(root: str, sql: str) -> list:
    return norm_rows(duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str, ordered: bool = False):
    got_raw = [tuple(r) for r in df.collect()]
    want_raw = duck(root).execute(sql).fetchall()
    if ordered:
        got = [tuple(_norm(x) for x in r) for r in got_raw]
        want = [tuple(_norm(x) for x in r) for r in want_raw]
    else:
        got, want = norm_rows(got_raw), norm_rows(want_raw)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
