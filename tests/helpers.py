"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ["visits", "hits", "trusted_sources", "repo_checks", "dashboard_requests"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def rows_of(tables_dir: str, table: str) -> list[dict]:
    """A small table as Python dicts (timestamps as naive UTC)."""
    con = duck(tables_dir)
    rel = con.sql(f"SELECT * FROM {table}")
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        d = {}
        for c, v in zip(cols, r):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            d[c] = v
        out.append(d)
    return out
