"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("chat_messages", "uploads", "archive_entries", "recap_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(got: list, expected: list):
    """The same sorted rows, each as often."""
    different = next(((g, e) for g, e in zip(got, expected) if g != e), None)
    assert len(got) == len(expected) and different is None, (len(got), len(expected), different)
