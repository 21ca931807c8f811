"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("recipes", "recipe_feed", "ingredient", "search_terms")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, f"{value:.9g}")
    if isinstance(value, int):
        return (2, f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, value.isoformat())
    if isinstance(value, dt.date):
        return (3, value.isoformat())
    if hasattr(value, "asDict"):
        return (5, tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, dict):
        return (5, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v) for v in value))
    return (6, str(value))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the DuckDB query give the same multiset of rows."""
    names, expected = duck_rows(sql, folder)
    got = df.collect()
    assert list(df.columns) == names, (df.columns, names)
    left, right = normalise(got), normalise(expected)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:5]
