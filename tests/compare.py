"""Helpers to compare Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """A comparable form of one value from either engine."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def multiset_difference(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(left), Counter(right)
    return a - b, b - a
