"""Helpers to compare a Spark result with DuckDB text over the same parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["ratings", "users", "movies", "occupations", "rating_lines", "rating_events", "registrations"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows, values exactly equal."""
    got = normalised(df.collect())
    expected = normalised(con.sql(sql).fetchall())
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from DuckDB"
    assert got == expected
