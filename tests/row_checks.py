"""Comparing results row by row, with each other and with DuckDB."""

from __future__ import annotations

import datetime
import decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ["order_feed", "feed_extracts", "csv_lines", "extract_manifests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def norm(v):
    """A comparable form of a value: decimals and floats by value, containers elementwise."""
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("n", repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return ("t", v.isoformat())
    return v if v is None else ("v", v)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
