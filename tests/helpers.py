"""Comparison helpers: Spark results against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalise(rows, digits: int = 5) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the data folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(data_dir: str, sql: str, columns: list[str]):
    con = duck(data_dir)
    rel = con.sql(sql)
    return [tuple(r) for r in rel.select(*[f'"{c}"' for c in columns]).fetchall()]


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 5) -> None:
    """The Spark result equals the SQL result as a multiset of rows."""
    cols = spark_df.columns
    got = normalise(spark_df.collect(), digits)
    want = normalise(sql_rows(data_dir, sql, cols), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
