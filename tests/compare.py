"""Helpers to compare a Spark job with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

PROJECT_TABLES = ["profile_feed", "fetched_pages", "member_versions", "login_facts", "batch_runs"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).elements())[:limit]
    only_duck = list((duck_rows - spark_rows).elements())[:limit]
    return (
        f"spark={sum(spark_rows.values())} duck={sum(duck_rows.values())}\n"
        f"only in spark: {only_spark}\nonly in duck: {only_duck}"
    )
