"""Comparison of a job's rows with its SQL run in DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "subledger" / "plans" / "sql"

TABLES = ("statement_requests", "providers", "tariffs", "wifi_terms", "tv_terms", "mobile_terms", "devices", "subscribers",
          "signups", "subscriptions", "bills", "device_orders", "change_feed")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (as two small lists)."""
    ours = rows_of(spark_df.collect())
    theirs = rows_of(con.execute(sql).fetchall())
    only_ours = list((ours - theirs).elements())[:limit]
    only_theirs = list((theirs - ours).elements())[:limit]
    return only_ours, only_theirs, sum(ours.values()), sum(theirs.values())
