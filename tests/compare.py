"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

SHOP_TABLES = ("user_behavior", "access_lines", "marketing_actions", "ad_click_log", "login_log",
               "order_log", "receipt_log", "csv_lines", "topic_records", "log_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _time_columns(df: DataFrame) -> tuple[set[str], set[str]]:
    stamps = {f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))}
    dates = {f.name for f in df.schema.fields if isinstance(f.dataType, DateType)}
    return stamps, dates


def rows_of_spark(df: DataFrame) -> Counter:
    """Rows as a multiset; times as epoch microseconds, dates as text (any year fits)."""
    stamps, dates = _time_columns(df)
    cols = [F.unix_micros(c).alias(c) if c in stamps else F.col(c).cast("string").alias(c) if c in dates
            else F.col(c) for c in df.columns]
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str],
                stamps: set[str] = frozenset(), dates: set[str] = frozenset()) -> Counter:
    exprs = [f'epoch_us("{c}")' if c in stamps else f'CAST("{c}" AS VARCHAR)' if c in dates else f'"{c}"'
             for c in columns]
    rel = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[Counter, Counter]:
    stamps, dates = _time_columns(df)
    return rows_of_spark(df), rows_of_sql(con, sql, df.columns, stamps, dates)


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).items())[:limit]
    missing = list((sql_rows - spark_rows).items())[:limit]
    return f"only in Spark: {extra}; only in SQL: {missing}"
