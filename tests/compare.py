"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_TABLES = ("call_report_lines", "message_sheet_rows", "form_submissions", "billing_history",
               "inbound_calls", "feed_files", "log_files", "practice_directory", "toll_accounts",
               "form_pages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return ("instant", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    """Rows of ``df`` with instants as epoch microseconds."""
    exprs = []
    for field in df.schema.fields:
        if field.name not in columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.struct(F.lit("instant"), F.unix_micros(c))
        exprs.append(c.alias(field.name))
    rows = df.select(*exprs).collect()
    out = Counter()
    for r in rows:
        out[tuple(_norm(tuple(x) if isinstance(x, T.Row) else x) for x in r)] += 1
    return out


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i]) for i in idx)] += 1
    return out


def assert_same(df: DataFrame, con, sql: str, limit: int = 5):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"{sum(got.values())} rows from Spark, {sum(want.values())} from DuckDB\n"
            f"only in Spark: {extra}\nonly in DuckDB: {missing}")
