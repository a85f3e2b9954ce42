"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

LANDED_TABLES = ("complaint_feed", "video_hits", "search_pages", "search_terms")


def normalize(value, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_multiset(rows) -> Counter:
    return Counter(normalize(tuple(r)) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over the landed tables registered as views; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    a, b = rows_multiset(spark_rows), rows_multiset(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows={sum(a.values())} sql rows={sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
