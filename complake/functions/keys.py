"""Deterministic warehouse keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields joined by '|', NULL taken as ''.

    NULL and empty text hash alike and the separator is not escaped, so a key
    can stand for more than one distinct tuple; see the unique dimensions.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def yyyymmdd(day: Column) -> Column:
    """A date as the integer yyyyMMdd (NULL stays NULL)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def hash_key_sql(*exprs: str) -> str:
    """DuckDB expression equal to :func:`hash_key`."""
    parts = ", ".join(f"coalesce({e}, '')" for e in exprs)
    return f"md5(concat_ws('|', {parts}))"


def yyyymmdd_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`yyyymmdd`."""
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)"
