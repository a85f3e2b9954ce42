"""Caller number normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_caller(col: Column) -> Column:
    """The 10-digit caller number, or NULL.

    Every non-digit is removed; an 11-digit result starting with 1 (the
    country code) loses it; anything that is not then 10 digits is NULL.
    Layouts such as (202) 555-0100, 202-555-0100 and +12025550100 agree.
    """
    digits = F.regexp_replace(col, r"[^0-9]", "")
    national = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)
    return F.when(F.length(national) == 10, national)


def normalized_caller_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`normalized_caller`."""
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    national = f"(CASE WHEN length({digits}) = 11 AND starts_with({digits}, '1') THEN substr({digits}, 2, 10) ELSE {digits} END)"
    return f"(CASE WHEN length({national}) = 10 THEN {national} END)"
