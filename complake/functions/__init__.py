"""Column-level building blocks: every function returns a Spark Column built
from built-in expressions, so it stays inside whole-stage code generation."""

from complake.functions.callers import normalized_caller
from complake.functions.keys import hash_key, yyyymmdd
from complake.functions.landing import landing_time, page_offset
from complake.functions.ordering import first_by_columns, sort_key
from complake.functions.text import (
    SENTINEL,
    clean_text,
    is_blank,
    nullify,
    parse_decimal,
)
from complake.functions.timestamps import parse_iso_timestamp, utc_date

__all__ = [
    "SENTINEL",
    "clean_text",
    "first_by_columns",
    "hash_key",
    "is_blank",
    "landing_time",
    "normalized_caller",
    "nullify",
    "page_offset",
    "parse_decimal",
    "parse_iso_timestamp",
    "sort_key",
    "utc_date",
    "yyyymmdd",
]
