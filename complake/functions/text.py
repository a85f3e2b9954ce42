"""Text helpers for raw landed strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder the complaint feed sends instead of a missing value.
SENTINEL = "None"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding spaces are tolerated.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def nullify(col: Column, sentinel: str = SENTINEL) -> Column:
    """NULL where the value is exactly the sentinel text (case-sensitive)."""
    return F.nullif(col, F.lit(sentinel))


def clean_text(col: Column) -> Column:
    """Trim U+0020 spaces at both ends, then upper-case with full Unicode rules."""
    return F.upper(F.trim(col))


def is_blank(col: Column) -> Column:
    """True for empty text or text made only of spaces; NULL stays NULL."""
    return F.trim(col) == F.lit("")


def parse_decimal(col: Column) -> Column:
    """Read a decimal number as a double; anything else (x, None, '') is NULL."""
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))


def nullify_sql(expr: str, sentinel: str = SENTINEL) -> str:
    """DuckDB expression equal to :func:`nullify`."""
    return f"nullif({expr}, '{sentinel}')"


def clean_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`clean_text`.

    DuckDB upper-cases ß to ẞ, while the full Unicode mapping gives SS, so ß
    is spelled out before upper-casing; a ẞ already in the text stays ẞ.
    """
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def parse_decimal_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`parse_decimal`."""
    return f"(CASE WHEN regexp_matches({expr}, '{_DECIMAL}') THEN try_cast({expr} AS DOUBLE) END)"
