"""ISO-8601 parsing that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time (T or space), optional fraction, optional Z or offset.
_ISO = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_HAS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
_HAS_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(col: Column) -> Column:
    """Parse ISO-8601 text into a timestamp; invalid text gives NULL.

    A value without a zone is read as UTC, an offset is applied, and a date
    alone means midnight UTC.  The result is the same instant whatever the
    session time zone is, because a zone is always made explicit.
    """
    zoned = F.when(
        col.rlike(_HAS_TIME),
        F.when(col.rlike(_HAS_ZONE), col).otherwise(F.concat(col, F.lit("Z"))),
    ).otherwise(F.concat(col, F.lit("T00:00:00Z")))
    return F.when(col.rlike(_ISO), F.try_to_timestamp(zoned))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def parse_iso_timestamp_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`parse_iso_timestamp` (a naive UTC TIMESTAMP)."""
    zoned = (
        f"CASE WHEN regexp_matches({expr}, '{_HAS_TIME}') AND regexp_matches({expr}, '{_HAS_ZONE}') "
        f"THEN {expr} WHEN regexp_matches({expr}, '{_HAS_TIME}') THEN {expr} || 'Z' "
        f"ELSE {expr} || 'T00:00:00Z' END"
    )
    return (
        f"(CASE WHEN regexp_matches({expr}, '{_ISO}') "
        f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END)"
    )


def utc_date_sql(expr: str) -> str:
    """DuckDB expression for the calendar day of a naive UTC TIMESTAMP."""
    return f"CAST({expr} AS DATE)"
