"""Facts encoded in landing file names.

Complaint pages land as ``batch_yyyyMMdd_HHmmss_offset_N.json`` and search
runs as ``search_run_yyyyMMdd_HHmmss.json``; the time is UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing time as written in a file name: yyyyMMdd_HHmmss.
_STAMP = r"[0-9]{8}_[0-9]{6}"


def landing_time(file_name: Column) -> Column:
    """The UTC landing time written in a file name, or NULL.

    One regex pulls the first ``yyyyMMdd_HHmmss`` out of the name, and the
    appended ``Z`` makes the parse explicit UTC, so the session time zone does
    not matter.  Impossible dates or times (month 13, second 60) give NULL.
    """
    stamp = F.regexp_extract(file_name, _STAMP, 0)
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def page_offset(file_name: Column) -> Column:
    """The feed offset after 'offset_' in a landing file name, or NULL."""
    return F.regexp_extract(file_name, r"offset_([0-9]+)", 1).try_cast("bigint")  # no match is '', which is no number


def landing_time_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`landing_time`."""
    return f"try_strptime(nullif(regexp_extract({expr}, '[0-9]{{8}}_[0-9]{{6}}'), ''), '%Y%m%d_%H%M%S')"


def page_offset_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`page_offset`."""
    return f"try_cast(nullif(regexp_extract({expr}, 'offset_([0-9]+)', 1), '') AS BIGINT)"
