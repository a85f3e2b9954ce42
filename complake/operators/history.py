"""Versions of complaints over the files they were landed in."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complake.functions import SENTINEL, landing_time, page_offset
from complake.functions.landing import landing_time_sql, page_offset_sql
from complake.operators.cleaning import (
    FILTER_REQUIRED_SQL, SURVIVOR_ORDER_SQL, TYPED_VALUES_SQL, dedup_by_key, filter_required, typed_values,
)
from complake.schemas import SILVER_COMPLAINTS_COLUMNS

_VALUES = [c for c in SILVER_COMPLAINTS_COLUMNS if c != "complaint_id"]


def complaint_history(feed: DataFrame) -> DataFrame:
    """Every version of each complaint, with the time span in which it was the latest one landed.

    Of an id's rows in one file the one counts that cleaning would keep.  A row that cleans to the
    same values as the one landed before it continues that version.  An id reaches the
    windows with at most one row per landed file, however often a file repeats it.
    """
    named = filter_required(feed).where(F.col("id") != SENTINEL)
    landed = dedup_by_key(named, ("id", "batch_file")).select(
        *typed_values(), landing_time(F.col("batch_file")).alias("valid_from"),
        page_offset(F.col("batch_file")).alias("_offset"), F.col("batch_file").alias("_file"),
    )
    in_order = Window.partitionBy("complaint_id").orderBy("valid_from", "_offset", "_file")
    values = F.struct(*_VALUES)
    first = landed.withColumn("_same", F.lag(values).over(in_order).eqNullSafe(values)).where(~F.col("_same"))
    return first.select(
        "complaint_id", F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), *_VALUES,
    )


COMPLAINT_HISTORY_SQL = f"""
WITH landed AS (
  SELECT {TYPED_VALUES_SQL}, {landing_time_sql('batch_file')} AS valid_from,
    {page_offset_sql('batch_file')} AS page_offset, batch_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_file ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
    FROM ({FILTER_REQUIRED_SQL}) WHERE id <> 'None'
  ) WHERE rn = 1
), compared AS (
  SELECT *, row({', '.join(_VALUES)}) IS NOT DISTINCT FROM lag(row({', '.join(_VALUES)})) OVER w AS same
  FROM landed WINDOW w AS (PARTITION BY complaint_id ORDER BY valid_from, page_offset, batch_file)
)
SELECT complaint_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER w AS valid_to, {', '.join(_VALUES)}
FROM compared WHERE NOT same
WINDOW w AS (PARTITION BY complaint_id ORDER BY valid_from, page_offset, batch_file)
"""
