"""Calling campaigns: complaints about one caller number without a long silence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complake.functions import clean_text, normalized_caller, parse_iso_timestamp
from complake.functions.callers import normalized_caller_sql
from complake.functions.text import clean_text_sql
from complake.functions.timestamps import parse_iso_timestamp_sql
from complake.operators.cleaning import DEDUP_BY_KEY_SQL, dedup_by_key

GAP_HOURS = 48
MIN_COMPLAINTS = 3


def timed_callers(rows: DataFrame) -> DataFrame:
    """``id, caller, created_ts, state`` of landed rows that have the first three."""
    state = clean_text(F.col("state"))
    return rows.select(
        "id", normalized_caller(F.col("caller_id_number")).alias("caller"),
        parse_iso_timestamp(F.col("ticket_created")).alias("created_ts"),
        F.when(~state.isin("", "NONE"), state).alias("state"),
    ).where("id IS NOT NULL AND caller IS NOT NULL AND created_ts IS NOT NULL")


def robocall_campaigns(feed: DataFrame, gap_hours: int = GAP_HOURS, min_complaints: int = MIN_COMPLAINTS) -> DataFrame:
    """Runs of complaints about one caller, each created less than ``gap_hours`` after the one before.

    Complaints are first counted in spans as long as the gap, whose complaints always belong together.
    A number that half the country complains about thus reaches the window as one row for each span.
    """
    gap = gap_hours * 3_600_000_000
    spans = timed_callers(dedup_by_key(feed.where(F.col("id").isNotNull()))).groupBy(
        "caller", F.floor(F.unix_micros("created_ts") / gap).alias("span")
    ).agg(
        F.min("created_ts").alias("first"), F.max("created_ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.collect_set("state").alias("states"),
    )
    in_order = Window.partitionBy("caller").orderBy("span")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    campaign = F.sum(F.when(silence >= gap, 1).otherwise(0)).over(in_order)
    runs = spans.withColumn("campaign", campaign).groupBy("caller", "campaign").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("complaints"),
        F.size(F.array_distinct(F.flatten(F.collect_list("states")))).cast("bigint").alias("states"),
    )
    return runs.where(F.col("complaints") >= min_complaints).select("caller", "started_at", "ended_at", "complaints", "states")


# ---------------------------------------------------------------- result SQL (DuckDB)

_STATE = clean_text_sql("state")
ROBOCALL_CAMPAIGNS_SQL = f"""
WITH c AS (
  SELECT {normalized_caller_sql('caller_id_number')} AS caller, {parse_iso_timestamp_sql('ticket_created')} AS created_ts,
    CASE WHEN {_STATE} NOT IN ('', 'NONE') THEN {_STATE} END AS state
  FROM ({DEDUP_BY_KEY_SQL}) WHERE id IS NOT NULL
), marked AS (
  SELECT *, coalesce(created_ts - lag(created_ts) OVER (PARTITION BY caller ORDER BY created_ts)
    >= INTERVAL {GAP_HOURS} HOUR, false) AS starts
  FROM c WHERE caller IS NOT NULL AND created_ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY caller ORDER BY created_ts) AS campaign FROM marked
)
SELECT caller, min(created_ts) AS started_at, max(created_ts) AS ended_at, count(*) AS complaints,
  count(DISTINCT state) AS states
FROM numbered GROUP BY caller, campaign HAVING count(*) >= {MIN_COMPLAINTS}
"""
