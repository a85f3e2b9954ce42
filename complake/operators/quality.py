"""Feed-quality reports over landed complaints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.functions import (
    SENTINEL,
    is_blank,
    landing_time,
    page_offset,
    parse_decimal,
    parse_iso_timestamp,
)
from complake.functions.landing import landing_time_sql, page_offset_sql
from complake.functions.text import parse_decimal_sql
from complake.functions.timestamps import parse_iso_timestamp_sql
from complake.schemas import COMPLAINT_RECORD_FIELDS

_MICROS_PER_DAY = 86_400_000_000

# Report fields: every landed text field, with the coordinates split out.
QUALITY_FIELDS = [c for c in COMPLAINT_RECORD_FIELDS if c != "location_1"] + [
    "location_1.latitude",
    "location_1.longitude",
]
_TIME_FIELDS = {"ticket_created", "date_created"}
_NUMBER_FIELDS = {"location_1.latitude", "location_1.longitude"}


def bronze_quality_report(feed: DataFrame) -> DataFrame:
    """Null, placeholder, blank and unparsable counts per landed field.

    All counts come from one global aggregate (a single scan with map-side
    partial sums); its one row is then turned into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, name in enumerate(QUALITY_FIELDS):
        v = F.col(name)
        if name in _TIME_FIELDS:
            bad = v.isNotNull() & parse_iso_timestamp(v).isNull()
        elif name in _NUMBER_FIELDS:
            bad = v.isNotNull() & parse_decimal(v).isNull()
        else:
            bad = F.lit(False)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(v == F.lit(SENTINEL), 1)).alias(f"s{i}"),
            F.count(F.when(is_blank(v), 1)).alias(f"b{i}"),
            F.count(F.when(bad, 1)).alias(f"u{i}"),
        ]
    one = feed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col("row_count"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"s{i}").alias("sentinel_count"),
                F.col(f"b{i}").alias("blank_count"),
                F.col(f"u{i}").alias("unparsable_count"),
            )
            for i, name in enumerate(QUALITY_FIELDS)
        ]
    )
    return one.select(F.inline(rows))


def landing_batches(feed: DataFrame) -> DataFrame:
    """One row per landed file: landing time, feed offset, rows, ids and newest ticket."""
    per_file = feed.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.max(parse_iso_timestamp(F.col("ticket_created"))).alias("max_ticket_created"),
    )
    return per_file.select(
        "batch_file",
        landing_time(F.col("batch_file")).alias("landed_at"),
        page_offset(F.col("batch_file")).alias("page_offset"),
        "row_count", "distinct_ids", "null_ids", "max_ticket_created",
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Ids delivered more than once: deliveries, files, distinct versions and offsets."""
    # Versions are told apart by a digest, so that tasks do not hold whole records while they count.
    record = F.unhex(F.sha2(F.to_json(F.struct(*COMPLAINT_RECORD_FIELDS)), 256))
    offset = page_offset(F.col("batch_file"))
    per_id = feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_file").alias("files"),
        F.count_distinct(record).alias("versions"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    return per_id.where(F.col("deliveries") >= 2)


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Per non-NULL raw id: the creation time of its cleaned complaint and its first landing.

    The survivor of deduplication is the row with the latest parsed
    ticket_created, so its creation time is simply the maximum parsed time
    per id: one fixed-width hash aggregate, no struct comparison needed.
    """
    return feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(parse_iso_timestamp(F.col("ticket_created"))).alias("created_ts"),
        F.min(landing_time(F.col("batch_file"))).alias("first_landed_at"),
    )


def landing_delay() -> Column:
    """Microseconds from the creation of a complaint to its first landing."""
    return F.unix_micros("first_landed_at") - F.unix_micros("created_ts")


def is_late(days: int) -> Column:
    """Whether a complaint first landed more than ``days`` days after its creation; unknown times are not late."""
    return F.coalesce(landing_delay() > F.lit(days * _MICROS_PER_DAY), F.lit(False))


def late_arrivals(feed: DataFrame, days: int = 7) -> DataFrame:
    """Ids whose first landing came more than ``days`` days after the ticket was created."""
    return first_arrivals(feed).where(is_late(days)).select(
        "id", "created_ts", "first_landed_at",
        F.floor(landing_delay() / F.lit(_MICROS_PER_DAY)).cast("int").alias("delay_days"),
    )


def kpi_reconciliation(silver: DataFrame, tables: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Check that each count table (or fact) adds up to the silver row count.

    ``tables`` maps a check name to (table, count column); a count column of
    None means the table's own row count.
    """
    totals = None
    for name, (df, count_col) in tables.items():
        total = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
        row = df.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("total")).select(
            F.lit(name).alias("name"), "total"
        )
        totals = row if totals is None else totals.unionByName(row)
    silver_rows = silver.agg(F.count(F.lit(1))).scalar()
    return totals.select(
        "name", "total", silver_rows.alias("silver_rows"), (F.col("total") == silver_rows).alias("ok")
    )


# ---------------------------------------------------------------- result SQL (DuckDB)


def _field_sql(name: str) -> str:
    if name in _TIME_FIELDS:
        bad = f"{name} IS NOT NULL AND {parse_iso_timestamp_sql(name)} IS NULL"
    elif name in _NUMBER_FIELDS:
        bad = f"{name} IS NOT NULL AND {parse_decimal_sql(name)} IS NULL"
    else:
        bad = "false"
    return f"""SELECT '{name}' AS field, count(*) AS row_count,
  count(*) FILTER (WHERE {name} IS NULL) AS null_count,
  count(*) FILTER (WHERE {name} = 'None') AS sentinel_count,
  count(*) FILTER (WHERE trim({name}, ' ') = '') AS blank_count,
  count(*) FILTER (WHERE {bad}) AS unparsable_count
FROM complaint_feed"""


BRONZE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_field_sql(f) for f in QUALITY_FIELDS)

LANDING_BATCHES_SQL = f"""
SELECT batch_file, {landing_time_sql('batch_file')} AS landed_at, {page_offset_sql('batch_file')} AS page_offset,
  count(*) AS row_count, count(DISTINCT id) AS distinct_ids, count(*) FILTER (WHERE id IS NULL) AS null_ids,
  max({parse_iso_timestamp_sql('ticket_created')}) AS max_ticket_created
FROM complaint_feed GROUP BY batch_file
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT id, count(*) AS deliveries, count(DISTINCT batch_file) AS files,
  count(DISTINCT (ticket_created, date_created, issue_type, issue, method, city, state, zip,
                  caller_id_number, location_1)) AS versions,
  min({page_offset_sql('batch_file')}) AS first_offset, max({page_offset_sql('batch_file')}) AS last_offset
FROM complaint_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT id, created_ts, first_landed_at,
  CAST(floor((epoch_us(first_landed_at) - epoch_us(created_ts)) / 86400000000) AS INTEGER) AS delay_days
FROM (
  SELECT id, max({parse_iso_timestamp_sql('ticket_created')}) AS created_ts,
    min({landing_time_sql('batch_file')}) AS first_landed_at
  FROM complaint_feed WHERE id IS NOT NULL GROUP BY id
) WHERE created_ts IS NOT NULL AND epoch_us(first_landed_at) - epoch_us(created_ts) > 7 * 86400000000
"""
