"""Jobs that build and write the lake: silver, gold and warehouse tables.

Each job writes its tables and returns a small DataFrame of (table_name,
row_count) read back from what was written, so callers see exactly what is
on disk.  Downstream steps read the written silver table back (pruned
Parquet) instead of recomputing the cleaning plan.
"""

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complake.functions import utc_date
from complake.operators.metrics import CLEANED_TABLES_CTES
from complake.operators.warehouse import STAR_SCHEMA_CTES
from complake.operators import cleaning, metrics, warehouse
from complake.schemas import (
    COMPLAINT_RECORD,
    SILVER_COMPLAINTS,
    SILVER_COMPLAINTS_COLUMNS,
    SILVER_VIDEOS,
    SILVER_VIDEOS_COLUMNS,
    VIDEO_HITS,
    LANDED_VIDEOS,
)
from complake.sinks import write_by_date_id, write_by_month, write_by_state, write_single_file, write_table
from complake.sources.tables import read_bronze_json, read_optional

# Files per (year, month) folder of the cleaned tables.
COMPLAINT_FILES_PER_MONTH = 4
VIDEO_FILES_PER_MONTH = 2


def _rows(spark: SparkSession, name: str, path: str) -> DataFrame:
    try:
        table = spark.read.parquet(path)
    except AnalysisException as err:
        # A partitioned write of no rows leaves a folder without data files.
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([(name, 0)], "table_name string, row_count bigint")
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def table_sizes(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) for written Parquet tables, counted from the files."""
    return reduce(DataFrame.unionByName, [_rows(spark, n, p) for n, p in tables.items()])


def read_silver_complaints(spark: SparkSession, path: str, states: list[str] | None = None) -> DataFrame:
    """Read the written silver table; a state list prunes to those state folders."""
    df = spark.read.schema(SILVER_COMPLAINTS).parquet(path)
    if states:
        df = df.where(F.col("state").isin(list(states)))
    return df.select(*SILVER_COMPLAINTS_COLUMNS)


def read_silver_videos(spark: SparkSession, path: str) -> DataFrame:
    """Read the written silver video table; a missing table gives no rows."""
    return read_optional(spark, path, SILVER_VIDEOS).select(*SILVER_VIDEOS_COLUMNS)


def write_silver_complaints(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Clean landed complaints, replace the state-partitioned silver table, read it back."""
    write_by_state(cleaning.silver_complaints(feed), path)
    return read_silver_complaints(spark, path)


def silver_from_bronze(spark: SparkSession, bronze: str, path: str, layout: str = "any") -> DataFrame:
    """Build the cleaned complaint table from landed JSON files alone (see ``read_bronze_json``).

    Landed records do not name a file; that only orders copies that are equal in every other column.
    """
    records = read_bronze_json(spark, bronze, COMPLAINT_RECORD, layout)
    return write_silver_complaints(spark, records.withColumn("batch_file", F.lit(None).cast("string")), path)


def write_silver_complaints_by_month(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Cleaned complaints with UTC year and month, written in a year/month layout."""
    day = utc_date(F.col("created_ts"))
    silver = cleaning.silver_complaints(feed).withColumns(
        {"year": F.year(day), "month": F.month(day)}
    )
    write_by_month(silver, path, "complaint_id", COMPLAINT_FILES_PER_MONTH)
    schema = T.StructType(
        SILVER_COMPLAINTS.fields + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(path).select(*SILVER_COMPLAINTS_COLUMNS, "year", "month")


def write_silver_videos(spark: SparkSession, hits: DataFrame, path: str) -> DataFrame:
    """Clean landed video hits, replace the year/month-partitioned table, read it back."""
    write_by_month(cleaning.silver_videos(hits), path, "video_id", VIDEO_FILES_PER_MONTH)
    return read_silver_videos(spark, path)


def land_search_items(spark: SparkSession, pages: DataFrame, bronze: str, run_id: str | None = None) -> DataFrame:
    """Append the video records of successful search responses as JSON Lines under ``run_id``.

    Returns the records landed by this run, read back.
    """
    run_id = run_id or uuid.uuid4().hex
    records = cleaning.flatten_search_items(pages).withColumn("run_id", F.lit(run_id))
    records.write.mode("append").partitionBy("run_id").json(bronze)
    schema = T.StructType(LANDED_VIDEOS.fields + [T.StructField("run_id", T.StringType())])
    landed = spark.read.schema(schema).json(bronze).where(F.col("run_id") == run_id)
    return landed.select(*LANDED_VIDEOS.fieldNames())


def videos_from_bronze(spark: SparkSession, bronze: str, path: str) -> DataFrame:
    """Build the cleaned video table from all video records landed as JSON Lines under ``bronze``."""
    records = read_bronze_json(spark, bronze, LANDED_VIDEOS)
    return write_silver_videos(spark, records.withColumn("run_file", F.lit(None).cast("string")), path)


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table that later steps read, and return it as stored, with its real size known."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_quarantine(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write landed rows failing the required-field check beside silver, with the reason."""
    write_table(cleaning.quarantine_rejects(feed), path)
    return spark.read.parquet(path)


def write_fact(spark: SparkSession, fact: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace a fact table partitioned by date_id and read it back in column order."""
    write_by_date_id(fact, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def gold_complaint_kpis(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Write state, issue, city and trend summary tables, one sorted file each."""
    count = metrics.COUNT
    tables = {
        "state_kpi": (metrics.count_by(silver, ["state"]), "state"),
        "issue_kpi": (metrics.count_by(silver, ["issue_type"]), "issue_type"),
        "city_kpi": (metrics.count_by(silver, ["city"]), "city"),
    }
    paths = {}
    for name, (df, key) in tables.items():
        paths[name] = f"{root}/{name}"
        write_single_file(df, paths[name], [F.col(count).desc(), F.col(key).asc_nulls_last()])
    paths["trend_kpi"] = f"{root}/trend_kpi"
    write_single_file(metrics.trend_kpi(silver), paths["trend_kpi"], [F.col("date").asc_nulls_first()])
    return table_sizes(spark, paths)


def complaint_star_schema(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Write the three complaint dimensions (unpartitioned) and the fact (by date_id)."""
    paths = {name: f"{root}/{name}" for name in ("dim_location", "dim_service", "dim_time", "fact_complaints")}
    write_table(warehouse.dim_location(silver), paths["dim_location"])
    write_table(warehouse.dim_service(silver), paths["dim_service"])
    write_table(warehouse.dim_time(silver), paths["dim_time"])
    write_by_date_id(warehouse.fact_complaints(silver), paths["fact_complaints"])
    return table_sizes(spark, paths)


def gold_video_kpis(spark: SparkSession, videos: DataFrame, root: str) -> DataFrame:
    """Write video trends, channel ranking and the recent-videos feed, one file each."""
    paths = {name: f"{root}/{name}" for name in ("video_trends", "video_top_channels", "recent_videos")}
    write_single_file(metrics.video_trends(videos), paths["video_trends"])
    write_single_file(
        metrics.count_by(videos, ["channel_title"], "video_count"),
        paths["video_top_channels"],
        [F.col("video_count").desc(), F.col("channel_title").asc_nulls_last()],
    )
    write_single_file(
        metrics.recent_videos(videos),
        paths["recent_videos"],
        [F.col("published_at").desc_nulls_last(), F.col("video_id").asc_nulls_last()],
    )
    return table_sizes(spark, paths)


def video_star_schema(spark: SparkSession, videos: DataFrame, silver: DataFrame, root: str) -> DataFrame:
    """Write the channel dimension, the video fact (by date_id) and the shared time dimension."""
    paths = {name: f"{root}/{name}" for name in ("dim_channel", "fact_videos", "dim_time_shared")}
    write_table(warehouse.dim_channel(videos), paths["dim_channel"])
    write_by_date_id(warehouse.fact_videos(videos), paths["fact_videos"])
    write_table(warehouse.dim_time_shared(silver, videos), paths["dim_time_shared"])
    return table_sizes(spark, paths)


def refresh_lake(spark: SparkSession, feed: DataFrame, hits: DataFrame | None, root: str) -> DataFrame:
    """Rebuild every cleaned, summary and warehouse table under ``root``.

    Missing video input (``hits`` is None) gives empty video tables while
    the complaint tables are still built.  Every table is replaced, so a
    rerun on the same input writes the same tables.  Any failed step raises.
    """
    silver_path = f"{root}/silver/complaints"
    silver = write_silver_complaints(spark, feed, silver_path)
    if hits is None:
        hits = spark.createDataFrame([], VIDEO_HITS)
    videos_path = f"{root}/silver/videos"
    videos = write_silver_videos(spark, hits, videos_path)
    sizes = [
        table_sizes(spark, {"silver_complaints": silver_path}),
        gold_complaint_kpis(spark, silver, f"{root}/gold"),
        complaint_star_schema(spark, silver, f"{root}/warehouse"),
        table_sizes(spark, {"silver_videos": videos_path}),
        gold_video_kpis(spark, videos, f"{root}/gold"),
        video_star_schema(spark, videos, silver, f"{root}/warehouse"),
    ]
    return reduce(DataFrame.unionByName, sizes)


# ---------------------------------------------------------------- result SQL (DuckDB)

GOLD_COMPLAINT_KPIS_SQL = f"""{CLEANED_TABLES_CTES}
SELECT 'state_kpi' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT state FROM silver)
UNION ALL SELECT 'issue_kpi', count(*) FROM (SELECT DISTINCT issue_type FROM silver)
UNION ALL SELECT 'city_kpi', count(*) FROM (SELECT DISTINCT city FROM silver)
UNION ALL SELECT 'trend_kpi', count(*) FROM (SELECT DISTINCT CAST(created_ts AS DATE) FROM silver)
"""

COMPLAINT_STAR_SCHEMA_SQL = f"""{STAR_SCHEMA_CTES}
SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_service', count(*) FROM dim_service
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_complaints', count(*) FROM fact_complaints
"""

GOLD_VIDEO_KPIS_SQL = f"""{CLEANED_TABLES_CTES}
SELECT 'video_trends' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT query, year, month FROM videos)
UNION ALL SELECT 'video_top_channels', count(*) FROM (SELECT DISTINCT channel_title FROM videos)
UNION ALL SELECT 'recent_videos', least(50, count(*)) FROM videos
"""

VIDEO_STAR_SCHEMA_SQL = f"""{STAR_SCHEMA_CTES}
SELECT 'dim_channel' AS table_name, count(*) AS row_count FROM dim_channel
UNION ALL SELECT 'fact_videos', count(*) FROM fact_videos
UNION ALL SELECT 'dim_time_shared', count(*) FROM dim_time_shared
"""

REFRESH_LAKE_SQL = f"""{STAR_SCHEMA_CTES}
SELECT 'silver_complaints' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'state_kpi', count(*) FROM (SELECT DISTINCT state FROM silver)
UNION ALL SELECT 'issue_kpi', count(*) FROM (SELECT DISTINCT issue_type FROM silver)
UNION ALL SELECT 'city_kpi', count(*) FROM (SELECT DISTINCT city FROM silver)
UNION ALL SELECT 'trend_kpi', count(*) FROM (SELECT DISTINCT CAST(created_ts AS DATE) FROM silver)
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_service', count(*) FROM dim_service
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_complaints', count(*) FROM fact_complaints
UNION ALL SELECT 'silver_videos', count(*) FROM videos
UNION ALL SELECT 'video_trends', count(*) FROM (SELECT DISTINCT query, year, month FROM videos)
UNION ALL SELECT 'video_top_channels', count(*) FROM (SELECT DISTINCT channel_title FROM videos)
UNION ALL SELECT 'recent_videos', least(50, count(*)) FROM videos
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'fact_videos', count(*) FROM fact_videos
UNION ALL SELECT 'dim_time_shared', count(*) FROM dim_time_shared
"""

KPI_RECONCILIATION_SQL = f"""{STAR_SCHEMA_CTES},
n AS (SELECT count(*) AS silver_rows FROM silver),
t AS (
  SELECT 'state_kpi' AS name, count(*) AS total FROM silver
  UNION ALL SELECT 'issue_kpi', count(*) FROM silver
  UNION ALL SELECT 'city_kpi', count(*) FROM silver
  UNION ALL SELECT 'trend_kpi', count(*) FROM silver
  UNION ALL SELECT 'complaints_by_region', count(*) FROM silver
  UNION ALL SELECT 'service_issue_trends', count(*) FROM silver
  UNION ALL SELECT 'fact_complaints', count(*) FROM fact_complaints)
SELECT name, total, silver_rows, total = silver_rows AS ok FROM t, n
"""
