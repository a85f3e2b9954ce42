"""Reports over landed video hits and the search crawl that produced them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complake.functions import clean_text, utc_date
from complake.functions.text import clean_text_sql
from complake.schemas import SEARCH_RESPONSE


def video_term_overlap(hits: DataFrame) -> DataFrame:
    """Videos found under two or more normalized terms, and the query that gets the credit."""
    rows = hits.where(F.col("video_id").isNotNull()).select(
        "video_id", "run_file", clean_text(F.col("search_term")).alias("term")
    )
    per_video = rows.groupBy("video_id").agg(
        F.count_distinct("term").alias("terms"),
        F.count_distinct("run_file").alias("runs"),
        F.count(F.lit(1)).alias("hits"),
        F.min("term").alias("credited_query"),
    )
    return per_video.where(F.col("terms") >= 2)


def term_coverage(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Runs, hits and distinct videos per configured term, including terms never searched.

    Hits are reduced to one row per search term before the join, so the join
    only pairs the term table with per-term totals.
    """
    per_term = hits.groupBy("search_term").agg(
        F.count_distinct("run_file").alias("runs"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("video_id").alias("videos"),
        F.min("run_file").alias("first_run"),
        F.max("run_file").alias("last_run"),
    )
    j = terms.join(per_term, terms["term"] == per_term["search_term"], "left")
    return j.select(
        "term_id", "term", "active",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("runs", "hits", "videos")],
        "first_run", "last_run",
    )


def search_fetch_stats(pages: DataFrame) -> DataFrame:
    """Per term and UTC day: attempts, failures, good pages, items and video items."""
    items = F.from_json("body", SEARCH_RESPONSE).getField("items")
    rows = pages.select(
        "search_term",
        utc_date(F.col("fetched_at")).alias("day"),
        (F.col("http_status") != 200).alias("failed"),
        F.when(F.col("http_status") == 200, items).alias("items"),
    )
    ok = F.col("items").isNotNull()
    videos = F.size(F.filter("items", lambda x: x.getField("id").getField("videoId").isNotNull()))
    return rows.groupBy("search_term", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_attempts"),
        F.count(F.when(ok, 1)).alias("ok_pages"),
        F.coalesce(F.sum(F.when(ok, F.size("items"))), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(ok, videos)), F.lit(0)).cast("bigint").alias("video_items"),
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

VIDEO_TERM_OVERLAP_SQL = f"""
SELECT video_id, count(DISTINCT term) AS terms, count(DISTINCT run_file) AS runs, count(*) AS hits,
  min(term) AS credited_query
FROM (SELECT video_id, run_file, {clean_text_sql('search_term')} AS term FROM video_hits
      WHERE video_id IS NOT NULL)
GROUP BY video_id HAVING count(DISTINCT term) >= 2
"""

TERM_COVERAGE_SQL = """
SELECT t.term_id, t.term, t.active, coalesce(h.runs, 0) AS runs, coalesce(h.hits, 0) AS hits,
  coalesce(h.videos, 0) AS videos, h.first_run, h.last_run
FROM search_terms t LEFT JOIN (
  SELECT search_term, count(DISTINCT run_file) AS runs, count(*) AS hits, count(DISTINCT video_id) AS videos,
    min(run_file) AS first_run, max(run_file) AS last_run
  FROM video_hits GROUP BY search_term
) h ON h.search_term = t.term
"""

SEARCH_FETCH_STATS_SQL = """
WITH p AS (
  SELECT search_term, CAST(timezone('UTC', fetched_at) AS DATE) AS day, http_status,
    CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
         THEN from_json(json_extract(body, '$.items'), '[{"id": {"videoId": "VARCHAR"}}]') END AS items
  FROM search_pages
)
SELECT search_term, day, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failed_attempts,
  count(*) FILTER (WHERE items IS NOT NULL) AS ok_pages,
  coalesce(sum(len(items)), 0) AS items,
  coalesce(sum(len(list_filter(items, lambda x: x.id.videoId IS NOT NULL))), 0) AS video_items
FROM p GROUP BY ALL
"""
