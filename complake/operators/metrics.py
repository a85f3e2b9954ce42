"""Gold summaries and dashboard numbers over the cleaned tables.

Every count is a partial (map-side) aggregate followed by one shuffle on the
group key; headline numbers reuse those aggregates through scalar subqueries
instead of joins, and top-k reports use ``orderBy().limit()`` which Spark
runs as a per-partition top-k (``TakeOrderedAndProject``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complake.functions import utc_date
from complake.operators.cleaning import SILVER_COMPLAINTS_SQL, SILVER_VIDEOS_SQL

COUNT = "total_complaints"


def count_by(df: DataFrame, keys: list[Column | str], name: str = COUNT) -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def largest_first(df: DataFrame, key: str, count: str = COUNT) -> DataFrame:
    """Order by count descending, then key ascending with NULL last."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc_nulls_last())


def state_kpi(silver: DataFrame) -> DataFrame:
    """Complaints per state, largest first."""
    return largest_first(count_by(silver, ["state"]), "state")


def issue_kpi(silver: DataFrame) -> DataFrame:
    """Complaints per issue type (the service family), largest first."""
    return largest_first(count_by(silver, ["issue_type"]), "issue_type")


def service_distribution(silver: DataFrame) -> DataFrame:
    """Complaints per issue type, in no particular order."""
    return count_by(silver, ["issue_type"])


def city_kpi(silver: DataFrame) -> DataFrame:
    """Complaints per city name, namesakes in different states merged, largest first."""
    return largest_first(count_by(silver, ["city"]), "city")


def trend_kpi(silver: DataFrame) -> DataFrame:
    """Complaints per UTC day of ticket creation, oldest first (NULL day first)."""
    daily = count_by(silver, [utc_date(F.col("created_ts")).alias("date")], "daily_complaints")
    return daily.orderBy(F.col("date").asc_nulls_first())


def complaints_by_region(silver: DataFrame) -> DataFrame:
    """Complaints per (state, city)."""
    return count_by(silver, ["state", "city"])


def service_issue_trends(silver: DataFrame) -> DataFrame:
    """Complaints per issue category and UTC month of ticket creation."""
    day = utc_date(F.col("created_ts"))
    return count_by(silver, ["issue", F.year(day).alias("year"), F.month(day).alias("month")])


def state_trend(silver: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Complaints per state and UTC day; an empty or missing list means every state."""
    if states:
        silver = silver.where(F.col("state").isin(list(states)))
    return count_by(silver, ["state", utc_date(F.col("created_ts")).alias("date")], "daily_complaints")


def filter_by_state(region_counts: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Restrict (state, city) counts to the listed states; an empty list keeps all."""
    if not states:
        return region_counts
    return region_counts.where(F.col("state").isin(list(states)))


def total_complaints(silver: DataFrame) -> DataFrame:
    """One row: the number of cleaned complaints (NULL states included)."""
    return silver.agg(F.count(F.lit(1)).alias(COUNT))


def distinct_states(silver: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL states."""
    per_state = count_by(silver, ["state"])
    return per_state.agg(F.count("state").alias("states"))


def top_issue(silver: DataFrame) -> DataFrame:
    """At most one row: the issue type with most complaints (ties to the smallest, NULL last)."""
    return (
        issue_kpi(silver)
        .orderBy(F.col(COUNT).desc(), F.col("issue_type").asc_nulls_last())
        .limit(1)
    )


def issue_share(silver: DataFrame) -> DataFrame:
    """Each issue type's count and its share of all cleaned complaints."""
    kpi = count_by(silver, ["issue_type"])
    total = kpi.agg(F.sum(COUNT)).scalar()
    return kpi.withColumn("share", (F.col(COUNT) / total).cast("double"))


def dashboard_summary(silver: DataFrame) -> DataFrame:
    """One row: total complaints, number of states and the top issue type."""
    return dashboard_numbers(count_by(silver, ["state"]), count_by(silver, ["issue_type"]))


def dashboard_numbers(state_counts: DataFrame, issue_counts: DataFrame) -> DataFrame:
    """The three headline numbers from per-state and per-issue-type counts.

    Takes the summary tables (``state_kpi``, ``issue_kpi``) or the same counts
    computed on the fly.  Both are stacked and reduced by one global
    aggregate, so the three numbers come from a single pass with no join.
    The total includes the NULL state; the state count does not; the top
    issue breaks ties by name, NULL last, and is NULL when there are none.
    """
    by_state = state_counts.select(F.lit(True).alias("is_state"), F.col("state").alias("key"), COUNT)
    by_issue = issue_counts.select(F.lit(False).alias("is_state"), F.col("issue_type").alias("key"), COUNT)
    stacked = by_state.unionByName(by_issue)
    issue_rank = F.when(
        ~F.col("is_state"), F.struct(-F.col(COUNT), F.col("key").isNull(), F.col("key"))
    )
    return stacked.agg(
        F.coalesce(F.sum(F.when(F.col("is_state"), F.col(COUNT))), F.lit(0)).cast("bigint").alias(COUNT),
        F.count(F.when(F.col("is_state"), F.col("key"))).alias("states"),
        F.min_by(F.when(~F.col("is_state"), F.col("key")), issue_rank).alias("top_issue"),
    )


def ranked_top(kpi: DataFrame, key: str, n: int = 10, count: str = COUNT) -> DataFrame:
    """The n largest groups with a 1-based rank (count descending, key ascending, NULL last)."""
    order = [F.col(count).desc(), F.col(key).asc_nulls_last()]
    top = kpi.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *kpi.columns)


def top_states(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n states with most complaints, ranked."""
    return ranked_top(count_by(silver, ["state"]), "state", n)


def top_cities(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n city names with most complaints, ranked."""
    return ranked_top(count_by(silver, ["city"]), "city", n)


def preview_rows(silver: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable n-row sample: the first rows by complaint id (NULL last)."""
    return silver.orderBy(F.col("complaint_id").asc_nulls_last()).limit(n)


def dashboard_page(tables: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the dashboard from the stored summary tables, one row each.

    ``tables`` is what :func:`complake.sources.tables.read_gold` returns.  Rows are ``panel, rank, label,
    value``; ranks follow the count, then the name, and in ``daily_trend`` the day.
    """
    state, issue, city, trend = (tables[t] for t in ("state_kpi", "issue_kpi", "city_kpi", "trend_kpi"))

    def ranked(df: DataFrame, panel: str, name: str, first: int | None = None) -> DataFrame:
        order = Window.orderBy(F.desc("total_complaints"), F.col(name).asc_nulls_last())  # one row per group
        rows = df.select(F.lit(panel).alias("panel"), F.row_number().over(order).alias("rank"),
                         F.col(name).alias("label"), F.col("total_complaints").alias("value"))
        return rows if first is None else rows.where(F.col("rank") <= first)

    def single(panel: str, value: Column) -> DataFrame:
        return state.agg(value.alias("value")).select(
            F.lit(panel).alias("panel"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), "value")

    days = trend.select(
        F.lit("daily_trend").alias("panel"), F.row_number().over(Window.orderBy(F.col("date").asc_nulls_first())).alias("rank"),
        F.date_format("date", "yyyy-MM-dd").alias("label"), F.col("daily_complaints").alias("value"))
    page = single("total_complaints", F.coalesce(F.sum("total_complaints"), F.lit(0)))
    for panel in (single("states", F.count_distinct("state")), ranked(issue, "top_issue", "issue_type", 1),
                  ranked(state, "top_states", "state", 10), ranked(city, "top_cities", "city", 10),
                  ranked(issue, "issue_distribution", "issue_type"), days):
        page = page.unionByName(panel)
    return page


# ---------------------------------------------------------------- videos


def video_trends(videos: DataFrame) -> DataFrame:
    """Cleaned videos per (query, year, month) of publication."""
    return count_by(videos, ["query", "year", "month"], "video_count")


def video_top_channels(videos: DataFrame, n: int | None = None) -> DataFrame:
    """Videos per channel, most active first; ``n`` keeps only the top n."""
    ranked = largest_first(count_by(videos, ["channel_title"], "video_count"), "channel_title", "video_count")
    return ranked.limit(n) if n else ranked


def recent_videos(videos: DataFrame, n: int = 50) -> DataFrame:
    """The n most recently published videos (NULL times last, ties by id)."""
    return (
        videos.orderBy(F.col("published_at").desc_nulls_last(), F.col("video_id").asc_nulls_last())
        .limit(n)
        .select("video_id", "title", "channel_title", "query", "published_at")
    )


def complaints_vs_videos_monthly(silver: DataFrame, videos: DataFrame) -> DataFrame:
    """Monthly complaint counts beside monthly video counts on one calendar.

    Both sides are tagged and stacked, then one aggregate sums them, so a
    month present on only one side gets 0 on the other without an outer join.
    """
    day = utc_date(F.col("created_ts"))
    complaints = silver.select(
        F.year(day).alias("year"), F.month(day).alias("month"),
        F.lit(1).alias("c"), F.lit(0).alias("v"),
    ).where(F.col("year").isNotNull())
    vids = videos.select(
        "year", "month", F.lit(0).alias("c"), F.lit(1).alias("v")
    ).where(F.col("year").isNotNull())
    return complaints.unionByName(vids).groupBy("year", "month").agg(
        F.sum("c").cast("bigint").alias("complaints"), F.sum("v").cast("bigint").alias("videos")
    )


# ---------------------------------------------------------------- result SQL (DuckDB)
_SILVER = f"WITH silver AS ({SILVER_COMPLAINTS_SQL})"
_VIDEOS = f"WITH videos AS ({SILVER_VIDEOS_SQL})"
CLEANED_TABLES_CTES = f"WITH silver AS ({SILVER_COMPLAINTS_SQL}), videos AS ({SILVER_VIDEOS_SQL})"


def _count_sql(keys: str, order: str = "") -> str:
    return f"{_SILVER} SELECT {keys}, count(*) AS total_complaints FROM silver GROUP BY ALL {order}"


STATE_KPI_SQL = _count_sql("state", "ORDER BY total_complaints DESC, state ASC NULLS LAST")
ISSUE_KPI_SQL = _count_sql("issue_type", "ORDER BY total_complaints DESC, issue_type ASC NULLS LAST")
SERVICE_DISTRIBUTION_SQL = _count_sql("issue_type")
CITY_KPI_SQL = _count_sql("city", "ORDER BY total_complaints DESC, city ASC NULLS LAST")
COMPLAINTS_BY_REGION_SQL = _count_sql("state, city")
SERVICE_ISSUE_TRENDS_SQL = _count_sql(
    "issue, CAST(year(created_ts) AS INTEGER) AS year, CAST(month(created_ts) AS INTEGER) AS month"
)
TREND_KPI_SQL = f"""{_SILVER}
SELECT CAST(created_ts AS DATE) AS date, count(*) AS daily_complaints FROM silver
GROUP BY ALL ORDER BY date ASC NULLS FIRST
"""
STATE_TREND_SQL = f"""{_SILVER}
SELECT state, CAST(created_ts AS DATE) AS date, count(*) AS daily_complaints FROM silver GROUP BY ALL
"""
FILTER_BY_STATE_SQL = f"""{_SILVER}
SELECT state, city, count(*) AS total_complaints FROM silver WHERE state IN ('CA', 'TX') GROUP BY ALL
"""
TOTAL_COMPLAINTS_SQL = f"{_SILVER} SELECT count(*) AS total_complaints FROM silver"
DISTINCT_STATES_SQL = f"{_SILVER} SELECT count(DISTINCT state) AS states FROM silver"
ISSUE_SHARE_SQL = f"""{_SILVER}
SELECT issue_type, count(*) AS total_complaints,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM silver) AS share
FROM silver GROUP BY ALL
"""
TOP_ISSUE_SQL = f"""{_SILVER}
SELECT issue_type, count(*) AS total_complaints FROM silver GROUP BY ALL
ORDER BY total_complaints DESC, issue_type ASC NULLS LAST LIMIT 1
"""
DASHBOARD_SUMMARY_SQL = f"""{_SILVER}
SELECT (SELECT count(*) FROM silver) AS total_complaints,
  (SELECT count(DISTINCT state) FROM silver) AS states,
  (SELECT issue_type FROM silver GROUP BY issue_type
   ORDER BY count(*) DESC, issue_type ASC NULLS LAST LIMIT 1) AS top_issue
"""
TOP_STATES_SQL = f"""{_SILVER}
SELECT CAST(row_number() OVER (ORDER BY total_complaints DESC, state ASC NULLS LAST) AS INTEGER) AS rank,
  state, total_complaints
FROM (SELECT state, count(*) AS total_complaints FROM silver GROUP BY ALL)
ORDER BY rank LIMIT 10
"""
TOP_CITIES_SQL = f"""{_SILVER}
SELECT CAST(row_number() OVER (ORDER BY total_complaints DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
  city, total_complaints
FROM (SELECT city, count(*) AS total_complaints FROM silver GROUP BY ALL)
ORDER BY rank LIMIT 10
"""
PREVIEW_ROWS_SQL = f"{_SILVER} SELECT * FROM silver ORDER BY complaint_id ASC NULLS LAST LIMIT 10"

VIDEO_TRENDS_SQL = f"{_VIDEOS} SELECT query, year, month, count(*) AS video_count FROM videos GROUP BY ALL"
VIDEO_TOP_CHANNELS_SQL = f"""{_VIDEOS}
SELECT channel_title, count(*) AS video_count FROM videos GROUP BY ALL
ORDER BY video_count DESC, channel_title ASC NULLS LAST
"""
RECENT_VIDEOS_SQL = f"""{_VIDEOS}
SELECT video_id, title, channel_title, query, published_at FROM videos
ORDER BY published_at DESC NULLS LAST, video_id ASC LIMIT 50
"""
COMPLAINTS_VS_VIDEOS_MONTHLY_SQL = f"""{CLEANED_TABLES_CTES},
c AS (SELECT CAST(year(created_ts) AS INTEGER) AS year, CAST(month(created_ts) AS INTEGER) AS month,
        count(*) AS complaints FROM silver WHERE created_ts IS NOT NULL GROUP BY ALL),
v AS (SELECT year, month, count(*) AS videos FROM videos WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.year, v.year) AS year, coalesce(c.month, v.month) AS month,
  coalesce(complaints, 0) AS complaints, coalesce(videos, 0) AS videos
FROM c FULL OUTER JOIN v ON c.year = v.year AND c.month = v.month
"""
