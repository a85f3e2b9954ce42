"""Bronze to silver: validation, deduplication, typing and normalization.

Order matters and follows the rules of the landed data: the required-field
check runs on raw values, deduplication uses the raw (untrimmed) id, and only
then does the placeholder text ``None`` become NULL and text get normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.functions import (
    clean_text,
    nullify,
    parse_decimal,
    parse_iso_timestamp,
    sort_key,
    utc_date,
)
from complake.functions.ordering import first_by_columns
from complake.functions.text import clean_text_sql, nullify_sql, parse_decimal_sql
from complake.functions.timestamps import parse_iso_timestamp_sql
from complake.schemas import (
    COMPLAINT_DESCRIPTIVE_COLUMNS,
    COMPLAINT_FEED_COLUMNS,
    COMPLAINT_TEXT_COLUMNS,
    SEARCH_RESPONSE,
    SILVER_COMPLAINTS_COLUMNS,
    SILVER_VIDEOS_COLUMNS,
    VIDEO_HITS_COLUMNS,
)

REQUIRED_COMPLAINT_FIELDS = ("id", "issue_type", "state")


def filter_required(df: DataFrame, cols: tuple[str, ...] = REQUIRED_COMPLAINT_FIELDS) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL (raw check: 'None' and blanks pass)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def quarantine_rejects(df: DataFrame, cols: tuple[str, ...] = REQUIRED_COMPLAINT_FIELDS) -> DataFrame:
    """The rows :func:`filter_required` drops, each with the first missing field as ``reason``."""
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def nullify_sentinel(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact text 'None' becomes NULL in the top-level text columns; structs untouched."""
    cols = COMPLAINT_TEXT_COLUMNS if cols is None else cols
    return df.withColumns({c: nullify(F.col(c)) for c in cols if c in df.columns})


def normalize_text(df: DataFrame, cols: list[str] = COMPLAINT_DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Trim spaces and upper-case the descriptive columns; ids and postal codes are left alone."""
    return df.withColumns({c: clean_text(F.col(c)) for c in cols})


def parse_timestamps(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add parsed timestamp columns: ``{new_column: text_column}``."""
    mapping = mapping or {"created_ts": "ticket_created", "issue_date": "date_created"}
    return df.withColumns({new: parse_iso_timestamp(F.col(src)) for new, src in mapping.items()})


def extract_coordinates(df: DataFrame, struct_col: str = "location_1") -> DataFrame:
    """Add latitude/longitude doubles read from the nested location; no range check."""
    loc = F.col(struct_col)
    return df.withColumns(
        {
            "latitude": parse_decimal(loc.getField("latitude")),
            "longitude": parse_decimal(loc.getField("longitude")),
        }
    )


_CREATED_US = "_created_us"


def with_survivor_time(df: DataFrame) -> DataFrame:
    """Landed rows plus the parsed ticket time in microseconds, computed once per row."""
    return df.select(
        *COMPLAINT_FEED_COLUMNS,
        F.unix_micros(parse_iso_timestamp(F.col("ticket_created"))).alias(_CREATED_US),
    )


def dedup_by_key(df: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One landed row per raw id (exact text; all NULL ids form one group), survivor unchanged.

    The survivor has the latest parsed ticket_created (unparsable last), then
    is smallest in the other columns in table order, NULL last.
    """
    timed = with_survivor_time(df)
    others = [c for c in COMPLAINT_FEED_COLUMNS if c not in keys]
    leading = sort_key(F.col(_CREATED_US), descending=True)
    return first_by_columns(timed, list(keys), leading, others).select(*COMPLAINT_FEED_COLUMNS)


def typed_values() -> list[Column]:
    """The cleaned columns of a landed complaint: placeholder to NULL, parsed, normalized."""
    n = {c: nullify(F.col(c)) for c in COMPLAINT_TEXT_COLUMNS}
    state = clean_text(n["state"])
    return [
        n["id"].alias("complaint_id"),
        parse_iso_timestamp(n["ticket_created"]).alias("created_ts"),
        parse_iso_timestamp(n["date_created"]).alias("issue_date"),
        clean_text(n["issue_type"]).alias("issue_type"),
        clean_text(n["issue"]).alias("issue"),
        clean_text(n["method"]).alias("method"),
        clean_text(n["city"]).alias("city"),
        F.nullif(state, F.lit("")).alias("state"),
        n["zip"].alias("zip"),
        parse_decimal(F.col("location_1.latitude")).alias("latitude"),
        parse_decimal(F.col("location_1.longitude")).alias("longitude"),
    ]


def type_complaints(df: DataFrame, *others: str) -> DataFrame:
    """Deduplicated rows in the cleaned layout, with ``others`` of their columns."""
    return df.select(*typed_values(), *others)


def silver_complaints(feed: DataFrame) -> DataFrame:
    """The cleaned complaint table: one typed, normalized row per surviving raw id.

    Each task keeps the best row of every id before the one shuffle on id.
    """
    return type_complaints(dedup_by_key(filter_required(feed))).select(*SILVER_COMPLAINTS_COLUMNS)


# ---------------------------------------------------------------- videos


def dedup_videos(hits: DataFrame) -> DataFrame:
    """One landed hit per non-NULL video id: the one crediting the smallest normalized query.

    Ties on the query go to the hit smallest in the other columns, NULL last.
    """
    kept = hits.select(*VIDEO_HITS_COLUMNS).where(F.col("video_id").isNotNull())
    others = [c for c in VIDEO_HITS_COLUMNS if c != "video_id"]
    leading = sort_key(clean_text(F.col("search_term")))
    return first_by_columns(kept, ["video_id"], leading, others).select(*VIDEO_HITS_COLUMNS)


def silver_videos(hits: DataFrame) -> DataFrame:
    """One typed row per video id, credited to its smallest normalized search query."""
    return type_videos(dedup_videos(hits))


def type_videos(best: DataFrame, *others: str) -> DataFrame:
    """Trim, parse and project surviving hits to the cleaned video layout, with ``others`` of their columns."""
    published = parse_iso_timestamp(F.col("published_time"))
    day = utc_date(published)
    return best.select(
        "video_id",
        F.trim("title").alias("title"),
        F.trim("description").alias("description"),
        published.alias("published_at"),
        F.trim("channel").alias("channel_title"),
        clean_text(F.col("search_term")).alias("query"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        *others,
    ).select(*SILVER_VIDEOS_COLUMNS, *others)


def flatten_search_items(pages: DataFrame) -> DataFrame:
    """One landed video record per item of each successful search response page.

    Failed attempts (status other than 200, NULL body, error objects) and
    bodies that are not JSON contribute nothing.  Text is kept raw.
    """
    parsed = pages.where(F.col("http_status") == 200).select(
        "fetch_id", "search_term", F.from_json("body", SEARCH_RESPONSE).getField("items").alias("items")
    )
    item = F.col("item")
    return parsed.select("fetch_id", "search_term", F.explode("items").alias("item")).select(
        "fetch_id",
        item.getField("id").getField("videoId").alias("video_id"),
        item.getField("snippet").getField("title").alias("title"),
        item.getField("snippet").getField("description").alias("description"),
        item.getField("snippet").getField("publishedAt").alias("published_time"),
        item.getField("snippet").getField("channelTitle").alias("channel"),
        "search_term",
    )


# ---------------------------------------------------------------- result SQL (DuckDB)
# Each constant states a job's result over the landed tables registered as
# views under their own names; the tests compare the jobs with them.

def _feed_order_sql(first: str) -> str:
    """ORDER BY text: ``first`` then the other landed columns ascending, NULL last."""
    others = [c for c in COMPLAINT_FEED_COLUMNS if c not in ("id",)]
    parts = [first]
    for c in others:
        if c == "location_1":
            parts += [
                "location_1 IS NULL",
                "location_1.latitude ASC NULLS LAST",
                "location_1.longitude ASC NULLS LAST",
            ]
        else:
            parts.append(f"{c} ASC NULLS LAST")
    return ", ".join(parts)


SURVIVOR_ORDER_SQL = _feed_order_sql(f"{parse_iso_timestamp_sql('ticket_created')} DESC NULLS LAST")
_FEED_COLS_SQL = ", ".join(COMPLAINT_FEED_COLUMNS)

FILTER_REQUIRED_SQL = (
    "SELECT * FROM complaint_feed WHERE id IS NOT NULL AND issue_type IS NOT NULL AND state IS NOT NULL"
)

QUARANTINE_REJECTS_SQL = f"""
SELECT {_FEED_COLS_SQL},
  CASE WHEN id IS NULL THEN 'id' WHEN issue_type IS NULL THEN 'issue_type' ELSE 'state' END AS reason
FROM complaint_feed WHERE id IS NULL OR issue_type IS NULL OR state IS NULL
"""

NULLIFY_SENTINEL_SQL = "SELECT " + ", ".join(
    f"{nullify_sql(c)} AS {c}" if c in COMPLAINT_TEXT_COLUMNS else c for c in COMPLAINT_FEED_COLUMNS
) + " FROM complaint_feed"

NORMALIZE_TEXT_SQL = (
    "SELECT id, "
    + ", ".join(f"{clean_text_sql(c)} AS {c}" for c in ["issue_type", "issue", "method", "city", "state"])
    + ", zip, batch_file FROM complaint_feed"
)

PARSE_TIMESTAMPS_SQL = f"""
SELECT id, batch_file, ticket_created,
  {parse_iso_timestamp_sql('ticket_created')} AS created_ts,
  {parse_iso_timestamp_sql('date_created')} AS issue_date
FROM complaint_feed
"""

EXTRACT_COORDINATES_SQL = f"""
SELECT id, batch_file,
  {parse_decimal_sql('location_1.latitude')} AS latitude,
  {parse_decimal_sql('location_1.longitude')} AS longitude
FROM complaint_feed
"""

DEDUP_BY_KEY_SQL = f"""
SELECT {_FEED_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn FROM complaint_feed
) WHERE rn = 1
"""

# The cleaned values of a landed row.
TYPED_VALUES_SQL = f"""
  {nullify_sql('id')} AS complaint_id,
  {parse_iso_timestamp_sql(nullify_sql('ticket_created'))} AS created_ts,
  {parse_iso_timestamp_sql(nullify_sql('date_created'))} AS issue_date,
  {clean_text_sql(nullify_sql('issue_type'))} AS issue_type,
  {clean_text_sql(nullify_sql('issue'))} AS issue,
  {clean_text_sql(nullify_sql('method'))} AS method,
  {clean_text_sql(nullify_sql('city'))} AS city,
  nullif({clean_text_sql(nullify_sql('state'))}, '') AS state,
  {nullify_sql('zip')} AS zip,
  {parse_decimal_sql('location_1.latitude')} AS latitude,
  {parse_decimal_sql('location_1.longitude')} AS longitude
"""

# The cleaned complaints, as a query other result SQL builds on.
SILVER_COMPLAINTS_SQL = f"""
SELECT {TYPED_VALUES_SQL}
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
  FROM ({FILTER_REQUIRED_SQL})
) WHERE rn = 1
"""

SILVER_COMPLAINTS_BY_MONTH_SQL = f"""
SELECT *, CAST(year(created_ts) AS INTEGER) AS year, CAST(month(created_ts) AS INTEGER) AS month
FROM ({SILVER_COMPLAINTS_SQL})
"""

# The cleaned videos, as a query other result SQL builds on.
SILVER_VIDEOS_SQL = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id ORDER BY {clean_text_sql('search_term')} ASC NULLS LAST,
        title ASC NULLS LAST, description ASC NULLS LAST, published_time ASC NULLS LAST,
        channel ASC NULLS LAST, search_term ASC NULLS LAST, run_file ASC NULLS LAST) AS rn
    FROM video_hits WHERE video_id IS NOT NULL
  ) WHERE rn = 1
), typed AS (
  SELECT video_id, trim(title, ' ') AS title, trim(description, ' ') AS description,
    {parse_iso_timestamp_sql('published_time')} AS published_at,
    trim(channel, ' ') AS channel_title, {clean_text_sql('search_term')} AS query
  FROM best
)
SELECT *, CAST(year(published_at) AS INTEGER) AS year, CAST(month(published_at) AS INTEGER) AS month
FROM typed
"""

# Landed video records from the successful search response pages.
LAND_VIDEO_SEARCH_SQL = """
WITH ok AS (
  SELECT fetch_id, search_term,
    from_json(json_extract(body, '$.items'),
      '[{"id": {"videoId": "VARCHAR"}, "snippet": {"title": "VARCHAR", "description": "VARCHAR",
         "publishedAt": "VARCHAR", "channelTitle": "VARCHAR"}}]') AS items
  FROM search_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
)
SELECT fetch_id, it.id.videoId AS video_id, it.snippet.title AS title,
  it.snippet.description AS description, it.snippet.publishedAt AS published_time,
  it.snippet.channelTitle AS channel, search_term
FROM ok, unnest(items) AS t(it)
"""

# The cleaned videos of the records found in search responses, which name no run.
VIDEOS_FROM_SEARCH_RESPONSES_SQL = (
    f"WITH video_hits AS (SELECT *, CAST(NULL AS VARCHAR) AS run_file FROM ({LAND_VIDEO_SEARCH_SQL})) "
    f"SELECT * FROM ({SILVER_VIDEOS_SQL})"
)
