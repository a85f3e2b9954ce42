"""Declared schemas of the landed (bronze) and cleaned (silver) tables.

Every read of landed data goes through one of these schemas so that Spark
never has to infer types with an extra pass over the files, and so that a
field absent from every record still resolves to a typed null column.
"""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

# The record fields of one landed complaint, in feed order.
COMPLAINT_RECORD_FIELDS = [
    "id",
    "ticket_created",
    "date_created",
    "issue_type",
    "issue",
    "method",
    "city",
    "state",
    "zip",
    "caller_id_number",
    "location_1",
]

COMPLAINT_RECORD = T.StructType(
    [T.StructField(name, T.StringType()) for name in COMPLAINT_RECORD_FIELDS[:-1]]
    + [T.StructField("location_1", LOCATION)]
)

# A landed complaint row: the record plus the file it arrived in.
COMPLAINT_FEED = T.StructType(
    COMPLAINT_RECORD.fields + [T.StructField("batch_file", T.StringType())]
)
COMPLAINT_FEED_COLUMNS = [f.name for f in COMPLAINT_FEED.fields]

# Top-level text columns of a landed complaint (everything except location_1).
COMPLAINT_TEXT_COLUMNS = [
    f.name for f in COMPLAINT_FEED.fields if isinstance(f.dataType, T.StringType)
]

# Descriptive text normalized by trimming and upper-casing.
COMPLAINT_DESCRIPTIVE_COLUMNS = ["issue_type", "issue", "method", "city", "state"]

SILVER_COMPLAINTS = T.StructType(
    [
        T.StructField("complaint_id", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("issue_date", T.TimestampType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
SILVER_COMPLAINTS_COLUMNS = [f.name for f in SILVER_COMPLAINTS.fields]

# The complaint summary tables, as written by the gold job.
GOLD_COMPLAINT_TABLES = {
    "state_kpi": T.StructType(
        [T.StructField("state", T.StringType()), T.StructField("total_complaints", T.LongType())]
    ),
    "issue_kpi": T.StructType(
        [T.StructField("issue_type", T.StringType()), T.StructField("total_complaints", T.LongType())]
    ),
    "city_kpi": T.StructType(
        [T.StructField("city", T.StringType()), T.StructField("total_complaints", T.LongType())]
    ),
    "trend_kpi": T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("daily_complaints", T.LongType())]
    ),
}

VIDEO_HITS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published_time", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("run_file", T.StringType()),
    ]
)
VIDEO_HITS_COLUMNS = [f.name for f in VIDEO_HITS.fields]

SILVER_VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
SILVER_VIDEOS_COLUMNS = [f.name for f in SILVER_VIDEOS.fields]

SEARCH_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SEARCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("max_pages", T.IntegerType()),
    ]
)

# The part of a search response body that the jobs read.
SEARCH_RESPONSE = T.StructType(
    [
        T.StructField("nextPageToken", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "id",
                            T.StructType(
                                [
                                    T.StructField("kind", T.StringType()),
                                    T.StructField("videoId", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "snippet",
                            T.StructType(
                                [
                                    T.StructField("publishedAt", T.StringType()),
                                    T.StructField("channelTitle", T.StringType()),
                                    T.StructField("title", T.StringType()),
                                    T.StructField("description", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

# Landed video records, as flattened from search responses.
LANDED_VIDEOS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published_time", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("search_term", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "complaint_feed": COMPLAINT_FEED,
    "video_hits": VIDEO_HITS,
    "search_pages": SEARCH_PAGES,
    "search_terms": SEARCH_TERMS,
}
