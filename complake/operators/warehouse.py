"""Star schema: hash-keyed dimensions, facts, and checks on key integrity.

Facts get their keys by hashing their own columns, so building a fact needs
no lookup join.  Dimensions are distinct on all their columns; because NULL
and empty text hash alike, one key can own several rows, which the unique
dimensions and the collision report deal with.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complake.functions import first_by_columns, hash_key, utc_date, yyyymmdd
from complake.functions.keys import hash_key_sql, yyyymmdd_sql
from complake.operators.cleaning import SILVER_COMPLAINTS_SQL, SILVER_VIDEOS_SQL

FACT_COMPLAINTS = T.StructType(
    [
        T.StructField("complaint_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)
FACT_VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

LOCATION_FIELDS = ["state", "city", "zip"]
SERVICE_FIELDS = ["issue_type", "method"]


def calendar(day_col: str = "date") -> list:
    """date_id, date, year, month, day columns for a DateType column."""
    day = F.col(day_col)
    return [
        yyyymmdd(day).alias("date_id"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    ]


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct (state, city, zip) with location_id; hashing happens after the distinct."""
    return silver.select(*LOCATION_FIELDS).distinct().select(
        hash_key(*LOCATION_FIELDS).alias("location_id"), *LOCATION_FIELDS
    )


def dim_service(silver: DataFrame) -> DataFrame:
    """Distinct (issue_type, method) with service_id."""
    return silver.select(*SERVICE_FIELDS).distinct().select(
        hash_key(*SERVICE_FIELDS).alias("service_id"), *SERVICE_FIELDS
    )


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per UTC day with complaints, plus an all-NULL row for unparsed times."""
    days = silver.select(utc_date(F.col("created_ts")).alias("date")).distinct()
    return days.select(*calendar())


def dim_time_shared(silver: DataFrame, videos: DataFrame) -> DataFrame:
    """One time dimension over the days of both complaint and video facts."""
    days = (
        silver.select(utc_date(F.col("created_ts")).alias("date"))
        .unionByName(videos.select(utc_date(F.col("published_at")).alias("date")))
        .distinct()
    )
    return days.select(*calendar())


def fact_complaints(silver: DataFrame) -> DataFrame:
    """One row per cleaned complaint with location, service and date keys; no measure."""
    return silver.select(
        "complaint_id",
        hash_key(*LOCATION_FIELDS).alias("location_id"),
        hash_key(*SERVICE_FIELDS).alias("service_id"),
        yyyymmdd(utc_date(F.col("created_ts"))).alias("date_id"),
        "created_ts",
    )


def dim_channel(videos: DataFrame) -> DataFrame:
    """Distinct channel titles keyed by the MD5 of the title."""
    return videos.select("channel_title").distinct().select(
        hash_key("channel_title").alias("channel_id"), "channel_title"
    )


def fact_videos(videos: DataFrame) -> DataFrame:
    """One row per cleaned video with its channel and publish-day keys."""
    return videos.select(
        "video_id",
        hash_key("channel_title").alias("channel_id"),
        yyyymmdd(utc_date(F.col("published_at"))).alias("date_id"),
        "published_at",
    )


def unique_key(dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key: the row smallest in its attributes (in order, NULL last)."""
    return first_by_columns(dim, [key], [], attributes)


def unique_dimensions(dim_loc: DataFrame, dim_svc: DataFrame) -> DataFrame:
    """Location and service dimensions reduced to one row per key, stacked.

    Columns: dimension, key_value, a1, a2, a3 (state, city, zip or
    issue_type, method, NULL).
    """
    loc = unique_key(dim_loc, "location_id", LOCATION_FIELDS).select(
        F.lit("dim_location").alias("dimension"),
        F.col("location_id").alias("key_value"),
        F.col("state").alias("a1"), F.col("city").alias("a2"), F.col("zip").alias("a3"),
    )
    svc = unique_key(dim_svc, "service_id", SERVICE_FIELDS).select(
        F.lit("dim_service").alias("dimension"),
        F.col("service_id").alias("key_value"),
        F.col("issue_type").alias("a1"), F.col("method").alias("a2"),
        F.lit(None).cast("string").alias("a3"),
    )
    return loc.unionByName(svc)


def _key_multiplicity(dim: DataFrame, key: str) -> DataFrame:
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def dim_key_collisions(
    dim_loc: DataFrame, dim_svc: DataFrame, dim_chan: DataFrame,
    fact_c: DataFrame, fact_v: DataFrame,
) -> DataFrame:
    """Dimension keys that own two or more rows, with the number of facts carrying them.

    Facts are first reduced to per-key counts (map-side partial aggregation),
    so the join only sees one row per key on each side.
    """
    def collisions(name: str, dim: DataFrame, key: str, fact: DataFrame) -> DataFrame:
        owners = _key_multiplicity(dim, key).where(F.col("rows") >= 2)
        facts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
        joined = owners.join(facts, owners[key].eqNullSafe(facts[key]), "left")
        return joined.select(
            F.lit(name).alias("dimension"),
            owners[key].alias("key_value"),
            F.col("rows").alias("row_count"),
            F.coalesce(F.col("facts"), F.lit(0)).alias("facts"),
        )

    return (
        collisions("dim_location", dim_loc, "location_id", fact_c)
        .unionByName(collisions("dim_service", dim_svc, "service_id", fact_c))
        .unionByName(collisions("dim_channel", dim_chan, "channel_id", fact_v))
    )


def fact_key_integrity(
    fact: DataFrame, dim_loc: DataFrame, dim_svc: DataFrame, dim_t: DataFrame, unique: DataFrame
) -> DataFrame:
    """Missing keys and join fan-out of the complaint fact, without materializing the join.

    The fact is first reduced to counts per (location_id, service_id,
    date_id); each dimension to row counts per key.  Joined row counts are
    then sums of products of multiplicities, so a key owning many rows never
    multiplies rows in a shuffle.
    """
    triples = fact.groupBy("location_id", "service_id", "date_id").agg(F.count(F.lit(1)).alias("n"))

    def attach(df: DataFrame, mult: DataFrame, key: str, out: str) -> DataFrame:
        m = mult.select(F.col(key).alias(f"_{out}_key"), F.col("rows").alias(out))
        return df.join(m, df[key].eqNullSafe(m[f"_{out}_key"]), "left").drop(f"_{out}_key")

    uniq_loc = unique.where(F.col("dimension") == "dim_location").select(
        F.col("key_value").alias("location_id"), F.lit(1).alias("rows")
    )
    uniq_svc = unique.where(F.col("dimension") == "dim_service").select(
        F.col("key_value").alias("service_id"), F.lit(1).alias("rows")
    )
    t = attach(triples, _key_multiplicity(dim_loc, "location_id"), "location_id", "m_loc")
    t = attach(t, _key_multiplicity(dim_svc, "service_id"), "service_id", "m_svc")
    t = attach(t, _key_multiplicity(dim_t, "date_id"), "date_id", "m_time")
    t = attach(t, uniq_loc, "location_id", "u_loc")
    t = attach(t, uniq_svc, "service_id", "u_svc")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    n = F.col("n")
    return t.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("m_loc").isNull(), n)), F.lit(0)).cast("bigint").alias("missing_location"),
        F.coalesce(F.sum(F.when(F.col("m_svc").isNull(), n)), F.lit(0)).cast("bigint").alias("missing_service"),
        F.coalesce(F.sum(F.when(F.col("m_time").isNull(), n)), F.lit(0)).cast("bigint").alias("missing_date"),
        F.coalesce(F.sum(n * z("m_loc") * z("m_svc") * z("m_time")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(n * z("u_loc") * z("u_svc") * z("m_time")), F.lit(0)).cast("bigint").alias("unique_joined_rows"),
    )


def fact_with_dimensions(fact: DataFrame, unique: DataFrame, dim_t: DataFrame) -> DataFrame:
    """Each fact row with its location, service and date attributes (null-safe joins).

    Joins go to the unique dimensions, so no fact row is lost or multiplied.
    Spark's adaptive execution broadcasts a dimension when its measured size
    is small and falls back to a sort-merge join otherwise.
    """
    loc = unique.where(F.col("dimension") == "dim_location").select(
        F.col("key_value").alias("_loc"), F.col("a1").alias("state"),
        F.col("a2").alias("city"), F.col("a3").alias("zip"),
    )
    svc = unique.where(F.col("dimension") == "dim_service").select(
        F.col("key_value").alias("_svc"), F.col("a1").alias("issue_type"), F.col("a2").alias("method")
    )
    tm = dim_t.select(F.col("date_id").alias("_date_id"), "date")
    j = fact.join(loc, fact["location_id"].eqNullSafe(loc["_loc"]), "left")
    j = j.join(svc, j["service_id"].eqNullSafe(svc["_svc"]), "left")
    j = j.join(tm, j["date_id"].eqNullSafe(tm["_date_id"]), "left")
    return j.select("complaint_id", "state", "city", "zip", "issue_type", "method", "date", "created_ts")


def monthly_state_star(fact: DataFrame, unique: DataFrame, dim_t: DataFrame) -> DataFrame:
    """Complaints per (state, year, month) through the fact and its dimensions.

    The fact is pre-aggregated per (location_id, date_id) before joining, so
    the joins see one row per key pair instead of one per complaint.
    """
    per_key = fact.groupBy("location_id", "date_id").agg(F.count(F.lit(1)).alias("n"))
    loc = unique.where(F.col("dimension") == "dim_location").select(
        F.col("key_value").alias("_loc"), F.col("a1").alias("state")
    )
    tm = dim_t.select(F.col("date_id").alias("_date_id"), "year", "month")
    j = per_key.join(loc, per_key["location_id"].eqNullSafe(loc["_loc"]), "left")
    j = j.join(tm, j["date_id"].eqNullSafe(tm["_date_id"]), "left")
    return j.groupBy("state", "year", "month").agg(F.sum("n").cast("bigint").alias("total_complaints"))


# ---------------------------------------------------------------- result SQL (DuckDB)

_LOC_KEY = hash_key_sql("state", "city", "zip")
_SVC_KEY = hash_key_sql("issue_type", "method")
_CHAN_KEY = hash_key_sql("channel_title")
_CAL = (
    f"{yyyymmdd_sql('date')} AS date_id, date, CAST(year(date) AS INTEGER) AS year, "
    "CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day"
)

# Shared building blocks: the cleaned tables and every warehouse table.
STAR_SCHEMA_CTES = f"""WITH silver AS ({SILVER_COMPLAINTS_SQL}),
videos AS ({SILVER_VIDEOS_SQL}),
dim_location AS (SELECT {_LOC_KEY} AS location_id, state, city, zip
                 FROM (SELECT DISTINCT state, city, zip FROM silver)),
dim_service AS (SELECT {_SVC_KEY} AS service_id, issue_type, method
                FROM (SELECT DISTINCT issue_type, method FROM silver)),
dim_time AS (SELECT {_CAL} FROM (SELECT DISTINCT CAST(created_ts AS DATE) AS date FROM silver)),
fact_complaints AS (SELECT complaint_id, {_LOC_KEY} AS location_id, {_SVC_KEY} AS service_id,
                    {yyyymmdd_sql('CAST(created_ts AS DATE)')} AS date_id, created_ts FROM silver),
dim_channel AS (SELECT {_CHAN_KEY} AS channel_id, channel_title
                FROM (SELECT DISTINCT channel_title FROM videos)),
fact_videos AS (SELECT video_id, {_CHAN_KEY} AS channel_id,
                {yyyymmdd_sql('CAST(published_at AS DATE)')} AS date_id, published_at FROM videos),
dim_time_shared AS (SELECT {_CAL} FROM (
    SELECT CAST(created_ts AS DATE) AS date FROM silver
    UNION SELECT CAST(published_at AS DATE) FROM videos)),
unique_dimensions AS (
  SELECT 'dim_location' AS dimension, location_id AS key_value, state AS a1, city AS a2, zip AS a3 FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
      ORDER BY state ASC NULLS LAST, city ASC NULLS LAST, zip ASC NULLS LAST) AS rn FROM dim_location)
  WHERE rn = 1
  UNION ALL
  SELECT 'dim_service', service_id, issue_type, method, CAST(NULL AS VARCHAR) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_id
      ORDER BY issue_type ASC NULLS LAST, method ASC NULLS LAST) AS rn FROM dim_service)
  WHERE rn = 1)
"""

DIM_LOCATION_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_location"
DIM_SERVICE_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_service"
DIM_TIME_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_time"
FACT_COMPLAINTS_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM fact_complaints"
DIM_CHANNEL_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_channel"
FACT_VIDEOS_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM fact_videos"
DIM_TIME_SHARED_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_time_shared"
UNIQUE_DIMENSIONS_SQL = f"{STAR_SCHEMA_CTES} SELECT * FROM unique_dimensions"

DIM_KEY_COLLISIONS_SQL = f"""{STAR_SCHEMA_CTES},
owners AS (
  SELECT 'dim_location' AS dimension, location_id AS key_value, count(*) AS row_count
  FROM dim_location GROUP BY ALL HAVING count(*) >= 2
  UNION ALL SELECT 'dim_service', service_id, count(*) FROM dim_service GROUP BY ALL HAVING count(*) >= 2
  UNION ALL SELECT 'dim_channel', channel_id, count(*) FROM dim_channel GROUP BY ALL HAVING count(*) >= 2),
facts AS (
  SELECT 'dim_location' AS dimension, location_id AS key_value, count(*) AS facts FROM fact_complaints GROUP BY ALL
  UNION ALL SELECT 'dim_service', service_id, count(*) FROM fact_complaints GROUP BY ALL
  UNION ALL SELECT 'dim_channel', channel_id, count(*) FROM fact_videos GROUP BY ALL)
SELECT o.dimension, o.key_value, o.row_count, coalesce(f.facts, 0) AS facts
FROM owners o LEFT JOIN facts f ON o.dimension = f.dimension AND o.key_value IS NOT DISTINCT FROM f.key_value
"""

FACT_KEY_INTEGRITY_SQL = f"""{STAR_SCHEMA_CTES},
uloc AS (SELECT key_value, a1 AS state FROM unique_dimensions WHERE dimension = 'dim_location'),
usvc AS (SELECT key_value FROM unique_dimensions WHERE dimension = 'dim_service')
SELECT
  (SELECT count(*) FROM fact_complaints) AS fact_rows,
  (SELECT count(*) FROM fact_complaints f WHERE NOT EXISTS (
     SELECT 1 FROM dim_location d WHERE d.location_id IS NOT DISTINCT FROM f.location_id)) AS missing_location,
  (SELECT count(*) FROM fact_complaints f WHERE NOT EXISTS (
     SELECT 1 FROM dim_service d WHERE d.service_id IS NOT DISTINCT FROM f.service_id)) AS missing_service,
  (SELECT count(*) FROM fact_complaints f WHERE NOT EXISTS (
     SELECT 1 FROM dim_time d WHERE d.date_id IS NOT DISTINCT FROM f.date_id)) AS missing_date,
  (SELECT count(*) FROM fact_complaints f
     JOIN dim_location l ON l.location_id IS NOT DISTINCT FROM f.location_id
     JOIN dim_service s ON s.service_id IS NOT DISTINCT FROM f.service_id
     JOIN dim_time t ON t.date_id IS NOT DISTINCT FROM f.date_id) AS joined_rows,
  (SELECT count(*) FROM fact_complaints f
     JOIN uloc l ON l.key_value IS NOT DISTINCT FROM f.location_id
     JOIN usvc s ON s.key_value IS NOT DISTINCT FROM f.service_id
     JOIN dim_time t ON t.date_id IS NOT DISTINCT FROM f.date_id) AS unique_joined_rows
"""

FACT_WITH_DIMENSIONS_SQL = f"""{STAR_SCHEMA_CTES}
SELECT f.complaint_id, l.a1 AS state, l.a2 AS city, l.a3 AS zip, s.a1 AS issue_type, s.a2 AS method,
  t.date, f.created_ts
FROM fact_complaints f
LEFT JOIN (SELECT * FROM unique_dimensions WHERE dimension = 'dim_location') l
  ON l.key_value IS NOT DISTINCT FROM f.location_id
LEFT JOIN (SELECT * FROM unique_dimensions WHERE dimension = 'dim_service') s
  ON s.key_value IS NOT DISTINCT FROM f.service_id
LEFT JOIN dim_time t ON t.date_id IS NOT DISTINCT FROM f.date_id
"""

MONTHLY_STATE_STAR_SQL = f"""{STAR_SCHEMA_CTES}
SELECT l.a1 AS state, t.year, t.month, count(*) AS total_complaints
FROM fact_complaints f
LEFT JOIN (SELECT * FROM unique_dimensions WHERE dimension = 'dim_location') l
  ON l.key_value IS NOT DISTINCT FROM f.location_id
LEFT JOIN dim_time t ON t.date_id IS NOT DISTINCT FROM f.date_id
GROUP BY ALL
"""
