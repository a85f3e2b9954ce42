"""Named jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed tables
(``complaint_feed``, ``video_hits``, ``search_pages``, ``search_terms`` as
Parquet) and returns a DataFrame.  Jobs that must write tables write them
under a fresh run folder in the session's checkpoint location
(:mod:`complake.session`) and return what they wrote, read back.

Jobs whose result is used by several later steps write the cleaned table
once and read it back, which cuts the lineage and lets every consumer scan
pruned Parquet instead of repeating the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complake.operators import (
    approx, campaigns, cleaning, history, metrics, places, quality, search, surges, video, volume, warehouse,
)
from complake.plans import incremental, lake
from complake.schemas import COMPLAINT_FEED, COMPLAINT_RECORD, TABLE_SCHEMAS
from complake.session import remove_run_folder, run_folder
from complake.sources import feed as feeds
from complake.sources import read_table
from complake.sources import search as video_search
from complake.sources.tables import read_gold, read_optional, stream_table, table_path
from complake.streaming import landing

# States the drill-down shows when none are chosen.
DEFAULT_DRILLDOWN_STATES = ["CA", "TX"]


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "complaint_feed")


def _hits(spark: SparkSession, tables: str) -> DataFrame:
    # Landing videos is optional: without it, the video tables have no rows.
    return read_optional(spark, table_path(tables, "video_hits"), TABLE_SCHEMAS["video_hits"])


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.silver_complaints(_feed(spark, tables))


def _videos(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.silver_videos(_hits(spark, tables))


def _stored_silver(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """Write the cleaned complaints once for a multi-step job and read them back."""
    return lake.write_silver_complaints(spark, _feed(spark, tables), f"{run_folder(spark, job)}/silver")


# ---------------------------------------------------------------- row-wise steps on landed rows


def filter_required(spark: SparkSession, tables: str) -> DataFrame:
    """Landed complaints whose raw id, issue_type and state are all present."""
    return cleaning.filter_required(_feed(spark, tables))


def nullify_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """Landed complaints with the placeholder text 'None' turned into NULL."""
    return cleaning.nullify_sentinel(_feed(spark, tables))


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Landed complaints with descriptive text trimmed and upper-cased."""
    feed = _feed(spark, tables)
    return cleaning.normalize_text(feed).select(
        "id", "issue_type", "issue", "method", "city", "state", "zip", "batch_file"
    )


def parse_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket and issue times parsed from text; bad text becomes NULL."""
    feed = _feed(spark, tables)
    return cleaning.parse_timestamps(feed).select("id", "batch_file", "ticket_created", "created_ts", "issue_date")


def extract_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Latitude and longitude read as doubles from the nested location."""
    return cleaning.extract_coordinates(_feed(spark, tables)).select("id", "batch_file", "latitude", "longitude")


def dedup_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """One landed row per raw id, with a repeatable survivor."""
    return cleaning.dedup_by_key(_feed(spark, tables))


def project_with_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """The fields a reviewer reads, N/A where missing."""
    return search.project_with_defaults(_feed(spark, tables))


def quarantine_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows failing the required-field check, with the reason, written beside silver."""
    return lake.write_quarantine(spark, _feed(spark, tables), f"{run_folder(spark, 'quarantine')}/quarantine")


# ---------------------------------------------------------------- feed quality


def bronze_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, placeholder, blank and unparsable values per landed field."""
    return quality.bronze_quality_report(_feed(spark, tables))


def landing_batches(spark: SparkSession, tables: str) -> DataFrame:
    """One summary row per landed complaint file."""
    return quality.landing_batches(_feed(spark, tables))


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Ids delivered more than once and whether the copies agree."""
    return quality.duplicate_deliveries(_feed(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Complaints that first landed more than a week after their ticket was created."""
    return quality.late_arrivals(_feed(spark, tables))


# ---------------------------------------------------------------- cleaned tables


def silver_complaints(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned complaint table, written partitioned by state and read back."""
    return _stored_silver(spark, tables, "silver_complaints")


def silver_complaints_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints with year and month, written in a year/month layout."""
    path = f"{run_folder(spark, 'silver_by_month')}/silver"
    return lake.write_silver_complaints_by_month(spark, _feed(spark, tables), path)


def silver_videos(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned video table, written by year and month and read back."""
    return lake.write_silver_videos(spark, _hits(spark, tables), f"{run_folder(spark, 'silver_videos')}/videos")


def complaint_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each complaint, with the time it was the latest one landed."""
    return history.complaint_history(_feed(spark, tables))


# ---------------------------------------------------------------- complaint summaries


def state_kpi(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per state, largest first."""
    return metrics.state_kpi(_silver(spark, tables))


def issue_kpi(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per issue type, largest first."""
    return metrics.issue_kpi(_silver(spark, tables))


def service_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per issue type, unordered."""
    return metrics.service_distribution(_silver(spark, tables))


def city_kpi(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per city name across states, largest first."""
    return metrics.city_kpi(_silver(spark, tables))


def trend_kpi(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per UTC day of ticket creation, oldest first."""
    return metrics.trend_kpi(_silver(spark, tables))


def complaints_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per (state, city)."""
    return metrics.complaints_by_region(_silver(spark, tables))


def service_issue_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints per issue category and month."""
    return metrics.service_issue_trends(_silver(spark, tables))


def total_complaints(spark: SparkSession, tables: str) -> DataFrame:
    """Headline: the number of cleaned complaints."""
    return metrics.total_complaints(_silver(spark, tables))


def distinct_states(spark: SparkSession, tables: str) -> DataFrame:
    """Headline: the number of distinct states with complaints."""
    return metrics.distinct_states(_silver(spark, tables))


def issue_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each issue type's share of all cleaned complaints."""
    return metrics.issue_share(_silver(spark, tables))


def top_issue(spark: SparkSession, tables: str) -> DataFrame:
    """Headline: the issue type with most cleaned complaints."""
    return metrics.top_issue(_silver(spark, tables))


def dashboard_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers in one row."""
    return metrics.dashboard_summary(_silver(spark, tables))


def top_states(spark: SparkSession, tables: str) -> DataFrame:
    """The ten states with most cleaned complaints."""
    return metrics.top_states(_silver(spark, tables))


def top_cities(spark: SparkSession, tables: str) -> DataFrame:
    """The ten city names with most cleaned complaints."""
    return metrics.top_cities(_silver(spark, tables))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Ten cleaned complaints, first by id."""
    return metrics.preview_rows(_silver(spark, tables))


def state_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Daily complaint counts per state."""
    return metrics.state_trend(_silver(spark, tables))


def filter_by_state(spark: SparkSession, tables: str, states: list[str] | None = None) -> DataFrame:
    """State and city counts for chosen states, reading only their silver folders."""
    states = DEFAULT_DRILLDOWN_STATES if states is None else states
    path = f"{run_folder(spark, 'filter_by_state')}/silver"
    lake.write_silver_complaints(spark, _feed(spark, tables), path)
    chosen = lake.read_silver_complaints(spark, path, states)
    return metrics.complaints_by_region(chosen)


def kpi_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Every summary table and the fact add up to the cleaned complaint count."""
    silver = _stored_silver(spark, tables, "kpi_reconciliation")
    count = metrics.COUNT
    checks = {
        "state_kpi": (metrics.state_kpi(silver), count),
        "issue_kpi": (metrics.issue_kpi(silver), count),
        "city_kpi": (metrics.city_kpi(silver), count),
        "trend_kpi": (metrics.trend_kpi(silver), "daily_complaints"),
        "complaints_by_region": (metrics.complaints_by_region(silver), count),
        "service_issue_trends": (metrics.service_issue_trends(silver), count),
        "fact_complaints": (warehouse.fact_complaints(silver), None),
    }
    return quality.kpi_reconciliation(silver, checks)


def gold_complaint_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Write the four complaint summary tables and report their sizes."""
    root = run_folder(spark, "gold_complaint_kpis")
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    return lake.gold_complaint_kpis(spark, silver, f"{root}/gold")


def dashboard_page(spark: SparkSession, tables: str) -> DataFrame:
    """Every dashboard figure, read from summary tables that are stored first."""
    root = run_folder(spark, "dashboard_page")
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    lake.gold_complaint_kpis(spark, silver, f"{root}/gold")
    return metrics.dashboard_page(read_gold(spark, f"{root}/gold"))


# ---------------------------------------------------------------- search


def keyword_search(spark: SparkSession, tables: str) -> DataFrame:
    """Landed complaints mentioning each search keyword."""
    return search.keyword_search(_feed(spark, tables))


def keyword_report(spark: SparkSession, tables: str) -> DataFrame:
    """Up to five landed complaints per keyword, reviewer fields with N/A."""
    return search.keyword_report(_feed(spark, tables))


# ---------------------------------------------------------------- estimates and callers


def top_callers(spark: SparkSession, tables: str) -> DataFrame:
    """Caller numbers named in the most distinct complaints."""
    return approx.top_callers(_feed(spark, tables))


def approx_top_callers(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter callers from a bounded-memory pass."""
    return approx.approx_top_callers(_feed(spark, tables))


def approx_distinct_callers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct callers per state."""
    return approx.approx_distinct_callers(_feed(spark, tables))


def approx_daily_distinct_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct complaint ids per ticket day."""
    return approx.approx_daily_distinct_ids(_feed(spark, tables))


def approx_landing_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Landing delay percentiles per issue type."""
    return approx.approx_landing_delay_quantiles(_feed(spark, tables))


def approx_distinct_videos_per_term(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct videos per search term."""
    return approx.approx_distinct_videos_per_term(_hits(spark, tables))


# ---------------------------------------------------------------- warehouse


def dim_location(spark: SparkSession, tables: str) -> DataFrame:
    """Location dimension."""
    return warehouse.dim_location(_silver(spark, tables))


def dim_service(spark: SparkSession, tables: str) -> DataFrame:
    """Service dimension."""
    return warehouse.dim_service(_silver(spark, tables))


def dim_time(spark: SparkSession, tables: str) -> DataFrame:
    """Time dimension of complaint days."""
    return warehouse.dim_time(_silver(spark, tables))


def fact_complaints(spark: SparkSession, tables: str) -> DataFrame:
    """Complaint fact over the stored cleaned table, written partitioned by date_id and read back."""
    root = run_folder(spark, "fact_complaints")
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    return lake.write_fact(spark, warehouse.fact_complaints(silver), f"{root}/fact_complaints", warehouse.FACT_COMPLAINTS)


def dim_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Channel dimension."""
    return warehouse.dim_channel(_videos(spark, tables))


def fact_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Video fact over the stored cleaned videos, written partitioned by date_id and read back."""
    root = run_folder(spark, "fact_videos")
    videos = lake.write_silver_videos(spark, _hits(spark, tables), f"{root}/silver_videos")
    return lake.write_fact(spark, warehouse.fact_videos(videos), f"{root}/fact_videos", warehouse.FACT_VIDEOS)


def dim_time_shared(spark: SparkSession, tables: str) -> DataFrame:
    """One time dimension over complaint and video days."""
    return warehouse.dim_time_shared(_silver(spark, tables), _videos(spark, tables))


def unique_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Location and service dimensions reduced to one row per key."""
    silver = _stored_silver(spark, tables, "unique_dimensions")
    return warehouse.unique_dimensions(warehouse.dim_location(silver), warehouse.dim_service(silver))


def dim_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Dimension keys owning several rows, with the facts they would multiply."""
    silver = _stored_silver(spark, tables, "dim_key_collisions")
    videos = _videos(spark, tables)
    return warehouse.dim_key_collisions(
        warehouse.dim_location(silver), warehouse.dim_service(silver), warehouse.dim_channel(videos),
        warehouse.fact_complaints(silver), warehouse.fact_videos(videos),
    )


def _stored_star(spark: SparkSession, tables: str, job: str) -> tuple[DataFrame, ...]:
    """The complaint fact with its stored dimensions: location, service, time, and the unique ones.

    Spark knows the size of a stored dimension, so it broadcasts a small one instead of
    shuffling the fact to meet it.
    """
    root = run_folder(spark, job)
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    loc, svc, day = (lake.store(spark, getattr(warehouse, name)(silver), f"{root}/{name}")
                     for name in ("dim_location", "dim_service", "dim_time"))
    unique = lake.store(spark, warehouse.unique_dimensions(loc, svc), f"{root}/unique_dimensions")
    return warehouse.fact_complaints(silver), loc, svc, day, unique


def fact_key_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Fact keys resolve in their dimensions; join fan-out with plain and unique dimensions."""
    return warehouse.fact_key_integrity(*_stored_star(spark, tables, "fact_key_integrity"))


def fact_with_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Each fact row with its location, service and date attributes."""
    fact, _, _, day, unique = _stored_star(spark, tables, "fact_with_dimensions")
    return warehouse.fact_with_dimensions(fact, unique, day)


def monthly_state_star(spark: SparkSession, tables: str) -> DataFrame:
    """Complaints per state and month through the star schema."""
    fact, _, _, day, unique = _stored_star(spark, tables, "monthly_state_star")
    return warehouse.monthly_state_star(fact, unique, day)


def complaint_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Write the complaint star schema and report table sizes."""
    root = run_folder(spark, "complaint_star_schema")
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    return lake.complaint_star_schema(spark, silver, f"{root}/warehouse")


# ---------------------------------------------------------------- videos


def video_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned videos per query and month."""
    return metrics.video_trends(_videos(spark, tables))


def video_top_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Channels ranked by cleaned videos."""
    return metrics.video_top_channels(_videos(spark, tables))


def recent_videos(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty most recently published videos."""
    return metrics.recent_videos(_videos(spark, tables))


def video_term_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Videos landed under more than one search term."""
    return video.video_term_overlap(_hits(spark, tables))


def term_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Yield of each configured search term."""
    return video.term_coverage(read_table(spark, tables, "search_terms"), _hits(spark, tables))


def search_fetch_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily crawl health per search term."""
    return video.search_fetch_stats(read_table(spark, tables, "search_pages"))


def complaints_vs_videos_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly complaints beside monthly video mentions."""
    return metrics.complaints_vs_videos_monthly(_silver(spark, tables), _videos(spark, tables))


def gold_video_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Write the three video summary tables and report their sizes."""
    root = run_folder(spark, "gold_video_kpis")
    videos = lake.write_silver_videos(spark, _hits(spark, tables), f"{root}/silver_videos")
    return lake.gold_video_kpis(spark, videos, f"{root}/gold")


def video_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Write the channel dimension, video fact and shared time dimension."""
    root = run_folder(spark, "video_star_schema")
    silver = lake.write_silver_complaints(spark, _feed(spark, tables), f"{root}/silver")
    videos = lake.write_silver_videos(spark, _hits(spark, tables), f"{root}/silver_videos")
    return lake.video_star_schema(spark, videos, silver, f"{root}/warehouse")


def refresh_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild every cleaned, summary and warehouse table in one run."""
    return lake.refresh_lake(spark, _feed(spark, tables), _hits(spark, tables), run_folder(spark, "refresh_lake"))


# ---------------------------------------------------------------- incremental


def complaint_upsert(spark: SparkSession, tables: str, cut: int | None = None) -> DataFrame:
    """Build silver from the earlier landed files, then merge the later ones into it."""
    first, later = incremental.split_by_offset(_feed(spark, tables), cut)
    store = incremental.Store(run_folder(spark, "complaint_upsert"))
    incremental.build_store(spark, first, store)
    incremental.merge_rows(spark, later, store)
    return incremental.read_cleaned(spark, store)


def complaint_store_compaction(spark: SparkSession, tables: str, cut: int | None = None, merges: int = 3) -> DataFrame:
    """Merge the later landed files in several steps, then keep a compact copy of the store alone."""
    first, later = incremental.split_by_offset(_feed(spark, tables), cut)
    grown = incremental.Store(run_folder(spark, "complaint_store"))
    incremental.build_store(spark, first, grown)
    part = F.pmod(F.xxhash64("batch_file"), F.lit(merges))
    for step in range(merges):
        incremental.merge_rows(spark, later.where(part == step), grown)
    compact = incremental.Store(run_folder(spark, "complaint_store_compaction"))
    incremental.compact_store(spark, grown, compact)
    remove_run_folder(spark, grown.root)
    return incremental.read_cleaned(spark, compact)


def warehouse_incremental(spark: SparkSession, tables: str, cut: int | None = None) -> DataFrame:
    """Build the star schema from the earlier files, then apply the later ones to it."""
    first, later = incremental.split_by_offset(_feed(spark, tables), cut)
    root = run_folder(spark, "warehouse_incremental")
    store = incremental.Store(f"{root}/store")
    star = incremental.StarStore(f"{root}/warehouse")
    incremental.build_star(spark, incremental.build_store(spark, first, store), star)
    incremental.merge_rows(spark, later, store, before_publish=lambda changes, cleaned: incremental.apply_to_star(spark, changes, star, cleaned))
    return incremental.star_sizes(spark, star)


# ---------------------------------------------------------------- landing


def land_video_search(spark: SparkSession, tables: str) -> DataFrame:
    """Landed video records from the raw search responses, appended as JSON Lines for this run."""
    bronze = f"{run_folder(spark, 'land_video_search')}/bronze"
    return lake.land_search_items(spark, read_table(spark, tables, "search_pages"), bronze)


def videos_from_search_responses(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned video table, built from the records landed out of raw search responses."""
    root = run_folder(spark, "videos_from_search_responses")
    lake.land_search_items(spark, read_table(spark, tables, "search_pages"), f"{root}/bronze")
    return lake.videos_from_bronze(spark, f"{root}/bronze", f"{root}/videos")


# ---------------------------------------------------------------- patterns in time and place


def robocall_campaigns(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of complaints about one caller number without two days of silence."""
    return campaigns.robocall_campaigns(_feed(spark, tables))


def callers_in_any_span(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct callers over every 28 days, answered from stored daily summaries."""
    path = f"{run_folder(spark, 'callers_in_any_span')}/daily"
    approx.daily_caller_summaries(_feed(spark, tables)).write.parquet(path)
    return approx.callers_in_spans(spark.read.schema("day date, callers binary").parquet(path))


def unusual_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a state's complaint volume was far from that of the four weeks before."""
    return volume.unusual_days(_silver(spark, tables))


def complaint_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Daily complaints of each state for the next four weeks, with a test on the last four."""
    return volume.complaint_forecast(_silver(spark, tables))


def repair_missing_places(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned complaints with missing states and cities filled by postal code."""
    path = f"{run_folder(spark, 'repair_missing_places')}/cleaned"
    cleaned = places.clean_without_state(_feed(spark, tables))
    cleaned.write.parquet(path)
    return places.repair_missing_places(spark.read.schema(cleaned.schema).parquet(path))


def city_name_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Rare city names that are one letter away from a common one in the same state."""
    return places.city_name_corrections(_silver(spark, tables))


def complaint_surge_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Likely outages: surges joined across neighbouring areas and consecutive days.

    The surges and each pass of joining them are stored, so that later passes repeat no earlier work.
    """
    folder = run_folder(spark, "complaint_surge_areas")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    spots = stored(surges.surges(_silver(spark, tables)), "surges")
    links = stored(surges.neighbours(spots), "links")
    labels, turn, changed = spots.select("spot", F.col("spot").alias("first")), 0, True
    while changed:
        turn += 1
        further = stored(surges.shorten(labels, links), f"labels-{turn}")
        changed = not further.join(labels, ["spot", "first"], "left_anti").isEmpty()
        labels = further
    return surges.events(labels.join(spots, "spot"))


# ---------------------------------------------------------------- landing


def _land(spark: SparkSession, tables: str, root: str) -> str:
    """Land the complaint feed as JSON files; returns their folder."""
    feeds.land_table(_feed(spark, tables), f"{root}/bronze", f"{root}/numbered", COMPLAINT_RECORD)
    return f"{root}/bronze"


def land_complaint_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The complaint feed landed as JSON files, each record with its run and the offset of its page."""
    bronze = _land(spark, tables, run_folder(spark, "land_complaint_feed"))
    landed = read_optional(spark, bronze, feeds.landed_schema(COMPLAINT_RECORD), "json")
    return landed.select(*COMPLAINT_RECORD.fieldNames(), "run_id", "page_offset")


def silver_from_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned complaint table built from landed JSON files alone."""
    root = run_folder(spark, "silver_from_landed_files")
    return lake.silver_from_bronze(spark, _land(spark, tables, root), f"{root}/silver")


def feed_end_offset(spark: SparkSession, tables: str) -> DataFrame:
    """How many records and pages the complaint feed has, found by asking for single offsets."""
    numbered = feeds.number_records(_feed(spark, tables), f"{run_folder(spark, 'feed_end_offset')}/numbered")
    end = feeds.probe_end(lambda offset: not numbered.where(F.col("position") == offset).isEmpty())
    return feeds.page_plan(spark, 0, end).agg(
        F.coalesce(F.sum("limit"), F.lit(0)).cast("bigint").alias("records"), F.count(F.lit(1)).alias("pages"))


def resume_complaint_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The complaint feed landed as a stream that can stop and go on at any time."""
    root = run_folder(spark, "resume_complaint_ingest")
    records = stream_table(spark, tables, "complaint_feed")
    feeds.start_resumable_landing(spark, records, f"{root}/bronze", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(COMPLAINT_FEED).json(f"{root}/bronze")


def streaming_late_counts_by_landing_day(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts of landed records, complaints and late ones for each landing day."""
    root = run_folder(spark, "streaming_late_counts")
    records = stream_table(spark, tables, "complaint_feed")
    landing.start_late_counts(records, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return landing.late_counts(spark, f"{root}/counts")


def crawl_video_search(spark: SparkSession, tables: str) -> DataFrame:
    """The response pages of every active search term, following the token in each page to the next."""
    terms = read_table(spark, tables, "search_terms").where(F.col("active"))
    return video_search.follow_recorded_pages(terms, read_table(spark, tables, "search_pages"))
