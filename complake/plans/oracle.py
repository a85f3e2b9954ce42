"""Result SQL for DuckDB, by job name.

Each statement runs over the landed tables registered as DuckDB views under
their own names (complaint_feed, video_hits, search_pages, search_terms)
and states exactly what the job of the same name returns.  Jobs whose
result is an estimate, or is defined by a run over a remote service, have
no entry; their tests check bounds and round trips instead.
"""

from complake.operators import (
    campaigns, cleaning, history, metrics, quality, search, surges, video, volume, warehouse,
)
from complake.plans import lake
from complake.streaming import landing

ORACLE_SQL: dict[str, str] = {
    "filter_required": cleaning.FILTER_REQUIRED_SQL,
    "nullify_sentinel": cleaning.NULLIFY_SENTINEL_SQL,
    "normalize_text": cleaning.NORMALIZE_TEXT_SQL,
    "parse_timestamps": cleaning.PARSE_TIMESTAMPS_SQL,
    "extract_coordinates": cleaning.EXTRACT_COORDINATES_SQL,
    "dedup_by_key": cleaning.DEDUP_BY_KEY_SQL,
    "quarantine_rejects": cleaning.QUARANTINE_REJECTS_SQL,
    "silver_complaints": cleaning.SILVER_COMPLAINTS_SQL,
    "complaint_upsert": cleaning.SILVER_COMPLAINTS_SQL,
    "complaint_store_compaction": cleaning.SILVER_COMPLAINTS_SQL,
    "complaint_history": history.COMPLAINT_HISTORY_SQL,
    "silver_complaints_by_month": cleaning.SILVER_COMPLAINTS_BY_MONTH_SQL,
    "silver_videos": cleaning.SILVER_VIDEOS_SQL,
    "land_video_search": cleaning.LAND_VIDEO_SEARCH_SQL,
    "videos_from_search_responses": cleaning.VIDEOS_FROM_SEARCH_RESPONSES_SQL,
    "project_with_defaults": search.PROJECT_WITH_DEFAULTS_SQL,
    "keyword_search": search.KEYWORD_SEARCH_SQL,
    "keyword_report": search.KEYWORD_REPORT_SQL,
    "bronze_quality_report": quality.BRONZE_QUALITY_REPORT_SQL,
    "landing_batches": quality.LANDING_BATCHES_SQL,
    "duplicate_deliveries": quality.DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": quality.LATE_ARRIVALS_SQL,
    "state_kpi": metrics.STATE_KPI_SQL,
    "issue_kpi": metrics.ISSUE_KPI_SQL,
    "service_distribution": metrics.SERVICE_DISTRIBUTION_SQL,
    "city_kpi": metrics.CITY_KPI_SQL,
    "trend_kpi": metrics.TREND_KPI_SQL,
    "complaints_by_region": metrics.COMPLAINTS_BY_REGION_SQL,
    "service_issue_trends": metrics.SERVICE_ISSUE_TRENDS_SQL,
    "state_trend": metrics.STATE_TREND_SQL,
    "filter_by_state": metrics.FILTER_BY_STATE_SQL,
    "total_complaints": metrics.TOTAL_COMPLAINTS_SQL,
    "distinct_states": metrics.DISTINCT_STATES_SQL,
    "issue_share": metrics.ISSUE_SHARE_SQL,
    "top_issue": metrics.TOP_ISSUE_SQL,
    "dashboard_summary": metrics.DASHBOARD_SUMMARY_SQL,
    "top_states": metrics.TOP_STATES_SQL,
    "top_cities": metrics.TOP_CITIES_SQL,
    "preview_rows": metrics.PREVIEW_ROWS_SQL,
    "video_trends": metrics.VIDEO_TRENDS_SQL,
    "video_top_channels": metrics.VIDEO_TOP_CHANNELS_SQL,
    "recent_videos": metrics.RECENT_VIDEOS_SQL,
    "complaints_vs_videos_monthly": metrics.COMPLAINTS_VS_VIDEOS_MONTHLY_SQL,
    "robocall_campaigns": campaigns.ROBOCALL_CAMPAIGNS_SQL,
    "unusual_days": volume.UNUSUAL_DAYS_SQL,
    "complaint_surge_areas": surges.COMPLAINT_SURGE_AREAS_SQL,
    "video_term_overlap": video.VIDEO_TERM_OVERLAP_SQL,
    "term_coverage": video.TERM_COVERAGE_SQL,
    "search_fetch_stats": video.SEARCH_FETCH_STATS_SQL,
    "dim_location": warehouse.DIM_LOCATION_SQL,
    "dim_service": warehouse.DIM_SERVICE_SQL,
    "dim_time": warehouse.DIM_TIME_SQL,
    "fact_complaints": warehouse.FACT_COMPLAINTS_SQL,
    "dim_channel": warehouse.DIM_CHANNEL_SQL,
    "fact_videos": warehouse.FACT_VIDEOS_SQL,
    "dim_time_shared": warehouse.DIM_TIME_SHARED_SQL,
    "unique_dimensions": warehouse.UNIQUE_DIMENSIONS_SQL,
    "dim_key_collisions": warehouse.DIM_KEY_COLLISIONS_SQL,
    "fact_key_integrity": warehouse.FACT_KEY_INTEGRITY_SQL,
    "fact_with_dimensions": warehouse.FACT_WITH_DIMENSIONS_SQL,
    "monthly_state_star": warehouse.MONTHLY_STATE_STAR_SQL,
    "warehouse_incremental": lake.COMPLAINT_STAR_SCHEMA_SQL,
    "gold_complaint_kpis": lake.GOLD_COMPLAINT_KPIS_SQL,
    "complaint_star_schema": lake.COMPLAINT_STAR_SCHEMA_SQL,
    "gold_video_kpis": lake.GOLD_VIDEO_KPIS_SQL,
    "video_star_schema": lake.VIDEO_STAR_SCHEMA_SQL,
    "silver_from_landed_files": cleaning.SILVER_COMPLAINTS_SQL,
    "streaming_late_counts_by_landing_day": landing.LATE_COUNTS_SQL,
    "refresh_lake": lake.REFRESH_LAKE_SQL,
    "kpi_reconciliation": lake.KPI_RECONCILIATION_SQL,
}
