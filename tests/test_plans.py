"""Plans stay in the JVM and read only what they need."""

import pytest

from complake.plans import jobs

# Jobs that return a plan without writing tables first; every one should be pure JVM work.
JVM_JOBS = [
    "filter_required", "nullify_sentinel", "normalize_text", "parse_timestamps", "extract_coordinates",
    "dedup_by_key", "project_with_defaults", "bronze_quality_report", "landing_batches", "duplicate_deliveries",
    "late_arrivals", "state_kpi", "issue_kpi", "service_distribution", "city_kpi", "trend_kpi",
    "complaints_by_region", "service_issue_trends", "total_complaints", "distinct_states", "issue_share",
    "top_issue", "dashboard_summary", "top_states", "top_cities", "preview_rows", "state_trend",
    "keyword_search", "keyword_report", "top_callers", "approx_distinct_callers", "approx_daily_distinct_ids",
    "approx_landing_delay_quantiles", "approx_distinct_videos_per_term", "dim_location", "dim_service",
    "dim_time", "dim_channel", "dim_time_shared", "video_trends", "video_top_channels", "recent_videos",
    "video_term_overlap", "term_coverage", "search_fetch_stats", "complaints_vs_videos_monthly",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"


@pytest.mark.parametrize(
    "name, columns",
    [
        ("landing_batches", {"id", "ticket_created", "batch_file"}),
        ("late_arrivals", {"id", "ticket_created", "batch_file"}),
        ("approx_landing_delay_quantiles", {"ticket_created", "issue_type", "batch_file"}),
        ("approx_distinct_videos_per_term", {"video_id", "search_term"}),
    ],
)
def test_scans_read_only_needed_columns(spark, data_dir, name, columns):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.removeprefix("struct<").removesuffix(">").split(",")}
        assert read <= columns, f"{name} reads {read - columns} it does not need"


def test_required_field_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.filter_required(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert pushed and all(f"IsNotNull({c})" in pushed[0] for c in ("id", "issue_type", "state"))
