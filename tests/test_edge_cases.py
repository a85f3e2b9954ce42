"""Cleaning, summary and warehouse rules on a hand-made landed table."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from complake.operators import cleaning, history, metrics, search, warehouse
from complake.schemas import COMPLAINT_RECORD
from complake.sources.tables import read_bronze_json
from tests import fixtures
from tests.compare import rows_multiset


@pytest.fixture(scope="module")
def feed(spark):
    return fixtures.complaints(spark).cache()


@pytest.fixture(scope="module")
def silver(feed):
    return cleaning.silver_complaints(feed).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_required_fields_are_checked_on_raw_values(feed):
    assert cleaning.filter_required(feed).count() == 9
    rejects = cleaning.quarantine_rejects(feed).collect()
    assert sorted(r["reason"] for r in rejects) == ["id", "issue_type", "state"]


def test_silver_keeps_one_row_per_raw_id(silver):
    ids = sorted(r["complaint_id"] or "" for r in silver.collect())
    assert ids == ["", "1", "2", "3", "4", "5", "6", "7"]


def test_latest_ticket_survives(silver):
    rows = {r["complaint_id"]: r for r in silver.collect()}
    assert rows["1"]["issue_type"] == "PHONE" and rows["1"]["city"] == "LOS ANGELES"
    assert rows["2"]["state"] == "IL"
    assert rows["1"]["latitude"] == pytest.approx(33.97)


def test_placeholder_only_matches_exact_text(silver):
    r = {x["complaint_id"]: x for x in silver.collect()}["4"]
    assert r["issue"] == "NONE"
    assert r["created_ts"] is None and r["state"] is None
    assert r["latitude"] is None and r["longitude"] is None
    assert {x["complaint_id"]: x for x in silver.collect()}["3"]["method"] is None


def test_offsets_are_applied_and_days_are_utc(silver):
    r = {x["complaint_id"]: x for x in silver.collect()}["3"]
    assert r["created_ts"] == dt.datetime(2024, 2, 1, 4, 30)


def test_state_counts_and_ties(silver):
    rows = [(r["state"], r["total_complaints"]) for r in metrics.state_kpi(silver).collect()]
    assert rows == [("CA", 2), ("TX", 2), (None, 2), ("IL", 1), ("MA", 1)]


def test_issue_counts_and_top_issue(silver):
    rows = [(r["issue_type"], r["total_complaints"]) for r in metrics.issue_kpi(silver).collect()]
    assert rows == [("PHONE", 3), ("TV", 3), ("INTERNET", 2)]
    assert metrics.top_issue(silver).collect()[0]["issue_type"] == "PHONE"
    summary = metrics.dashboard_summary(silver).collect()[0]
    assert (summary["total_complaints"], summary["states"], summary["top_issue"]) == (8, 4, "PHONE")


def test_city_names_merge_across_states(silver):
    rows = [(r["city"], r["total_complaints"]) for r in metrics.city_kpi(silver).collect()]
    assert rows == [(None, 4), ("SPRINGFIELD", 2), ("", 1), ("LOS ANGELES", 1)]


def test_daily_trend(silver):
    rows = [(r["date"], r["daily_complaints"]) for r in metrics.trend_kpi(silver).collect()]
    assert rows == [
        (None, 1), (dt.date(2023, 12, 31), 1), (dt.date(2024, 1, 5), 2),
        (dt.date(2024, 2, 1), 1), (dt.date(2024, 2, 29), 3),
    ]


def test_share_sums_to_one(silver):
    shares = [r["share"] for r in metrics.issue_share(silver).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_empty_input_headlines(spark, feed):
    empty = cleaning.silver_complaints(feed.limit(0))
    assert metrics.total_complaints(empty).collect()[0][0] == 0
    assert metrics.distinct_states(empty).collect()[0][0] == 0
    assert metrics.top_issue(empty).count() == 0
    row = metrics.dashboard_summary(empty).collect()[0]
    assert (row["total_complaints"], row["states"], row["top_issue"]) == (0, 0, None)


def test_hash_vectors(spark):
    df = spark.createDataFrame([("CA", "LOS ANGELES", "90001"), (None, None, None)], "state string, city string, zip string")
    keys = [r[0] for r in warehouse.dim_location(df).orderBy(F.col("state").asc_nulls_last()).select("location_id").collect()]
    assert keys == ["da5b16aa340a3fc2da139260211a9b13", "7d010443693eec253a121e2aa2ba177c"]


def test_dimension_sizes_and_key_collisions(silver):
    loc = warehouse.dim_location(silver)
    assert loc.count() == 7 and loc.select("location_id").distinct().count() == 6
    assert warehouse.dim_service(silver).count() == 5
    assert warehouse.dim_time(silver).count() == 5
    fact = warehouse.fact_complaints(silver)
    assert fact.count() == 8
    unique = warehouse.unique_dimensions(loc, warehouse.dim_service(silver))
    integrity = warehouse.fact_key_integrity(
        fact, loc, warehouse.dim_service(silver), warehouse.dim_time(silver), unique
    ).collect()[0]
    assert integrity["missing_location"] == integrity["missing_service"] == integrity["missing_date"] == 0
    assert integrity["joined_rows"] == 10 and integrity["unique_joined_rows"] == 8
    assert warehouse.fact_with_dimensions(fact, unique, warehouse.dim_time(silver)).count() == 8


def test_keyword_search(feed):
    found = {(r["keyword"], r["id"]) for r in search.keyword_search(feed).collect()}
    assert found == {("robocall", "1"), ("telemarketing", "3"), ("spam", "3")}
    report = search.keyword_report(feed).collect()
    assert {(r["keyword"], r["rank"], r["id"]) for r in report} == {
        ("robocall", 1, "1"), ("telemarketing", 1, "3"), ("spam", 1, "3")
    }


def test_video_pages_flatten_and_clean(spark, silver):
    records = cleaning.flatten_search_items(fixtures.pages(spark))
    assert records.count() == 5
    videos = cleaning.silver_videos(records.withColumn("run_file", F.lit("search_run_20240301_120000.json")))
    rows = {r["video_id"]: r for r in videos.collect()}
    assert set(rows) == {"v1", "v2", "v3"}
    assert rows["v1"]["query"] == "BILLING" and rows["v1"]["channel_title"] == "Net News"
    channels = {r["channel_title"]: r["video_count"] for r in metrics.video_top_channels(videos).collect()}
    assert channels == {"Net News": 2, None: 1}
    assert [r["video_id"] for r in metrics.recent_videos(videos).collect()] == ["v3", "v1", "v2"]
    assert warehouse.dim_time_shared(silver, videos).count() == 6


def test_failed_pages_land_nothing(spark):
    assert cleaning.flatten_search_items(fixtures.pages(spark, status=503)).count() == 0


def test_upper_casing_follows_full_unicode_rules_in_both_engines(spark):
    import duckdb

    from complake.functions import clean_text
    from complake.functions.text import clean_text_sql

    # Made-up spellings of one city name, with lower-case and capital sharp s.
    values = ["Straßberg", "STRAẞBERG", " Großfeld  ", "straße ẞ", "émile", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text(df["v"])).collect()]
    assert got == ["STRASSBERG", "STRAẞBERG", "GROSSFELD", "STRASSE ẞ", "ÉMILE", None, ""]
    con = duckdb.connect()
    expected = [con.execute(f"SELECT {clean_text_sql('?')}", [v]).fetchone()[0] for v in values]
    assert got == expected


def test_history_keeps_each_change_once(spark):
    """Landed states A, A, B, A of one complaint give three versions; made up for the test."""
    rows = [{"id": "1", "issue_type": "TV", "state": state, "batch_file": f"batch_202401{day:02}_000000_offset_0.json"}
            for day, state in [(1, "CA"), (2, " ca "), (3, "NV"), (4, "CA")]]
    rows += [rows[0], {**rows[0], "id": "None"}, {**rows[0], "id": None}]
    found = history.complaint_history(fixtures.complaints(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["state"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found] == [
        (1, "CA", 1, 3), (2, "NV", 3, 4), (3, "CA", 4, None)]


def test_both_json_layouts_in_one_folder(spark, scratch):
    feed = fixtures.complaints(spark).drop("batch_file")
    records = [json.loads(r) for r in feed.toJSON().collect()]
    os.makedirs(f"{scratch}/run=a b+c")
    with open(f"{scratch}/run=a b+c/array.json", "w") as f:
        json.dump(records[:5], f, indent=2)
    with open(f"{scratch}/run=a b+c/lines.json", "w") as f:
        f.write("\n".join(json.dumps(r) for r in records[5:]))
    found = read_bronze_json(spark, scratch, COMPLAINT_RECORD, "any")
    assert rows_multiset(found.collect()) == rows_multiset(feed.select(*COMPLAINT_RECORD.fieldNames()).collect())
