"""Written tables have the promised layouts, and plans read only what they need."""

import glob
import os
import shutil

import pytest

from pyspark.sql import functions as F

from complake.operators import cleaning, metrics
from complake.plans import jobs, lake
from complake.sinks import write_by_date_id
from complake.sources import MissingTableError, read_gold, read_table
from tests import fixtures


def test_silver_state_folders_follow_the_input(spark, scratch):
    feed = fixtures.complaints(spark)
    path = f"{scratch}/silver"
    lake.write_silver_complaints(spark, feed, path)
    assert os.path.isdir(f"{path}/state=IL")
    lake.write_silver_complaints(spark, feed.where(F.col("state") != "IL"), path)
    assert not os.path.isdir(f"{path}/state=IL")


def test_month_layout_caps_files(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.01", "complaint_feed")
    path = f"{scratch}/by_month"
    back = lake.write_silver_complaints_by_month(spark, feed, path)
    months = [d for d in glob.glob(f"{path}/year=*/month=*")]
    assert months
    assert max(len(glob.glob(f"{m}/*.parquet")) for m in months) <= lake.COMPLAINT_FILES_PER_MONTH
    assert back.count() == cleaning.silver_complaints(feed).count()


def test_state_drilldown_prunes_partitions(spark, scratch):
    path = f"{scratch}/silver"
    lake.write_silver_complaints(spark, fixtures.complaints(spark), path)
    chosen = lake.read_silver_complaints(spark, path, ["CA", "TX"])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [state" in plan and "IN (CA,TX)" in plan
    assert {r["state"] for r in chosen.collect()} == {"CA", "TX"}


def test_cleaning_plan_has_no_python(spark):
    plan = cleaning.silver_complaints(fixtures.complaints(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_refresh_is_repeatable_and_tolerates_missing_videos(spark, scratch):
    feed = fixtures.complaints(spark)
    first = {r[0]: r[1] for r in lake.refresh_lake(spark, feed, None, f"{scratch}/lake").collect()}
    again = {r[0]: r[1] for r in lake.refresh_lake(spark, feed, None, f"{scratch}/lake").collect()}
    assert first == again
    assert first["silver_complaints"] == 8 and first["fact_complaints"] == 8
    assert first["silver_videos"] == 0 and first["recent_videos"] == 0


def test_gold_tables_are_single_sorted_files(spark, scratch):
    silver = cleaning.silver_complaints(fixtures.complaints(spark))
    lake.gold_complaint_kpis(spark, silver, f"{scratch}/gold").collect()
    for name in ("state_kpi", "issue_kpi", "city_kpi", "trend_kpi"):
        assert len(glob.glob(f"{scratch}/gold/{name}/*.parquet")) == 1
    states = [r["state"] for r in spark.read.parquet(f"{scratch}/gold/state_kpi").collect()]
    assert states == ["CA", "TX", None, "IL", "MA"]


def test_gold_round_trip_and_dashboard_from_summaries(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "complaint_feed")
    silver = cleaning.silver_complaints(feed)
    lake.gold_complaint_kpis(spark, silver, f"{scratch}/gold").collect()
    gold = read_gold(spark, f"{scratch}/gold")
    assert set(gold) == {"state_kpi", "issue_kpi", "city_kpi", "trend_kpi"}
    for name, fresh in {
        "state_kpi": metrics.state_kpi(silver), "issue_kpi": metrics.issue_kpi(silver),
        "city_kpi": metrics.city_kpi(silver), "trend_kpi": metrics.trend_kpi(silver),
    }.items():
        assert gold[name].columns == fresh.columns
        assert sorted(gold[name].collect(), key=str) == sorted(fresh.collect(), key=str)
    from_gold = metrics.dashboard_numbers(gold["state_kpi"], gold["issue_kpi"]).collect()
    assert from_gold == metrics.dashboard_summary(silver).collect()


def test_gold_reader_names_a_missing_table(spark, scratch):
    silver = cleaning.silver_complaints(fixtures.complaints(spark))
    lake.gold_complaint_kpis(spark, silver, f"{scratch}/gold").collect()
    shutil.rmtree(f"{scratch}/gold/city_kpi")
    with pytest.raises(MissingTableError, match="city_kpi"):
        read_gold(spark, f"{scratch}/gold")


def test_day_writer_splits_a_hot_day_and_keeps_every_row(spark, scratch):
    rows = [(i, 20240101) for i in range(4000)] + [(i, 20240102) for i in range(4000, 4100)] + [
        (i, None) for i in range(4100, 4150)
    ]
    df = spark.createDataFrame(rows, "n int, date_id int").repartition(8)
    write_by_date_id(df, f"{scratch}/fact")
    files = {d: len(glob.glob(f"{scratch}/fact/date_id={d}/*.parquet")) for d in ("20240101", "20240102")}
    assert files["20240101"] >= 4 and files["20240102"] <= 2
    back = spark.read.parquet(f"{scratch}/fact").collect()
    assert sorted((r["n"], r["date_id"]) for r in back) == sorted(rows, key=lambda r: r[0])


def test_refresh_without_video_input_builds_the_complaint_tables(spark, data_dir, scratch):
    """The registered jobs run on a folder that never received videos."""
    os.makedirs(f"{scratch}/tables")
    os.symlink(f"{data_dir}/sf0.001/complaint_feed.parquet", f"{scratch}/tables/complaint_feed.parquet")
    sizes = {r[0]: r[1] for r in jobs.refresh_lake(spark, f"{scratch}/tables").collect()}
    assert any(n > 0 for n in sizes.values())
    assert jobs.silver_videos(spark, f"{scratch}/tables").count() == 0
    jobs.gold_video_kpis(spark, f"{scratch}/tables").collect()
