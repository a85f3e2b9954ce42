"""Campaigns, spans of callers, forecasts and unusual days: the laws that no single table shows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from complake.operators import campaigns, surges, volume
from complake.schemas import COMPLAINT_FEED

MIDNIGHT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """Made-up complaints ``(id, hours after midnight, caller)``."""
    names = COMPLAINT_FEED.fieldNames()
    values = [dict(id=i, ticket_created=(MIDNIGHT + dt.timedelta(hours=h)).isoformat(), caller_id_number=c, state=f" s{i} ",
                   issue_type="Phone", batch_file="batch_20240601_000000_offset_0.json") for i, h, c in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], COMPLAINT_FEED)


def complaints(spark, counts):
    """Made-up cleaned complaints: ``counts[state]`` has one number for each day."""
    rows = [(s, MIDNIGHT + dt.timedelta(days=d), int(n)) for s, own in counts.items() for d, n in enumerate(own) if n]
    table = spark.createDataFrame(rows, "state string, created_ts timestamp, n int")
    return table.select("state", "created_ts", F.explode(F.array_repeat(F.lit(1), F.col("n"))))


def test_a_silence_as_long_as_the_gap_ends_a_campaign(spark):
    rows = [("1", 0, "202-555-0100"), ("2", 47.99, "(202) 555 0100"), ("2", 47.99, "(202) 555 0100"), ("3", 95.98, "12025550100"),
            ("4", 143.98, "2025550100"), ("5", 500, "2025550100"), ("6", 0, "2025550199"), ("7", 0, "none")]
    found = campaigns.robocall_campaigns(landed(spark, rows), min_complaints=1).orderBy("caller", "started_at").collect()
    assert [(r.caller[-3:], r.complaints, r.states) for r in found] == [("100", 3, 3), ("100", 1, 1), ("100", 1, 1), ("199", 1, 1)]
    assert [r.complaints for r in campaigns.robocall_campaigns(landed(spark, rows)).collect()] == [3]


def test_forecast_repeats_an_exact_week(spark):
    weeks = {"A": [5, 0, 9, 2, 2, 7, 40] * 60, "B": [1, 0, 0, 0, 0, 0, 0] * 60}
    for r in volume.complaint_forecast(complaints(spark, weeks)).collect():
        day = (r.date - MIDNIGHT.date()).days
        assert abs(r.predicted - weeks[r.state][day % 7]) <= 0.1 * max(weeks[r.state])
        assert r.actual == (weeks[r.state][day % 7] if day < 420 else None)


def test_forecast_is_about_as_good_as_the_mean_where_weeks_are_chance(spark):
    random = np.random.default_rng(8)
    counts = {s: random.poisson(m, 500) for s, m in (("A", 9), ("B", 2), ("C", 0.1))}
    counts["D"] = np.append(np.zeros(490), random.poisson(5, 10))
    rows = [r for r in volume.complaint_forecast(complaints(spark, counts)).collect() if r.actual is not None]
    assert len(rows) == 4 * 28
    by_mean = sum((r.actual - counts[r.state][-56:-28].mean()) ** 2 for r in rows)
    assert sum((r.actual - r.predicted) ** 2 for r in rows) <= 1.05 * by_mean


def test_unusual_days_include_silent_ones_and_never_change(spark):
    counts = {"A": [10] * 30 + [50] + [10] * 5 + [0, 10], "B": [0] * 20 + [3] * 18}
    found = volume.unusual_days(complaints(spark, counts)).orderBy("date").collect()
    assert [((r.date - MIDNIGHT.date()).days, r.complaints, r.expected, r.spread) for r in found] == [(30, 50, 10, 0), (36, 0, 10, 0)]
    earlier = volume.unusual_days(complaints(spark, {s: c[:33] for s, c in counts.items()})).collect()
    assert earlier == found[:1]


def test_surges_meet_at_corners_of_cells_and_days(spark):
    rows = [(MIDNIGHT + dt.timedelta(days=d), lat, lon) for d, lat, lon, n in (
        (0, 10.1, 20.1, 3), (1, 10.6, 20.6, 4), (3, 10.6, 20.6, 5), (1, 50.0, 20.0, 3), (2, 0.0, 0.0, 9), (2, 95.0, 0.0, 9)) for _ in range(n)]
    table = spark.createDataFrame(rows, "created_ts timestamp, latitude double, longitude double")
    spots = surges.surges(table.union(table.where("latitude = 10.1").withColumn("created_ts", F.col("created_ts") + F.expr("INTERVAL 9 DAYS")).limit(1)))
    links = surges.neighbours(spots)
    assert {(str(r.spot.day)[-2:], r.spot.cell_row, r.n) for r in spots.collect()} == {("01", 20, 3), ("02", 100, 3)}
    assert links.count() == 2
