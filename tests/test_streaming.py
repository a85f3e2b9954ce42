"""Streaming upserts and running counts equal their batch results, across stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from complake.schemas import COMPLAINT_FEED
from complake.streaming import callers, complaints


def stage(feed, folder, files):
    offset = F.regexp_extract("batch_file", r"offset_([0-9]+)", 1).cast("int")
    for i, lo in enumerate(files):
        feed.where(offset == lo).coalesce(1).write.parquet(f"{folder}/file{i}_{lo}")


def drain(spark, landed, store, checkpoint, counts=(), compact_every=10):
    stream = complaints.read_landed_stream(spark, f"{landed}/*", 1)
    complaints.start_silver_upsert(
        spark, stream, store, checkpoint, list(counts), compact_every=compact_every
    ).awaitTermination()


def test_caller_alerts_do_not_depend_on_stops(spark, scratch):
    # Made-up complaints: repeated deliveries, another layout of the number, a late record, another day.
    def record(minute, id, caller="202-555-0100", day="2024-03-01"):
        values = {"id": id, "ticket_created": f"{day}T10:00:00", "caller_id_number": caller,
                  "batch_file": f"batch_20240301_12{minute:02}00_offset_0.json"}
        return tuple(values.get(n) for n in COMPLAINT_FEED.fieldNames())

    rows = [record(0, "1"), record(1, "1"), record(2, "2"), record(2, None), record(3, "3", "(202) 555-0100"), record(4, "4"),
            record(5, "5", day="2024-03-02"), record(5, "6", day="2024-03-02"), record(9, "7", day="2024-03-02"), record(9, "8", "none")]
    results = []
    for name, cuts in (("once", [0, 10]), ("often", [0, 1, 3, 4, 5, 7, 10])):
        root = f"{scratch}/{name}"
        for low, high in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[low:high], COMPLAINT_FEED).write.mode("append").parquet(f"{root}/landed")
            stream = complaints.read_landed_stream(spark, f"{root}/landed", 100)
            callers.start_caller_alerts(stream, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        found = spark.read.parquet(f"{root}/alerts").selectExpr("caller", "string(day)", "date_format(raised_at, 'HH:mm')").collect()
        results.append(sorted(map(tuple, found)))
    assert results[0] == results[1] == [("2025550100", "2024-03-01", "12:03"), ("2025550100", "2024-03-02", "12:09")]


def test_caller_alerts_need_no_python_for_each_caller(spark, scratch):
    spark.createDataFrame([], COMPLAINT_FEED).write.parquet(f"{scratch}/landed")
    stream = complaints.read_landed_stream(spark, f"{scratch}/landed", 100)
    query = callers.start_caller_alerts(stream, f"{scratch}/alerts", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert not query.lastProgress or not query.lastProgress["stateOperators"]
    assert callers.read_alerts(spark, f"{scratch}/alerts").columns == ["caller", "day", "raised_at"]
