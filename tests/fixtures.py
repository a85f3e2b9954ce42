"""Small hand-made inputs (all values are made up for the tests)."""

import json

from complake.schemas import COMPLAINT_FEED, SEARCH_PAGES, VIDEO_HITS

# Twelve landed complaints covering the cleaning rules; made up for the tests.
EDGE_COMPLAINTS = [
    {"id": "1", "ticket_created": "2024-01-05T10:00:00.000Z", "date_created": "2024-01-04T00:00:00.000",
     "issue_type": " phone ", "issue": "Robocalls", "method": "Wired", "city": "los angeles", "state": "ca",
     "zip": "90001", "caller_id_number": "202-555-0100", "location_1": {"latitude": "33.97", "longitude": "-118.24"}},
    {"id": "1", "ticket_created": "2024-01-04T09:00:00.000Z", "issue_type": "TV", "state": "CA"},
    {"id": "2", "ticket_created": "2024-01-06T08:00:00.000Z", "issue_type": "Internet"},
    {"id": "2", "ticket_created": "2024-01-05T23:59:59.000Z", "issue_type": "Internet", "issue": "Speed",
     "method": "Cable", "city": "Springfield", "state": "IL", "zip": "62701"},
    {"id": "3", "ticket_created": "2024-01-31T23:30:00-05:00", "issue_type": "Phone", "issue": "Telemarketing spam",
     "method": "None", "city": "Springfield", "state": "MA", "zip": "01101"},
    {"id": "4", "ticket_created": "not-a-date", "issue_type": "TV", "issue": " None ", "state": "None",
     "location_1": {"latitude": "None", "longitude": "x"}},
    {"id": "5", "ticket_created": "2024-02-29T12:00:00.000Z", "issue_type": "TV", "state": "  "},
    {"id": "6", "ticket_created": "2024-02-29T13:00:00.000Z", "issue_type": "Phone", "city": " ", "state": "TX",
     "zip": "73301"},
    {"id": "7", "ticket_created": "2024-02-29T14:00:00.000Z", "issue_type": "Internet", "city": None, "state": "TX",
     "zip": "73301"},
    {"id": "None", "ticket_created": "2023-12-31T12:00:00.000Z", "issue_type": "TV", "state": "CA"},
    {"issue_type": "Phone", "state": "CA"},
    {"id": "8", "state": "CA"},
]

# Search response pages; made up for the tests.
EDGE_PAGES = [
    ("outage", 1, {"nextPageToken": "p2", "items": [
        {"id": {"videoId": "v1"}, "snippet": {"title": " No signal ", "description": "Day two",
                                               "publishedAt": "2024-01-05T08:00:00Z", "channelTitle": " Net News "}},
        {"id": {}, "snippet": {"title": "No id"}}]}),
    ("outage", 2, {"items": [
        {"id": {"videoId": "v2"}},
        {"id": {"videoId": "v3"}, "snippet": {"title": "Fixed", "publishedAt": "2024-03-01T08:00:00Z",
                                               "channelTitle": "Net News"}}]}),
    ("billing", 1, {"items": [
        {"id": {"videoId": "v1"}, "snippet": {"title": " No signal ", "description": "Day two",
                                               "publishedAt": "2024-01-05T08:00:00Z", "channelTitle": " Net News "}}]}),
    ("roaming", 1, {"items": []}),
]


def complaints(spark, records=EDGE_COMPLAINTS, batch_file="batch_20240301_000000_offset_0.json"):
    lines = [json.dumps({**r, "batch_file": r.get("batch_file", batch_file)}) for r in records]
    return spark.read.schema(COMPLAINT_FEED).json(spark.sparkContext.parallelize(lines, 2))


def pages(spark, rows=EDGE_PAGES, status=200):
    import datetime as dt

    data = [
        (i + 1, term, page_no, None, dt.datetime(2024, 3, 1, 12, 0), status, json.dumps(body))
        for i, (term, page_no, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SEARCH_PAGES)


def hits(spark, rows):
    return spark.createDataFrame(rows, VIDEO_HITS)
