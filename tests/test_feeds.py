"""Paged feed landing, end probing, the resumable stream and the search crawl."""

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import types as T

from complake.sources import search
from complake.sources.tables import read_bronze_json

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


class ListFeed:
    """An in-memory feed of made-up records; ``broken`` names a file whose presence fails offset 1000."""

    def __init__(self, size: int, broken: str | None = None, flaky: int = 0):
        self.size, self.broken, self.flaky, self.calls = size, broken, flaky, 0

    def page(self, offset, limit):
        self.calls += 1
        if self.broken and os.path.exists(self.broken) and offset <= 1000 < offset + max(limit, 1):
            raise ConnectionError("service unavailable")
        if self.flaky and offset == 1000 and limit > 1:
            self.flaky -= 1
            raise TimeoutError("slow page")
        return [{"id": str(i), "n": i} for i in range(offset, min(offset + limit, self.size))]


class PagedSearch:
    """A made-up search service: each term offers ``pages`` pages; terms in ``down`` always fail."""

    def __init__(self, pages: int, down=()):
        self.pages, self.down = pages, set(down)

    def search(self, term, page_token, max_results, region, language):
        if term in self.down:
            raise ConnectionError("quota exceeded")
        n = int(page_token or 0)
        body = {"items": [{"id": {"videoId": f"{term}-{n}-{i}"}} for i in range(2)]}
        if n + 1 < self.pages:
            body["nextPageToken"] = str(n + 1)
        return body


def terms(spark, names):
    return spark.createDataFrame(
        [(t, "US", "en", 50, 5) for t in names], "term string, region_code string, language string, "
        "max_results int, max_pages int"
    )


class ShortFeed(ListFeed):
    """Serves at most 400 records for each request, and fails from ``broken_from`` on while the file ``broken`` exists."""

    broken_from = 1 << 60

    def page(self, offset, limit):
        if self.broken and os.path.exists(self.broken) and limit > 1 and offset >= self.broken_from:
            raise ConnectionError("service unavailable")
        return [{"id": str(i), "n": i} for i in range(offset, min(offset + min(limit, 400), self.size))]


def test_recorded_pages_are_followed_by_their_tokens(spark):
    # Made-up responses: a retried page, an older crawl, a page that always failed, a term never searched.
    def page(items, following=None):
        return '{"items": [%s]%s}' % (items, f', "nextPageToken": "{following}"' if following else "")

    responses = [(1, "a", None, 200, page(1, "x")), (2, "a", None, 200, page(2, "t1")), (3, "a", "t1", 503, None), (4, "a", "t1", 200, page(3, "t2")),
                 (5, "a", "t2", 200, page(4)), (6, "b", None, 200, page(5, "u1")), (7, "b", "u1", 403, '{"error": 1}'), (8, "a", "x", 200, page(6))]
    table = spark.createDataFrame(responses, "fetch_id long, search_term string, page_token string, http_status int, body string")
    found = search.follow_recorded_pages(terms(spark, ["a", "b", "c"]), table)
    rows = sorted((r.search_term, r.page_no, r.page_token, r.body and r.body[11]) for r in found.collect())
    assert rows == [("a", 1, None, "2"), ("a", 2, "t1", "3"), ("a", 3, "t2", "4"), ("b", 1, None, "5"),
                    *(("b", i, "u1", None) for i in range(2, 6)), *(("c", i, None, None) for i in range(1, 6))]
    assert search.follow_recorded_pages(terms(spark, ["a"]).where("false"), table).count() == 0


def test_lines_stay_in_place_when_a_folder_may_hold_arrays(spark, scratch):
    spark.createDataFrame([("1",)], "id string").write.json(f"{scratch}/bronze")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many files to send their names around
    try:
        read = read_bronze_json(spark, f"{scratch}/bronze", T.StructType([T.StructField("id", T.StringType())]), "any")
        assert "BroadcastHashJoin" in read._jdf.queryExecution().executedPlan().toString()
        assert [r.id for r in read.collect()] == ["1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
