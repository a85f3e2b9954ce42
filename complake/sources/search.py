"""Crawling a paged video search service, one task per group of terms.

Within a term the crawl is sequential (each page names the token of the
next), so terms are the unit of parallelism: the term table is spread over
tasks and each task follows tokens for its terms.  Every page slot yields
one row; a slot whose attempts all fail yields a row without a body, and
the next slot asks for the same token again, within the term's page budget.
"""

from __future__ import annotations

import json
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complake.sources.feed import Retry

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRAWL_SCHEMA = "search_term string, page_no int, page_token string, ok boolean, body string"


class SearchTransport(Protocol):
    """One search request; returns the response object or raises."""

    def search(self, term: str, page_token: str | None, max_results: int, region: str, language: str) -> dict[str, Any]: ...


@dataclass(frozen=True)
class HttpSearchTransport:
    """A search service over HTTP returning JSON (videos only, snippet part)."""

    endpoint: str
    api_key: str = field(repr=False)
    timeout: float = 20.0

    def search(self, term, page_token, max_results, region, language):
        params = {
            "part": "snippet", "q": term, "type": "video", "maxResults": max_results,
            "regionCode": region, "relevanceLanguage": language, "key": self.api_key,
        }
        if page_token:
            params["pageToken"] = page_token
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return json.loads(response.read())


def crawl_term(transport: SearchTransport, term: str, max_pages: int, max_results: int,
               region: str, language: str, retry: Retry) -> Iterator[tuple]:
    """Rows (term, page_no, page_token, ok, body) for one term's crawl."""
    token = None
    for page_no in range(1, max_pages + 1):
        body = None
        for attempt in range(retry.attempts):
            try:
                body = transport.search(term, token, max_results, region, language)
                break
            except Exception:  # a failed attempt is retried, then the slot is skipped
                if attempt + 1 < retry.attempts:
                    retry.wait(attempt)
        if body is None:
            yield term, page_no, token, False, None
            continue
        yield term, page_no, token, True, json.dumps(body)
        token = body.get("nextPageToken")
        if not token:
            return


def crawl_terms(terms: DataFrame, transport: SearchTransport, retry: Retry = Retry()) -> DataFrame:
    """Crawl every term of ``terms`` (term, region_code, language, max_results, max_pages)."""

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch.itertuples(index=False):
                rows.extend(crawl_term(transport, t.term, int(t.max_pages), int(t.max_results),
                                       t.region_code, t.language, retry))
            yield pd.DataFrame(rows, columns=["search_term", "page_no", "page_token", "ok", "body"])

    spread = terms.select("term", "region_code", "language", "max_results", "max_pages").repartition("term")
    return spread.mapInPandas(crawl, CRAWL_SCHEMA).withColumn("page_no", F.col("page_no").cast("int"))


def follow_recorded_pages(terms: DataFrame, responses: DataFrame) -> DataFrame:
    """The crawl of :func:`crawl_terms` over responses that are already in a table.

    Every page slot of a term takes the latest successful response to its token, and the next slot the token in
    it.  A slot without one gives a row without a body, and the next slot asks again.
    """
    items, token = F.get_json_object("body", "$.items"), F.get_json_object("body", "$.nextPageToken")
    known = responses.where((F.col("http_status") == 200) & items.startswith("[")).groupBy(
        F.col("search_term").alias("term"), F.coalesce("page_token", F.lit("")).alias("asked")
    ).agg(F.max_by("body", "fetch_id").alias("body"))
    slot = terms.select("term", "max_pages", F.lit("").alias("asked"))
    pages = None
    for page_no in range(1, (terms.agg(F.max("max_pages")).first()[0] or 0) + 1):
        found = slot.where(F.col("max_pages") >= page_no).join(known, ["term", "asked"], "left")
        own = found.select(
            F.col("term").alias("search_term"), F.lit(page_no).alias("page_no"), F.nullif("asked", F.lit("")).alias("page_token"),
            F.col("body").isNotNull().alias("ok"), "body")
        pages = own if pages is None else pages.unionByName(own)
        following = F.when(F.col("body").isNull(), F.col("asked")).otherwise(token)
        slot = found.select("term", "max_pages", following.alias("asked")).where("asked IS NOT NULL")
    return pages if pages is not None else terms.sparkSession.createDataFrame([], CRAWL_SCHEMA)
