"""Keyword search over landed complaints and reviewer-facing projections."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complake.schemas import COMPLAINT_FEED_COLUMNS

# Default search keywords.
DEFAULT_KEYWORDS = ["robocall", "telemarketing", "spam"]
# Columns a keyword is looked for in.
SEARCH_COLUMNS = ["issue", "issue_type", "method", "city", "state"]
# Columns a reviewer reads, and the text shown where one is missing.
REVIEW_COLUMNS = ["issue", "issue_type", "city", "state", "caller_id_number"]
MISSING = "N/A"


def with_defaults(cols: list[str], default: str = MISSING) -> list[Column]:
    """Columns with NULL shown as ``default`` ('None' and blanks are shown as they are)."""
    return [F.coalesce(F.col(c), F.lit(default)).alias(c) for c in cols]


def project_with_defaults(feed: DataFrame, cols: list[str] = REVIEW_COLUMNS, default: str = MISSING) -> DataFrame:
    """The raw id plus the reviewer columns, NULL shown as ``default``."""
    return feed.select("id", *with_defaults(cols, default))


def keyword_search(
    feed: DataFrame, keywords: list[str] = DEFAULT_KEYWORDS, cols: list[str] = SEARCH_COLUMNS
) -> DataFrame:
    """One row per (keyword, landed row) where the keyword occurs in any of ``cols``.

    Matching is a case-insensitive literal substring test per column (never
    across column boundaries).  All keywords are tested in one pass: each row
    carries one slot per keyword (the keyword where it matches, else NULL),
    the slots are exploded and empty ones dropped, so a row matching two
    keywords appears twice and a row matching none is dropped.  Only plain
    expressions are used, so the whole test runs in generated code.
    """
    wanted = sorted({k.lower() for k in keywords})
    if not wanted:
        return feed.select(F.lit(None).cast("string").alias("keyword"), *feed.columns).where(F.lit(False))
    # Each searched column is lower-cased once, not once per keyword.
    lowered = {c: f"_lower_{i}" for i, c in enumerate(cols)}
    prepared = feed.select(*feed.columns, *[F.lower(F.col(c)).alias(name) for c, name in lowered.items()])

    def matches(k: str) -> Column:
        tests = [F.coalesce(F.col(name).contains(F.lit(k)), F.lit(False)) for name in lowered.values()]
        return reduce(lambda a, b: a | b, tests)

    slots = F.array(*[F.when(matches(k), F.lit(k)) for k in wanted])
    return prepared.select(F.explode(slots).alias("keyword"), *feed.columns).where(F.col("keyword").isNotNull())


def row_order(df: DataFrame, first: str = "id") -> list[Column]:
    """``first`` ascending, then every other column in table order, all NULL last."""
    order = [F.col(first).asc_nulls_last()]
    for name in [c for c in df.columns if c != first]:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StructType):
            order += [F.col(name).getField(f.name).asc_nulls_last() for f in dtype.fields]
        else:
            order.append(F.col(name).asc_nulls_last())
    return order


def keyword_samples(matches: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` matches per keyword, ranked by id then the other columns.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so each map task sends at most ``n`` rows per keyword even
    when one keyword matches most of the data.
    """
    rows = matches.select("keyword", *COMPLAINT_FEED_COLUMNS)
    order = row_order(rows.drop("keyword"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("keyword").orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def keyword_report(feed: DataFrame, keywords: list[str] = DEFAULT_KEYWORDS, n: int = 5) -> DataFrame:
    """Up to ``n`` landed complaints per keyword with the reviewer fields, NULL as N/A."""
    samples = keyword_samples(keyword_search(feed, keywords), n)
    return samples.select(
        "keyword",
        F.col("rank").cast("int").alias("rank"),
        "id",
        *with_defaults(["issue", "issue_type", "caller_id_number", "city", "state"]),
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

_MATCH_SQL = " OR ".join(f"contains(lower({c}), k.keyword)" for c in SEARCH_COLUMNS)
_KEYWORDS_SQL = "(VALUES " + ", ".join(f"('{k}')" for k in DEFAULT_KEYWORDS) + ") AS k(keyword)"

KEYWORD_SEARCH_SQL = f"""
SELECT k.keyword, f.* FROM complaint_feed f, {_KEYWORDS_SQL} WHERE {_MATCH_SQL}
"""

KEYWORD_REPORT_SQL = f"""
SELECT keyword, CAST(rank AS INTEGER) AS rank, id,
  coalesce(issue, 'N/A') AS issue, coalesce(issue_type, 'N/A') AS issue_type,
  coalesce(caller_id_number, 'N/A') AS caller_id_number, coalesce(city, 'N/A') AS city,
  coalesce(state, 'N/A') AS state
FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY id ASC NULLS LAST,
    ticket_created ASC NULLS LAST, date_created ASC NULLS LAST, issue_type ASC NULLS LAST,
    issue ASC NULLS LAST, method ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
    zip ASC NULLS LAST, caller_id_number ASC NULLS LAST, location_1.latitude ASC NULLS LAST,
    location_1.longitude ASC NULLS LAST, batch_file ASC NULLS LAST) AS rank
  FROM ({KEYWORD_SEARCH_SQL})
) WHERE rank <= 5
"""

PROJECT_WITH_DEFAULTS_SQL = (
    "SELECT id, " + ", ".join(f"coalesce({c}, 'N/A') AS {c}" for c in REVIEW_COLUMNS) + " FROM complaint_feed"
)
