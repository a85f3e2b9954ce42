"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is connected to.

    Returns ``node, root`` for every node that has a link.  Each pass hangs the
    larger neighbours of a node, then the smaller ones, on the smallest of them;
    the number of passes grows with the logarithm of the longest chain.  Minima are
    aggregated before they are joined back, so no group of neighbours is gathered.
    """
    links = work.save(_larger_first(links, F.col("a"), F.col("b")), "links-0")
    before, turn = _mark(links), 0
    while before[0]:
        turn += 1
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        far = both.where("b > a").join(nearest, "a")
        links = work.save(_larger_first(far, F.col("b"), F.col("m")), f"far-{turn}")
        nearest = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(nearest, "a")
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(nearest)
        links = work.save(_larger_first(moved, F.col("a"), F.col("b")), f"links-{turn}")
        after = _mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _larger_first(df: DataFrame, a: Column, b: Column) -> DataFrame:
    pairs = df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    return pairs.where("a <> b").distinct()


def _mark(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
