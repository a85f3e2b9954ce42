"""Mixing the sources of a collection to target weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace

SEED = 17
#: Largest mean drawn at once; a larger one is the sum of several draws.
LARGEST_MEAN = 8.0
#: Counts tabulated for one draw; at the largest mean the chance of more is below 1e-15.
LARGEST_COUNT = 45


def cumulative_chances(mean: Column) -> Column:
    """For each count from 0 on, the Poisson chance of at most that many."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(s: Column, k: Column) -> Column:
        p = s.p * mean / k
        return F.struct(p.alias("p"), F.concat(s.sums, F.array(F.element_at(s.sums, -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, step, lambda s: s.sums)


def draw(chances: Column, draws: Column, *keys: Column) -> Column:
    """The sum of ``draws`` Poisson counts that depend on ``keys`` alone.

    A hash of the keys gives a number between 0 and 1; the count is how many
    cumulative chances do not exceed it.
    """
    def one(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), part, *keys), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter(chances, lambda c: c <= uniform))

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda n, part: n + one(part))


def temperature_weights(counts: DataFrame, exponent: float) -> DataFrame:
    """Weights in proportion to a power of each source's size: below 1, small sources gain."""
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7) -> DataFrame:
    """Repeat every document a random number of times so that sources reach target weights.

    ``weights(source, weight)`` need not add up to 1; without it, weights follow
    ``temperature_weights``.  The mean number of copies of a document is its source's
    share of the weights times the number of all documents, over the source's own number.
    The result has about as many rows as ``docs``, the same columns, and its rows in random
    order.  A null source is a source of its own.  A source without a weight, or with
    one that is null or not above zero, is left out.  The draw depends on ``doc_id`` and
    the text, so a rerun gives the same rows; repeated rows are drawn alike.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    weights = temperature_weights(counts, exponent) if weights is None else weights.select("source", "weight")
    weights = weights.where("weight > 0").groupBy(F.col("source").alias("s")).agg(F.sum("weight").alias("weight"))
    own = counts.join(weights, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumnRenamed("source", "s")
    share = F.col("weight") / own.agg(F.sum("weight")).scalar()
    rate = share * counts.agg(F.sum("n")).scalar() / F.col("n")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
    # Stored, the table of sources has a known size, by which Spark broadcasts it or not.
    plan = Workspace(docs.sparkSession, "mixing").save(own.select("s", rate.alias("rate")).select(
        "s", draws.alias("draws"), cumulative_chances(F.col("rate") / draws).alias("chances")), "rates")
    # One struct keeps the columns of the documents apart from those made here.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    keys = F.col("row.doc_id"), F.col("row.text")
    copies = rows.join(plan, F.col("row.source").eqNullSafe(F.col("s"))).select(
        "row", draw(F.col("chances"), F.col("draws"), *keys).alias("copies")).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit(SEED + 1), *keys, "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")
