"""Embeddings turned into few uncorrelated parts of unit variance.

Copies of a vector are grouped first, so each different one is looked at once.  The covariance
is a sum of centred products that every task makes for its share, with the number of copies or one as
the weight of a vector.  Each different vector is whitened once and joined back to its rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace

#: A component needs at least this share of the variance; below it there is only rounding.
LEAST_SHARE = 1e-12
#: A vector with more than this share of all rows is hot; there are at most as many as its inverse.
HOT_SHARE = 0.002
#: Vectors multiplied at once.
BLOCK = 4096


@dataclass
class Whitening:
    """What it takes to whiten a vector of whole numbers."""

    weight: int            #: sum of the weights in the fit
    sums: list[int]        #: weighted sum of each dimension
    axes: np.ndarray       #: dimension x component, scaled to unit variance
    explained: list[float]  #: share of the variance of each component

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.weight for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of ``(weight * x - sums) ** 2``."""
        largest = self.weight * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * largest ** 2 < 1 << 63 else object  # object: Python's unbounded integers
        off = x.astype(kind) * self.weight - np.array(self.sums, dtype=kind)
        return [int(v) for v in (off * off).sum(axis=1)]


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, x`` with the parts of each ``embedding`` times ``scale``, rounded down.

    Left out are vectors that are null or hold a null or non-finite part.
    """
    parts = F.col("embedding").cast("array<double>")
    fit = F.forall(parts, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(fit).select("vec_id", F.transform(parts, lambda c: F.floor(c * scale)).alias("x"))


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Fit on ``distinct(x, weight)``; the driver gets only sums over all vectors, by dimension."""
    by_place = distinct.select("weight", F.posexplode("x").alias("place", "part")).groupBy("place").agg(
        F.sum("weight").alias("weight"), F.sum(F.col("part").cast("decimal(20,0)") * F.col("weight")).alias("total"))
    found = sorted(by_place.collect(), key=lambda r: r.place)
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), [])
    model = Whitening(found[0].weight, [int(r.total) for r in found], np.zeros((len(found), 0)), [])

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(model.sums), len(model.sums)))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch[start:start + BLOCK]
                x = model.centred(np.stack(part["x"].to_list()))
                total += (x * part["weight"].to_numpy()[:, None]).T @ x
        yield pd.DataFrame({"a": np.arange(len(total)), "products": list(total)})

    shares = distinct.mapInPandas(products, "a int, products array<double>")
    sums = shares.select("a", F.posexplode("products").alias("b", "v")).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()
    covariance = np.zeros((len(found), len(found)))
    for r in sums:
        covariance[r.a, r.b] = r.v / model.weight
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    best = [i for i in np.argsort(-values, kind="stable") if values[i] > LEAST_SHARE * np.trace(covariance)][:components]
    model.axes = axes[:, best] / np.sqrt(values[best])
    model.explained = [float(values[i] / np.trace(covariance)) for i in best]
    return model


def _identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    w, weight = [F.col("whitened")[i] for i in range(components)], F.col("weight")
    means = whitened.agg(F.sum(weight), *(F.sum(v * weight) for v in w)).first()
    off = [v - m / means[0] for v, m in zip(w, means[1:])]
    pairs = list(combinations_with_replacement(range(components), 2))
    sums = whitened.agg(*(F.sum(off[i] * off[j] * weight) for i, j in pairs)).first()
    return max(abs(s / means[0] - (i == j)) for s, (i, j) in zip(sums, pairs))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, by_count: bool = False) -> DataFrame:
    """The first ``components`` whitened parts of every row of ``vectors(vec_id, embedding)``.

    Returns a row for each vector and component: ``vec_id, component`` (from 1, by falling variance),
    ``n`` (the weight of the fit), ``deviation`` (see ``Whitening.deviations``), ``whitened``,
    ``explained`` and ``identity_error``.  Different vectors weigh the same, or as much as they have
    rows if ``by_count``.

    Vectors that are null or hold null or non-finite parts are left out; shorter vectors count as
    ending in zeros.  Repeated rows and rows without ``vec_id`` stay.  Components without variance do
    not exist, so equal vectors alone, and an empty table, give no rows.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "whitening")
    rows = whole_numbers(vectors, scale)
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), longest - F.size("x")))
    rows = work.save(rows.select("vec_id", padded.alias("x")), "rows")
    copies = F.count("*").alias("copies")
    distinct = work.save(rows.groupBy("x").agg(copies).withColumn("weight", F.col("copies") if by_count else F.lit(1)), "distinct")
    model = fit(distinct, components)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_list())
                parts = list(model.centred(x) @ model.axes)
                yield batch.assign(deviation=[Decimal(v) for v in model.deviations(x)], whitened=parts)

    if not model.explained:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    kinds = "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"
    whitened = work.save(distinct.mapInPandas(project, kinds), "whitened")
    error = _identity_error(whitened, len(model.explained))
    # Rows of a hot vector stay where they are; all others meet their vector by its value.
    hot = F.col("copies") > HOT_SHARE * rows.count()
    few, many = (whitened.where(c).select("x", "deviation", "whitened") for c in (hot, ~hot))
    spread = rows.join(F.broadcast(few.select("x")), "x", "left_anti")
    found = rows.join(F.broadcast(few), "x").unionByName(spread.join(many, "x"))
    explained = F.array(*map(F.lit, model.explained))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.weight).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
