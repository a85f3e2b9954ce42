"""Approximate nearest neighbours by a neighbour graph.

The graph is built by NN-descent: the neighbours of a vector are likely to be neighbours
of each other, so in each round all neighbours of every vector meet and keep whom they find
near.  Vectors first meet in small groups that lie on the same side of random planes.  The hosts of
one such group stay together later on, as they share many neighbours.  A search starts at a vector of the graph, looks at the neighbours of the best vectors
seen so far, and goes on until it has visited all of these.  Both are joins of short lists.

Scores are cosines less one, taken from the differences of unit vectors.  So they tell neighbours apart
also where all vectors point almost the same way, or lie in dense clusters.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from complake.llm.storage import Workspace

#: Neighbours kept for each vector.
DEGREE = 32
#: Of the vectors that it meets at one place, a vector keeps so many.
OFFERS = 8
#: Divisions into groups in which vectors first meet, and the size of a group.
STARTS, START_SIZE = 4, 100
#: The random planes pass through the middle of so many vectors, chosen by a hash.
MIDDLE = 1000
#: The graph has settled when a round changes less than this share of it.
SETTLED = 0.01
#: Vectors whose lists of neighbours are merged in one task step.
TOGETHER = 2048
#: A search keeps so many vectors, and in each step visits the neighbours of the best new ones.
KEPT, VISITED = 256, 128
FOUND = "node long, other long, score float, fresh boolean"


def _bucket(node: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(parts)).alias("bucket")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vec_id, embedding`` that have a direction: not null or zero, and all parts finite.

    Shorter vectors are filled with zeros, which changes no cosine.
    """
    x = F.col("embedding")
    rows = vectors.select("vec_id", x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists(x, lambda v: v != 0)
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    longest = rows.agg(F.max(F.size(x))).first()[0] or 0
    return rows.select("vec_id", F.concat(x, F.array_repeat(F.lit(0.0), longest - F.size(x))).alias("embedding"))


@F.pandas_udf(BinaryType())
def _unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        x = np.stack(batch.to_list())
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very long and very short vectors in range
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        yield pd.Series([r.tobytes() for r in x.astype(np.float32)])


def _meet(links: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """Let all members of each host meet; each is offered the nearest that beat its worst neighbour."""
    vectors = vectors.sort_values("who")
    ids, worst = vectors["who"].to_numpy(), vectors["worst"].to_numpy()
    x = np.frombuffer(b"".join(vectors["vec"]), dtype=np.float32).reshape(len(ids), -1)
    links = links.sort_values("host", kind="stable")
    host, fresh = links["host"].to_numpy(), links["fresh"].to_numpy()
    begin = np.flatnonzero(np.diff(host, prepend=host[0] - 1))
    sizes = np.diff(np.append(begin, len(host)))
    member = np.full((len(begin), sizes.max()), -1)
    new = np.zeros(member.shape, dtype=bool)
    place = np.repeat(np.arange(len(begin)), sizes), np.arange(len(host)) - np.repeat(begin, sizes)
    member[place], new[place] = np.searchsorted(ids, links["member"].to_numpy()), fresh
    out, width = [], min(OFFERS, member.shape[1])
    step = max(1, (1 << 21) // member.shape[1] ** 2)
    for m, n in ((member[i:i + step], new[i:i + step]) for i in range(0, len(member), step)):
        v = x[m] - x[m[:, :1]]  # seen from one member, small distances keep their digits
        half = (v * v).sum(axis=2) / 2
        score = v @ v.transpose(0, 2, 1) - half[:, :, None] - half[:, None, :]
        known = ~(n[:, :, None] | n[:, None, :])  # old neighbours have met before
        score[known | (m[:, :, None] == m[:, None, :]) | (m < 0)[:, None, :] | (m < 0)[:, :, None]] = -9
        best = np.argpartition(-score, width - 1, axis=2)[:, :, :width]
        value = np.take_along_axis(score, best, axis=2)
        a, b, c = np.nonzero(value > worst[m][:, :, None])
        out.append((ids[m[a, b]], ids[m[a, best[a, b, c]]], value[a, b, c]))
    node, other, value = (np.concatenate(c) for c in zip(*out))
    return pd.DataFrame({"node": node, "other": other, "score": value, "fresh": True})


def _nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """The best ``DEGREE`` neighbours of each node; one known before is not fresh."""
    rows = rows.sort_values(["node", "other", "fresh"]).drop_duplicates(["node", "other"])
    rows = rows.sort_values(["node", "score", "other"], ascending=[True, False, True])
    node = rows["node"].to_numpy()
    return rows[np.arange(len(node)) - np.searchsorted(node, node) < DEGREE]


def first_groups(units: DataFrame, size: int) -> DataFrame:
    """``node, start, group``: ``STARTS`` divisions of all nodes into groups of vectors near each other.

    A group holds about ``START_SIZE`` vectors on the same side of random planes.  Where more lie there, they are
    cut by a hash, each time in another way, so that the parts get to know each other.
    """
    planes = max(1, (size // START_SIZE).bit_length())
    some = units.orderBy(F.xxhash64("node"), "node").limit(MIDDLE).collect()
    middle = np.mean([np.frombuffer(r.vec, dtype=np.float32) for r in some], axis=0) if some else 0

    @F.pandas_udf("array<long>")
    def sides(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch), dtype=np.float32).reshape(len(batch), -1) - middle
            normals = np.random.default_rng(11).normal(size=(x.shape[1] if len(x) else 0, STARTS * planes)).astype(np.float32)
            above = (x @ normals > 0).reshape(len(x), STARTS, planes)
            yield pd.Series(list(above @ (1 << np.arange(planes))))

    at = units.select("node", F.posexplode(sides("vec")).alias("start", "side"))
    cuts = at.groupBy("start", "side").agg(F.ceil(F.count("*") / START_SIZE).alias("cuts"))
    return at.join(cuts, ["start", "side"]).select(
        "node", "start", F.xxhash64("start", "side", F.pmod(F.xxhash64("node", "start"), "cuts")).alias("group"))


def build_graph(units: DataFrame, work: Workspace) -> DataFrame:
    """``node, other, score`` with up to ``DEGREE`` near neighbours of every node of ``units(node, vec)``."""
    size = units.count()
    parts = -(-max(1, size) // TOGETHER)
    groups = work.save(first_groups(units, size), "groups")
    home = groups.where("start = 0").select(F.col("node").alias("host"), F.col("group").alias("home"))
    graph = units.sparkSession.createDataFrame([], FOUND)
    for turn in count():
        if turn == 0:
            links = groups.select(F.col("group").alias("home"), F.col("group").alias("host"), F.col("node").alias("member"),
                                  F.lit(True).alias("fresh"))
        else:
            # A popular vector has many that name it; it meets a random share of them in each round.
            some = Window.partitionBy("other").orderBy(F.xxhash64("node", F.lit(turn)))
            back = graph.withColumn("place", F.row_number().over(some)).where(F.col("place") <= DEGREE // 2)
            links = graph.select(F.col("node").alias("host"), F.col("other").alias("member"), "fresh").union(
                back.select("other", "node", "fresh"))
            # Where nobody is new, all have met before.
            awake = links.where("fresh").select("host").distinct()
            links = links.join(home.join(awake, "host", "left_semi"), "host").select("home", "host", "member", "fresh")
        worst = graph.groupBy("node").agg(F.when(F.count("other") >= DEGREE, F.min("score")).alias("worst"))
        state = units.join(worst, "node", "left").select(
            F.col("node").alias("who"), "vec", F.coalesce("worst", F.lit(-3.0)).cast("float").alias("worst"))
        vectors = links.select(F.col("home").alias("place"), F.col("member").alias("who")).distinct().join(state, "who")
        offers = links.groupBy("home").cogroup(vectors.groupBy("place")).applyInPandas(_meet, FOUND)
        both = graph.withColumn("fresh", F.lit(False)).union(offers)
        graph = work.save(both.groupBy(_bucket(F.col("node"), parts)).applyInPandas(_nearest, FOUND), f"graph-{turn}")
        if turn and graph.where("fresh").count() <= SETTLED * size * DEGREE:
            break
    return graph.select("node", "other", "score")


def search(graph: DataFrame, units: DataFrame, queries: DataFrame, work: Workspace) -> DataFrame:
    """``query, node, score``: the nearest nodes that a greedy search finds from each ``query``, itself a node."""
    state = work.save(queries.select("query", F.col("query").alias("node"), F.lit(0.0).cast("float").alias("score"),
                                     F.lit(False).alias("seen"), F.lit(True).alias("next"), F.lit(True).alias("open")), "beam-0")

    def advance(beam: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        """Add what lies around the visited nodes, keep the best, and mark those to visit next."""
        x = np.frombuffer(b"".join(around["vec"]), dtype=np.float32).reshape(len(around), -1)
        me = np.flatnonzero(around["node"] == around["asker"])[0]
        # Row by row, a pair always has the same score: what was dropped once cannot come back.
        new = pd.DataFrame({"query": around["asker"], "node": around["node"], "score": -((x - x[me]) ** 2).sum(axis=1) / 2,
                            "seen": False, "next": False, "open": False})
        beam["seen"] |= beam["next"]
        rows = pd.concat([beam, new]).drop_duplicates("node").sort_values(["score", "node"], ascending=[False, True])[:KEPT]
        rows["next"] = ~rows["seen"] & ((~rows["seen"]).cumsum() <= VISITED)
        rows["open"] = rows["next"].any()
        return rows

    ended = state.where("not open")
    for step in count(1):
        around = state.where("next").select("query", "node").join(graph.select("node", "other"), "node").select(
            F.col("query").alias("asker"), F.col("other").alias("node")).union(state.select("query", "query")).distinct()
        found = around.join(units, "node").select("asker", "node", "vec")
        beams = work.save(state.groupBy("query").cogroup(found.groupBy("asker")).applyInPandas(advance, state.schema), f"beam-{step}")
        ended, state = ended.union(beams.where("not open")), beams.where("open")
        if state.isEmpty():
            return ended.select("query", "node", "score")


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosines of pairs of vectors in double precision."""
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = np.stack(a.to_list()), np.stack(b.to_list())
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
    return pd.Series((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows that the search finds for each row of ``vectors`` where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties by ``vec_id``.  Rows with equal
    vectors share one node of the graph, so any number of them is found at once.  Vectors that are
    null or zero, or hold null or non-finite parts, take no part.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = work.save(usable(vectors), "usable")
    # Of equal vectors, k + 1 rows are enough to answer any query.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    nodes = work.save(few.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "nodes")
    asked = work.save(rows.where(is_query).join(nodes, "embedding").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "asked")
    units = work.save(nodes.select("node", _unit("embedding").alias("vec")), "units")
    graph = build_graph(units, work)
    near = search(graph, units, asked.select("query").distinct(), work)
    ends = near.join(nodes, "node").select("query", "ids", F.col("embedding").alias("there")).join(
        nodes.select(F.col("node").alias("query"), F.col("embedding").alias("here")), "query")
    scored = ends.select("query", cosine("here", "there").alias("score"), F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.join(scored, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
