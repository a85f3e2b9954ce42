"""Groups of documents that share most of their word shingles.

Shingles are hashed into as many groups as a document has of them.  A document is a point: whether
each group is hit, and how many shingles hit a group again.  Two documents share at most the sum of
the smaller coordinates.  The points lie in an R-tree: blocks of documents of similar length, each
with the largest counts in it, under classes of length.  Only blocks whose counts allow a link meet, and
only documents whose points allow one are compared by their shingles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.components import connected_components
from complake.llm.storage import Workspace

WIDTH = 4
#: Two documents link if this part of all shingles of both, in hundredths, is in both.
PERCENT = 85
#: Documents in a block: few in small tables, so that all executors have work.
LEAST_BLOCK, BLOCK = 1 << 11, 1 << 14
#: Bytes of points in a block, for long documents.
BLOCK_BYTES = 1 << 25
#: Groups for the boxes of blocks.
COARSE = 16
#: Shingles compared in one group of texts; a larger one is cut, and all its parts meet.
TOGETHER = 1 << 20
#: Pairs of points compared in one numpy step.
STEP = 1 << 20
FACTORS = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


class _Hashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, known: _Hashes) -> np.ndarray:
    """The different hashes of the word shingles of ``text``, in order.

    Words are lower-cased in A-Z and end at ASCII white space.  Fewer than ``WIDTH`` make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    own = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(WIDTH, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed += own[i:i + len(mixed)] * FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[1]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def point(hashes: np.ndarray) -> bytes:
    """One bit for each group: whether a shingle hits it."""
    groups = max(64, 1 << (len(hashes) - 1).bit_length())
    hit = np.zeros(groups, dtype=bool)
    hit[hashes & np.uint64(groups - 1)] = True
    return np.packbits(hit, bitorder="little").tobytes()


def describe(text: Column) -> Column:
    """``n_shingles``, a digest of the set of shingles, its point, and counts in a few groups for boxes."""
    @F.pandas_udf("n_shingles long, digest binary, point binary, counts array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Hashes()
        for batch in batches:
            rows = []
            for text in batch:
                own = shingles(text, known)
                counts = np.bincount((own & np.uint64(COARSE - 1)).astype(np.int64), minlength=COARSE)
                rows.append((len(own), xxhash.xxh128_digest(own.tobytes()), point(own) if len(own) else b"", counts))
                if len(known) > 1 << 20:
                    known.clear()
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "point", "counts"])

    return of(text)


class Links:
    """Links that are needed to connect whatever all links seen so far connect."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.kept: list[tuple[int, int]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        x, y = self.label[a], self.label[b]
        new = np.flatnonzero(x != y)
        _, first = np.unique(x[new] * len(self.label) + y[new], return_index=True)
        for k in new[first]:
            x, y = self.label[a[k]], self.label[b[k]]
            if x != y:
                self.label[self.label == y] = x
                self.kept.append((a[k], b[k]))


def _allowed(apart: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of ``sizes`` shingles together can link if their points are ``apart``."""
    return (100 + PERCENT) * apart.astype(np.int64) <= (100 - PERCENT) * sizes


def possible_links(sizes: np.ndarray, points: list[bytes], first: int) -> list[tuple[int, int]]:
    """Links among points that may be real and connect all that are.

    With ``first`` below the number of points, only points on different sides of it are compared.
    """
    links, length = Links(len(sizes)), np.array([len(p) for p in points])
    side = np.arange(len(sizes)) < first
    ends = [(side, ~side)] if first < len(sizes) else [(side, side)]
    classes = {}
    for width in np.unique(length):
        own = np.flatnonzero(length == width)
        own = own[np.argsort(sizes[own], kind="stable")]
        words = np.frombuffer(b"".join(points[i] for i in own), dtype=np.uint64).reshape(len(own), -1)
        classes[int(width)] = own, words
    for width, (own, words) in classes.items():
        _compare(links, sizes, own, words, own, words, ends)
        if width * 2 in classes:
            longer, wide = classes[width * 2]
            half = wide.shape[1] // 2  # half as many groups: two become one
            folded = wide[:, :half] | wide[:, half:]
            _compare(links, sizes, own, words, longer, folded, ends + [(b, a) for a, b in ends if a is not b])
    return links.kept


def _compare(links: Links, sizes: np.ndarray, own: np.ndarray, x: np.ndarray, other: np.ndarray, y: np.ndarray, ends: list) -> None:
    for left, right in ends:
        a, b = left[own], right[other]
        i, j, p, q = own[a], other[b], x[a], y[b]
        if not len(i) or not len(j):
            continue
        again_i, again_j = (sizes[k] - np.bitwise_count(v).sum(axis=1, dtype=np.int64) for k, v in ((i, p), (j, q)))
        p, q = np.ascontiguousarray(p.T), np.ascontiguousarray(q.T)
        rows, start = max(1, STEP // len(j)), 0
        early = -(-len(p) // 2)
        while start < len(i):
            end = min(len(i), start + rows)
            low = np.searchsorted(sizes[j], sizes[i[start]] * PERCENT // 100, side="left")
            high = np.searchsorted(sizes[j], -(-sizes[i[end - 1]] * 100 // PERCENT), side="right")
            apart = np.zeros((end - start, high - low), dtype=np.uint32)
            for k in range(early):  # most pairs are too far apart in half of the groups
                apart += np.bitwise_count(p[k, start:end, None] ^ q[k, None, low:high])
            r, c = np.nonzero(_allowed(apart, sizes[i[start:end], None] + sizes[j[None, low:high]]))
            total, r, c = apart[r, c].astype(np.int64), r + start, c + low
            for k in range(early, len(p)):
                total += np.bitwise_count(p[k, r] ^ q[k, c])
            near = _allowed(total + np.abs(again_i[r] - again_j[c]), sizes[i[r]] + sizes[j[c]]) & (i[r] != j[c])
            links.add(i[r[near]], j[c[near]])
            start = end


def real_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever sets of shingles are linked, found by their shingles."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(flat.max() + 1, dtype=bool)
    found, reached = [], []
    rest = np.arange(1, len(sets))
    here, flat = 0, np.concatenate([parts[i] for i in rest]) if len(rest) else flat
    while len(rest):
        marked[parts[here]] = True
        shared = np.add.reduceat(marked[flat], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        marked[parts[here]] = False
        near = (100 + PERCENT) * shared >= PERCENT * (sizes[here] + sizes[rest])
        if near.any():
            found += [(here, int(i)) for i in rest[near]]
            reached += rest[near].tolist()
            flat, rest = flat[np.repeat(~near, sizes[rest])], rest[~near]
        if reached:
            here = reached.pop()
        elif len(rest):
            here, flat, rest = int(rest[0]), flat[sizes[rest[0]]:], rest[1:]
    return found


def _blocks(single: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Points by block, and the box of each block."""
    spark = single.sparkSession
    wanted = single.count() // (4 * spark.sparkContext.defaultParallelism)
    parts = -(-single.count() // min(BLOCK, max(LEAST_BLOCK, wanted))) or 1
    ranged = work.save(single.select("node", "n_shingles", "point", "counts").repartitionByRange(
        parts, "n_shingles", "node").withColumn("range", F.spark_partition_id()), "ranges")
    cuts = ranged.groupBy("range").agg(F.ceil(F.sum(F.length("point")) / BLOCK_BYTES).alias("cuts"))
    points = work.save(ranged.join(cuts, "range").withColumn(
        "block", F.struct("range", F.pmod(F.xxhash64("node"), "cuts").alias("cut"))), "points")
    largest = F.array(*(F.max(F.col("counts")[i]) for i in range(COARSE))).alias("largest")
    boxes = points.groupBy("block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"), largest)
    return points, work.save(boxes, "boxes")


def _possible(single: DataFrame, work: Workspace) -> DataFrame:
    """Links ``a, b`` between nodes whose points allow a link."""
    points, boxes = _blocks(single, work)
    scale = 1 / math.log(100 / PERCENT)

    def length_class(n: str) -> Column:
        return F.floor(F.log(F.col(n).cast("double")) * scale + 1e-9)

    # Lengths that can link lie in the same class or in the next one.
    left = boxes.select(F.explode(F.sequence(length_class("low"), length_class("high") + 1)).alias("class"), F.struct("*").alias("a"))
    right = boxes.select(F.explode(F.sequence(length_class("low"), length_class("high"))).alias("class"), F.struct("*").alias("b"))
    shared = F.aggregate(F.zip_with("a.largest", "b.largest", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda s, v: s + v)
    pairs = left.join(right, "class").where((100 + PERCENT) * shared >= PERCENT * (F.col("a.low") + F.col("b.low"))).select(
        F.least("a.block", "b.block").alias("one"), F.greatest("a.block", "b.block").alias("two")).distinct()
    content = work.save(points.groupBy("block").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("n_shingles").alias("sizes"), F.collect_list("point").alias("points")), "content")
    one, two = (content.select(F.col("block").alias(name), F.struct("nodes", "sizes", "points").alias(side))
                for name, side in (("one", "left"), ("two", "right")))
    met = pairs.join(one, "one").join(two, "two").select("left", F.when(F.col("one") != F.col("two"), F.col("right")).alias("right"))
    tasks = 4 * spark_tasks(single)
    spread = met.repartition(tasks, F.xxhash64(F.col("left.nodes")[0], F.col("right.nodes")[0]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [s for s in (batch["left"][i], batch["right"][i]) if s.is_valid]
                nodes, sizes = (np.concatenate([np.asarray(s[name].values) for s in sides]) for name in ("nodes", "sizes"))
                points = [p for s in sides for p in s["points"].as_py()]
                found = possible_links(sizes, points, len(sides[0]["nodes"].values))
                found = nodes[np.array(found, dtype=np.int64).reshape(-1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return spread.mapInArrow(compare, "a long, b long")


def spark_tasks(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _real(docs: DataFrame, text: str, single: DataFrame, near: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all linked nodes.  ``near(node, root)`` groups nodes that may be linked."""
    asked = near.join(single.select("node", "row", "n_shingles"), "node")
    large = asked.groupBy("root").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > TOGETHER).select(
        "root", F.ceil(2 * F.col("total") / TOGETHER).cast("int").alias("parts"))
    asked = asked.join(large, "root", "left").withColumn("part", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).cast("int"))
    own = F.col("part")
    meets = F.when(F.col("parts").isNull(), F.array(F.struct(own.alias("one"), own.alias("two")))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != own),
        lambda i: F.struct(F.least(own, i).alias("one"), F.greatest(own, i).alias("two"))))
    asked = asked.select("node", "root", F.col("row.doc_id").alias("own_id"), F.col("row.text").alias("own_text"), meets.alias("meets"))
    texts = docs.select(F.col("doc_id").alias("its_id"), F.xxhash64(text).alias("its_text"), F.col(text).alias("words"))
    found = texts.join(asked, F.col("its_id").eqNullSafe(F.col("own_id")) & (F.col("its_text") == F.col("own_text")))
    groups = found.select("root", F.explode("meets").alias("meet"), F.struct("node", "words").alias("member")).groupBy(
        "root", "meet").agg(F.collect_set("member").alias("members")).select("members")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            found = []
            for members in batch["members"]:
                texts = {m["node"]: m["words"] for m in members.as_py()}
                nodes = list(texts)
                found += [(nodes[a], nodes[b]) for a, b in real_links([shingles(t, known) for t in texts.values()])]
                if len(known) > 1 << 20:
                    known.clear()
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return groups.mapInArrow(verify, "a long, b long")


def similar_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group documents linked by steps of at least ``PERCENT`` % of shared word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group, for
    every row of ``docs``.  A document without words is linked with nothing.  Rows with the same
    shingles share a group, repeated ones included.  A row without ``doc_id`` takes part; its group is
    null if no member has one.  Texts are taken whole, in time and memory that follow their length.
    """
    work, near_work = (Workspace(docs.sparkSession, job) for job in ("similar", "similar-near"))
    sets = work.save(docs.select("doc_id", F.xxhash64(text).alias("key"), describe(F.col(text)).alias("set")).select(
        "doc_id", "key", "set.*"), "sets")
    row = F.struct("doc_id", F.col("key").alias("text"))
    same = sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min(row).alias("row"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("point").alias("point"), F.any_value("counts").alias("counts"))
    single = work.save(same.withColumn("node", F.monotonically_increasing_id()), "single")
    near = near_work.save(connected_components(near_work.save(_possible(single, near_work), "possible"), near_work), "near")
    links = work.save(_real(docs, text, single, near), "links")
    labelled = single.join(connected_components(links, work), "node", "left").select(
        "digest", "first_id", F.coalesce("root", "node").alias("root"))
    first = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(first, "root").select("digest", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(found, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))
