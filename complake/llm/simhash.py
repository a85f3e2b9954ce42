"""Near-duplicate documents by SimHash fingerprints.

Every fingerprint is compared with every other that can lie within the radius.
Fingerprints are laid out in tiles by the number of set bits in either half.
Two of them cannot be nearer than these counts differ, so only tiles whose
counts agree within the radius meet.  A tile has a bounded size, and each pair
of tiles is compared in one step by exclusive-or and bit counts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complake.llm.components import connected_components
from complake.llm.storage import Workspace

SEED = 42
TILE = 1 << 15
#: Tile pairs in one partition: bounds the memory of the task that compares them.
PAIRS_PER_TASK = 64
#: Fingerprint pairs compared in one numpy step.
BLOCK = 1 << 20


def fingerprint(text: str | None, width: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    ``text`` is lower-cased in A-Z only and split at ASCII white space.  Fewer words
    than ``width`` count as one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, parts)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        # Eight one-byte counters in each 64-bit word: sums of up to 255 rows never carry.
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        rows = bits.view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(rows, np.arange(0, len(rows), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str, width: int) -> DataFrame:
    """``doc_id, fingerprint`` with the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, width) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.col(text)).alias("fingerprint"))


def near_duplicates(docs: DataFrame, text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row of ``docs``.  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows stay and share a
    group.  A row without ``doc_id`` takes part; its group is null if no member has one.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    prints = work.save(fingerprints(docs, text, width), "prints")
    # Exact copies meet here and count once from now on.
    single = work.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "single")
    links = work.save(_links(single, radius, work), "pairs")
    roots = connected_components(links, work)
    labelled = single.join(roots, single.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _links(single: DataFrame, radius: int, work: Workspace) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other."""
    spark = single.sparkSession
    low = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).cast("int")
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32)).cast("int")
    cells = single.select("fingerprint", high.alias("high"), low.alias("low"))
    # One row for each pair of counts from 0 to 32, at any size of the input.
    slices = {(r.high, r.low): -(-r["count"] // TILE) for r in cells.groupBy("high", "low").count().collect()}
    if not slices:
        return spark.createDataFrame([], "a long, b long")
    steps = [(i, j) for i in range(-radius, radius + 1) for j in range(abs(i) - radius, radius - abs(i) + 1)]
    pairs = sum(n * slices.get((h + i, l + j), 0) for (h, l), n in slices.items() for i, j in steps)
    counts = spark.createDataFrame([(*k, n) for k, n in slices.items()], "high int, low int, slices int")
    # Every cell has at most TILE fingerprints a slice on average; hashes spread them evenly.
    sliced = cells.join(F.broadcast(counts), ["high", "low"]).withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices"))
    tiles = work.save(sliced.groupBy("high", "low", "slice").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    around = F.explode(F.array(*(F.struct((F.col("high") + i).alias("high"), (F.col("low") + j).alias("low"))
                                 for i, j in steps if (i, j) >= (0, 0))))
    left = tiles.select(F.struct("high", "low", "slice").alias("own"), F.col("prints").alias("left"), around.alias("to"))
    right = tiles.select(F.struct("high", "low").alias("to"), F.struct("high", "low", "slice").alias("other"),
                         F.col("prints").alias("right"))
    met = left.join(right, "to").where("own <= other").select("left", "right", (F.col("own") == F.col("other")).alias("same"))
    tasks = max(spark.sparkContext.defaultParallelism * 2, -(-pairs // PAIRS_PER_TASK))
    spread = met.repartition(tasks, F.xxhash64(F.col("left")[0], F.col("right")[0], "same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(batch["left"], batch["right"], batch["same"].to_pylist()):
                a, b = (np.asarray(x.values).view(np.uint64) for x in (left, right))
                found = np.array(forest(a, b, radius, same), dtype=np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return spread.mapInArrow(compare, "a long, b long")


def forest(a: np.ndarray, b: np.ndarray, radius: int, same: bool = False) -> list[tuple[int, int]]:
    """The links between ``a`` and ``b`` that are needed to connect whatever all of them connect.

    A large group of near copies gives as many links as it has members, not as pairs.
    """
    label = np.arange(len(a) + (0 if same else len(b)))
    shift, links = 0 if same else len(a), []
    rows = max(1, BLOCK // max(1, len(b)))
    for start in range(0, len(a), rows):
        near = np.bitwise_count(a[start:start + rows, None] ^ b[None]) <= radius
        i, j = np.nonzero(near)
        i += start
        x, y = label[i], label[j + shift]
        i, j, x, y = (v[x != y] for v in (i, j, x, y))
        _, first = np.unique(x * len(label) + y, return_index=True)
        for k in first:
            x, y = label[i[k]], label[j[k] + shift]
            if x != y:
                label[label == y] = x
                links.append((a[i[k]], b[j[k]]))
    return links
