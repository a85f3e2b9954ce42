"""Finding benchmark items inside training documents.

The items are indexed by their word pairs with BM25 weights.  Every passage of every
document queries the index.  The weights of an item add up to 1, so a score is the share
of the item that the passage holds, and one threshold fits items of any length.  Found
items are then checked word by word: both question and answer must be there, or most of
the whole item.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace

K1, B = 1.2, 0.75
#: Postings that share one upper bound.
BLOCK = 32
#: Least share of an item's weight that a passage must hold.
THRESHOLD = 0.5
#: Least share of the word triples of the question, and of the answer's, found in the document.
OVERLAP = 0.5
#: With this share of the word triples of the whole item, its last sentence may be missing.
WHOLE = 0.6
#: Passages are at least this many words, and twice the longest item.
PASSAGE = 128
#: Characters of items in one index, which takes some 300 MB; more items are searched in further passes.
INDEX_CHARS = 2_000_000
MATCH = "array<struct<item_id: long, score: double, question: double, answer: double, word: int>>"

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")


@dataclass
class Postings:
    """The items that hold one term, in item order, with their weights and block maxima."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    blocks: list[float] = field(default_factory=list)


def pairs_of(words: list[str]) -> set[str]:
    """The different pairs of neighbouring words."""
    return set(map(" ".join, zip(words, words[1:])))


@dataclass
class Statistics:
    """What weights and passages depend on in a benchmark as a whole, whichever index an item is in.

    ``holders`` counts the items that hold a word pair; a pair that is not listed has one.
    """

    items: int
    mean: float
    longest: int
    holders: dict[str, int]

    @classmethod
    def of(cls, words: list[list[str]]) -> "Statistics":
        sizes = [len(x) for x in words]
        return cls(len(words), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), Counter(p for x in words for p in pairs_of(x)))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: the answer is its last sentence, if it has several."""
    parts = [p for p in SENTENCE_END.split(text.strip()) if WORD.search(p)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def triples(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of three words, or the whole of a shorter text."""
    return set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()


class ItemIndex:
    """A BM25 inverted index over word pairs, of a whole benchmark or of some items of one with these ``statistics``."""

    def __init__(self, items: list[tuple[int, str]], statistics: Statistics | None = None):
        words = [WORD.findall(text.lower()) for _, text in items]
        self.ids = [i for i, _ in items]
        self.parts = [tuple(triples(WORD.findall(p.lower())) for p in split_item(text)) for _, text in items]
        self.whole = [triples(x) for x in words]
        names = sorted({w for x in words for w in x})
        self.vocabulary = {w: i for i, w in enumerate(names)}
        known = statistics or Statistics.of(words)
        self.passage = max(PASSAGE, 2 * known.longest)
        pairs = [Counter(self.pairs(np.array([self.vocabulary[w] for w in x], dtype=np.int64)).tolist()) for x in words]
        holders = {p: known.holders.get(f"{names[p // len(names)]} {names[p % len(names)]}", 1) for x in pairs for p in x}
        self.postings: dict[int, Postings] = {}
        for item, (own, x) in enumerate(zip(pairs, words)):
            raw = {p: math.log(1 + (known.items - holders[p] + 0.5) / (holders[p] + 0.5))
                   * n * (K1 + 1) / (n + K1 * (1 - B + B * len(x) / known.mean)) for p, n in own.items()}
            total = sum(raw.values())
            for p, weight in raw.items():
                posting = self.postings.setdefault(p, Postings())
                posting.items.append(item)
                posting.weights.append(weight / total)
        for p in self.postings.values():
            p.blocks = [max(p.weights[i:i + BLOCK]) for i in range(0, len(p.weights), BLOCK)]
        self.terms = np.array(sorted(self.postings), dtype=np.int64)
        self.most = np.array([max(self.postings[t].blocks) for t in self.terms.tolist()])

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Terms of neighbouring words; -1 where a word is in no item."""
        a, b = ids[:-1], ids[1:]
        return np.where((a >= 0) & (b >= 0), a * len(self.vocabulary) + b, -1)

    def search(self, terms: list[int], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for these distinct terms, by block-max WAND.

        Cursors over the postings stand in item order.  The pivot is the first item whose
        terms could reach the threshold; it is scored only if the maxima of the blocks in
        which it lies allow it, and else skipped.
        """
        least = threshold - 1e-9
        cursors = [[p.items[0], 0, max(p.blocks), p] for t in terms if (p := self.postings.get(t))]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for i, c in enumerate(cursors):
                bound += c[2]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            for c in cursors[:pivot + 1]:
                c[1] = bisect_left(c[3].items, item, c[1])
            inside = [c for c in cursors[:pivot + 1] if c[1] < len(c[3].items)]
            if sum(c[3].blocks[c[1] // BLOCK] for c in inside) >= least:
                score = sum(c[3].weights[c[1]] for c in inside if c[3].items[c[1]] == item)
                if score >= least:
                    found.append((item, score))
                go_on = item + 1
            else:  # no item before the end of one of the blocks, or before the next cursor, can do it
                go_on = 1 + min(c[3].items[min(len(c[3].items), (c[1] // BLOCK + 1) * BLOCK) - 1] for c in inside)
                go_on = min([go_on, *(c[0] for c in cursors[pivot + 1:pivot + 2])])
            for c in inside:
                c[1] = bisect_left(c[3].items, go_on, c[1])
                c[0] = c[3].items[c[1]] if c[1] < len(c[3].items) else -1
            cursors = [c for c in inside if c[0] >= 0] + cursors[pivot + 1:]
        return found

    def matches(self, text: str | None) -> list[dict]:
        """The items that the text holds, each with its best passage."""
        words = WORD.findall((text or "").lower())
        if len(words) < 2 or not len(self.terms):
            return []
        terms = self.pairs(np.array(list(map(self.vocabulary.get, words, repeat(-1)))))
        at = np.flatnonzero(terms >= 0)
        place = np.minimum(np.searchsorted(self.terms, terms[at]), len(self.terms) - 1)
        known = self.terms[place] == terms[at]
        at, place = at[known], place[known]
        # Passages overlap by half.  Most cannot reach the threshold even with every term's maximum.
        step = self.passage // 2
        halves = np.bincount(at // step, weights=self.most[place], minlength=len(words) // step + 2)
        best: dict[int, tuple[float, int]] = {}
        for k in np.flatnonzero(halves[:-1] + halves[1:] >= THRESHOLD - 1e-9):
            own = np.unique(terms[at[(at >= k * step) & (at < (k + 2) * step)]]).tolist()
            for item, score in self.search(own):
                if score > best.get(item, (0.0, 0))[0]:
                    best[item] = score, int(k * step)
        if not best:
            return []
        there, rows = triples(words) | {(w,) for w in words} | set(zip(words, words[1:])), []
        for item, (score, word) in sorted(best.items()):
            shares = [len(p & there) / len(p) if p else 1.0 for p in self.parts[item]]
            whole = self.whole[item]
            if min(shares) >= OVERLAP or len(whole & there) >= WHOLE * len(whole):
                rows.append({"item_id": self.ids[item], "score": score, "question": shares[0],
                             "answer": shares[1], "word": word})
        return rows


def word_pairs(text: Column) -> Column:
    """Number of words of each text, and its different pairs of neighbouring ones."""
    @F.pandas_udf("struct<words: int, pairs: array<string>>")
    def split(texts: pd.Series) -> pd.DataFrame:
        words = [WORD.findall(t.lower()) for t in texts]
        return pd.DataFrame({"words": [len(x) for x in words], "pairs": [sorted(pairs_of(x)) for x in words]})

    return split(text)


def indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of ``items(item_id, text)``, each of a bounded number of characters, with weights from all items.

    Items without a pair of words cannot be told from ordinary text and are left out.
    """
    work = Workspace(items.sparkSession, "benchmark")
    usable = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    usable = work.save(usable.select("item_id", "text", word_pairs(F.col("text")).alias("terms")).where("terms.words > 1").select(
        "item_id", "text", "terms.*", F.monotonically_increasing_id().alias("place")), "items")
    n, chars, mean, longest = usable.agg(
        F.count(F.lit(1)), F.sum(F.length("text")), F.avg("words"), F.max("words")).first()
    parts = -(-(chars or 0) // INDEX_CHARS)
    if not parts:
        return
    usable = usable.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts)))
    shared = work.save(usable.select("part", F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")).where("n > 1"), "shared")
    for part in range(parts):
        holders = {r.pair: r.n for r in shared.where(F.array_contains("parts", F.lit(part).cast("long"))).toLocalIterator()}
        own = usable.where(F.col("part") == part).select("item_id", "text").toLocalIterator()
        yield ItemIndex(sorted((r.item_id, r.text) for r in own), Statistics(n, mean, longest, holders))


def matches_in(index: ItemIndex, text: Column) -> Column:
    """The items of one index that each text holds."""
    @F.pandas_udf(MATCH)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([index.matches(t) for t in batch], dtype=object)

    return find(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Returns ``doc_id, item_id``, the share of the item's weight in its best passage
    (``score``), the shares of question and answer found, and the passage's first ``word``.
    Null and empty texts hold nothing; repeated rows each give their own rows.
    """
    found = [docs.select("doc_id", F.explode(matches_in(x, F.col("text"))).alias("m")).select("doc_id", "m.*")
             for x in indexes(items)]
    empty = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, score double, question double, answer double, word int")
    result = found[0] if found else empty
    for more in found[1:]:
        result = result.union(more)
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; null and empty texts and repeated rows stay."""
    held = [F.size(matches_in(x, F.col("text"))) > 0 for x in indexes(items)]
    if len(held) < 2:
        return docs.where(~held[0]) if held else docs
    # Several filters in one plan would put all indexes into each worker, so each one lists what it finds.
    found = reduce(DataFrame.union, [docs.where(h).select(F.sha2("text", 256).alias("leak")) for h in held]).distinct()
    leaks = Workspace(docs.sparkSession, "benchmark").save(found, "leaks")
    return docs.join(leaks, F.sha2(docs["text"], 256) == leaks["leak"], "left_anti")
