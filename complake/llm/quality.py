"""Quality scores of texts by their nearest labelled neighbours.

A text is described by its word parts (runs of three letters, weighted by TF-IDF) and by the
triples of character classes in it, which tell how it is written.  A singular value decomposition
of labelled texts gives a small latent space.  Every text is compared with all labelled ones
there, and the labels of the nearest vote, weighted by their cosine.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm import codepoints as cp
from complake.llm import language

FEATURE_BITS = 11
#: Word parts are hashed to so many bits.
PART_BITS = 13
#: Length of the word parts of a text in all, where its class triples have length 1.
PART_WEIGHT = 0.5
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled documents to learn from, for each label.
SAMPLE = 1500
#: Features whose columns are multiplied at once; a power of two.
COLUMNS = 1 << 9


@cache
def class_table() -> np.ndarray:
    """Letters and digits by class; every other character stands for itself."""
    def kind(c: str) -> str:
        return "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else " " if c in "\t\r" else c

    return np.fromiter((ord(kind(chr(i))) for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def features(texts: list[str]) -> np.ndarray:
    """One row for each text: the square roots of the shares of its class triples, then of its word parts."""
    size, parts, rows = 1 << FEATURE_BITS, 1 << PART_BITS, []

    def shares(own: np.ndarray, hashed: np.ndarray, count: int, width: int) -> np.ndarray:
        counts = np.bincount(own * width + hashed, minlength=count * width).reshape(-1, width)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)

    for low, high in cp.slices(texts):
        chars, begins = cp.joined(texts[low:high])
        kinds = class_table()[chars]
        # Inside a word, only where it begins and ends counts: long words say nothing more.
        kept = np.ones(len(kinds), dtype=bool)
        kept[1:-1] = (kinds[1:-1] != kinds[:-2]) | (kinds[1:-1] != kinds[2:])
        own = np.repeat(np.arange(high - low), np.diff(begins))[kept]
        k = kinds[kept]
        hashed = cp.trigram_hash(k, np.roll(k, -1), np.roll(k, -2), FEATURE_BITS)
        w = language.words(texts[low:high])
        part = w.trigrams.astype(np.int64) >> (language.TRIGRAM_BITS - PART_BITS)
        rows.append(np.hstack([shares(own, hashed, high - low, size),
                               shares(np.repeat(w.text, w.letters), part, high - low, parts)]))
    return np.concatenate(rows) if rows else np.zeros((0, size + parts), dtype=np.float32)


def entries(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the features it has, and their values."""
    rows = features(texts)
    places = [np.flatnonzero(r).astype(np.uint16) for r in rows]
    return [(p, r[p]) for r, p in zip(rows, places)]


def weighted(x: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Features with word parts weighted by their rarity."""
    parts = x[:, 1 << FEATURE_BITS:] * rarity
    parts *= PART_WEIGHT / np.maximum(np.linalg.norm(parts, axis=1, keepdims=True), 1e-9)
    return np.hstack([x[:, :1 << FEATURE_BITS], parts])


@dataclass
class Neighbours:
    """Labelled texts in latent space."""

    rarity: np.ndarray    #: inverse document frequency of each word part
    centre: np.ndarray
    axes: np.ndarray      #: feature x dimension
    vectors: np.ndarray   #: unit vectors of the labelled texts
    labels: np.ndarray

    def latent(self, x: np.ndarray) -> np.ndarray:
        y = (weighted(x, self.rarity) - self.centre) @ self.axes
        return y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        found = []
        for start in range(0, len(texts), 1024):
            cosines = self.latent(features(texts[start:start + 1024])) @ self.vectors.T
            k = min(NEIGHBOURS, len(self.labels))
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6)
            found.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(found) if found else np.zeros(0)


def sample_labels(labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Up to ``sample`` rows of ``doc_id, label`` for each label, chosen by a hash: few enough to broadcast."""
    own = [labels.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in (0, 1)]
    return own[0].union(own[1])


def fit(examples: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Learn from ``text`` and ``label`` (0 or 1) of up to ``sample`` documents of each label.

    They are chosen by a hash of the text, so the sample is the same in every run.  Rows without
    a label are ignored; a null text counts as empty.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = entries([t or "" for t in batch["text"]])
            yield pd.DataFrame({"label": batch["label"], "places": [p.tobytes() for p, _ in own], "shares": [v.tobytes() for _, v in own]})

    columns = examples.select("text", F.col("label").cast("int").alias("label"))
    found = []
    for label in (0, 1):
        chosen = columns.where(F.col("label") == label).orderBy(F.xxhash64("text"), "text").limit(sample)
        found += chosen.mapInPandas(describe, "label int, places binary, shares binary").collect()
    if not found:
        return Neighbours(*(np.zeros((0, 0), np.float32) for _ in range(4)), np.zeros(0))
    return learn([(np.frombuffer(r.places, dtype=np.uint16), np.frombuffer(r.shares, dtype=np.float32)) for r in found],
                 np.array([r.label for r in found], dtype=np.float32))


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Neighbours:
    """The latent space of labelled texts, each given as the features it has and their values.

    Only a few columns of the whole matrix exist at a time, so memory grows with the square of the
    number of texts and not with the number of features.
    """
    classes, width = 1 << FEATURE_BITS, (1 << FEATURE_BITS) + (1 << PART_BITS)
    row = np.repeat(np.arange(len(texts)), [len(p) for p, _ in texts])
    column, value = (np.concatenate(c) for c in zip(*texts))
    order = np.argsort(column, kind="stable")
    row, column, value = row[order], column[order].astype(np.int64), value[order].astype(np.float64)
    rarity = (np.log((1 + len(texts)) / (1 + np.bincount(column, minlength=width)[classes:])) + 1).astype(np.float32)
    parts = slice(np.searchsorted(column, classes), None)
    value[parts] *= rarity[column[parts] - classes]
    length = np.sqrt(np.bincount(row[parts], value[parts] ** 2, minlength=len(texts)))
    value[parts] *= (PART_WEIGHT / np.maximum(length, 1e-9))[row[parts]]
    centre = (np.bincount(column, value, minlength=width) / len(texts)).astype(np.float32)

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for low in range(0, width, COLUMNS):
            own = slice(*np.searchsorted(column, (low, low + COLUMNS)))
            y = np.zeros((len(texts), COLUMNS), dtype=np.float32)
            y[row[own], column[own] - low] = value[own]
            yield slice(low, low + COLUMNS), y - centre[low:low + COLUMNS]

    product = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for _, y in blocks():
        product += y @ y.T
    # The right singular vectors, from the much smaller product of the matrix with itself.
    squares, left = np.linalg.eigh(product)
    best = np.flatnonzero(squares > 1e-6 * squares[-1])[::-1][:DIMENSIONS]
    left = left[:, best] / np.sqrt(squares[best])
    axes = np.concatenate([y.T @ left for _, y in blocks()])
    vectors = sum(y @ axes[own] for own, y in blocks())
    return Neighbours(rarity, centre, axes, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), labels)


def quality_of(model: Neighbours, text: Column) -> Column:
    """A score from 0 to 1 for every text: how likely its quality label is 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores([t or "" for t in batch]))

    return score(text)
