"""Credentials in texts.

Three patterns find credentials of known forms.  A small convolutional network then looks
at every other string that could be one, with the characters around it.  It learns from
all findings of the patterns and all ordinary strings, and its threshold keeps almost all
findings of a held-out share.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace

#: Kinds of findings, in the order in which they are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings for the network: unbroken, with a digit and at least 12 characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: Characters that the network sees: the context before a string, the string (of a longer one both ends), and the context after it.
BEFORE, SHOWN, AFTER = 16, 48, 16
#: Labelled strings that one task step learns from.
TOGETHER = 20_000
#: A label with more strings than this weighs as if it had so many, so the other one is not drowned out.
BALANCED = 3000
FILTERS, WIDTH, EMBEDDING = 24, 5, 8
#: Share of the held-out findings that the threshold must keep.
RECALL = 0.98
#: Outputs of the network are counted in steps of this size, up to the largest.
STEP, LARGEST = 0.001, 30


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of what the patterns find, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Strings that could be credentials and do not touch a known finding."""
    if not DIGIT.search(text):
        return []
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in spans if not any(a < y and x < b for x, y, _ in known)]


def window(text: str, start: int, end: int, masked: bool = False) -> bytes:
    """A string and the characters around it as one byte each; ``masked`` hides the context before it."""
    before = "" if masked else text[max(0, start - BEFORE):start]
    shown = text[start:end] if end - start <= SHOWN else text[start:start + SHOWN // 2] + text[end - SHOWN // 2:end]
    return (before.rjust(BEFORE, "\0") + shown.ljust(SHOWN, "\0") + text[end:end + AFTER].ljust(AFTER, "\0")).encode("latin-1", "replace")


@dataclass
class Network:
    """Character embedding, one convolution, the maximum over places, and a logistic output."""

    embedding: np.ndarray  #: 256 x EMBEDDING
    filters: np.ndarray    #: WIDTH * EMBEDDING x FILTERS
    bias: np.ndarray
    weights: np.ndarray    #: FILTERS + 1; the last one is the constant
    threshold: float = 1.0
    slope: float = 1.0     #: calibration of the output
    shift: float = 0.0

    def patches(self, x: np.ndarray) -> np.ndarray:
        e = self.embedding[x]
        return np.concatenate([e[:, i:e.shape[1] - WIDTH + 1 + i] for i in range(WIDTH)], axis=2)

    def raw(self, x: np.ndarray) -> np.ndarray:
        top = np.maximum(self.patches(x) @ self.filters + self.bias, 0).max(axis=1)
        return top @ self.weights[:-1] + self.weights[-1]

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) * self.slope + self.shift, -30, 30)))


def _held(y: np.ndarray) -> np.ndarray:
    """Every fifth row is held out for the threshold."""
    return np.arange(len(y)) % 5 == 0


def _improve(net: Network, moments: list[np.ndarray], x: np.ndarray, y: np.ndarray, weight: np.ndarray, turn: int,
             random: np.random.Generator) -> None:
    """One pass over the rows that are not held out: filters and output weights follow the gradient (Adam)."""
    own, labels = x[~_held(y)], y[~_held(y)]
    values, batches = [net.filters, net.bias, net.weights], max(1, len(labels) // 64)
    for _ in range(turn + 1):  # each round has the next order
        order = random.permutation(len(labels))
    for step, rows in enumerate(np.array_split(order, batches), turn * batches + 1):
        patches = net.patches(own[rows])
        signal = patches @ net.filters + net.bias
        at = signal.argmax(axis=1)
        top = np.maximum(np.take_along_axis(signal, at[:, None], axis=1)[:, 0], 0)
        error = 1 / (1 + np.exp(-np.clip(top @ net.weights[:-1] + net.weights[-1], -30, 30))) - labels[rows]
        error *= weight[labels[rows].astype(int)]
        back = error[:, None] * net.weights[:-1] * (top > 0)
        seen = patches[np.arange(len(rows))[:, None], at]  # row x filter x patch
        slopes = [np.einsum("rf,rfp->pf", back, seen), back.sum(axis=0), np.append(error @ top, error.sum())]
        for v, m, s, g in zip(values, moments[:3], moments[3:], slopes):
            g = g / max(1, len(rows))
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)


def learn(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], rounds: int = 12) -> Network:
    """Fit the network on rows that lie in any number of parts.

    ``total`` adds up what a function of windows and labels gives for each part.  In each round every part
    improves the network by itself, and the mean of these networks goes on.
    """
    random = np.random.default_rng(5)
    net = Network(random.normal(0, 0.5, (256, EMBEDDING)), random.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
                  np.zeros(FILTERS), np.append(random.normal(0, 0.2, FILTERS), 0.0))
    counts = total(lambda x, y: np.bincount(2 * _held(y) + y.astype(int), minlength=4))
    if len(counts) < 4 or not counts.all():
        return net  # the threshold of 1 adds nothing
    weight = np.minimum(1, BALANCED / counts[:2])
    weight /= weight.max()
    shapes = [v.shape for v in (net.filters, net.bias, net.weights)] * 3
    cuts = np.cumsum([np.prod(s) for s in shapes])[:-1]
    # The embedding stays random.
    state = np.concatenate([net.filters.ravel(), net.bias, net.weights])
    state = np.append(state, np.zeros(2 * len(state)))

    def parted(flat: np.ndarray) -> tuple[Network, list[np.ndarray]]:
        values = [v.reshape(s).copy() for v, s in zip(np.split(flat, cuts), shapes)]
        return Network(net.embedding, *values[:3]), values[3:]

    for turn in range(rounds):
        def step(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            own, moments = parted(state)
            _improve(own, moments, x, y, weight, turn, deepcopy(random))
            return np.concatenate([v.ravel() for v in (own.filters, own.bias, own.weights, *moments, np.ones(1))])

        sums = total(step)
        state = sums[:-1] / sums[-1]
    net, _ = parted(state)
    size = round(2 * LARGEST / STEP) + 1

    def outputs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many held-out rows of each label have each output, rounded down."""
        raw = np.concatenate([net.raw(part) for part in np.array_split(x[_held(y)], len(y) // 5000 + 1)])
        place = np.floor((np.clip(raw, -LARGEST, LARGEST) + LARGEST) / STEP).astype(int)
        return np.bincount(place + size * y[_held(y)].astype(int), minlength=2 * size)

    seen = total(outputs).reshape(2, size)
    raw, share = np.arange(size) * STEP - LARGEST, seen / seen.sum()
    for _ in range(200):  # logistic calibration on the held-out rows
        chance = 1 / (1 + np.exp(-np.clip(raw * net.slope + net.shift, -30, 30)))
        off = share[0] * chance + share[1] * (chance - 1)
        net.slope -= 0.05 * float((off * raw).sum()) / max(1.0, float((share.sum(axis=0) * raw ** 2).sum()))
        net.shift -= 0.05 * float(off.sum())
    # The highest threshold that keeps the recall.
    kept = np.cumsum(seen[1][::-1])[::-1] >= RECALL * seen[1].sum()
    lowest = raw[np.flatnonzero(kept)[-1]] - STEP / 1000  # below what was rounded down to it
    net.threshold = float(1 / (1 + np.exp(-np.clip(lowest * net.slope + net.shift, -30, 30))))
    return net


def train(x: np.ndarray, y: np.ndarray, rounds: int = 12) -> Network:
    """Fit the network on windows ``x`` with labels ``y``."""
    return learn(lambda step: step(x, y), rounds)


def fit(docs: DataFrame) -> Network:
    """Learn from all findings of the patterns and all other strings of ``docs``; equal ones count once.

    Findings are shown half with and half without what stands before them, so that the form of a
    credential counts as much as its name.  The strings are learned from where they are stored; only
    sums as large as the network come back.
    """
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                known = pattern_spans(text)
                for start, end, kind in known:
                    value = ASSIGN.match(text, start).start(1) if kind == "assign" else start
                    rows.append((window(text, value, end, masked=value % 2 == 0), 1))
                rows += [(window(text, a, b), 0) for a, b in candidates(text, known)]
            yield pd.DataFrame(rows, columns=["x", "y"])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        # The order mixes the labels, alike in every run.
        rows = rows.assign(order=rows["x"].map(zlib.crc32)).sort_values(["order", "x", "y"])
        return pd.DataFrame({"x": [b"".join(rows["x"])], "y": [rows["y"].to_numpy(np.uint8).tobytes()]})

    work = Workspace(docs.sparkSession, "secrets")
    found = work.save(docs.select("text").mapInPandas(examples, "x binary, y int").distinct(), "examples")
    parts = max(1, -(-found.count() // TOGETHER))
    packed = work.save(found.groupBy(F.pmod(F.xxhash64("x"), F.lit(parts))).applyInPandas(pack, "x binary, y binary"), "parts")

    def total(step: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for x, y in zip(batch["x"], batch["y"]):
                    labels = np.frombuffer(y, dtype=np.uint8).astype(np.float64)
                    values = step(np.frombuffer(x, dtype=np.uint8).reshape(len(labels), -1), labels)
                    yield pd.DataFrame({"place": np.arange(len(values)), "value": values.astype(np.float64)})

        # Decimals have the same sum in any order.
        sums = packed.mapInPandas(run, "place int, value double").groupBy("place").agg(
            F.sum(F.col("value").cast("decimal(28,12)")).cast("double").alias("value"))
        return np.array([r.value for r in sorted(sums.collect())])

    return learn(total)


def findings(net: Network, texts: list[str | None]) -> list[list[dict]]:
    """All findings of each text, by start and then in the order of ``KINDS``."""
    found, asked, windows = [], [], []
    for i, text in enumerate(texts):
        text = text or ""
        known = pattern_spans(text)
        found.append(known)
        for a, b in candidates(text, known):
            asked.append((i, a, b))
            windows.append(window(text, a, b))
    for start in range(0, len(asked), 2048):
        part = windows[start:start + 2048]
        chance = net.chance(np.frombuffer(b"".join(part), dtype=np.uint8).reshape(len(part), -1))
        for k in np.flatnonzero(chance >= net.threshold):
            i, a, b = asked[start + k]
            found[i].append((a, b, "model"))
    return [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(f, key=lambda s: (s[0], KINDS.index(s[2])))]
            for f in found]


def secrets_in(net: Network, text: Column) -> Column:
    """The findings of every text: an array of ``kind``, ``start`` and ``end`` (exclusive, in code points).

    A null or empty text has none.  Every row is looked at by itself, whole, in time that follows its length.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(findings(net, list(batch)), dtype=object)

    return scan(text)
