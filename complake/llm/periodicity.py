"""Wording that repeats itself at once, as when a writer or a crawler got stuck.

A run is a stretch of consecutive words that repeats with a period and cannot be extended.
The first phase of Baier's suffix sorter puts all places of a text into groups by the longest
Lyndon word that begins there.  Done under an order of the words and under its reverse, this
yields a root of every run.  The longest common extensions of neighbouring roots, to the right and
to the left, then give the whole run.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run repeats its period at least so often, and has at least so many words.
EXPONENT, LENGTH = 4, 6
#: Words handled at once: bounds the memory of a step, whatever the batch.
SLICE = 1 << 20
#: Times that words too rare for a run are taken out; more would only save time.
PASSES = 8

Run = tuple[int, int, int]


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word at each place, and a number that equal ones share.

    ``ranks`` are at least 0; -1 separates texts and must come first.  Groups are taken from the
    highest down.  Each place in one hangs its word on the nearest remaining place to the left, and
    places that so grow by the same words form a new group just above their old one.
    """
    places: dict[int, list[int]] = {}
    for i, rank in enumerate(ranks):
        places.setdefault(rank, []).append(i)
    places.pop(-1, None)
    first = sorted(places)
    group = [-1] * len(ranks)
    members = [places[rank] for rank in first]
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    size = [1] * len(first)
    below, above = list(range(-1, len(first) - 1)), list(range(1, len(first) + 1))
    left, right = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    left.append(len(ranks) - 1)
    top = len(first) - 1
    while top >= 0:
        hung: list[list[int]] = []  # place to the left, and how many of this group hang on it
        for i in members[top]:
            if group[i] == top:
                j, k = left[i], right[i]
                right[j], left[k] = k, j
                if hung and hung[-1][0] == j:
                    hung[-1][1] += 1
                else:
                    hung.append([j, 1])
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in hung:
            if group[j] >= 0:
                grown.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            new, own = len(members), grown[times, old]
            members.append(own)
            size.append(size[old] + times * size[top])
            over = above[old]
            below.append(old)
            above.append(over)
            above[old] = new
            below[over] = new
            for j in own:
                group[j] = new
        top = below[top]
    found = np.array(group)
    return np.where(found >= 0, np.array(size + [0])[found], 0), found


def extension(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, where ``a < b``."""
    done, step = 0, 64
    while b + done < len(words):
        there = words[b + done:b + done + step]
        differ = np.flatnonzero(words[a + done:a + done + len(there)] != there)
        if len(differ):
            return done + int(differ[0])
        done, step = done + len(there), step * 2
    return done


def runs(words: np.ndarray, exponent: int = EXPONENT, length: int = LENGTH) -> list[Run]:
    """``start, length, period`` of all runs in ``words``, by start.

    Words are numbers from 0; negative ones stand between texts and must all differ.
    ``exponent`` is at least 3, so that a run holds two equal roots beside each other.
    """
    if not len(words):
        return []
    found, backwards, last = set(), words[::-1], len(words) - 1
    for ranks in (words, words.max() - words):
        size, group = lyndon_groups([-1, *np.where(words < 0, -1, ranks).tolist()])
        size, group = size[1:], np.append(group[1:], -2)
        at = np.arange(len(words))
        again = (words >= 0) & (group[np.minimum(at + size, len(words))] == group[:-1])
        roots = again.copy()
        for n in range(1, exponent - 2):
            after = at + n * size
            roots &= np.append(again, False)[np.minimum(after, len(words))]
        before = at - size
        roots &= (before < 0) | (group[before] != group[:-1])
        for i in np.flatnonzero(roots).tolist():
            period = int(size[i])
            begin = i - extension(backwards, last - (i + period - 1), last - (i - 1)) if i else 0
            total = i + period + extension(words, i, i + period) - begin
            if total >= max(length, exponent * period):
                found.add((begin, total, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _could_repeat(words: np.ndarray, exponent: int, length: int) -> np.ndarray:
    """Places of words that may belong to a run; negative words never do.

    Every word of a run occurs in it ``exponent`` times.  A word that is rarer in its stretch
    therefore cuts the stretch in two, and nothing of a run is lost.
    """
    kept = np.flatnonzero(words >= 0)
    for _ in range(PASSES):
        before = len(kept)
        stretch = np.cumsum(np.diff(kept, prepend=-2) > 1)
        long = np.bincount(stretch)[stretch] >= length
        kept, stretch = kept[long], stretch[long]
        _, own, count = np.unique(stretch * (words.max() + 1) + words[kept], return_inverse=True, return_counts=True)
        kept = kept[count[own] >= exponent]
        if len(kept) == before:
            break
    return kept


def runs_of_texts(texts: list[list[bytes]], exponent: int = EXPONENT, length: int = LENGTH) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    numbers, found = _Numbers(), [[] for _ in texts]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    words = np.full(begins[-1], -1)
    for text, begin in zip(texts, begins):
        words[begin:begin + len(text)] = np.fromiter(map(numbers.__getitem__, text), dtype=np.int64, count=len(text))
    kept = _could_repeat(words, exponent, length)
    if not len(kept):
        return found
    # What is left lies close together, with one separator at every cut.
    cuts = np.flatnonzero(np.diff(kept) > 1) + 1
    close = np.insert(words[kept], cuts, -1 - np.arange(len(cuts)))
    source = np.insert(kept, cuts, -1)
    for begin, total, period in runs(close, exponent, length):
        text = int(np.searchsorted(begins, source[begin], side="right")) - 1
        found[text].append((int(source[begin] - begins[text]), total, period))
    return found


def collapsed(words: list[bytes], found: list[Run]) -> str:
    """The text with only the first period of every run, its words joined by single spaces."""
    if found:
        kept = np.ones(len(words), dtype=bool)
        for start, total, period in found:
            kept[start + period:start + total] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def repeats_of(text: Column, exponent: int = EXPONENT, length: int = LENGTH) -> Column:
    """A struct of ``runs`` (``start, length, period`` in words, by start) and the ``collapsed`` text.

    Words are what ASCII white space separates.  A null, empty or blank text has no runs and
    collapses to an empty one.  Every row is looked at by itself, so repeated rows get equal results.
    A text is handled whole; it takes time and memory in proportion to its length.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, short, texts, size = [], [], [], 0

            def finish() -> None:
                for words, own in zip(texts, runs_of_texts(texts, exponent, length)):
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    short.append(collapsed(words, own))
                texts.clear()

            for text in batch:
                texts.append((text or "").encode("utf-8", "surrogatepass").split())
                size += len(texts[-1])
                if size >= SLICE:
                    finish()
                    size = 0
            finish()
            yield pd.DataFrame({"runs": found, "collapsed": pd.Series(short, dtype=object)})

    return find(text)
