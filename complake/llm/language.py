"""Language identification of whole texts, with spans where a text mixes languages.

Every word gets a score for each language from a letter trigram model.  The script of
the word narrows the candidates first.  A Viterbi pass over the words then finds the
best sequence of languages, where every switch costs a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complake.llm import codepoints as cp

TRIGRAM_BITS = 16
#: What a switch of language costs, as a difference of log likelihoods.
SWITCH = 25.0
#: Documents to learn from for each language; enough for letter statistics.
SAMPLE = 500
#: Times ``SAMPLE`` texts are looked at to find the sample.
MARGIN = 3
#: A script counts for a language if it has at least this share of its letters.
SCRIPT_SHARE = 0.01
NO_LANGUAGE = "und"
#: First code points of Unicode script ranges; each range lasts until the next one.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "armenian"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"),
    (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]


@cache
def script_table() -> np.ndarray:
    names = sorted({name for _, name in SCRIPTS})
    starts = [start for start, _ in SCRIPTS] + [0x110000]
    return np.repeat([names.index(name) for _, name in SCRIPTS], np.diff(starts)).astype(np.uint8)


@dataclass
class Words:
    """The words of some texts: runs of letters."""

    text: np.ndarray      #: index of the text
    start: np.ndarray     #: first code point in that text
    letters: np.ndarray   #: length
    script: np.ndarray    #: script of the first letter
    first: np.ndarray     #: index of the word's first trigram
    trigrams: np.ndarray  #: one for each letter, with its neighbours in the word


def words(texts: list[str]) -> Words:
    chars, begins = cp.joined(texts)
    letter = cp.letter_table()[chars]
    lower = np.where(letter, cp.lower_table()[chars], np.uint32(0))
    at = np.flatnonzero(letter)
    before, after = lower[at - 1], lower[at + 1]  # the last one is a line feed
    if len(at) and at[0] == 0:
        before[0] = 0
    first = np.flatnonzero(before == 0)
    start = at[first]
    text = np.searchsorted(begins, start, side="right") - 1
    return Words(text, start - begins[text], np.diff(np.append(first, len(at))), script_table()[chars[start]],
                 first, cp.trigram_hash(before, lower[at], after, TRIGRAM_BITS))


@dataclass
class LanguageModel:
    """Log likelihoods of trigrams, and the scripts that each language is written in."""

    languages: list[str]
    scores: np.ndarray   #: language x trigram
    scripts: np.ndarray  #: script x language: whether it is a candidate

    def word_scores(self, w: Words) -> np.ndarray:
        """Word x language.  Languages of another script are out of the question."""
        sums = [np.add.reduceat(row[w.trigrams], w.first) if len(w.first) else np.zeros(0) for row in self.scores]
        scores = np.stack(sums, axis=1).astype(np.float32)
        allowed = self.scripts[w.script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, np.float32(-1e6))


def best_path(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word; ``sizes`` has the number of words of each text.

    All texts advance together, a word at a time, the longest first, so that those still
    running are always the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    start, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    stays = np.ones(scores.shape, dtype=bool)
    came, path = np.zeros(len(scores), dtype=np.int32), np.zeros(len(scores), dtype=np.int32)
    total = np.zeros((len(sizes), scores.shape[1]), dtype=np.float64)
    for t, n in enumerate(running):
        at, now = start[:n] + t, total[:n]
        if t:
            came[at] = now.argmax(axis=1)
            switched = now.max(axis=1, keepdims=True) - switch
            stays[at] = now >= switched
            np.maximum(now, switched, out=now)
        now += scores[at]
    state = total.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        at = start[:running[t]] + t
        path[at] = state[:len(at)]
        state[:len(at)] = np.where(stays[at, path[at]], path[at], came[at])
    return path


def identify(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """For each text: ``lang_pred``, ``score`` (its share of the letters) and ``spans``."""
    full, rows = [t or "" for t in texts], []
    for low, high in cp.slices(full):
        w, n = words(full[low:high]), high - low
        path = best_path(model.word_scores(w), np.bincount(w.text, minlength=n))
        count = len(model.languages)
        share = np.bincount(w.text * count + path, weights=w.letters, minlength=n * count).reshape(n, count)
        letters, best = share.sum(axis=1), share.argmax(axis=1)
        turn = np.flatnonzero(np.diff(w.text * count + path, prepend=-1))
        last = np.append(turn[1:], len(path)) - 1
        spans: list[list] = [[] for _ in range(n)]
        for i, j in zip(turn, last[:len(turn)]):
            spans[w.text[i]].append({"start": int(w.start[i]), "end": int(w.start[j] + w.letters[j]),
                                     "lang": model.languages[path[i]]})
        rows += [(model.languages[b] if k else NO_LANGUAGE, s[b] / k if k else 0.0, x)
                 for b, k, s, x in zip(best, letters, share, spans)]
    return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])


def fit(examples: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of up to ``sample`` documents of each language.

    They are those with the smallest hashes of the text, so the sample is the same in every run.
    The number of different texts tells below which hash they lie, give or take, and only hashes
    below it are sorted, so what one task sorts does not grow with the input.  A text counts once
    for its language, however many copies there are.
    Trigrams are counted on the executors; one row of counts for each language comes back.
    """
    named = examples.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    different = named.select("lang", "hash").distinct()
    counts = different.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))  # one row per language, as in the model
    share = F.col("hash") / F.lit(2.0 ** 64) + 0.5
    low = different.join(F.broadcast(counts), "lang").where(share * F.col("texts") <= MARGIN * sample)
    place = Window.partitionBy("lang").orderBy("hash")
    first = low.select("lang", "hash", F.row_number().over(place).alias("place")).where(F.col("place") <= sample)
    chosen = named.join(F.broadcast(first.select("lang", "hash")), ["lang", "hash"]).groupBy("lang", "hash").agg(
        F.min("text").alias("text"))
    size = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                w = words([text])
                scripts = np.bincount(w.script, weights=w.letters, minlength=256).astype(np.int64)
                sums[lang] = sums.get(lang, 0) + np.append(np.bincount(w.trigrams, minlength=size), scripts)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "counts": [x.astype("<i8").tobytes() for x in sums.values()]})

    found: dict[str, np.ndarray] = {}
    for row in chosen.select("lang", "text").mapInPandas(count, "lang string, counts binary").toLocalIterator():
        found[row.lang] = found.get(row.lang, 0) + np.frombuffer(row.counts, dtype="<i8")
    languages = sorted(found)
    if not languages:
        return LanguageModel([NO_LANGUAGE], np.zeros((1, size), np.float32), np.ones((256, 1), bool))
    counts = np.stack([found[x] for x in languages]).astype(np.float64)
    grams, scripts = counts[:, :size] + 0.1, counts[:, size:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, scores, used.T)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``spans(start, end, lang)`` for each text.

    ``lang_pred`` is the language with the most letters, or ``und`` with score 0 for a
    null text or one without a letter.  Spans count code points, ends exclusive.
    """
    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield identify(model, list(batch))

    return predict.asNondeterministic()(text)  # or a filter on the result runs it once more
