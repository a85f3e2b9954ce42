"""Runs of repeated wording against a search that tries every period."""

import random

from pyspark.sql import functions as F

from complake.llm import periodicity


def plain_runs(words, exponent, length):
    found = []
    for period in range(1, len(words) // exponent + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            total = end + period - begin
            part = words[begin:begin + total]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if end > begin and total >= max(length, exponent * period) and not shorter:
                found.append((begin, total, period))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randint(0, 60):
        words += [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
    return words


def test_lyndon_groups_give_the_longest_lyndon_word_at_each_place():
    rng = random.Random(3)
    for _ in range(300):
        ranks = [rng.randint(0, 2) for _ in range(rng.randint(1, 12))]
        sizes, _ = periodicity.lyndon_groups([-1, *ranks])
        longest = [max(j - i for j in range(i + 1, len(ranks) + 1)
                       if all(ranks[i:j] < ranks[k:j] for k in range(i + 1, j))) for i in range(len(ranks))]
        assert sizes[1:].tolist() == longest


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(4)
    for exponent, length in ((4, 6), (3, 3)):
        for _ in range(150):
            texts = [repetitive(rng) for _ in range(3)]
            assert periodicity.runs_of_texts(texts, exponent, length) == [plain_runs(t, exponent, length) for t in texts]


def test_every_row_keeps_the_first_period_of_its_runs(spark):
    # Made-up texts: null, empty, blank, no run, two runs, a no-break space inside a word, a very long run.
    texts = [None, "", " \n", "so it goes", "go on go on go on go on now now now now now now end", "a b " * 6, "x y " * 100_000]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate([*texts, texts[4]])], "doc_id int, text string, runs string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", periodicity.repeats_of(F.col("text")).alias("found")).collect()}
    assert [found[i].collapsed for i in range(8)] == [
        "", "", "", "so it goes", "go on now end", "a b", "x y", "go on now end"]
    assert [tuple(r) for r in found[4].runs] == [(0, 8, 2), (8, 6, 1)]
    assert [tuple(r) for r in found[6].runs] == [(0, 200_000, 2)]
    assert docs.where("false").select(periodicity.repeats_of(F.col("text"))).count() == 0
