"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np

from complake.llm import similarity

WORDS = [f"w{i}" for i in range(400)]


def plain_groups(docs):
    """The smallest id that each one reaches by links between exact sets of word shingles."""
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_texts():
    """Random texts with copies that change more and more, near the limit of similarity."""
    rng = random.Random(5)
    texts = [None, "", "\t ", "One two", "one TWO", "one two three"]
    for length in (6, 7, 30, 120, 127, 700):
        words = rng.choices(WORDS, k=length)
        texts.append(" ".join(words))
        for _ in range(8):
            for _ in range(rng.randint(0, max(1, length // 60))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            words += rng.choices(WORDS, k=rng.randint(0, length // 30))
            texts.append(" ".join(words))
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark):
    docs = list(enumerate(made_up_texts()))
    table = spark.createDataFrame([(i, t, 0, "b") for i, t in docs + docs[-1:]], "doc_id long, text string, node int, block string")
    found = similarity.similar_documents(table)
    rows = found.collect()
    assert found.columns == ["doc_id", "n_shingles", "component_id"] and len(rows) == len(docs) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(docs)
    assert similarity.similar_documents(table.where("false")).count() == 0


def test_rows_without_an_id_take_part(spark):
    table = spark.createDataFrame([(None, "a b c d e"), (4, "A b c d e"), (None, "f g")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in similarity.similar_documents(table).collect()))) == ["4", "4", "None"]


def test_a_large_group_is_cut_and_all_its_parts_meet(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TOGETHER", 2000)
    docs = list(enumerate(made_up_texts()))
    found = similarity.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(docs)


def test_points_never_rule_out_a_link():
    rng = np.random.default_rng(6)
    sets = []
    for size in (3, 60, 64, 65, 128, 500):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        sets += [np.unique(np.append(base[cut:], rng.integers(0, 1 << 63, new, dtype=np.uint64)))
                 for cut, new in ((0, 0), (size // 20, 0), (0, size // 8), (size // 25, size // 25))]
    sizes = np.array([len(s) for s in sets])

    def groups(links):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    possible = similarity.possible_links(sizes, [similarity.point(s) for s in sets], len(sets))
    assert groups(linked) == groups([*linked, *similarity.real_links(sets)])
    assert groups(possible) == groups([*possible, *linked])
    halves = similarity.possible_links(sizes, [similarity.point(s) for s in sets], 11)
    assert groups(halves) == groups([*halves, *(p for p in linked if (p[0] < 11) != (p[1] < 11))])
