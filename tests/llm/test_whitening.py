"""Whitened embeddings against numpy on the whole table at once."""

import numpy as np

from complake.llm import whitening

ROWS = "vec_id long, embedding array<float>, weight string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "w") for i, v in enumerate(vectors)], ROWS)


def check(spark, vectors, by_count):
    found = whitening.whiten(table(spark, vectors), components=3, by_count=by_count).collect()
    kept = {i: v for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = np.array([np.floor(np.pad(np.float32(v).astype(float), (0, 5 - len(v))) * 256) for v in kept.values()]).astype(int)
    fit = x if by_count else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 3 * len(kept)
    for place, (i, own) in enumerate(zip(kept, x)):
        rows = sorted((r for r in found if r.vec_id == i), key=lambda r: r.component)
        assert [r.component for r in rows] == [1, 2, 3]
        assert {(r.n, int(r.deviation)) for r in rows} == {(len(fit), int(((len(fit) * own - fit.sum(axis=0)) ** 2).sum()))}
        expected = (own - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-9)
        assert np.allclose([r.explained for r in rows], values[::-1][:3] / values.sum())
        assert rows[0].identity_error < 1e-9


def test_whitened_parts_equal_those_of_the_whole_table(spark):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(60, 5)) * [3, 2, 1.5, 1, .5]).tolist()
    # Made-up odd rows: left out, copies, a shorter vector, an empty one.
    vectors += [None, [None, 1., 1., 1., 1.], [float("nan")] * 5, [float("inf"), 0., 0., 0., 0.], *[vectors[0]] * 40, [1., 2.], []]
    check(spark, vectors, by_count=False)
    check(spark, vectors, by_count=True)


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [[1., 2.]] * 3)).count() == 0
    assert {r.component for r in whitening.whiten(table(spark, [[1., 2.], [2., 4.], [3., 6.]])).collect()} == {1}


def test_deviations_stay_exact_beyond_64_bits():
    model = whitening.Whitening(10 ** 9, [10 ** 12, 3], np.zeros((2, 0)), [])
    assert model.deviations(np.array([[10 ** 6, 1]])) == [(10 ** 15 - 10 ** 12) ** 2 + (10 ** 9 - 3) ** 2]
