"""Whitened vectors against plain matrix algebra, on vectors made up for these tests."""

import math

import numpy as np
import pytest

from merchwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, extra string"


def table(spark, vectors: list):
    return spark.createDataFrame([(i, v, "x", f"e{i}") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize(("shift", "scale"), [(0, 1), (3e6, 1), (0, 3e5)])
def test_matches_plain_algebra(spark, shift, scale):
    rng = np.random.default_rng(2)
    sound = (rng.normal(size=(200, 5)) * [5, 3, 2, 1, 0.5] @ rng.normal(size=(5, 5)) * scale + shift).tolist()
    vectors = [*sound, sound[0], sound[0], None, [], [None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = whitening.whiten(table(spark, vectors), ["vec_id", "extra", "n"]).collect()
    x = np.floor(256 * np.array(sound)).astype(int)
    once = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    sums, n = once.sum(0).tolist(), len(once)
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(202) for c in range(1, 5)]
    got = {(r.vec_id, r.component): r for r in rows}
    for c in range(1, 5):
        want = (np.vstack([x, x[:1], x[:1]]) - once.mean(0)) @ directions[:, -c] / math.sqrt(values[-c])
        have = np.array([got[i, c].whitened for i in range(202)])
        assert min(abs(have - want).max(), abs(have + want).max()) < 1e-6
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    for i in range(200):
        exact = sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums, strict=True))
        assert got[i, 1].deviation == (exact if exact < 2**63 else None)
    assert {r.n for r in rows} == {n} and got[5, 1].extra == "e5"
    assert max(r.identity_error for r in rows) < 1e-6


def test_too_little_to_fit(spark):
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [None])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]]).where("false")).count() == 0
    flat = whitening.whiten(table(spark, [[0.0, 1.0], [1.0, 2.0], [2.0, 3.0]])).collect()
    assert {r.component for r in flat} == {1} and flat[0].explained == pytest.approx(1)
