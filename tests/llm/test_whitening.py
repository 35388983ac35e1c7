"""Whitening against a plain version, on vectors made up for the test."""

import numpy as np
import pytest

from kpiloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_matches_brute_force(spark, by_count):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(80, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype(np.float32)
    vectors = np.concatenate((vectors, np.repeat(vectors[:1], 40, axis=0)))
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [1.0, None, 0.0], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0), (904, [], 0), (905, [1e30] * 6, 0)]
    rows.append((None, vectors[5].tolist(), 0))
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), by_count=by_count).collect()}
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    everything = np.concatenate((whole, whole[5:6]))
    fit = everything if by_count else np.unique(everything, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(got) == {(k, c) for k in [*range(len(vectors)), None] for c in (1, 2, 3, 4)}
    for c in range(1, 5):
        expected = (whole - sums / n) @ axes[:, -c] / np.sqrt(variances[-c])
        found = np.array([got[k, c].whitened for k in range(len(whole))])
        assert np.allclose(found, expected * np.sign(found[0] * expected[0]), atol=1e-9)
        assert np.isclose(got[0, c].explained, variances[-c] / variances.sum())
    for k, x in enumerate(whole):
        assert (got[k, 1].n, got[k, 1].deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True)))
        assert got[k, 1].identity_error < 1e-9


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)], SCHEMA)).count() == 0
    # two vectors differ in one direction only; those of another length have a fit of their own
    rows = [(1, [0.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, [0.0, 1.0, 5.0], 0), (4, [0.0, 2.0, 5.0], 0), (5, [0.0, 2.0, 5.0], 0)]
    got = sorted((r.vec_id, r.component, r.n, abs(r.whitened)) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(k, 1, 2, 1.0) for k in (1, 2, 3, 4, 5)]
