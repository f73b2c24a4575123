"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlake.llm.whitening import fit_whitening, leading_components, whiten, whole_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, n int"


def dense(x):
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    return len(fit), fit.sum(axis=0), values[::-1], vectors[:, ::-1]


def test_components_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(150, 12)) * np.linspace(2, 0.2, 12)).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [1.0, None] + [0.0] * 10, 0), (902, [float("nan")] * 12, 0), (903, [float("-inf")] * 12, 0), (904, [], 0)]
    usable = whole_vectors(spark.createDataFrame(rows + rows[:30] + odd, EMBEDDINGS))
    fitted = fit_whitening(usable)
    got = whiten(usable, fitted).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    n, sums, values, components = dense(x)
    assert len(got) == 4 * 180 and set(got.vec_id) == set(range(150)) and set(got.n) == {n}
    assert np.allclose(fitted.variances, values[:4], rtol=1e-12) and fitted.identity_error < 1e-10
    for k in range(4):
        part = got[got.component == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - sums / n) @ components[:, k] / np.sqrt(values[k])
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0] * want[0]), want, atol=1e-10)
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-10)


def test_repeated_values_are_all_found():
    rows = np.diag([3.0, 3.0, 3.0, 1.0, 1.0, 0.0])
    products = lambda p: (rows.T @ (rows @ p), float((rows**2).sum()))
    _, squares, _ = leading_components(products, 6, 4)
    assert squares == pytest.approx([9, 9, 9, 1])


def test_tables_with_few_vectors(spark):
    empty = whole_vectors(spark.createDataFrame([], EMBEDDINGS))
    assert fit_whitening(empty) is None
    same = whole_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.0], 0), (3, [1.0, 2.0], 0)], EMBEDDINGS))
    fitted = fit_whitening(same)
    got = whiten(same, fitted).toPandas()
    # Two distinct vectors have one direction; the other components have no variance.
    assert fitted.n == 2 and len(got) == 9
    assert got[got.component == 1].whitened.abs().round(9).tolist() == [1, 1, 1]
    assert got[got.component > 1].whitened.isna().all()


def test_deviations_beyond_a_long_are_null(spark):
    large = whole_vectors(spark.createDataFrame([(1, [1e12], 0), (2, [-1e12], 0)], EMBEDDINGS))
    assert whiten(large, fit_whitening(large)).toPandas().deviation.isna().all()
