"""Eigenvalues and whitened vectors against plain computations, on small rows made up for the test."""

import numpy as np
import pytest

from repscope.llm import whitening as W


def spectra():
    r = np.random.default_rng(3)
    turn = np.linalg.qr(r.standard_normal((12, 12)))[0]
    yield "spread", turn @ np.diag(10.0 ** np.arange(12)[::-1]) @ turn.T
    yield "close", turn @ np.diag(1 + 1e-9 * np.arange(12)) @ turn.T
    yield "equal", turn @ np.diag([5.0] * 3 + [2.0] * 4 + [0.0] * 5) @ turn.T
    yield "diagonal", np.diag([3.0, 1.0, 2.0, 2.0])
    yield "mixed signs", turn @ np.diag(np.arange(12.0) - 6) @ turn.T
    yield "zero", np.zeros((4, 4))
    yield "single", np.array([[7.0]])


@pytest.mark.parametrize(("name", "matrix"), list(spectra()))
def test_leading_eigenvectors(name, matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = W.leading(matrix, 8)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=1e-13 * size * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * size * len(matrix))


def test_counts_eigenvalues_above_a_number():
    matrix = np.random.default_rng(1).standard_normal((9, 9))
    matrix += matrix.T
    found = np.linalg.eigvalsh(matrix)
    slim = W.tridiagonal(matrix)
    assert all(W.count_above(*slim, x) == (found > x).sum() for x in np.linspace(-9, 9, 200))


def test_whitened_vectors(spark):
    x = (np.random.default_rng(2).standard_normal((300, 5)) * [1, 5, 20, 3, 9]).round().astype(int) * 7 + 1_000_000
    rows = [(k, row.tolist(), "other") for k, row in enumerate(x)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    found = W.whitened(spark.createDataFrame(rows + odd, "vec_id long, x array<long>, component string").repartition(3), 3).collect()
    assert len(found) == 900 and {r.vec_id for r in found} == set(range(300))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.zeros((300, 3))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.deviation == ((300 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-9)


def test_rows_without_variance_have_no_components(spark):
    assert W.whitened(spark.createDataFrame([], "vec_id long, x array<long>")).count() == 0
    assert W.whitened(spark.createDataFrame([(1, [5, 5]), (1, [5, 5])], "vec_id long, x array<long>")).count() == 0


def test_deviations_stay_exact():
    x = np.array([[10**6 + 5, 10**6], [10**6, 10**6]])
    assert W._deviations(x, 2, x.sum(axis=0)) == [25, 25]
    assert W._deviations(x * 10**6, 2, x.sum(axis=0) * 10**6) == [25 * 10**12, 25 * 10**12]
    assert W._deviations(x * 10**10, 2, x.sum(axis=0) * 10**10) == [None, None]
