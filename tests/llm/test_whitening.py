"""Whitening against numpy's eigenvectors, and contour integration on hard spectra."""

import math

import numpy as np
import pytest

from panelmart.llm.eigen import Inertia, leading_eigenpairs
from panelmart.llm.whitening import fit_whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, whitened int"
TURN = np.linalg.qr(np.random.default_rng(3).standard_normal((40, 40)))[0]


@pytest.mark.parametrize("spectrum", [
    np.arange(40.0, 0, -1), np.ones(40), np.r_[np.full(30, 5.0), np.ones(10)], np.r_[np.full(7, 2.0), np.zeros(33)],
    10.0 ** -np.arange(40), np.r_[1e6, np.linspace(1.0001, 1, 39)], np.r_[np.linspace(2, 1, 31), 0.5, 0.5 - 1e-13, np.full(7, 0.1)],
    np.zeros(40)], ids=["even", "equal", "ties", "low rank", "steep", "cluster", "tie at the end", "nothing"])
def test_eigenpairs_of_hard_spectra(spectrum):
    matrix = (TURN * spectrum) @ TURN.T
    values, vectors = leading_eigenpairs(matrix, 32)
    found = min(32, int((spectrum > 1e-11 * spectrum[0]).sum())) if spectrum[0] else 0
    assert found <= len(values) <= 32
    assert np.allclose(values, spectrum[:len(values)], atol=1e-12 * spectrum[0], rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-12 * spectrum[0]


def test_inertia_counts_eigenvalues_above_a_shift():
    matrix = (TURN * np.arange(40)) @ TURN.T
    assert [Inertia(matrix).above(s) for s in (-1, 0.5, 20.5, 38.5, 50)] == [40, 39, 19, 1, 0]


def test_components_match_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11, [math.nan] + [0.0] * 11, [None] + [0.0] * 11, [math.inf] + [0.0] * 11]
    rows = [(i, v, "x", 0) for i, v in enumerate([*vectors, *odd, vectors[0]])]
    fit = fit_whitening(spark.createDataFrame(rows, SCHEMA).repartition(40), components=5)
    got = {r[0]: (r[1], r[2]) for r in fit.apply(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == {*range(700), 706}

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in [*vectors, vectors[0]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    apart = [[n * c - s for c, s in zip(v, sums)] for v in x]
    assert [got[i][0] for i in (*range(700), 706)] == [sum(c * c for c in v) for v in apart]
    y = np.array(apart, float) / n
    covariance = y.T @ y / n
    values, vectors = np.linalg.eigh(covariance)
    want = y @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    have = np.array([got[i][1] for i in (*range(700), 706)])
    assert np.allclose(have * np.sign((have * want).sum(0)), want, atol=1e-9)
    assert np.allclose(fit.explained, values[::-1][:5] / values.sum()) and fit.identity_error < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, "", 0)], [(i, [0.5, 0.25], "", 0) for i in range(4)]):
        frame = spark.createDataFrame(rows, SCHEMA)
        fit = fit_whitening(frame)
        assert len(fit.explained) == 0 and all(r["whitened"] == [] for r in fit.apply(frame).collect())


def test_a_sum_beyond_64_bits_is_null(spark):
    frame = spark.createDataFrame([(1, [9e8, 0.0], "", 0), (2, [0.0, 0.0], "", 0), (3, [0.0, 0.0], "", 0)], SCHEMA)
    assert [r["deviation"] is None for r in fit_whitening(frame).apply(frame).orderBy("vec_id").collect()] == [True, True, True]
