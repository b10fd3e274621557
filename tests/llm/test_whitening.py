"""Whitening and its eigenvalues against numpy's own decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mandiflow.llm.whitening import GRID, ORIGIN, fit_whitening, inertia, leading_eigenpairs, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int, n string"


@pytest.mark.parametrize("seed", range(6))
def test_inertia_counts_positive_eigenvalues(seed):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((9, 9))
    for matrix in (x + x.T, x @ x.T, np.zeros((3, 3)), np.array([[0.0, 1.0], [1.0, 0.0]]), (x + x.T) * (1 - np.eye(9))):
        assert inertia(matrix) == (np.linalg.eigvalsh(matrix) > 1e-9).sum()


@pytest.mark.parametrize("values", [range(1, 13), [5, 5, 5, 2, 2, 1], [1, 1 + 1e-9, 3], [4, 2, 0, 0, 0], [7], [0, 0]])
def test_eigenpairs_with_ties_and_gaps(values):
    values = np.array(values, dtype=float)
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (q * values) @ q.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 8)
    want = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(found, want, atol=1e-12 * max(values.max(), 1)) and len(found) == len(want)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-11 * max(values.max(), 1))


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in v] for v in rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, None, "extra") for i, v in enumerate(vectors + odd)] + [(0, vectors[0], 1, "again")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    x = np.floor(GRID * np.array([*vectors, vectors[0]])).astype(int) + ORIGIN
    n, total = len(x), x.sum(axis=0)
    apart = x - total / n
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    want = np.abs(apart @ axes[:, ::-1] / np.sqrt(values[::-1]))
    got = whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()
    assert len(got) == 6 * 301 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for i in (0, 7, 299):
        own = got[got.vec_id == i].iloc[-6:] if i else got[got.vec_id == 0].drop_duplicates()
        assert np.allclose(np.abs(own.whitened), want[i], atol=1e-9)
        assert set(own.deviation) == {int(((n * x[i] - total) ** 2).sum())}
        assert np.allclose(own.explained, values[::-1] / values.sum())


def test_huge_entries_and_no_spread(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7) * 1e8, float(i % 5)]) for i in range(50)], "vec_id long, embedding array<double>")
    model = fit_whitening(vectors)
    x = [(int(64 * (i % 7) * 1e8), 64 * (i % 5)) for i in range(50)]
    sums = [sum(c) for c in zip(*x, strict=True)]
    want = {i: sum((50 * v - s) ** 2 for v, s in zip(x[i], sums, strict=True)) for i in range(50)}
    assert {r.vec_id: int(r.deviation) for r in whiten(vectors, model).collect()} == want
    assert fit_whitening(vectors.where("vec_id = 3")) is None and fit_whitening(vectors.where("false")) is None
