"""Whitened components against an eigendecomposition of the exact covariance."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pathlytics.llm.bidiagonal import bidiagonalize, right_singular_vectors, squared_singular_values
from pathlytics.llm.whitening import whiten
from pathlytics.sources.tables import table_path


@pytest.mark.parametrize("kind", ["plain", "graded", "low rank", "equal", "zero"])
def test_singular_values_and_vectors(kind):
    a = np.random.default_rng(2).normal(size=(24, 24))
    a = {"plain": a, "graded": a * np.logspace(0, -9, 24), "low rank": np.where(np.arange(24) < 5, a, 0), "equal": np.linalg.qr(a)[0], "zero": 0 * a}[kind]
    values, vectors = right_singular_vectors(a, 8)
    assert np.allclose(values, np.linalg.svd(a)[1] ** 2, rtol=1e-12, atol=1e-28)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
    assert np.allclose(a.T @ (a @ vectors), vectors * values[:vectors.shape[1]], atol=1e-13)


def test_small_values_keep_their_digits():
    # A bidiagonal matrix whose smallest singular value is lost when its normal matrix is formed.
    diagonal, above = np.full(12, 1e-3), np.ones(11)
    diagonal[0] = 1.0
    exact = np.prod(diagonal) ** 2 / np.prod(squared_singular_values(diagonal, above)[:-1])
    assert squared_singular_values(diagonal, above)[-1] == pytest.approx(exact, rel=1e-9)
    assert bidiagonalize(np.diag(diagonal) + np.diag(above, 1))[2].shape == (12, 12)


def check(embeddings, components):
    complete = [(r.vec_id, r.embedding) for r in embeddings.collect()
                if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in e] for _, e in complete], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    wanted = centred @ vectors[:, :components] / np.sqrt(values[:components])
    rows = whiten(embeddings).collect()
    assert len(rows) == n * components and {r.n for r in rows} == {n}
    found = defaultdict(list)
    for r in rows:
        found[r.component].append((r.vec_id, r.deviation, r.whitened))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    for k in range(components):
        own = sorted(zip([v for v, _ in complete], ((n * x - sums) ** 2).sum(axis=1), wanted[:, k]))
        got = sorted(found[k + 1])
        assert [g[:2] for g in got] == [o[:2] for o in own]
        got, own = np.array([g[2] for g in got]), np.array([o[2] for o in own])
        assert min(np.abs(got - own).max(), np.abs(got + own).max()) < 1e-8


def test_all_embeddings(spark, mid_root):
    check(spark.read.parquet(table_path(mid_root, "embeddings")), 8)


def test_odd_vectors(spark):
    random = np.random.default_rng(5)
    rows = [(k, random.normal(size=5).tolist(), k) for k in range(40)]
    rows += [(90, None, 0), (91, [1.0, None, 1.0, 1.0, 1.0], 0), (92, [math.nan, 1.0, 1.0, 1.0, 1.0], 0), (93, [math.inf] * 5, 0), (94, [], 0)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    check(embeddings, 5)
    assert whiten(embeddings.where("vec_id >= 90")).count() == 0
    assert whiten(embeddings.where("vec_id = 3")).count() == 0
    assert whiten(embeddings.where("vec_id = 3").union(embeddings.where("vec_id = 3"))).count() == 0
