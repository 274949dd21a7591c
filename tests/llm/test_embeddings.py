"""Top-k search and whitening against plain linear algebra on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sextant.llm.bitslices import top_k
from sextant.llm.vectors import fixed_point
from sextant.llm.whitening import fit_whitening, identity_error, one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, rank int, score long, n long"
UNUSABLE = [None, [], [1.0, None, 2.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1e30] * 5, [1.0, 2.0]]


def table(spark, vectors, ids=None):
    rows = [(ids[i] if ids else i, v, 1, 2, 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("scale", [4, 1024])
def test_top_k_matches_all_inner_products(spark, scale):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (300, 5)).astype(np.float32)
    vectors[50:120] = vectors[7]  # a large group of copies
    ids = [int(i) if i % 40 else 40 for i in range(300)]  # some rows share an id
    df = table(spark, vectors.tolist() + UNUSABLE + [[9.0] * 5], ids + list(range(1000, 1007)) + [None])
    x = np.floor(vectors.astype(float) * scale).astype(int)
    want = []
    for i in (i for i in range(300) if ids[i] % 20 == 0):
        best = sorted((-int(x[i] @ x[j]), ids[j]) for j in range(300) if j != i)[:10]
        want += [(ids[i], rank + 1, other, -score) for rank, (score, other) in enumerate(best)]
    numbers = df.select("vec_id", "score", "rank", fixed_point(F.col("embedding"), scale).alias("x"))
    for limits in ({}, {"part_rows": 70, "tile_queries": 4}):
        assert sorted(map(tuple, top_k(numbers, "x", F.col("vec_id") % 20 == 0, **limits).collect())) == sorted(want)


def test_few_or_no_rows_give_what_there_is(spark):
    search = lambda rows: top_k(table(spark, rows).select("vec_id", fixed_point(F.col("embedding"), 8).alias("x")), "x", F.col("vec_id") == 0).collect()
    assert search([]) == search(UNUSABLE[:1]) == search([[1.0, 2.0]]) == []
    assert [tuple(r) for r in search([[1.0, 2.0], [1.0, -1.0], [0.0, 0.0]])] == [(0, 1, 2, 0), (0, 2, 1, -64)]


def test_jacobi_on_the_cholesky_factor_gives_eigenvectors():
    rng = np.random.default_rng(2)
    for width, rank in ((1, 1), (7, 7), (20, 6), (64, 64)):
        half = rng.normal(size=(width, rank)) * 10.0 ** -rng.integers(0, 4, rank)
        scatter = half @ half.T
        axes = one_sided_jacobi(pivoted_cholesky(scatter))
        assert axes.shape == (width, rank) and np.allclose(axes @ axes.T, scatter, atol=1e-12 * np.trace(scatter))
        assert np.allclose((axes**2).sum(0), np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-6)


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[:, 5] = vectors[:, 4]  # one direction without variance of its own
    df = table(spark, vectors.tolist() + UNUSABLE).select("vec_id", "n", fixed_point(F.col("embedding"), 64, 10**6).alias("x"))
    model = fit_whitening(df, "x", most=4)
    got = {r.vec_id: r for r in whiten(df, "x", model).collect()}
    x = np.floor(64 * vectors.astype(float)).astype(int) + 10**6
    centred = x - x.mean(0)
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(centred.T @ centred / 400))
    want = centred @ axes / np.sqrt(values)
    found = np.array([got[i].whitened for i in range(400)])
    assert set(got) == set(range(400)) and model.n == 400
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert [got[i].deviation for i in range(400)] == ((400 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / 400)) and identity_error(df, "x", model) < 1e-9
    assert len(fit_whitening(df, "x").explained) == 5


def test_whitening_of_constant_and_missing_vectors(spark):
    for rows, n in (([], 0), (UNUSABLE[:1], 0), ([[1.0, 2.0]] * 3, 3)):
        df = table(spark, rows).select("vec_id", fixed_point(F.col("embedding"), 64).alias("x"))
        model = fit_whitening(df, "x")
        assert model.n == n and identity_error(df, "x", model) == 0
        assert [(r.whitened, r.deviation) for r in whiten(df, "x", model).collect()] == [([], 0)] * n
