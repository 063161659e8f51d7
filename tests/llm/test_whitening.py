"""Whitening of embeddings against NumPy's own eigenvectors, on small vectors made up here."""

import math

import numpy as np
from pyspark.sql import functions as F

from wattgrid.llm import whitening

RNG = np.random.default_rng(5)


def test_components_equal_those_of_a_dense_solver():
    for size in (1, 2, 3, 17, 40):
        spread = RNG.normal(size=(size, size)) * np.geomspace(1, 1e-3, size)
        matrix = spread.T @ spread
        values, vectors = whitening.leading_components(matrix, 12)
        expected = np.linalg.eigvalsh(matrix)[::-1][:12]
        assert np.abs(values - expected).max() <= 1e-13 * expected[0]
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * expected[0]
        assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-12


def test_equal_eigenvalues_get_orthogonal_vectors():
    turned, _ = np.linalg.qr(RNG.normal(size=(30, 30)))
    for values in (np.ones(30), np.repeat([5.0, 2.0, 2.0 + 1e-12], 10), np.r_[7.0, np.zeros(29)]):
        matrix = (turned * values) @ turned.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_components(matrix, 20)
        assert np.abs(found - np.sort(values)[::-1][:20]).max() < 1e-13 * 30
        assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_whitened_vectors_are_uncorrelated_whatever_their_mean(spark):
    x = RNG.normal(size=(300, 6)) @ RNG.normal(size=(6, 6)) + 1e7
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(0, x[0].tolist())]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] + [1.0] * 5),
           (904, [math.inf] + [1.0] * 5), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("old"))
    found, fitted = whitening.whiten(table, 4)
    assert fitted.rows == 301 and found.count() == 301
    assert whitening.identity_error(found) < 1e-9
    all_x = np.array([v for _, v in rows])
    values, vectors = np.linalg.eigh(np.cov(all_x.T, bias=True))
    expected = (all_x - all_x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r.vec_id: r.whitened for r in found.collect()}
    got = np.array([got[k] for k, _ in rows])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-6


def test_tables_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    found, fitted = whitening.whiten(table)
    assert fitted.rows == 2 and [r.whitened for r in found.collect()] == [[], []]
    found, fitted = whitening.whiten(table.limit(0))
    assert fitted is None and found.count() == 0


def test_squared_deviations_are_exact(spark):
    x = [[10**6 + 3, 5], [10**6, 7], [10**6 - 9, 900]]
    sums = [sum(c) for c in zip(*x)]
    table = spark.createDataFrame([(v,) for v in x] + [([2**62, 1],)], "v array<long>")
    found = [r[0] for r in table.select(whitening.squared_deviation("v", 3, sums)).collect()]
    assert found == [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x] + [None]
