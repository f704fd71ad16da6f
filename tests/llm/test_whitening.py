"""Whitening against a plain eigendecomposition of the covariance, and its solver on hard spectra."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegraph.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")


def test_equals_a_plain_decomposition(spark):
    random = np.random.default_rng(5)
    points = (random.normal(size=(900, 7)) @ random.normal(size=(7, 7)) * 40).astype(int) + 1_000_000
    points[300:600] = points[0]
    rows = [(i if i % 50 else None, p.tolist(), "clash") for i, p in enumerate(points)]
    odd = [(1, None, "x"), (2, [None] + [1] * 6, "x")]
    done, model = whitening.whiten(table(spark, rows + odd).repartition(40), components=5)
    assert done.count() == 900 and model.centre.n == 900 and done.columns == ["vec_id", "vector", "whitened"]
    assert model.centre.sums.tolist() == points.sum(axis=0).tolist()
    centred = points - points.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 900)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert np.allclose(model.variances, values, rtol=1e-10) and np.isclose(model.total_variance, centred.var(axis=0).sum(), rtol=1e-12)
    found = {tuple(r.vector): r.whitened for r in done.collect()}
    for p, row in zip(points, centred, strict=True):
        assert np.allclose(np.abs(found[tuple(p.tolist())]), np.abs(row @ directions / np.sqrt(values)), atol=1e-8)
    assert whitening.identity_error(done.select("whitened")) < 1e-10


def test_doubles_short_rows_and_tables_without_variation(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [1.0, -2.0])]
    doubles = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    done, model = whitening.whiten(doubles)
    assert {r.vec_id for r in done.collect()} == {1, 2, 5} and len(model.variances) == 2
    same, model = whitening.whiten(doubles.where("vec_id = 1"))
    assert [r.whitened for r in same.collect()] == [[]] and model.total_variance == 0
    none, _ = whitening.whiten(doubles.limit(0))
    assert none.count() == 0 and whitening.identity_error(none.select("whitened")) == 0


@pytest.mark.parametrize("spread", [np.linspace(1, 9, 30), np.logspace(0, -7, 30), np.repeat([3.0, 2.0, 1.0], 10), np.ones(30), 1 + np.repeat([0, 1e-9, 1e-6], 10)])
def test_solver_on_hard_spectra(spread):
    random = np.random.default_rng(2)
    turned = np.linalg.qr(random.normal(size=(90, 30)))[0] * spread
    matrix = np.linalg.qr(turned @ np.linalg.qr(random.normal(size=(30, 30)))[0], mode="r")
    diagonal, upper, v = whitening.bidiagonal(matrix)
    squares = whitening.squared_singular_values(diagonal, upper)
    assert np.allclose(np.sqrt(squares), np.sort(spread)[::-1], rtol=1e-8)
    z = v @ whitening.singular_directions(diagonal, upper, squares)
    assert np.abs(z.T @ z - np.eye(30)).max() < 1e-8
    assert np.abs(matrix.T @ (matrix @ z) - z * squares).max() < 1e-7 * squares[0]


def test_usable_vectors(spark):
    rows = spark.createDataFrame([([1.0],), ([None],), (None,), ([-math.inf],)], "v array<float>")
    assert [r[0] for r in rows.select(whitening.usable(F.col("v"))).collect()] == [True, False, False, False]
