"""Whitening against numpy's own eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfwise.llm.whitening import fit_whitening, moments, principal_axes, usable, whiten


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (5, 3), (16, 16), (33, 33), (4, 0), (0, 0)])
def test_axes_are_the_eigenvectors(size, rank):
    pick = np.random.default_rng(size)
    covariance = np.zeros((size, size)) if not rank else np.cov((pick.normal(size=(200, rank)) @ pick.normal(size=(rank, size))).T, bias=True).reshape(size, size)
    eigenvalues, axes = principal_axes(covariance)
    assert len(eigenvalues) == rank and (np.diff(eigenvalues) <= 0).all()
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12)
    assert np.allclose((axes * eigenvalues) @ axes.T, covariance, atol=1e-10)


@pytest.fixture(scope="module")
def vectors(spark):
    """Correlated vectors far from zero, among them repeated rows and rows that can't be used."""
    pick = np.random.default_rng(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(1e6 + pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6)))]
    odd = [(900, None, "x"), (901, [1.0] * 5 + [None], "x"), (902, [math.nan] * 6, "x"), (903, [math.inf] * 6, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    return spark.createDataFrame([*rows, rows[0], (None, rows[1][1], None), *odd], "vec_id long, vector array<double>, whitened string").repartition(3)


def test_whitened_vectors(vectors):
    good = usable(vectors, "vector")
    assert good.count() == 302
    model = fit_whitening(good, "vector", components=4)
    found = whiten(good, "vector", model)
    assert found.columns == ["vec_id", "vector", "whitened"]
    rows = found.collect()
    x, z = np.array([r.vector for r in rows]), np.array([r.whitened for r in rows])
    y = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(y.T @ y / len(y))
    want = (y @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert np.abs(np.abs(z) - np.abs(want)).max() < 1e-7
    assert np.abs(moments(found, "whitened").covariance - np.eye(4)).max() < 1e-10
    assert sum(model.explained) == pytest.approx(values[::-1][:4].sum() / values.sum())


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<double>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        good = usable(spark.createDataFrame(rows, schema), "vector")
        found = whiten(good, "vector", fit_whitening(good, "vector"))
        assert [r.whitened for r in found.collect()] == [[] for _, v in rows if v]
