"""Whitening against a plain eigendecomposition of the exact covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import whitening


def test_rank_one_updates_equal_a_full_decomposition():
    chance = np.random.default_rng(1)
    values, vectors, whole = np.zeros(12), np.eye(12), np.zeros((12, 12))
    terms = [chance.normal(size=12) for _ in range(30)]
    terms += [terms[0], np.zeros(12), np.eye(12)[3] * 50, terms[1] * 1e-9, np.ones(12), -terms[2], np.eye(12)[3] * 50]
    for term in terms:
        values, vectors = whitening.rank_one_update(values, vectors, term)
        whole += np.outer(term, term)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, whole, atol=1e-9 * max(1, np.abs(whole).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-10)
        assert (np.diff(values) >= 0).all()


@pytest.mark.parametrize("shape", ["spread", "flat", "twins"])
def test_whitened_vectors_equal_numpy(spark, shape):
    chance = np.random.default_rng(2)
    x = chance.normal(size=(500, 10)) * np.linspace(0.05, 1, 10)
    if shape == "flat":
        x[:, 3:] = x[:, :1] * 2
    if shape == "twins":
        x = np.repeat(x[:250], 2, axis=0)
    bad = [None, [], [1.0], [float("nan")] * 10, [None] * 10, [float("inf")] * 10, [1e30] * 10]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900 + i, v, 1) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int").repartition(7)
    found, model = whitening.whitened_embeddings(table)
    got = {r["vec_id"]: r["whitened"] for r in found.collect()}
    assert sorted(got) == list(range(500))

    whole = np.floor(x * 1024).astype(np.int64) + 100_000
    n, sums = len(x), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    count = min(8, int((values > 1e-9 * values[-1]).sum()))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    assert model.n == n and np.allclose(model.eigenvalues, values) and model.identity_error < 1e-9
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1)
    along = (whole - sums / n) @ vectors / np.sqrt(values) * np.sign((model.components * vectors).sum(axis=0))
    for i in range(n):
        assert got[i]["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(whole[i], sums))
        assert np.allclose(got[i]["along"], along[i], atol=1e-8)


def test_tables_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    for table, n in ((same, 3), (same.limit(0), 0), (same.limit(1), 1)):
        found, model = whitening.whitened_embeddings(table)
        assert found.where(F.size("whitened.along") == 0).count() == n == found.count() and model.n == n


def test_deviations_stay_exact_where_they_leave_the_range():
    x = np.array([[10**9, 5], [0, 0]])
    assert whitening.squared_deviations(x, 10**6, np.array([7, 9])) == [None, 130]
    assert whitening.squared_deviations(x, 2, np.array([7, 9])) == [(2 * 10**9 - 7) ** 2 + 1, 130]
