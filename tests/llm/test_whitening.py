"""Whitened embeddings against a plain computation on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import whitening


def test_whitening_equals_a_plain_computation(spark):
    points = np.random.default_rng(3).normal(size=(400, 6)) * [5, 3, 3, 1, 0.1, 0.001] + 100
    points[50:150] = points[0]  # a vector that many rows share
    odd = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e200] * 6]
    rows = [(i, p, "x", i) for i, p in enumerate([*points.tolist(), *odd])] + [(None, points[1].tolist(), "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, n long")
    got = whitening.whiten(table, components=4).collect()

    x = np.floor(1024 * np.vstack([points, points[1]])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 4 * n and {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    signs = {}
    for r in got:
        i = 1 if r.vec_id is None else r.vec_id
        expected = (x[i] - sums / n) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        if i == 0:
            signs[r.component] = np.sign(expected * r.whitened)
    for r in got:
        i = 1 if r.vec_id is None else r.vec_id
        expected = (x[i] - sums / n) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        assert r.whitened == pytest.approx(signs[r.component] * expected, abs=1e-7)
        assert int(r.deviation) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], sums))
        assert r.explained == pytest.approx(values[-r.component] / covariance.trace(), rel=1e-9)


def test_large_deviations_stay_exact(spark):
    rows = [(i, [float(1_000_000 * (i % 2)), float(i)]) for i in range(3001)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id = 1")
    x = [[int(1024 * v) for v in p] for _, p in rows]
    sums = [sum(c) for c in zip(*x)]
    assert int(got.first().deviation) == sum((3001 * a - b) ** 2 for a, b in zip(x[1], sums)) > 2**63


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in [[], [(1, None)], [(i, [0.5, 0.25]) for i in range(5)]]:
        got = whitening.whiten(spark.createDataFrame(rows, schema))
        assert got.count() == 0 and got.columns[-1] == "identity_error"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(5)], schema)
    assert whitening.whiten(line).agg(F.max("component")).first()[0] == 1


@pytest.mark.parametrize("size", [1, 2, 7, 30])
def test_pivots_count_eigenvalues_exactly(size):
    pick = np.random.default_rng(size)
    for _ in range(20):
        matrix = pick.integers(-3, 4, (size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*(values[:-1] + np.diff(values) / 2)[np.diff(values) > 1e-6], values[0] - 1, values[-1] + 1]:
            assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 1], [1, 0, 0, 0], [1e6, 1, 1e-3, 1e-4], [3]])
def test_equal_and_vanishing_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(9).normal(size=(len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 3)
    assert found == pytest.approx([v for v in values if v][:3], abs=1e-13 * max(values))
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(vectors @ matrix - found[:, None] * vectors).max() < 1e-12 * max(values)
