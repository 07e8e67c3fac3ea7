"""Eigenpairs and whitened vectors against numpy's eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from ludex.llm import contour, whitening

CHANCE = np.random.default_rng(11)
MATRICES = {
    "identity": np.eye(6),
    "repeated": np.diag([3.0, 3, 3, 1, 1, 0, 0]),
    "one": np.array([[2.0]]),
    "zero": np.zeros((3, 3)),
    "rank one": np.ones((5, 5)),
    "many scales": np.diag(10.0 ** -np.arange(9)),
    "dense": np.cov(CHANCE.normal(size=(90, 300))),
    "low rank": np.cov(CHANCE.normal(size=(80, 20)) @ CHANCE.normal(size=(20, 200))),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_pairs(name):
    matrix = MATRICES[name]
    values, vectors = contour.leading_pairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    expected = expected[expected > 1e-11 * max(expected[0], 1e-300)]
    assert len(values) == len(expected)
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * np.abs(matrix).max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * max(1, np.abs(matrix).max()))


def test_count_above():
    matrix = MATRICES["dense"]
    diagonal, beside = contour.tridiagonal(matrix)
    values = np.linalg.eigvalsh(matrix)
    for shift in (values[1:] + values[:-1]) / 2:
        assert contour.count_above(diagonal, beside, shift) == (values > shift).sum()


def test_a_missed_eigenvalue_is_an_error():
    with pytest.raises(ArithmeticError):
        contour.interval_pairs(np.diag([1.0, 2, 3]), 1.5, 3.5, 3)


def test_whitened_vectors(spark):
    vectors = (CHANCE.normal(size=(300, 40)) * np.linspace(0.1, 3, 40) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [rows[3], rows[3], (None, vectors[0].tolist(), None)]
    good = np.array([r[1] for r in rows])
    odd = [None, [], [1.0] * 39 + [None], [1.0] * 39 + [float("nan")], [float("inf")] * 40, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v, "") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(frame.repartition(5)).toPandas().sort_values(["vec_id", "component"], kind="stable")

    x = np.floor(64 * good).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    assert len(found) == n * 32 and (found["n"] == n).all()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    one = found[found["vec_id"] == 7]
    expected = (x[7] - total / n) @ directions / np.sqrt(values)
    assert one["component"].tolist() == list(range(1, 33))
    assert np.allclose(np.abs(one["whitened"]), np.abs(expected), atol=1e-8)
    assert np.allclose(one["explained"], values / np.trace(covariance))
    deviations = found.groupby("vec_id")["deviation"].first()
    assert all(deviations[i] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in range(300))


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    beyond = whitening.whiten(spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e300, 2.0])], schema)).collect()
    assert [(r.component, r.deviation) for r in beyond] == [(1, None)] * 2
