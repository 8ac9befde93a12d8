from __future__ import annotations

import math

import numpy as np
import pytest

from statline.llm.eigenpairs import count_above, largest_eigenpairs, tridiagonal
from statline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>"


def symmetric(rng, values: list[float]) -> np.ndarray:
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    list(range(40, 0, -1)), [1e6, 1e3, 1.0, 1e-3, 1e-4], [5.0, 5.0, 3.0, 3.0, 3.0, 3.0, 1.0], [1.001 ** -i for i in range(64)], [2.0, 1.0], [3.0],
    [1.0, 1e-5, 9e-6, 8.999e-6, 8.998e-6, *[1e-7] * 40]])
def test_eigenpairs(values):
    matrix = symmetric(np.random.default_rng(1), values)
    found, vectors = largest_eigenpairs(matrix, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=1e-9, atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(values)


def test_counts_of_eigenvalues():
    form = tridiagonal(symmetric(np.random.default_rng(2), [3.0, 2.0, 2.0, 0.0, -1.0]))
    assert [count_above(*form, limit) for limit in (4, 2.5, 1, -0.5, -2)] == [0, 1, 3, 4, 5]


def test_no_variance():
    assert len(largest_eigenpairs(np.zeros((4, 4)), 4)[0]) == 0
    assert len(largest_eigenpairs(np.ones((4, 4)), 4)[0]) == 1


def expected(rows: list[tuple]) -> dict:
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=float)
    n, sums = len(fit), [sum(map(int, c)) for c in fit.T]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    out = {}
    for i, v in x.items():
        for k in range(1, 5):
            out[i, k] = (n, sum((n * a - s) ** 2 for a, s in zip(v, sums)), abs((np.array(v) - fit.mean(axis=0)) @ vectors[:, -k]) / np.sqrt(values[-k]), values[-k] / values.sum())
    return out


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_equals_plain_whitening(spark, size):
    """Large numbers too, whose distances don't fit into 64 bits."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(rng.normal(size=(300, 12)) * size * np.arange(12, 0, -1))]
    rows += [(i + 1000, v) for i, v in rows[:5] * 3]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    right = expected(rows)
    assert len(found) == 4 * len(rows)
    for r in found:
        n, deviation, whitened, explained = right[r["vec_id"], r["component"]]
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        assert math.isclose(abs(r["whitened"]), whitened, rel_tol=1e-6, abs_tol=1e-9) and math.isclose(r["explained"], explained, rel_tol=1e-9)
        assert r["identity_error"] < 1e-9


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [1.0, float("-inf")]), (7, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA + ", x int, n int")
    found = whiten(table).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"], round(abs(r["whitened"]), 9)) for r in found) == [(0, 1, 2, 1.0), (1, 1, 2, 1.0), (1, 1, 2, 1.0)]
    assert whiten(table.limit(0)).count() == 0 and whiten(table.where("vec_id = 1")).count() == 0
