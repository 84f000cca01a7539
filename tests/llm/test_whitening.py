import math
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.whitening import polar_factor, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, component string, i long"


def table(spark, vectors):
    """Embeddings with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "c", 2) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [3.0], [5.0, 5.0, 5.0], [1.0, 0.0, 0.0], [0.0, 0.0], [4.0, 3.0, 2.0, 1.0, 0.0], [1e6, 1.0, 1e-3, 1e-6],
    [2.0, 1.0, 1.0, 0.0], list(range(40)), [1 + 1e-13, 1.0, 1 - 1e-13], [1.0] * 20 + [1.5] * 20,
])
def test_components_are_eigenvectors(values):
    """Also with equal eigenvalues and with one right at the mean, where the first shift fails."""
    a = symmetric(values)
    found, vectors = principal_components(a)
    size = max(1e-300, np.abs(values).max())
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * size


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    signs = polar_factor(symmetric([5.0, 1e-9, -1e-7, -300.0]))
    assert np.allclose(signs @ signs, np.eye(4)) and np.isclose(np.trace(signs), 0)


def test_whitening_equals_plain_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((60, 6)) @ np.diag([4, 2, 1, 0.5, 0.2, 0.1])).astype("float32").tolist()
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = whiten(table(spark, vectors + [vectors[0]] * 20 + odd), components=4).collect()
    assert Counter(r["vec_id"] for r in rows) == dict.fromkeys(range(80), 4)
    x = np.floor(np.array(vectors, dtype="float32").astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    for component in range(1, 5):
        got = {r["vec_id"]: r for r in rows if r["component"] == component}
        white = np.array([got[i]["whitened"] for i in range(60)])
        assert np.allclose(np.abs(white), np.abs(expected[:, component - 1])) and abs(white @ expected[:, component - 1]) > 59
        assert all(np.isclose(r["explained"], values[-component] / values.sum()) and r["identity_error"] < 1e-10 for r in got.values())
        assert [got[i]["deviation"] for i in range(60)] == [int(((n * v - sums) ** 2).sum()) for v in x]


def test_tables_without_variance_or_rows(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in rows)
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_large_entries_keep_exact_deviations(spark):
    rows = whiten(table(spark, [[3e6, 0.0], [-3e6, 1.0], [1e12, 0.0]]), components=1).orderBy("vec_id").collect()
    assert rows[2]["deviation"] is None  # beyond 64 bits
    small = whiten(table(spark, [[3e6, 0.0], [-3e6, 1.0]]), components=1).orderBy("vec_id").collect()
    assert small[0]["deviation"] == (2 * 768_000_000) ** 2 + 256**2
