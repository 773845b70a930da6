"""Whitening of small made-up vectors against exact sums and numpy's covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from remitlake.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, vector array<float>, whitened string"


def vectors(n, dims, scale=1.0, seed=3):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims)) * scale).astype(np.float32)


def test_planes_give_exact_products():
    x = np.random.default_rng(1).integers(0, 1 << 40, (77, 5))
    assert (cross_products(x, 40) == x.T.astype(object) @ x.astype(object)).all()


@pytest.mark.parametrize(("n", "dims", "scale"), [(300, 6, 1.0), (500, 40, 0.1), (50, 4, 1e9)])
def test_equals_exact_covariance(spark, n, dims, scale):
    rows = vectors(n, dims, scale)
    odd = [(-1, None, ""), (-2, [1.0] * (dims - 1) + [None], ""), (-3, [math.nan] * dims, ""), (-4, [math.inf] * dims, ""), (-5, [], ""), (-6, [1.0], "")]
    table = spark.createDataFrame([(i, row.tolist(), "") for i, row in enumerate(rows)] + odd, SCHEMA).repartition(3)
    found = whiten(table).collect()
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in row] for row in rows]
    sums = [sum(column) for column in zip(*x)]
    centred = np.array([[n * v - s for v, s in zip(row, sums)] for row in x], object)
    covariance = (centred.T @ centred / n ** 3).astype(float)
    values = np.linalg.eigvalsh(covariance)[::-1]
    width = min(dims, 32)
    assert len(found) == n * width and {r.n for r in found} == {n}
    white = np.zeros((n, width))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == sum(int(v) ** 2 for v in centred[r.vec_id])
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(covariance), rel_tol=1e-6)
    assert found[0].identity_error < 1e-6
    assert np.allclose(white.T @ white / n, np.eye(width), atol=1e-6)
    # Whitened components times their spread are projections on eigenvectors of the covariance.
    axes = (centred.astype(float) / n).T @ white / n / np.sqrt(values[:width])
    assert np.allclose(covariance @ axes, axes * values[:width], atol=1e-6 * values[0])


def test_without_variance_or_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect() == []
    line = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [2.0, 2.0], ""), (2, [2.0, 2.0], "")], SCHEMA)
    assert [r.component for r in whiten(line).collect()] == [1, 1, 1]
