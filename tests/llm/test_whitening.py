"""Whitening against NumPy's own eigendecomposition, on small random vectors."""

import numpy as np
import pytest

from workforce.llm.whitening import Spectrum, in_steps, updated, whitened

SCHEMA = "vec_id long, embedding array<double>, x int"


def of(spark, vectors, components=32, parts=5):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], 0) for k, v in enumerate(vectors)]
    return whitened(in_steps(spark.createDataFrame(rows, SCHEMA).repartition(parts)), components).collect()


def test_updates_keep_the_eigendecomposition():
    rng = np.random.default_rng(2)
    matrix, values, vectors = np.zeros((12, 12)), np.zeros(12), np.eye(12)
    for k in range(60):
        step = np.eye(12)[k % 12] if k % 3 == 0 else rng.normal(size=12) * 10.0 ** rng.integers(-6, 3)
        weight = float(k % 7 > 0)
        matrix += weight * np.outer(step, step)
        values, vectors = updated(values, vectors, step, weight)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, matrix, atol=1e-9 * max(1, np.abs(matrix).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-9)


def test_combined_spectra_hold_all_vectors():
    x = np.random.default_rng(3).integers(-50, 50, (90, 8)) + 1_000_000
    parts = []
    for piece in (x[:1], x[1:30], x[30:]):
        parts.append(Spectrum(8))
        for row in piece:
            parts[-1].add(row)
    found = parts[0].combine(parts[1]).combine(parts[2])
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert found.count == 90 and np.allclose(found.mean, x.mean(0))
    assert np.allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, scatter, atol=1e-5)


@pytest.mark.parametrize("count, size, components", [(400, 20, 6), (300, 5, 32), (4, 9, 32)])
def test_whitened_values_equal_a_full_decomposition(spark, count, size, components):
    rng = np.random.default_rng(count)
    c = rng.normal(size=(count, size)) @ np.diag(np.linspace(3, 0.5, size)) @ np.linalg.qr(rng.normal(size=(size, size)))[0]
    c[count // 2] = c[0]
    rows = of(spark, c, components)
    x = np.floor(64 * c).astype(np.int64) + 1_000_000
    away = count * x - x.sum(0)
    values, axes = np.linalg.eigh((away / count).T @ (away / count) / count)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    expected = away / count @ axes[:, :kept] / np.sqrt(values[:kept])
    for row in rows:
        assert row.n == count and row.deviation == sum(int(v) ** 2 for v in away[row.id])
        assert np.allclose(np.abs(row.whitened), np.abs(expected[row.id]), atol=1e-7)
        assert np.allclose(row.explained, values[:kept] / values.sum()) and row.identity_error < 1e-9
    signs = np.array([r.whitened for r in rows]) * expected[[r.id for r in rows]]
    assert len(rows) == count and ((signs > -1e-7).all(0) | (signs < 1e-7).all(0)).all()


def test_odd_vectors(spark):
    odd = [None, [None, 1], [float("nan"), 1], [float("inf"), 1], [1e300, 1], [1], []]
    rows = of(spark, [[1, 2], [3, 5], [1, 2], [0, 0], *odd])
    assert sorted(r.id for r in rows) == [0, 1, 2, 3]
    assert [r.whitened for r in of(spark, [[1, 2]] * 5)] == [[]] * 5
    assert of(spark, []) == [] and of(spark, [None, []]) == []
