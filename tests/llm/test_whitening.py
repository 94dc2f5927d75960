"""Whitening against exact fractions and a plain eigendecomposition."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from feedwright.llm.whitening import whiten


def plain_fit(rows):
    """The usable rows' grid vectors, and sums and covariance of the different ones, in fractions."""
    usable = [(i, [floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in usable})
    n, d = len(fit), len(fit[0])
    sums = [sum(x[a] for x in fit) for a in range(d)]
    mean = [Fraction(s, n) for s in sums]
    covariance = [[sum((x[a] - mean[a]) * (x[b] - mean[b]) for x in fit) / n for b in range(d)] for a in range(d)]
    return usable, n, sums, mean, covariance


def check(spark, rows, components=4):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n int").repartition(3)
    found = whiten(frame, components=components).collect()
    usable, n, sums, mean, covariance = plain_fit(rows)
    values, directions = np.linalg.eigh(np.array(covariance, float))
    values, directions = values[::-1], directions.T[::-1]
    k = min(components, len(sums))
    assert len(found) == k * len(usable)
    expected = sorted(
        (i, c + 1, sum((n * a - s) ** 2 for a, s in zip(x, sums)), abs(float(
            np.array([float(a - m) for a, m in zip(x, mean)]) @ directions[c] / values[c] ** 0.5)))
        for i, x in usable for c in range(k)
    )
    for row, (i, c, deviation, size) in zip(sorted(found, key=lambda r: (r.id, r.component, r.deviation, abs(r.whitened))), expected):
        assert (row.id, row.component, int(row.deviation), row.n) == (i, c, deviation, n)
        assert abs(row.whitened) == pytest.approx(size, abs=1e-6)
        assert row.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    return found


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, 1] + 3).tolist()) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(100, 140)] + [rows[1], rows[1]]
    rows += [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [nan] * 6), (204, [inf] * 6)]
    found = check(spark, rows)
    # One sign for all rows: the components are uncorrelated over the different vectors.
    z = {r.id: {} for r in found}
    for r in found:
        z[r.id][r.component] = r.whitened
    table = np.array([[z[i][c] for c in range(1, 5)] for i in range(60)])
    assert np.cov(table.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(4)
    check(spark, [(i, [float(2**44 + int(x) * 2**20), float(-(2**43) - i * 2**21)]) for i, x in enumerate(rng.integers(1000, size=30))])


def test_embeddings(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").limit(80).collect()
    check(spark, [tuple(r) for r in rows])


def test_mixed_lengths_and_equal_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    found = whiten(vectors).collect()
    assert sorted((r.id, r.component, r.whitened, r.explained, r.n) for r in found) == [
        (i, c, 0.0, 0.0, 1) for i in (1, 2) for c in (1, 2)
    ]


def test_no_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None), (2, [nan])], "vec_id long, embedding array<double>")
    assert whiten(vectors).collect() == []
