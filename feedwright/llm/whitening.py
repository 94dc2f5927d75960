"""Whitening embeddings: directions of greatest variance, each scaled to variance one.

Vectors are first rounded down to a grid, so that all sums are whole numbers
and do not depend on the order in which tasks add them.  The covariance comes
from variances alone, by polarisation: with the variance of every dimension and
of the sum of every two dimensions,

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

Values are centred at the whole number next to their mean before squaring; the
rest of the mean, less than one half, is taken off in exact fractions at the
end.  Tasks add up their rows first, so what is shuffled and what reaches the
driver grows with the square of the dimensions and not with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import materialise

GRID = 256
# Grid points beyond this are not whole numbers in double precision any more.
LARGEST = 1 << 53
SUMS = "a int, b int, total decimal(38,0)"
WHITENED = "component int, deviation decimal(38,0), whitened double"


class Whitening(NamedTuple):
    """What the fit found: vector count, sums by dimension, components (rows) and their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float


def grid_points(vector: Column, grid: int = GRID) -> Column:
    """The vector's entries as whole numbers of 1/grid, rounded down; null if it is unusable."""
    scaled = F.transform(vector, lambda c: c.cast("double") * grid)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(x: np.ndarray, largest: int, terms: int) -> np.ndarray:
    """x as 64-bit numbers if sums of that many terms of that size fit, else as Python's whole numbers."""
    return x if largest * terms < 1 << 63 else x.astype(object)


def _sum_rows(sums: dict[tuple[int, int], int]) -> pa.RecordBatch:
    columns = [pa.array([k[0] for k in sums], pa.int32()), pa.array([k[1] for k in sums], pa.int32())]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([int(v) for v in sums.values()], pa.decimal128(38))], ["a", "b", "total"]
    )


def _dimension_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of every dimension (a, -1) and the number of rows (-1, -1)."""
    n, sums = 0, None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch["x"])
            part = _exact(x, int(np.abs(x).max(initial=0)), len(x)).sum(axis=0).astype(object)
            n, sums = n + len(x), part if sums is None else sums + part
    if n:
        yield _sum_rows({(-1, -1): n, **{(a, -1): s for a, s in enumerate(sums)}})


def _square_sums(centre: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of squares, centred, of every dimension (a, a) and of the sum of every two (a, b)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d, sums = len(centre), None
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch["x"]) - np.array(centre, np.int64)
            y = _exact(y, 4 * int(np.abs(y).max(initial=0)) ** 2, len(y))
            part = [(y * y).sum(axis=0)] + [((y[:, a, None] + y[:, a + 1 :]) ** 2).sum(axis=0) for a in range(d - 1)]
            part = np.concatenate(part).astype(object)
            sums = part if sums is None else sums + part
        if sums is not None:
            pairs = [(a, a) for a in range(d)] + [(a, b) for a in range(d) for b in range(a + 1, d)]
            yield _sum_rows(dict(zip(pairs, sums)))

    return add


def _totals(parts: DataFrame) -> dict[tuple[int, int], int]:
    return {(r.a, r.b): int(r.total) for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on a column x of different grid vectors of one length; None if there are none."""
    first = _totals(vectors.mapInArrow(_dimension_sums, SUMS))
    if not first:
        return None
    n = first.pop((-1, -1))
    sums = [first[a, -1] for a in range(len(first))]
    d, centre = len(sums), [round(Fraction(s, n)) for s in sums]
    squares = _totals(vectors.mapInArrow(_square_sums(centre), SUMS))
    rest = [s - n * c for s, c in zip(sums, centre)]
    # n**2 times each variance, in whole numbers.
    variance = {
        (a, b): n * total - (rest[a] if a == b else rest[a] + rest[b]) ** 2 for (a, b), total in squares.items()
    }
    covariance = np.empty((d, d))
    for (a, b), v in variance.items():
        cross = v if a == b else Fraction(v - variance[a, a] - variance[b, b], 2)
        covariance[a, b] = covariance[b, a] = Fraction(cross, n * n)
    values, directions = np.linalg.eigh(covariance)
    best = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, sums, directions.T[best], np.maximum(values[best], 0), float(np.trace(covariance)))


def _project(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Each vector on each component, in units of its standard deviation; 0 on components without variance."""
    # Taking off whole means first keeps all digits of large entries.
    whole = [s // fit.n for s in fit.sums]
    left = np.array([(s % fit.n) / fit.n for s in fit.sums])
    # Eigenvalues this small are rounding errors of zero.
    real = fit.eigenvalues > 1e-12 * max(fit.total_variance, 1e-300)
    scale = np.where(real, 1 / np.sqrt(np.where(real, fit.eigenvalues, 1)), 0)
    return ((x - np.array(whole, np.int64)).astype(float) - left) @ fit.components.T * scale


def _deviations(x: np.ndarray, fit: Whitening) -> list[int]:
    """Sum over the dimensions of (n * x - sum) squared, exactly."""
    largest = fit.n * int(np.abs(x).max(initial=0)) + max(map(abs, fit.sums))
    x = _exact(x, largest**2, len(fit.sums))
    return ((fit.n * x - np.array(fit.sums, x.dtype)) ** 2).sum(axis=1).tolist()


def _whiten(fit: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.components)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                        pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                        pa.array(np.repeat(np.array(_deviations(x, fit), object), k), pa.decimal128(38)),
                        pa.array(_project(x, fit).ravel()),
                    ],
                    ["id", "component", "deviation", "whitened"],
                )

    return whiten


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, at most, over components with variance."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.components)
        sums = np.zeros((k, k + 1))
        for batch in batches:
            if batch.num_rows:
                z = _project(_matrix(batch["x"]), fit)
                sums += np.c_[z.T @ z, z.sum(axis=0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), k + 1)), pa.array(np.tile(np.arange(k + 1), k)), pa.array(sums.ravel())],
            ["a", "b", "total"],
        )

    totals = vectors.mapInArrow(add, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    k = len(fit.components)
    moments = np.zeros((k, k + 1))
    for a, b, total in totals.collect():
        moments[a, b] = total / fit.n
    covariance = moments[:, :k] - np.outer(moments[:, k], moments[:, k])
    real = np.diag(covariance) > 0
    return float(np.abs(covariance - np.eye(k))[np.ix_(real, real)].max(initial=0))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, grid: int = GRID
) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Vectors that are null, or hold a null, non-finite or huge entry (2**53 grid
    steps or more), are left out.  So are empty vectors and, where lengths are mixed,
    those of another length than the most frequent one (the longest of equally
    frequent ones).  Each different grid vector counts once for the fit, however
    many rows hold it; all rows get results, also repeated ones.

    Returns id, component, deviation (sum over dimensions of (n * x - sum)**2),
    whitened, n (different vectors), explained (share of all variance) and
    identity_error (of the whole fit).  Where all vectors are equal, whitened
    and explained are 0.  Other columns of vectors are not read.
    """
    points = vectors.select(F.col(id_col).alias("id"), grid_points(F.col(vector_col), grid).alias("x")).where("size(x) > 0")
    sizes = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    points = points.where(F.size("x") == (sizes[0]["size"] if sizes else 0))
    distinct = materialise(points.select("x").distinct())
    fit = fit_whitening(distinct, components)
    id_type = points.schema["id"].dataType.simpleString()
    if fit is None:
        return points.sparkSession.createDataFrame(
            [], f"id {id_type}, {WHITENED}, n long, explained double, identity_error double"
        )
    share = [float(e / fit.total_variance) if fit.total_variance else 0.0 for e in fit.eigenvalues]
    return points.mapInArrow(_whiten(fit), f"id {id_type}, {WHITENED}").select(
        "*", F.lit(fit.n).cast("long").alias("n"),
        F.element_at(F.array(*map(F.lit, share)), F.col("component")).alias("explained"),
        F.lit(identity_error(distinct, fit)).alias("identity_error"),
    )
