"""Whitening of embeddings by the singular values and directions of the centred rows.

The covariance matrix is never formed, which would square the condition
number.  Every partition reduces its centred rows to one triangle by QR,
triangles are stacked and reduced again until few are left, and the last one,
no larger than the dimensions, is solved: Householder reflections make it
bidiagonal, the dqds iteration finds its singular values to high relative
accuracy, and twisted factorisations give their directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.stages import written

#: Triangles that are reduced to one at a time, and at most sent to the driver.
FAN = 32
EPS = np.finfo(float).eps
#: Variances closer than this, relative to their size, share a space whose basis is free.
SAME = 1e-7


@dataclass
class Centre:
    """The mean of ``n`` rows: ``whole`` in the rows' own number type plus a ``rest``, so that whole numbers centre exactly."""

    n: int
    sums: np.ndarray
    whole: np.ndarray
    rest: np.ndarray

    def rows(self, vectors: pa.Array) -> np.ndarray:
        return (_matrix(vectors, len(self.sums)) - self.whole) - self.rest


@dataclass
class Whitening:
    """A fitted transformation: unit ``directions`` (one per row) with their falling ``variances``, none of them zero."""

    centre: Centre
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined entries; false for null ones."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (batch.column(0) for batch in batches if batch.num_rows)


def centre_of(vectors: DataFrame) -> Centre:
    """Number, sums and mean of the rows of ``vectors``, whose one column holds arrays of equal size."""
    (column,) = vectors.columns
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def add_up(batches):
        n, sums = 0, 0
        for vectors in _arrays(batches):
            n, sums = n + len(vectors), sums + _matrix(vectors, len(vectors[0])).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums]})

    parts = vectors.mapInArrow(add_up, f"n long, sums array<{kind}>")
    totals = parts.select("n", F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("n"), F.sum("s")).orderBy("i").collect()
    n = totals[0][1] if totals else 0
    sums = np.array([r[2] for r in totals])
    if kind in ("float", "double"):
        return Centre(n, sums, sums / max(n, 1), np.zeros(len(sums)))
    whole = sums // max(n, 1)
    return Centre(n, sums, whole, (sums - n * whole) / max(n, 1))


def triangle(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """The triangular factor R of the centred rows, by QR within partitions and then of stacked factors."""
    width = len(centre.sums)

    def reduce(batches):
        r = np.zeros((0, width))
        for vectors in _arrays(batches):
            r = np.linalg.qr(np.vstack([r, centre.rows(vectors)]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def stack(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [np.linalg.qr(np.concatenate([r.reshape(-1, width) for r in parts["r"]]), mode="r").ravel()]})

    factors = written(vectors.mapInArrow(reduce, "r array<double>"), "triangles")
    left = factors.count()
    while left > FAN:
        groups = F.pmod(F.xxhash64("r"), F.lit(-(-left // FAN)))
        factors = written(factors.groupBy(groups).applyInPandas(stack, "r array<double>"), "triangles")
        left = factors.count()
    rows = [np.reshape(r.r, (-1, width)) for r in factors.collect()]  # at most FAN triangles
    square = np.zeros((width, width))
    r = np.linalg.qr(np.vstack([square, *rows]), mode="r")
    return r


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of ``matrix = U B V'``, by Householder reflections from both sides."""
    a, n = matrix.astype(float).copy(), len(matrix)
    v = np.eye(n)

    def mirror(x):
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(n):
        u = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 2:
            u = mirror(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ u, u)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential quotient-difference step; the third result holds its pivots ``d``, negative if the shift was too large."""
    new_q, new_e, pivots = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for k in range(len(e)):
        pivots[k], new_q[k] = d, d + e[k]
        share = q[k + 1] / new_q[k] if e[k] else 0.0
        new_e[k] = e[k] * share
        d = d * share - shift if e[k] else q[k + 1] - shift
    pivots[-1] = new_q[-1] = d
    return new_q, new_e, pivots


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix without zeros on its diagonal, falling, by dqds.

    After a step without shift the pivots' reciprocals add up to the trace of
    the inverse, whose own reciprocal lies below the smallest value left: the
    shift of the next step.
    """
    q, e, moved, found = diagonal**2, upper**2, 0.0, []
    for _ in range(200 * len(q)):
        while len(q) and (len(q) == 1 or e[-1] <= (100 * EPS) ** 2 * (moved + q[-1])):
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
        if not len(q):
            return np.sort(found)[::-1]
        q, e, pivots = _qd_step(q, e, 0.0)
        if pivots.min() <= 0:
            continue
        shift = (1 - 4 * len(q) * EPS) / (1 / pivots).sum()
        if shift > EPS * moved:
            trial = _qd_step(q, e, shift)
            if trial[2].min() > 0:
                (q, e, _), moved = trial, moved + shift
    raise ArithmeticError("the singular values did not settle")


def singular_directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular directions of a bidiagonal matrix, one column for each squared singular value.

    For all values at once, ``B'B`` less the value is factorised from the top
    and from the bottom; the two are joined at the row where the joint pivot
    is smallest, and the direction follows from there by multiplications only.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny
    d, low = diagonal**2, upper / diagonal[:-1]
    safe = lambda pivot: np.where(pivot == 0, tiny, pivot)
    down, up = np.zeros((n, len(squares))), np.zeros((n, len(squares)))
    top, bottom = np.zeros((n, len(squares))), np.zeros((n, len(squares)))
    top[0], bottom[-1] = -squares, d[-1] - squares
    for i in range(n - 1):
        down[i] = d[i] * low[i] / safe(top[i] + d[i])
        top[i + 1] = down[i] * low[i] * top[i] - squares
    for i in range(n - 2, -1, -1):
        share = d[i] / safe(d[i] * low[i] ** 2 + bottom[i + 1])
        up[i] = low[i] * share
        bottom[i] = bottom[i + 1] * share - squares
    twist = np.abs(top + bottom + squares).argmin(axis=0)
    z = np.zeros((n, len(squares)))
    z[twist, np.arange(len(squares))] = 1
    for i in range(n - 2, -1, -1):
        z[i] = np.where(i < twist, -down[i] * z[i + 1], z[i])
    for i in range(n - 1):
        z[i + 1] = np.where(i >= twist, -up[i] * z[i], z[i + 1])
    z /= np.linalg.norm(z, axis=0)
    together = np.concatenate([[0], np.cumsum(-np.diff(squares) > SAME * squares[:-1])])
    for group in np.flatnonzero(np.bincount(together) > 1):
        # One direction each would come out alike; inverse iteration from many starts spans their common space.
        own = together == group
        product = np.diag(d) + np.diag(np.concatenate([[0], upper**2])) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
        nearly = product - np.eye(n) * (squares[own].mean() + 10 * EPS * squares[0])
        basis = np.random.default_rng(0).normal(size=(n, own.sum()))
        for _ in range(3):
            basis = np.linalg.qr(np.linalg.solve(nearly, basis))[0]
        z[:, own] = basis
    return z


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the whitening of ``vectors``, whose one column holds usable arrays of equal size.

    At most ``components`` directions are kept, fewer if the rows do not vary
    in as many.
    """
    centre = centre_of(vectors)
    if not centre.n:
        return Whitening(centre, np.zeros(0), np.zeros((0, 0)), 0.0)
    r = triangle(vectors, centre)
    diagonal, upper, v = bidiagonal(r / np.sqrt(centre.n))
    size = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    if not size:
        return Whitening(centre, np.zeros(0), np.zeros((0, len(r))), 0.0)
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    squares = squared_singular_values(diagonal, upper)
    directions = (v @ singular_directions(diagonal, upper, squares)).T
    kept = int((squares > (len(r) * EPS * size) ** 2 * 16).sum())
    kept = min(components, kept)
    return Whitening(centre, squares[:kept], directions[:kept], float(squares.sum()))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's distance from the mean along every direction, in standard deviations."""
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T
    centre = model.centre

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = centre.rows(vectors) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="int32") * scaled.shape[1], pa.array(found.ravel()))

    return project(vector)


def identity_error(vectors: DataFrame) -> float:
    """The largest entry by which the covariance of whitened vectors (one column) differs from the identity; 0 without rows."""
    centre = centre_of(vectors)
    if not len(centre.sums):
        return 0.0
    r = triangle(vectors, centre)
    return float(np.abs(r.T @ r / centre.n - np.eye(len(r))).max())


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening]:
    """``vec_id, vector, whitened`` for every row with a usable ``vector``, and the fitted model.

    Rows whose vector is null or holds null or non-finite entries take no
    part; shorter vectors are filled up with zeros.  Rows with a null or
    repeated ``vec_id`` count like all others, and other columns are left
    out.  An empty table gives none, and rows that are all equal have empty
    ``whitened`` arrays.
    """
    rows = vectors.where(usable(F.col("vector"))).select("vec_id", "vector")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = rows.schema["vector"].dataType.elementType.simpleString()
    zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(width) - F.size("vector"))
    rows = written(rows.select("vec_id", F.concat("vector", zeros).alias("vector")), "vectors-to-whiten")
    model = fit(rows.select("vector"), components)
    if not len(model.variances):
        return rows.withColumn("whitened", F.array().cast("array<double>")), model
    return written(rows.withColumn("whitened", whitened(F.col("vector"), model)), "whitened-vectors"), model
