"""Whitening: vectors projected on their principal components and scaled to unit variance.

Spark sums the covariance in whole numbers, so it doesn't depend on the order of
rows. Its leading eigenvectors come from contour integration (FEAST): the
integral of the resolvent around an interval projects any vectors onto the
eigenvectors whose values lie inside. A few complex shifted solves approximate
it, and a Rayleigh-Ritz step extracts the components; both are repeated until
they are exact. Inertia counts say beforehand how many eigenvalues an interval
holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import checkpoint_root

#: Shifted solves for each contour, eigenvalues looked for in one interval, and repetitions at most.
CONTOUR_POINTS, INTERVAL_VALUES, MOST_REPETITIONS = 8, 16, 60
#: Variance under this share of the total counts as none.
NO_VARIANCE = 1e-10
_LONG = 2**63


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of an orthogonally similar tridiagonal matrix (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(tridiagonal: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    diagonal, beside = tridiagonal
    count, pivot = 0, 1.0
    for i, x in enumerate(diagonal):
        pivot = x - shift - (beside[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot or -np.finfo(float).tiny ** 0.5
        count += pivot > 0
    return count


def _clear_edge(tridiagonal: tuple[np.ndarray, np.ndarray], edge: float, gap: float) -> float:
    """A point at or just below ``edge`` without an eigenvalue within ``gap``."""
    while count_above(tridiagonal, edge - gap) != count_above(tridiagonal, edge + gap):
        edge -= gap
    return edge


def intervals(tridiagonal: tuple[np.ndarray, np.ndarray], wanted: int, low: float, high: float) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top that together hold at least the ``wanted`` largest eigenvalues, and how many each holds."""
    gap = 1e-10 * high
    todo = [(_clear_edge(tridiagonal, low, gap / 100), high)]
    while todo and wanted > 0:
        a, b = todo.pop()
        count = count_above(tridiagonal, a) - count_above(tridiagonal, b)
        middle = _clear_edge(tridiagonal, (a + b) / 2, gap)
        if count > INTERVAL_VALUES and a < middle < b and b - a > 1000 * gap:
            todo += [(a, middle), (middle, b)]
        elif count:
            wanted -= count
            yield a, b, count


def feast(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    radius = (high - low) / 2
    shifted = [((low + high) / 2 + radius * t) * np.eye(size) - matrix for t in turns]
    basis = np.random.default_rng(0).standard_normal((size, min(size, count + count // 2 + 4)))
    last = np.inf
    for _ in range(MOST_REPETITIONS):
        projected = sum(w / 2 * radius * (t * np.linalg.solve(s, basis)).real for s, t, w in zip(shifted, turns, weights, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixed
        inside = np.flatnonzero((values > low) & (values < high))
        left = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0) / scale
        if len(inside) == count and (left < 1e-15 or (left < 1e-12 and left > last / 2)):
            return values[inside], basis[:, inside]
        last = left
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but the integration settled on {len(inside)}")


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions without variance are left out.
    """
    total = float(np.trace(matrix))
    if total <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / total
    tridiagonal = _tridiagonal(matrix)
    found = [feast(matrix, *part) for part in intervals(tridiagonal, wanted, NO_VARIANCE, 1.0 + 1e-6)]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([x for _, x in found])
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order] * total, vectors[:, order]


def _rows(codes: pa.Array, width: int, centre: np.ndarray) -> np.ndarray:
    """Lists of whole numbers as rows less ``centre``; shorter lists are filled up with 0 first."""
    sizes = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(codes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = codes.flatten().to_numpy()
    return out - centre


def _summed(parts: DataFrame, kind: str) -> np.ndarray:
    """Sums of ``values`` by position over all rows; as many numbers as one row has reach the driver."""
    each = parts.select(F.posexplode("values").alias("i", "value"))
    totals = each.groupBy("i").agg(F.sum(F.col("value").cast(kind)).alias("total")).orderBy("i").collect()
    return np.array([int(r["total"]) if kind.startswith("decimal") else r["total"] for r in totals], object)


def _products(rows: np.ndarray) -> np.ndarray:
    """Products of each two columns, summed exactly."""
    most = int(np.abs(rows).max(initial=0)) ** 2 * len(rows)
    if most < 2**53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64)
    if most < _LONG:
        return rows.T @ rows
    raise OverflowError("components are too far apart for exact sums")


def _deviations(rows: np.ndarray, n: int, rest: np.ndarray) -> list[int | None] | np.ndarray:
    """Squared length of n * row - rest, or None where it exceeds 64 bits."""
    most = n * int(np.abs(rows).max(initial=0)) + int(np.abs(rest).max(initial=0))
    if rows.shape[1] * most**2 < _LONG:
        return ((n * rows - rest) ** 2).sum(1)
    exact = ((n * rows.astype(object) - rest.astype(object)) ** 2).sum(1)
    return [int(x) if x < _LONG else None for x in exact]


def whiten(vectors: DataFrame, codes: Column, wanted: int) -> DataFrame:
    """``row`` (the columns of ``vectors``) and its values on up to ``wanted`` components, one row for each.

    ``codes`` is an array of whole numbers; rows where it is null take no part,
    and shorter arrays are filled up with 0. ``component`` counts from 1 by
    falling variance. ``whitened`` has mean 0 and variance 1 over all rows,
    ``explained`` is the component's share of the total variance, ``n`` the
    number of rows, and ``deviation`` the squared length of n times the row's
    distance from the mean (null if it exceeds 64 bits). ``identity_error`` is
    the largest entry by which the covariance of the result differs from the
    identity. There are no rows where all vectors are equal.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = vectors.select(F.struct(*vectors.columns).alias("row"), codes.alias("codes")).where("codes is not null")
    size = usable.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("codes")).alias("width")).first()
    n, width = size["n"], size["width"] or 0

    def summed(count, kind: str) -> np.ndarray:
        """Sums over all rows of what ``count`` gives for a batch."""

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                total = total + count(batch.column(0))
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"values": pa.array([total.ravel()])})

        whole = kind.startswith("decimal")
        return _summed(usable.select("codes").mapInArrow(parts, f"values array<{'long' if whole else 'double'}>"), kind)

    zero = np.zeros(width, np.int64)
    sums = summed(lambda c: _rows(c, width, zero).sum(0), "decimal(28,0)") if width else np.zeros(0, object)
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    # What the centred rows still sum up to, less than n for each component.
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)
    if width:
        products = summed(lambda c: _products(_rows(c, width, centre)), "decimal(28,0)").reshape(width, width)
        exact = n * products - np.outer(rest.astype(object), rest.astype(object))
        covariance = np.array([[x / n**2 for x in row] for row in exact])
        values, components = leading_components(covariance, wanted)
        total = float(np.trace(covariance))
    else:
        values, components, total = np.zeros(0), np.zeros((0, 0)), 0.0
    scaled = components / np.sqrt(values)

    def whitened(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = _rows(codes, width, centre)
        return rows, (rows - rest / max(n, 1)) @ scaled

    if len(values):
        # The whitened rows have mean 0, since the mean is taken off before.
        spread = summed(lambda c: (lambda w: w.T @ w)(whitened(c)[1]), "double").astype(float).reshape(len(values), -1) / n
        error = float(np.abs(spread - np.eye(len(values))).max())
    else:
        error = 0.0

    def values_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in batches:
            rows, on = whitened(codes)
            yield pa.StructArray.from_arrays([pa.array(_deviations(rows, n, rest), pa.int64()), pa.array(list(on), pa.list_(pa.float64()))], ["deviation", "values"])

    values_of.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    shares = F.array(*(F.lit(float(v / total)) for v in values)) if len(values) else F.array().cast("array<double>")
    found = usable.select("row", F.arrow_udf(values_of, "deviation long, values array<double>")("codes").alias("w"))
    placed = found.select("row", F.col("w.deviation").alias("deviation"), F.posexplode("w.values").alias("i", "whitened"))
    return placed.select(
        "row", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")
    )
