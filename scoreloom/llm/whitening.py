"""Whitening of embeddings: their strongest components, each with mean 0 and variance 1.

Only the covariance matrix is gathered, summed over all rows in the cluster.
Its largest eigenvalues are found by contour integration (FEAST): solving the
shifted matrix at points of a circle around an interval filters a few random
vectors down to the eigenvectors of the interval, and a Rayleigh-Ritz step
separates these.  The signs of a block factorisation (its inertia) count the
eigenvalues above any bound, which places the circle and proves that none is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points on the upper half of the circle, and rows of one diagonal block.
NODES = 8
BLOCK = 32


# -- sums over all rows -----------------------------------------------------
def _summed(parts: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """The sum of the arrays in ``values`` for each ``key``, one row a task; added up in the cluster."""

    def total(rows: pa.Table) -> pa.Table:
        values = [np.array(v.as_py()) for v in rows["values"]]
        return pa.table({"key": rows["key"][:1], "values": pa.array([sum(values[1:], values[0])], pa.list_(rows["values"].type.value_type))})

    found = parts.groupBy("key").applyInArrow(total, f"key int, values array<{kind}>")
    return {r["key"]: np.array(r["values"]) for r in found.toLocalIterator()}


def _matrices(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[np.ndarray]:
    """The vectors of each batch as rows of a matrix for each length there is, or for one length only."""
    for batch in batches:
        lengths = batch.column(0).value_lengths().to_numpy()
        for n in np.unique(lengths).tolist() if size is None else [size]:
            own = batch.column(0).filter(pa.array(lengths == n))
            if n and len(own):
                yield own.flatten().to_numpy().reshape(-1, n)


def count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the commonest length (the longest on ties), and the sum of each of their entries.

    Sums of whole numbers are whole numbers.
    """
    kind = vectors.dtypes[0][1].removeprefix("array<").removesuffix(">")

    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for rows in _matrices(batches):
            n = rows.shape[1]
            sums[n] = sums.get(n, 0) + np.append(rows.sum(axis=0), len(rows))
        yield pa.RecordBatch.from_pydict({"key": pa.array(sums, pa.int32()), "values": pa.array(map(list, sums.values()), pa.list_(pa.from_numpy_dtype(np.int64 if kind == "bigint" else float)))})

    found = _summed(vectors.mapInArrow(partial, f"key int, values array<{kind}>"), kind)
    if not found:
        return 0, np.zeros(0)
    best = max(found, key=lambda n: (found[n][-1], n))
    return int(found[best][-1]), found[best][:-1]


def covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of the vectors with as many entries as ``sums``, centred before multiplying."""
    size, mean = len(sums), sums / count

    def partial(batches):
        total = np.zeros((size, size))
        for rows in _matrices(batches, size):
            centred = rows - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"key": pa.array(range(size), pa.int32()), "values": pa.array(list(total), pa.list_(pa.float64()))})

    found = _summed(vectors.mapInArrow(partial, "key int, values array<double>"), "double")
    return np.array([found[k] for k in range(size)]) / count


# -- eigenvalues ------------------------------------------------------------
def above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above a bound, by the inertia of each block's Schur complement."""
    rest, found = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        values, vectors = np.linalg.eigh(rest[:BLOCK, :BLOCK])
        values = np.where(np.abs(values) < 1e-300, 1e-300, values)
        found += int((values > 0).sum())
        side = rest[BLOCK:, :BLOCK] @ vectors
        rest = rest[BLOCK:, BLOCK:] - side / values @ side.T
    return found


def interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """Bounds around the ``wanted`` largest eigenvalues, in a gap below them, and how many lie within.

    More lie within if the next ones are too close to be told apart.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01

    def under(count: int) -> tuple[float, float]:
        """Close bounds of the eigenvalue with ``count`` larger ones."""
        low, high = -top, top
        while high - low > 1e-4 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if above(matrix, middle) > count else (low, middle)
        return low, high

    while wanted < len(matrix):
        last, following = under(wanted - 1)[0], under(wanted)
        if following[1] < last:
            return (last + following[1]) / 2, top, wanted
        wanted = max(wanted + 1, above(matrix, following[0]))
    return -top, top, len(matrix)


def feast(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, largest first, and their unit vectors as rows."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (1 + at) / 2)
    width = min(size, 2 * count + 4)
    basis = np.random.default_rng(seed).normal(size=(size, width))
    best = None
    for _ in range(50):
        filtered = sum((w * radius / 2 * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))).real
                       for turn, w in zip(turns, weights))
        basis, _ = np.linalg.qr(filtered)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if len(inside) == count:
            if best is not None and error >= best[0] / 2:
                break
            best = error, values[inside], basis[:, inside].T
    if best is None:
        raise ArithmeticError(f"the interval holds {count} eigenvalues, but {len(inside)} were found")
    return best[1], best[2]


# -- whitening --------------------------------------------------------------
@dataclass
class Whitening:
    """Components of a set of vectors, strongest first, and what it takes to whiten others by them."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float

    def whitened(self, vector: Column) -> Column:
        """An array with one number for each component; null for a null vector or one of another length."""
        size, mean = len(self.sums), self.sums / max(self.count, 1)
        turn = (self.components / np.sqrt(self.variances)[:, None]).T

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            fits = vectors.value_lengths().fill_null(-1).to_numpy() == size
            rows = vectors.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, size) - mean if size else np.zeros((fits.sum(), 0))
            ends = np.concatenate(([0], np.cumsum(fits * turn.shape[1]))).astype(np.int32)
            flat = np.concatenate([row @ turn for row in rows]) if len(rows) else np.zeros(0)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array(~fits))

        return project(vector)


def learn_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Up to ``components`` strongest components of the vectors in the only column of a table.

    Vectors need entries that are finite and not null.  Those of another
    length than most are left out.  Directions in which nothing varies are no
    components, so fewer than asked for may come back, and none at all from
    no vectors or equal ones.
    """
    count, sums = count_and_sums(vectors)
    none = Whitening(count, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    if not count:
        return none
    matrix = covariance(vectors, count, sums)
    if not matrix.any():
        return none
    values, rows = feast(matrix, *interval(matrix, min(components, len(matrix))))
    kept = np.flatnonzero(values > 1e-12 * values[0])[:components]
    return Whitening(count, sums, values[kept], rows[kept], float(np.trace(matrix)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    white = vectors.select(model.whitened(F.col(vectors.columns[0])).alias("white")).where("white is not null")
    count, sums = count_and_sums(white)
    return float(np.abs(covariance(white, count, sums) - np.eye(size)).max())
