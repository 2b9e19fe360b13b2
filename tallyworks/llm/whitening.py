"""Whitening of embeddings along their principal directions.

Spark reduces the centred vectors to one triangular matrix R, block by block, so
no covariance is ever formed and no small direction is lost to rounding.  R is
made bidiagonal by Householder reflections; the differential quotient-difference
(qd) algorithm finds its singular values, and twisted factorisations the
directions that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyworks.llm.batches import shared
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

STEPS = 256  # whole steps that an entry is rounded down to, for each unit
COMPONENTS = 4
EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative distance below which neighbouring directions are made orthogonal to each other


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix U B V^T."""
    a, size = matrix.astype(float).copy(), len(matrix)
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection sends ``x`` to its first axis; zero if it is there already."""
        v = x.copy()
        if not x[1:].any():
            return np.zeros_like(v)
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / np.linalg.norm(v)

    for k in range(size):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), right


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; returns the new q and e, and the remainders d."""
    d, new_q, new_e, rest = q[0] - shift, [], [], []
    for after, off in zip(q[1:], e):
        rest.append(d)
        new_q.append(d + off)
        ratio = after / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, rest + [d]


def singular_squares(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, each to high relative accuracy.

    The remainders of an unshifted transform are the inverse diagonal entries of
    (B B^T)^-1, so one over the sum of their inverses never passes the smallest
    value: a safe shift, and one that converges quadratically.
    """
    found, blocks = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
            if len(q) == 1:
                found.append(moved + q[0])
                break
            new_q, new_e, rest = _qd(q, e, 0.0)
            if min(rest) > 0:
                shift = (1 - 4 * len(q) * EPS) / sum(1 / d for d in rest)
                shifted = _qd(q, e, shift) if shift > EPS * moved else None
                if shifted and min(shifted[2]) >= 0:
                    new_q, new_e, moved = *shifted[:2], moved + shift
            q, e = new_q, new_e
    return np.sort(found)[::-1]


class Twisted:
    """Solves (B^T B - value) z = rhs by eliminating from both ends towards the row where least is left."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        size, tiny = len(diagonal), EPS * max(value, np.finfo(float).tiny)
        main = diagonal ** 2 + np.append(0, upper ** 2) - value
        off = diagonal[:-1] * upper
        down, up = main.copy(), main.copy()
        for i in range(1, size):
            down[i - 1] = down[i - 1] or tiny
            down[i] -= off[i - 1] ** 2 / down[i - 1]
        for i in range(size - 2, -1, -1):
            up[i + 1] = up[i + 1] or tiny
            up[i] -= off[i] ** 2 / up[i + 1]
        left = down + up - main
        self.row = int(np.argmin(np.abs(left)))
        self.pivots = np.concatenate([down[:self.row], [left[self.row] or tiny], up[self.row + 1:]])
        self.off = off

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        z, row, off, pivots = rhs.copy(), self.row, self.off, self.pivots
        for i in range(row):
            z[i + 1] -= off[i] / pivots[i] * z[i]
        for i in range(len(z) - 1, row, -1):
            z[i - 1] -= off[i - 1] / pivots[i] * z[i]
        z /= pivots
        for i in range(row - 1, -1, -1):
            z[i] -= off[i] / pivots[i] * z[i + 1]
        for i in range(row + 1, len(z)):
            z[i] -= off[i - 1] / pivots[i] * z[i - 1]
        return z


def directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``triangle``, falling, and the right directions of the first ``most``, as columns.

    Values that rounding alone can produce count as zero and have no direction.
    """
    diagonal, upper, right = bidiagonal(triangle)
    values = singular_squares(diagonal, upper)
    kept = [value for value in values[:most] if value > values[0] * (len(values) * EPS) ** 2]
    vectors, random = np.zeros((len(values), 0)), np.random.default_rng(1)
    for at, value in enumerate(kept):
        close = vectors[:, [i for i in range(at) if kept[i] - value <= CLOSE * kept[i]]]
        twisted = Twisted(diagonal, upper, value)
        z = np.eye(len(values))[twisted.row]
        for _ in range(5 if close.size else 2):
            z = twisted.solve(z / np.linalg.norm(z))
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            if np.linalg.norm(z) < 1e-6:  # the start lies in the directions found before
                z = random.standard_normal(len(z))
        vectors = np.column_stack([vectors, z / np.linalg.norm(z)])
    return values, right @ vectors


def _joined(one: tuple, other: tuple) -> tuple:
    """Count, sums and triangle of two blocks of rows, each centred on its own mean, as one block."""
    (n, total, r), (m, more, s) = one, other
    if not n or not m:
        return other if m else one
    between = np.sqrt(n * m / (n + m)) * (total / n - more / m)
    return n + m, total + more, np.linalg.qr(np.vstack([r, s, between]), mode="r")


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce vectors to one block."""
    block = (0, None, None)
    for batch in batches:
        if len(batch):
            rows = np.array(batch["steps"].tolist(), np.int64)
            total = rows.sum(0)
            block = _joined(block, (len(rows), total, np.linalg.qr(
                np.vstack([rows - total / len(rows), np.zeros((rows.shape[1],) * 2)]), mode="r")))
    yield _block_row(block)


def _block_row(block: tuple) -> pd.DataFrame:
    n, total, triangle = block
    return pd.DataFrame({"n": [n], "total": [total], "triangle": [triangle.ravel()]} if n else {})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce blocks to one block."""
    block = (0, None, None)
    for batch in batches:
        for n, total, triangle in batch.itertuples(index=False):
            block = _joined(block, (n, np.array(total), np.reshape(triangle, (len(total), -1))))
    yield _block_row(block)


class Whitening:
    """Mean, directions and scales learned from vectors of whole steps."""

    def __init__(self, n: int, total: np.ndarray, triangle: np.ndarray, most: int):
        values, vectors = directions(triangle, most)
        self.n, self.total = n, total
        self.explained = values[:vectors.shape[1]] / (values.sum() or 1)
        self.weights = vectors / np.sqrt(values[:vectors.shape[1]] / n)

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.total / self.n) @ self.weights

    def deviations(self, rows: np.ndarray) -> list[Decimal]:
        """Sum over the dimensions of (n * row - total)^2, exact whatever the size."""
        largest = self.n * int(np.abs(rows).max(initial=0)) + int(np.abs(self.total).max(initial=0))
        exact = np.int64 if largest ** 2 * rows.shape[1] < 1 << 63 else object
        apart = rows.astype(exact) * self.n - self.total.astype(exact)
        return [Decimal(int(value)) for value in (apart * apart).sum(1)]


def _is_finite(entry: Column) -> Column:
    return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf"))


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every row of ``vectors`` (vec_id, embedding) along the ``most`` strongest components.

    Entries are rounded down to whole steps, STEPS to the unit.  The components
    are learned from each distinct vector once, so copies carry no weight.  Rows
    without a vector, with an empty one or with a null or non-finite entry are
    left out; repeated rows and null ids are kept.  A component along which
    nothing varies is left out, so equal vectors alone give no rows.  Vectors of
    different lengths raise an error.

    One row per vector and component: vec_id, component (from 1), n (distinct
    vectors), deviation (decimal: the sum over the dimensions of
    (n * steps - their sum)^2), whitened, explained (share of the variance) and
    identity_error (largest deviation of the whitened covariance from the identity).
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") > 0) & F.forall("embedding", _is_finite)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c * STEPS).cast("long")).alias("steps"))
    path = f"{run_dir(spark, 'whitening')}/distinct"
    rows.select("steps").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)

    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    lengths = [row[0] for row in distinct.select(F.size("steps")).distinct().limit(3).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths, such as {sorted(lengths)}")
    if not lengths:
        return spark.createDataFrame([], result + ", identity_error double")
    block = "n long, total array<long>, triangle array<double>"
    blocks = distinct.mapInPandas(_blocks, block)
    few = int(np.ceil(np.sqrt(blocks.rdd.getNumPartitions())))
    n, total, triangle = blocks.repartition(few).mapInPandas(_merged, block).repartition(1).mapInPandas(
        _merged, block).first()
    model = Whitening(n, np.array(total), np.reshape(triangle, (len(total), -1)), most)
    size, learned = len(model.explained), shared(spark, model)

    def coordinates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = np.array(batch["steps"].tolist(), np.int64).reshape(len(batch), -1)
            yield pd.DataFrame({"w": list(learned().project(steps))} if len(batch) else {"w": []})

    def all_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whitening, steps = learned(), np.array(batch["steps"].tolist(), np.int64)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].astype("Int64").repeat(size).array,
                    "component": np.tile(np.arange(1, size + 1), len(batch)), "n": whitening.n,
                    "deviation": np.repeat(np.array(whitening.deviations(steps), object), size),
                    "whitened": whitening.project(steps).ravel(),
                    "explained": np.tile(whitening.explained, len(batch))})

    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    covariance = distinct.mapInPandas(coordinates, "w array<double>").agg(*(
        F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs)), default=0.0)
    return rows.mapInPandas(all_columns, result).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings whitened; a deviation beyond the range of a long is null."""
    return whiten(read_table(spark, tables, "embeddings", "vec_id", "embedding")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
