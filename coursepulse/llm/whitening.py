"""Whiten embedding vectors: uncorrelated components of unit variance, largest variance first.

The covariance is summed over all vectors where they lie; only that matrix, whose
size depends on the dimensions alone, reaches the driver. Its eigenvectors are first
found in single precision and then corrected by Ogita and Aishima's iteration, which
needs nothing but matrix products in higher precision. Eigenvalues too close for the
iteration to part are solved among themselves, on the small matrix that they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = np.longdouble


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``axes @ (vector - center - shift) / sqrt(variances)``."""

    rows: int
    center: np.ndarray
    shift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def sums(self) -> np.ndarray:
        """The sum of all vectors; exact for whole numbers while it is below 2**53."""
        return self.center * self.rows + np.rint(self.shift * self.rows * 2**20) / 2**20

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def usable(vector: Column) -> Column:
    """Whether a vector can be whitened: not null, not empty, and every entry a finite number."""
    bad = lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda e: bad(e.cast("double"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix. Lists of different lengths are an error."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("vectors have different lengths")
    return values.reshape(len(column), -1)


def _summed(vectors: DataFrame, center: np.ndarray | None) -> tuple[int, np.ndarray]:
    """The number of vectors and a sum over all of them: the vectors themselves or, given a
    ``center``, each one's distance from it followed by the products of every two of its entries."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for batch in batches:
            x = _matrix(batch.column(0))
            if not len(x):
                continue
            if center is None:
                part = x.sum(axis=0)
            else:
                if x.shape[1] != len(center):
                    raise ValueError("vectors have different lengths")
                x -= center
                part = np.concatenate([x.sum(axis=0), (x.T @ x)[np.triu_indices(len(center))]])
            if total is not None and len(part) != len(total):
                raise ValueError("vectors have different lengths")
            rows, total = rows + len(x), part if total is None else total + part
        if total is not None:
            cells = np.arange(-1, len(total))  # cell -1 counts the vectors
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.concatenate([[rows], total]))], names=["cell", "value"])

    cells = vectors.mapInArrow(partial, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"), F.count("value").alias("parts"))
    found = sorted(cells.collect())  # as many as the matrix has entries
    if len({row["parts"] for row in found}) > 1:
        raise ValueError("vectors have different lengths")
    values = np.array([row["value"] for row in found])
    return (int(values[0]), values[1:]) if found else (0, values)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as rows, to double precision."""
    a = matrix.astype(HIGH)
    vectors = _vectors(a)
    values = ((a @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    axes = vectors.T[order]
    largest = np.abs(axes).argmax(axis=1)[:, None]
    axes = axes * np.sign(np.take_along_axis(axes, largest, axis=1))  # one sign for every run
    return values[order].astype(float), axes.astype(float)


def _vectors(a: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix, as columns."""
    a = a / (np.abs(a).max(initial=0) or 1)
    x = _rough_vectors(a)
    limit = max(2.0**-56, 8 * len(a) * np.finfo(HIGH).eps)
    for _ in range(20):
        lacking = np.eye(len(a), dtype=HIGH) - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(lacking))
        rest = np.sqrt(((seen - np.diag(values)) ** 2).sum()) + np.sqrt((lacking**2).sum())
        if rest <= limit:
            break
        reach = 1000 * rest  # farther apart, a correction is small and the next one far smaller
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= reach
        x = x + x @ np.where(close, lacking / 2, (seen + values * lacking) / np.where(close, 1, gap))
        for group in _groups(values, reach):
            own = x[:, group]
            small = own.T @ a @ own
            x[:, group] = own @ _rough_vectors(small - np.eye(len(group), dtype=HIGH) * np.diag(small).mean())
        x = x @ (3 * np.eye(len(a), dtype=HIGH) - x.T @ x) / 2  # turning close vectors leaves them slightly askew
    return x


def _rough_vectors(a: np.ndarray) -> np.ndarray:
    """Eigenvectors in single precision, made orthogonal in higher precision."""
    scaled = a / (np.abs(a).max(initial=0) or 1)
    x = np.linalg.eigh(scaled.astype(np.float32))[1].astype(HIGH)
    for _ in range(3):
        x = x @ (3 * np.eye(len(a), dtype=HIGH) - x.T @ x) / 2
    return x


def _groups(values: np.ndarray, reach: float) -> list[np.ndarray]:
    """Places of the values that follow each other within ``reach``, where there are two or more."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > reach) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def fit_whitening(df: DataFrame, vector_col: str, components: int | None = None) -> Whitening | None:
    """Fit on every usable vector; None if there is none.

    Vectors are centred before they are multiplied: on their means in single
    precision, so that the differences lose no digits, and the small rest is taken off
    the finished matrix. Directions without variance give no component, so there may be
    fewer than ``components``. Repeated rows count each time. Vectors of different
    lengths are an error.
    """
    vectors = df.where(usable(F.col(vector_col))).select(vector_col)
    rows, sums = _summed(vectors, None)
    if not rows:
        return None
    center = (sums / rows).astype(np.float32).astype(float)
    _, parts = _summed(vectors, center)
    size = len(center)
    shift = parts[:size] / rows
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = parts[size:] / rows
    covariance = covariance + np.triu(covariance, 1).T - np.outer(shift, shift)
    values, axes = eigen(covariance)
    total = float(np.trace(covariance))
    wanted = np.flatnonzero(values > 1e-12 * max(total, 0.0))[:components]
    return Whitening(rows, center, shift, axes[wanted], values[wanted], total)


def whiten(df: DataFrame, id_col: str, vector_col: str, fitted: Whitening | None) -> DataFrame:
    """The id and the ``whitened`` components of every usable vector. No rows if nothing was fitted.

    Other columns are left out, so none can clash; a null or repeated id is kept as it is.
    """
    found = df.where(usable(F.col(vector_col)) if fitted else F.lit(False)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = found.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = (_matrix(batch.column(1)) - fitted.center - fitted.shift) @ fitted.axes.T / np.sqrt(fitted.variances)
                starts = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(starts), pa.array(scores.ravel()))], names=["id", "whitened"])

    return found.mapInArrow(project, f"id {id_type}, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity, at the entry where it is farthest."""
    vectors = whitened.where(usable(F.col("whitened"))).select("whitened")
    rows, sums = _summed(vectors, None)
    if not rows:
        return 0.0
    mean = sums / rows
    _, parts = _summed(vectors, mean)
    products = parts[len(mean) :] / rows
    row, column = np.triu_indices(len(mean))
    return float(np.abs(products - (row == column)).max())
