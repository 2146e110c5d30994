"""Whitening of embeddings: uncorrelated components of variance one, by shifted CholeskyQR.

The centred rows A are made orthogonal step by step. A step sums the Gram matrix G of the
rows over all partitions, takes its triangular factor R (of G plus a small shift, so that
nearly dependent columns do no harm) and goes on with the rows A R^-1, which tasks compute
by triangular solves and nobody stores. After STEPS steps the rows are orthogonal to
double precision and the product of the factors has the singular values and right singular
vectors of A, without its condition number being squared.

The driver holds square matrices of the vectors' width only. Tasks hold a batch of rows.

Defined results: rows whose vector is null, holds null or non-finite entries, or has another
length than most vectors are left out. Repeated rows count each time. Components without
variance are left out, so equal vectors or an empty table give none.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 3


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its components, largest variance first."""

    n: int
    #: The mean is anchor + rest; the anchor is whole, so that whole vectors lose nothing by it.
    anchor: np.ndarray
    rest: np.ndarray
    #: One column per component, and its variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.anchor) - self.rest

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _usable(vector: str) -> Column:
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0)


def usable_rows(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with finite vectors of the commonest length (the longest of equally common ones)."""
    finite = rows.where(_usable(vector))
    width = finite.groupBy(F.size(vector).alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()
    return finite.where(F.size(vector) == (width.w if width else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column of equally long lists, as rows."""
    flat = np.asarray(vectors.flatten())
    flat = flat.astype(np.int64 if flat.dtype.kind == "i" else float)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def solve_lower(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The y with factor @ y = x for a lower triangular factor."""
    y = np.empty_like(x)
    for k in range(len(factor)):
        y[k] = (x[k] - factor[k, :k] @ y[:k]) / factor[k, k]
    return y


def _summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of part(batch) over all batches of vectors; a part is a matrix. None without rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(matrix(batch.column(0)))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "entries"])

    parts = rows.select(vector).mapInArrow(sums, f"line long, entries array<{kind}>")
    entries = parts.select("line", F.posexplode("entries").alias("place", "entry")).groupBy("line", "place").agg(F.sum("entry").alias("entry"))
    found = entries.orderBy("line", "place").toArrow()
    if not found.num_rows:
        return None
    return found.column("entry").to_numpy().reshape(found.column("line")[-1].as_py() + 1, -1)


def vector_sums(rows: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of rows and the sum per dimension, exact for vectors of whole numbers (long)."""
    kind = "long" if rows.schema[vector].dataType.elementType.typeName() == "long" else "double"
    total = _summed(rows, vector, lambda x: np.concatenate([np.full((1, x.shape[1]), len(x), x.dtype), x.sum(0, keepdims=True)]), kind)
    return (0, np.zeros(0)) if total is None else (int(total[0, 0]), total[1])


def fit_whitening(rows: DataFrame, vector: str, n: int, sums: np.ndarray) -> Whitening:
    """Whitening by all rows of usable vectors; n and sums are those of `vector_sums`."""
    width = len(sums)
    if not n:
        return Whitening(0, sums, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    anchor = np.rint(sums / n)
    # For whole numbers the numerator is exact.
    rest = (sums - n * anchor.astype(sums.dtype)) / n
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = ((x - anchor) - rest).T
        for factor in factors:
            x = solve_lower(factor.T, x)
        return x @ x.T

    unit = np.finfo(float).eps / 2
    scale = 1.0
    for step in range(STEPS):
        g = _summed(rows, vector, gram, "double")
        size = np.trace(g)
        if not size > 0:
            return Whitening(n, anchor, rest, np.zeros((width, 0)), np.zeros(0), 0.0)
        if step == 0:
            scale = size
        if step < STEPS - 1:
            shift = 11 * unit * (n + width) * width * np.linalg.norm(g, 2) if step == 0 else unit * width * size
            factors.append(np.linalg.cholesky(g + shift * np.eye(width)).T)
    # The last factor is the symmetric root, which also exists where columns depend on each other.
    values, vectors = np.linalg.eigh(g)
    product = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    for factor in reversed(factors):
        product = product @ factor
    _, singular, components = np.linalg.svd(product)
    real = singular > width * np.sqrt(scale) * 2 * unit
    return Whitening(n, anchor, rest, components[real].T, singular[real] ** 2 / n, float(np.sum(singular**2) / n))


def first_components(fitted: Whitening, most: int) -> Whitening:
    """The same whitening with only its first components."""
    return Whitening(fitted.n, fitted.anchor, fitted.rest, fitted.components[:, :most], fitted.variances[:most], fitted.total_variance)


def whiten(vector: Column, fitted: Whitening) -> Column:
    """The whitened components of each usable vector."""

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list(fitted.whitened(matrix(vectors))), pa.list_(pa.float64()))

    return whitened(vector)


def identity_error(rows: DataFrame, vector: str, fitted: Whitening) -> float:
    """The largest entry, in size, of the whitened rows' covariance minus the identity; 0 without components."""
    if not len(fitted.variances):
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.whitened(x)
        return np.concatenate([w.T @ w, w.sum(0, keepdims=True)])

    total = _summed(rows, vector, moments, "double") / fitted.n
    covariance = total[:-1] - np.outer(total[-1], total[-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
