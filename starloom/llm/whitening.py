"""Whitening of vectors by shifted Cholesky QR.

Principal components come from a QR factorisation of the centred rows rather
than from their covariance, whose small eigenvalues would drown in rounding.
The rows stay where they are: each pass sums only the products of their
columns (a square matrix as wide as a vector), whose Cholesky factor R makes
the rows orthogonal by a triangular solve.  The first pass adds a small shift
to the diagonal, so that it never fails on nearly dependent columns; two more
remove what the shift and rounding left.  The product of the three factors
then stands for all rows, and its singular values and vectors are theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.vectors import matrix

_ROUNDING = np.finfo(np.float64).eps
# Components with less than this share of the greatest deviation hold only rounding.
_NOISE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """Components by falling variance (one a row), with what is needed to project on them."""

    rows: int
    # Centred values are (x - origin) - offset: exact for close values far from zero.
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.origin).astype(np.float64) - self.offset

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.variances)


def _sum_over_rows(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, a small matrix, over all rows; each task adds up its own first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(matrix(batch, column))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    parts = df.select(column).mapInArrow(add_up, "line int, sums array<double>")
    cells = parts.select("line", F.posexplode("sums").alias("place", "value"))
    found = cells.groupBy("line", "place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((found["line"].max() + 1, found["place"].max() + 1))
    out[found["line"], found["place"]] = found["value"]
    return out


def _orthogonal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Solve Q R = rows for each upper triangular factor in turn."""
    for r in factors:
        solved = np.empty_like(rows)
        for j in range(len(r)):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
        rows = solved
    return rows


def _cholesky(products: np.ndarray, shift: float = 0.0) -> np.ndarray:
    """The upper factor; dependent columns get the least shift that works."""
    width = len(products)
    least = 11 * width * (width + 1) * _ROUNDING * max(np.trace(products), np.finfo(np.float64).tiny / _ROUNDING)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Find the principal components of all rows of an array column of one length.

    Numbers of any type serve; each pass reads ``vectors`` anew, so pass a
    written table.  At most ``components`` are kept, fewer where the rows vary in
    fewer directions, and None without any variation (no row, one row or only
    equal rows).  Repeated rows count as often as they stand.
    """
    first = vectors.select(column).first()
    if first is None:
        return None
    origin = np.asarray(first[0])
    width = len(origin)

    def count_and_sum(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(rows)], (rows - origin).astype(np.float64).sum(0)])[None]

    sums = _sum_over_rows(vectors, column, count_and_sum)[0]
    rows, offset = int(sums[0]), sums[1:] / sums[0]
    centring = Whitening(rows, origin, offset, np.empty((0, width)), np.empty(0), 0.0)

    factors: list[np.ndarray] = []
    total = 0.0
    for _ in range(3):

        def products(batch: np.ndarray) -> np.ndarray:
            q = _orthogonal(centring.centred(batch), factors)
            return q.T @ q

        gram = _sum_over_rows(vectors, column, products)
        shift = 0.0
        if not factors:
            total = float(np.trace(gram))
            if total == 0:
                return None
            shift = 11 * (rows * width + width * (width + 1)) * _ROUNDING * float(np.linalg.norm(gram, 2))
        factors = [*factors, _cholesky(gram, shift)]
    composed = factors[2] @ factors[1] @ factors[0]
    deviations, axes = np.linalg.svd(composed)[1:]
    kept = int((deviations > _NOISE * deviations[0]).sum())
    kept = kept if components is None else min(kept, components)
    return Whitening(rows, origin, offset, axes[:kept], deviations[:kept] ** 2 / rows, total / rows)


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add ``name``: each row's values on the components, each with variance 1 over the fitted rows."""
    keep = [c for c in vectors.columns if c != name]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = model.whiten(matrix(batch, column))
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, values.ravel())
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], lists], names=[*keep, name])

    schema = vectors.select(keep).schema.add(name, T.ArrayType(T.DoubleType()))
    return vectors.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""

    def products(batch: np.ndarray) -> np.ndarray:
        values = model.whiten(batch)
        return values.T @ values

    covariance = _sum_over_rows(vectors, column, products) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())
