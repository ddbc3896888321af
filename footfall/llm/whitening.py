"""Whiten vectors by the principal components of their distinct values, with exact covariances.

Every entry becomes a whole number, `floor(scale * entry) + offset`, so that all sums are exact.
The fit list holds each distinct vector once. Covariances come from variances alone: with entries
centred on whole numbers near their means, the squares of each dimension and of the sum of each
pair of dimensions are added up, and 2 cov(i, j) = var(i + j) - var(i) - var(j). The means that
are left over are taken off exactly, in whole numbers of any size. Only these sums, one for each
pair of dimensions, reach the driver, which finds the components.

Vectors that are null, empty or hold null or non-finite entries take no part. Vectors of different
lengths are fitted apart. Components without any variance have a null whitened value. Rows that
repeat an id or a vector all stay in the result. Entries must be below 2**50 / scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.staging import run_folder

EXACT = 2.0**53
ROWS = 4096


@dataclass
class Fit:
    """What is known of all vectors of one length: their number, sums and components, the strongest first."""

    n: int
    sums: list[int]
    total: float = 0.0
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        sums = np.array(self.sums, object)
        if int(np.abs(x).max(initial=0)) * self.n < 2**62 and np.abs(sums).max(initial=0) < 2**62:
            return x * self.n - sums.astype(np.int64)
        return x.astype(object) * self.n - sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each vector along each component, over the component's deviation; NaN where there is none."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.values > 0, 1 / np.sqrt(self.values), np.nan)
        return (self.centred(x).astype(float) / self.n) @ self.components * scale


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """`id` and `x`, the vector in whole numbers, of all rows that take part."""
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (df.filter((F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).alias("id"), F.transform(number, lambda c: F.floor(c * scale) + offset).alias("x")))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in runs of vectors `x` of one length, with those as a matrix."""
    for batch in batches:
        lengths = np.asarray(batch.column("x").value_lengths())
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            for at in range(0, rows.num_rows, ROWS):
                some = rows.slice(at, ROWS)
                yield some, np.asarray(some.column("x").flatten(), np.int64).reshape(-1, length)


def whole_sum(values: np.ndarray, axis: int) -> list[int]:
    """Sums of whole numbers, exact at any size."""
    if float(np.abs(values).max(initial=0)) * values.shape[axis] >= 2.0**62:
        values = values.astype(object)
    return [int(s) for s in values.sum(axis=axis)]


def pair_squares(y: np.ndarray) -> np.ndarray:
    """The sum over rows of y_i**2 at (i, i) and of (y_i + y_j)**2 at (i, j > i), exact."""
    n, d = y.shape
    fits = 4 * float(np.abs(y).max(initial=0))**2 * n < EXACT
    columns = np.ascontiguousarray(y.T.astype(float if fits else object))
    out = np.zeros((d, d), object)
    for i in range(d):
        both = columns[i:] + columns[i]
        both[0] = columns[i]
        squares = np.einsum("ij,ij->i", both, both) if fits else (both * both).sum(axis=1)
        out[i, i:] = [int(s) for s in squares]
    return out


def partial_sums(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    """One row per length and sum of a task: the number of rows (-1), sums (i) and, given centres, pair squares (d + d i + j)."""
    found: dict[int, np.ndarray] = {}
    for _, x in blocks(batches):
        d = x.shape[1]
        y = x - centres[d] if centres else x
        own = [len(y), *whole_sum(y, 0)]
        if centres:
            own.extend(pair_squares(y).ravel())
        found[d] = found.get(d, 0) + np.array(own, object)
    for d, sums in found.items():
        held = [k for k in range(len(sums)) if sums[k]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([d] * len(held), pa.int32()), pa.array([k - 1 for k in held], pa.int64()),
             pa.array([str(int(sums[k])) for k in held])], ["d", "k", "total"])


def add_up(fit_list: DataFrame, centres: dict[int, np.ndarray] | None) -> dict[int, list[int]]:
    """The sums of all tasks by length: the number of rows, then the rest in order."""
    summed = (fit_list.mapInArrow(lambda b: partial_sums(b, centres), "d int, k long, total string")
              .groupBy("d", "k").agg(F.sum(F.col("total").cast("decimal(38,0)")).cast("string").alias("total")))
    out: dict[int, list[int]] = {}
    for r in summed.toLocalIterator():
        out.setdefault(r.d, [0] * (1 + r.d + (r.d**2 if centres else 0)))[r.k + 1] = int(r.total)
    return out


def covariances(d: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix, from the number of rows, the sums and the squares of centred entries."""
    n, rest, squares = sums[0], sums[1:d + 1], np.array(sums[d + 1:], object).reshape(d, d)
    out = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            product = squares[i, j] if i == j else (squares[i, j] - squares[i, i] - squares[j, j]) // 2
            out[i, j] = out[j, i] = (n * product - rest[i] * rest[j]) / n**2
    return out


def whitened_products(batches: Iterator[pa.RecordBatch], fits: dict[int, Fit]) -> Iterator[pa.RecordBatch]:
    """Per length, the sums of products of whitened values."""
    found: dict[int, np.ndarray] = {}
    for _, x in blocks(batches):
        w = fits[x.shape[1]].whitened(x)
        found[x.shape[1]] = found.get(x.shape[1], 0) + w.T @ w
    for d, products in found.items():
        yield pa.RecordBatch.from_pydict({"d": pa.array([d] * products.size, pa.int32()),
                                          "k": np.arange(products.size), "total": products.ravel()})


def fit_components(fit_list: DataFrame, k: int) -> dict[int, Fit]:
    """The `k` strongest components of the distinct vectors `x`, by length."""
    first = add_up(fit_list, None)
    centres = {d: np.array([round(s / sums[0]) for s in sums[1:]], np.int64) for d, sums in first.items()}
    fits = {}
    for d, sums in (add_up(fit_list, centres) if centres else {}).items():
        cov = covariances(d, sums)
        values, vectors = np.linalg.eigh(cov)
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
        values = np.where(values > values.max() * d * 2.0**-50, values, 0)
        fits[d] = Fit(sums[0], first[d][1:], float(np.trace(cov)), values, vectors)
    measured = (fit_list.mapInArrow(lambda b: whitened_products(b, fits), "d int, k long, total double")
                .groupBy("d", "k").agg(F.sum("total").alias("total")).toLocalIterator())
    for r in measured if fits else ():
        own = fits[r.d]
        i, j = divmod(r.k, len(own.values))
        if own.values[i] > 0 and own.values[j] > 0:
            own.error = max(own.error or 0.0, abs(r.total / own.n - (i == j)))
    return fits


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16, scale: int = 64,
           offset: int = 1_000_000) -> DataFrame:
    """One row for each vector and each of its `k` strongest components.

    Columns: the id, `component` from 1, `n` distinct vectors fitted, `deviation` (the sum over all
    dimensions of (n x - sum)**2, a whole number of any size), `whitened`, `explained` (the
    component's share of all variance) and `identity_error` (how far the covariance of the whitened
    fit list is from the identity at most; one value for each length of vectors).
    """
    spark = df.sparkSession
    rows = whole_vectors(df, id_col, vector_col, scale, offset)
    path = run_folder(spark, "distinct_vectors")
    rows.select("x").distinct().write.parquet(path)
    shared = spark.sparkContext.broadcast(fit_components(spark.read.parquet(path), k))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, x in blocks(batches):
            own = shared.value[x.shape[1]]
            n, m = len(x), len(own.values)
            centred = own.centred(x)
            if float(np.abs(centred).max())**2 >= 2.0**62:
                centred = centred.astype(object)
            deviation = whole_sum(centred * centred, 1)
            explained = own.values / own.total if own.total else np.zeros(m)
            yield pa.RecordBatch.from_arrays([
                some.column("id").take(pa.array(np.repeat(np.arange(n), m))),
                pa.array(np.tile(np.arange(1, m + 1), n), pa.int32()),
                pa.array(np.full(n * m, own.n), pa.int64()),
                pa.array([str(v) for v in deviation for _ in range(m)]),
                pa.array(own.whitened(x).ravel(), pa.float64(), from_pandas=True),
                pa.array(np.tile(explained, n), pa.float64()),
                pa.array([own.error] * (n * m), pa.float64()),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(project, f"id {kind}, component int, n long, deviation string, whitened double, "
                                   "explained double, identity_error double")
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")).withColumnRenamed("id", id_col)
