"""Vectors that are similar by cosine, found with an inverted multi-index and then compared exactly.

The index splits vectors into two halves and clusters each half on its own; the pairs of
centroids form a grid of cells. A vector is listed in the cells nearest to it, visited in
order of distance, and is compared in double precision with all vectors that share one of
them. How many cells are visited is measured on the sample that the codebooks are fitted
on, so that pairs at the threshold itself share one with the recall asked for; more similar
pairs are found more surely still. No pair below the threshold links.

Equal vectors are one class from the start, whatever their number.

Defined results: vectors that are null, empty, zero or hold null or non-finite components
have no links; neither do rows without an id. Vectors of different lengths don't link; each
length has an index of its own, and the indexes are built one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.linking import bucket_tiles, link_items, tile_links
from footfall.sources.staging import run_folder

SAMPLE = 20_000
RECALL = 0.999
PER_CELL = 512
MOST_CENTROIDS = 2048


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def unit(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of length one in double precision."""
    rows = values.astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from k evenly spaced points of the sample."""
    out = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((out ** 2).sum(1) - 2 * points @ out.T).argmin(1)
        order = np.argsort(nearest, kind="stable")
        count = np.bincount(nearest, minlength=k)
        filled = np.flatnonzero(count)
        out[filled] = np.add.reduceat(points[order], (np.cumsum(count) - count)[filled]) / count[filled, None]
    return out


class MultiIndex:
    """A grid of cells over two codebooks, and how many cells a vector visits."""

    def __init__(self, sample: np.ndarray, total: int, threshold: float, recall: float) -> None:
        self.half = sample.shape[1] // 2
        k = min(MOST_CENTROIDS, max(1, len(sample) // 8), max(1, round((8 * total / PER_CELL) ** 0.5)))
        self.books = [centroids(part, k) for part in (sample[:, :self.half], sample[:, self.half:])]
        some = sample[:2000]
        away = np.random.Generator(np.random.PCG64(1)).normal(size=some.shape)
        away -= (away * some).sum(1, keepdims=True) * some
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        partners = threshold * some + (1 - threshold ** 2) ** 0.5 * away
        self.visits = 1
        while self.visits < k * k:
            a, b = self.cells(some), self.cells(partners)
            if (a[:, :, None] == b[:, None, :]).any((1, 2)).mean() >= recall:
                return
            self.visits = min(2 * self.visits, k * k)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The nearest cells of each row in order of distance.

        The i-th nearest centroid of one half and the j-th of the other can only be among the
        first v cells if i * j <= v, which leaves few sums to look at.
        """
        near, far = [], []
        for part, book in zip((rows[:, :self.half], rows[:, self.half:]), self.books):
            distance = (book ** 2).sum(1) - 2 * part @ book.T
            order = np.argsort(distance, axis=1, kind="stable")[:, :self.visits]
            near.append(order)
            far.append(np.take_along_axis(distance, order, 1))
        i, j = np.array([(i, j) for i in range(near[0].shape[1]) for j in range(near[1].shape[1])
                         if (i + 1) * (j + 1) <= self.visits]).T
        order = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :self.visits]
        cells = near[0][:, i].astype(np.int64) * len(self.books[1]) + near[1][:, j]
        return np.take_along_axis(cells, order, 1)


def compare_vectors(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    rows = unit(np.asarray(tile["vector"].combine_chunks().flatten()), width)
    return tile_links(tile, lambda a, b: rows[a] @ rows[b].T >= threshold)


def near_vector_links(vectors: DataFrame, threshold: float = 0.9, recall: float = RECALL, sample: int = SAMPLE,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of `vectors`.

    `n_links` counts the other vectors found at `threshold` or above, `component_id` is the
    smallest id reachable by such links, and `kept` marks the vector that has it. The index
    is fitted on at most `sample` vectors and holds them all.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    valid = vectors.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    members = [links_of_length(valid, r["width"], r["count"], threshold, recall, sample)
               for r in valid.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()]  # one row per length
    found = reduce(DataFrame.unionByName, members) if members else valid.select("id", F.lit(0).alias("n_links"), F.col("id").alias("component"))
    found = found.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return (vectors.select("id").join(found, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def links_of_length(valid: DataFrame, width: int, total: int, threshold: float, recall: float, sample: int) -> DataFrame:
    """(id, n_links, component) of the usable vectors that have `width` components; there are `total`."""
    spark = valid.sparkSession
    path = run_folder(spark, "near_vectors")
    valid = valid.filter(F.size("vector") == width)
    (valid.groupBy("vector")
     .agg(F.min("id").alias("id"), F.count_distinct("id").alias("weight")).write.parquet(f"{path}/classes"))
    classes = spark.read.parquet(f"{path}/classes")
    drawn = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    index = spark.sparkContext.broadcast(MultiIndex(unit(np.asarray(drawn.flatten()), width), total, threshold, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 2048):
                part = rows.slice(at, 2048)
                cells = index.value.cells(unit(np.asarray(part.column("vector").flatten()), width))
                offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                yield part.append_column("keys", pa.ListArray.from_arrays(offsets, cells.ravel()))

    kind = classes.schema["vector"].dataType.simpleString()
    placed = classes.mapInArrow(place, f"vector {kind}, id long, weight long, keys array<long>")
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    tiles = bucket_tiles(placed).join(placed, "id")
    linked = link_items(classes, tiles, lambda t: compare_vectors(t, threshold, width))
    return valid.join(linked.drop("id", "weight"), "vector").select("id", "n_links", "component")
