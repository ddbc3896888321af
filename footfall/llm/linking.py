"""Verify candidate pairs that share a key, and count and join the links, without listing pairs.

Each item carries some 64-bit keys (bands of a signature, cells of an index); two items are
candidates if they share one. Items of a key form a bucket. Buckets with the same members
are verified once. A bucket is dealt out in blocks of bounded size, and each pair of blocks
is one tile for one task, so that a bucket with very many items is spread over many tasks
and never gathered. A pair that meets in several buckets counts in that of its smallest
common key alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.sources.staging import run_folder

BLOCK = 1024
COLUMNS_AT_ONCE = 4096


@dataclass
class Ragged:
    """One list of 64-bit values per row, held flat: `row[i]` is the row of `values[i]`."""

    values: np.ndarray
    row: np.ndarray

    def of(self, rows: np.ndarray, n: int) -> Ragged:
        """Those of the given rows of n, numbered anew."""
        number = np.full(n, -1)
        number[rows] = np.arange(len(rows))
        new = number[self.row]
        return Ragged(self.values[new >= 0], new[new >= 0])


def common_counts(a: Ragged, n_a: int, b: Ragged, n_b: int) -> np.ndarray:
    """How many values each row of a has in common with each row of b; no row holds a value twice."""
    if a is b:
        shared, count = np.unique(a.values, return_counts=True)
        shared = shared[count > 1]
    else:
        shared = np.intersect1d(a.values, b.values)
    out = np.zeros((n_a, n_b), np.float32)
    for at in range(0, len(shared), COLUMNS_AT_ONCE):
        part = shared[at:at + COLUMNS_AT_ONCE]
        sides = []
        for side, n in ((a, n_a), (b, n_b)):
            column = np.minimum(np.searchsorted(part, side.values), len(part) - 1)
            own = part[column] == side.values
            flags = np.zeros((n, len(part)), np.float32)
            flags[side.row[own], column[own]] = 1
            sides.append(flags)
            if a is b:
                sides.append(flags)
                break
        out += sides[0] @ sides[1].T
    return out


def bucket_tiles(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """(id, key, x, y, block): the tiles in which each item of `items` (id, keys) meets its candidates."""
    entries = items.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    buckets = (entries.groupBy("key")
               .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
                    F.bit_xor(F.xxhash64("id")).alias("all"))
               .filter("n > 1"))
    first = buckets.groupBy("n", "low", "high", "all").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / block)
    return (entries.join(first.select("key", blocks.alias("blocks")), "key")
            .withColumn("block", F.pmod(F.xxhash64(F.lit(3), "id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("id", "key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block"))


def tile_links(tile: pa.Table, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """(id, n_links, root) of the items of a tile that have links in it.

    `linked(a, b)` tells for rows a against rows b which pairs are similar enough. `root` is
    the smallest id that an item reaches by links of this tile.
    """
    ids, weight = (np.asarray(tile[c]) for c in ("id", "weight"))
    key, x, y = (tile[c][0].as_py() for c in ("key", "x", "y"))
    block, n = np.asarray(tile["block"]), len(tile)
    a = np.flatnonzero(block == x)
    b = a if x == y else np.flatnonzero(block == y)
    keys = tile["keys"].combine_chunks()
    keys = Ragged(np.asarray(keys.flatten()), np.repeat(np.arange(n), np.asarray(keys.value_lengths())))
    earlier = keys.values < key
    keys = Ragged(keys.values[earlier], keys.row[earlier])
    keys_a = keys.of(a, n)
    own = common_counts(keys_a, len(a), keys_a if x == y else keys.of(b, n), len(b)) == 0
    links = linked(a, b) & own
    if x == y:
        np.fill_diagonal(links, False)
    count = np.zeros(n, np.int64)
    count[a] += (links @ weight[b].astype(float)).astype(np.int64)
    if x != y:
        count[b] += (links.T @ weight[a].astype(float)).astype(np.int64)
    root, last = ids.copy(), None
    top = np.iinfo(np.int64).max
    while last is None or (root != last).any():
        last = root.copy()
        if len(a) and len(b):
            root[a] = np.minimum(root[a], np.where(links, root[b][None, :], top).min(1))
            root[b] = np.minimum(root[b], np.where(links, root[a][:, None], top).min(0))
    some = count > 0
    return pa.table({"id": ids[some], "n_links": count[some], "root": root[some]})


def link_items(items: DataFrame, tiles: DataFrame, verify: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """`items` (id, weight: how many equal ones it stands for) with `n_links` and `component`.

    `tiles` are those of `bucket_tiles` with what `verify` needs to compare items. Links count
    equal items too: those that an item stands for are linked with each other.
    """
    spark = items.sparkSession
    path = run_folder(spark, "tile_links")
    (tiles.groupBy("key", "x", "y").applyInArrow(verify, "id long, n_links long, root long")
     .write.parquet(path))
    found = spark.read.parquet(path)
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (items.join(counts, "id", "left").join(groups, "id", "left")
            .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1)
            .withColumn("component", F.coalesce("component", "id")))
