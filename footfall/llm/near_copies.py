"""Documents whose runs of words are similar by Jaccard: MinHash banding, then exact comparison.

A document is the set of its runs of five words (of all its words if it has fewer). The
number of bands and of rows in a band follow from the similarity and the recall wanted at
it. Documents with equal sets are one class from the start, whatever their number. Classes
that agree in a band are compared on their full sets, so no pair below the threshold links.

Defined results: documents without a word, or without an id, have no links; rows repeated
under one id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.linking import Ragged, bucket_tiles, common_counts, link_items, tile_links
from footfall.llm.text_batches import mixed, shingles_of, text_slices, words_of
from footfall.sources.staging import run_folder

HASHES = 144
RECALL = 0.999


def banding(threshold: float, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): as many rows as `hashes` values allow, so that few unlike pairs meet.

    A pair of the given similarity agrees in all rows of one band with at least `recall`.
    """
    best = None
    for rows in range(1, hashes + 1):
        missed = 1 - threshold ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(missed)) if missed else 1
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this recall")
    return best


class Signer:
    """Band keys of sets of 64-bit values."""

    def __init__(self, bands: int, rows: int) -> None:
        r = np.random.Generator(np.random.PCG64(8))
        self.bands, self.rows = bands, rows
        self.factor = r.integers(0, 2**32, bands * rows, np.uint32)[:, None] | np.uint32(1)
        self.shift = r.integers(0, 2**32, bands * rows, np.uint32)[:, None]
        self.powers = r.integers(0, 2**64 - 1, rows, np.uint64) | np.uint64(1)

    def keys(self, values: np.ndarray) -> np.ndarray:
        low = np.full(self.bands * self.rows, 2**32 - 1, np.uint32)
        short = (values >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 512):
            np.minimum(low, (short[at:at + 512] * self.factor + self.shift).min(1), out=low)
        bands = (low.reshape(self.bands, self.rows).astype(np.uint64) * self.powers).sum(1)
        return mixed(bands + np.arange(self.bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def sketches(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(doc, k1, k2, keys): what tells equal sets, and the band keys; documents without words are left out."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, rows)
        for texts in text_slices(batches, "text"):
            runs, first = shingles_of(words_of(texts), words)
            keep, equal, keys = [], [], []
            for i, (a, b) in enumerate(zip(first, first[1:])):
                if a < b:
                    own = np.unique(runs[a:b])
                    keep.append(i)
                    equal.append((own.sum(), mixed(own + np.uint64(1)).sum()))
                    keys.append(signer.keys(own))
            if keep:
                k1, k2 = np.array(equal, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_pydict({
                    "doc": texts.rows.column("doc").take(pa.array(keep)), "k1": k1, "k2": k2,
                    "keys": pa.ListArray.from_arrays(np.arange(0, bands * len(keep) + 1, bands, np.int32), np.concatenate(keys))})

    return docs.filter("doc IS NOT NULL").mapInArrow(sketch, "doc long, k1 long, k2 long, keys array<long>")


def compare_texts(tile: pa.Table, threshold: float, words: int) -> pa.Table:
    """The links of a tile whose rows have a `text`; rows with another text under the same id, and repeats, go."""
    values, row, size, rows = [], [], [], []
    known, seen, at = tile["k1"].to_pylist(), set(), 0
    for texts in text_slices(tile.combine_chunks().to_batches(), "text"):
        runs, first = shingles_of(words_of(texts), words)
        for a, b in zip(first, first[1:]):
            own = np.unique(runs[a:b])
            k1 = int(own.sum().astype(np.int64))
            if k1 == known[at] and k1 not in seen:
                seen.add(k1)
                values.append(own)
                row.append(np.full(len(own), len(rows)))
                size.append(len(own))
                rows.append(at)
            at += 1
    tile, at = tile.take(rows), len(rows)
    sets, size = Ragged(np.concatenate(values), np.concatenate(row)), np.array(size, float)

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left = sets.of(a, at)
        common = common_counts(left, len(a), left if a is b else sets.of(b, at), len(b)).astype(float)
        return common / (size[a][:, None] + size[b][None, :] - common) >= threshold

    return tile_links(tile, linked)


def near_copy_links(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = RECALL,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_links, component_id, kept), one row per row of `docs`.

    `n_links` counts the other documents at `threshold` or above, `component_id` is the
    smallest id reachable by such links, and `kept` marks the document that has it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    path = run_folder(spark, "near_copies")
    sketches(docs, words, *banding(threshold, recall)).write.parquet(f"{path}/sketches")
    sketched = spark.read.parquet(f"{path}/sketches")
    (sketched.groupBy("k1", "k2")
     .agg(F.min("doc").alias("id"), F.count_distinct("doc").alias("weight"), F.any_value("keys").alias("keys"))
     .write.parquet(f"{path}/classes"))
    classes = spark.read.parquet(f"{path}/classes")
    tiles = bucket_tiles(classes).join(classes, "id").join(docs.withColumnRenamed("doc", "id"), "id")
    linked = link_items(classes.drop("keys"), tiles, lambda t: compare_texts(t, threshold, words))
    members = (sketched.select("doc", "k1", "k2").join(linked, ["k1", "k2"])
               .groupBy("doc").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component")))
    return (docs.select("doc").join(members, "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
