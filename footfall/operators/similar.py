"""Exact nearest neighbours by cosine among all vectors of a table, in blocks.

Vectors are scaled to length 1 and dealt into blocks of about `BLOCK_ROWS` by the signs of their
first entries, so that a block's vectors point in similar directions. A block has a centre and a radius,
the largest angle to it. Two vectors are no nearer than the angle between their blocks' centres
less both radii. Each vector's k-th nearest within its own block sets what others must reach;
block pairs that cannot reach it are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.staging import stored

BLOCK_ROWS = 1024
SLACK = 1e-6


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _matrix(vectors: np.ndarray) -> np.ndarray:
    return np.array([np.asarray(v, float) for v in vectors])


def blocks_of(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per block, with its ids and unit vectors. Null and zero vectors are in none."""
    v = F.transform(vector_col, lambda c: c.cast("double"))
    unit = (vectors.select(F.col(id_col).alias("id"), v.alias("v")).withColumn("norm", F.sqrt(_dot(F.col("v"), F.col("v"))))
            .filter("norm > 0").select("id", F.transform("v", lambda c: c / F.col("norm")).alias("v")))
    n_signs = max(unit.count() // BLOCK_ROWS, 1).bit_length() - 1  # as many as fill blocks on average
    unit = unit.withColumn("signs", F.xxhash64(F.transform(F.slice("v", 1, n_signs), lambda c: c > 0)))
    parts = unit.groupBy("signs").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    return (unit.join(parts, "signs").groupBy("signs", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
            .agg(F.collect_list(F.struct("id", "v")).alias("rows"))
            .select(F.xxhash64("signs", "part").alias("block"), F.col("rows.id").alias("ids"), F.col("rows.v").alias("vectors")))


def summarized(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's centre and radius, and the lowest k-th similarity of its vectors within it (-1: too few)."""
    for blocks in batches:
        out = []
        for block, vectors in zip(blocks["block"], blocks["vectors"]):
            m = _matrix(vectors)
            centre = m.mean(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-300)
            least = np.sort(m @ m.T, axis=1)[:, -k - 1].min() if len(m) > k else -1.0  # each vector is its own nearest
            out.append((block, centre.tolist(), float(np.arccos(np.clip(m @ centre, -1, 1)).max()), float(least)))
        yield pd.DataFrame(out, columns=["block", "centre", "radius", "least"])


def compared(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each vector of a block its k nearest in the other one."""
    for pairs in batches:
        for ids, vectors, other_ids, other_vectors in pairs.itertuples(index=False):
            scores = np.clip(_matrix(vectors) @ _matrix(other_vectors).T, -1, 1)
            scores[np.asarray(ids)[:, None] == np.asarray(other_ids)[None, :]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "similar_id": np.asarray(other_ids)[best.ravel()],
                                  "similarity": np.take_along_axis(scores, best, 1).ravel()})
            yield found[found["similarity"] > -np.inf]


def most_similar(vectors: DataFrame, k: int = 10, id_col: str = "id", vector_col: str = "features") -> DataFrame:
    """(id, rank, similar_id, similarity): the k other vectors nearest by cosine, fewer if there are fewer.

    Ids are whole numbers and unique. Equal similarities are ranked by the smaller id among those compared.
    """
    blocks = stored(blocks_of(vectors, id_col, vector_col), "similar_blocks")
    known = stored(blocks.select("block", "vectors").mapInPandas(
        lambda b: summarized(k, b), "block long, centre array<double>, radius double, least double"), "similar_bounds")
    other = known.select(F.col("block").alias("other"), F.col("centre").alias("other_centre"), F.col("radius").alias("other_radius"))
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _dot(F.col("centre"), F.col("other_centre")))))
    nearest = F.greatest(F.lit(0.0), apart - F.col("radius") - F.col("other_radius"))
    reachable = F.when(nearest >= np.pi, F.lit(-1.0)).otherwise(F.cos(nearest)) + SLACK >= F.col("least")
    # One small row per block on either side, not per vector.
    pairs = known.join(other, reachable).select("block", "other")
    rows = (pairs.join(blocks, "block")
            .join(blocks.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors")), "other")
            .select("ids", "vectors", "other_ids", "other_vectors"))
    found = rows.mapInPandas(lambda b: compared(k, b), "id long, similar_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("id", "rank", "similar_id", "similarity")
