"""Exact top-k search by inner product in three phases with a uniform threshold.

The components of a vector are split into parts, each with a score list of its own; a
row's score is the sum over its parts.

1. Each tile of rows gives, for each query and part, the rows with the best partial scores.
   Their whole scores give a safe cutoff: the k-th best of them can only rise.
2. A row that reaches the cutoff must reach cutoff / parts in at least one part. Each tile
   gives those rows, and no others can be in the result.
3. Their whole scores are resolved exactly, and the k best stay.

Every tile works out whole scores in both passes; the cutoff bounds what tiles send on, not what
they compute. Queries and rows are dealt in blocks of bounded size, and each pair of blocks is one
task's tile, so nothing is sent whole to any task. Scores are integers throughout.

Defined results: vectors that are null, empty or hold null or non-finite components take no
part, as query or as candidate; neither do rows without an id. A query meets the vectors of its own
length only. Equal scores are ranked by the smaller id. Scores must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.staging import run_folder

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
PARTS = 2
EXACT = 2 ** 53
FOUND = "query_id long, vec_id long, score long"
NONE = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]).empty_table()


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null where a component is null or not finite."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class Tile:
    """Whole scores of a block of rows for a block of queries, and partial ones by part."""

    def __init__(self, rows: pa.Table, queries: pa.Table) -> None:
        width = len(rows["vector"][0])
        self.ids, self.query_ids = np.asarray(rows["id"]), np.asarray(queries["id"])
        x, q = (np.asarray(t["vector"].combine_chunks().flatten()).reshape(-1, width) for t in (rows, queries))
        # Doubles hold every sum exactly up to 2**53; larger ones are added as integers.
        largest = float(np.abs(x.astype(float)).max(initial=0)) * float(np.abs(q.astype(float)).max(initial=0)) * width
        kind = np.float64 if largest < EXACT else np.int64
        cuts = np.linspace(0, width, min(PARTS, width) + 1).astype(int)
        self.parts = [q[:, a:b].astype(kind) @ x[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:])]
        self.whole = sum(self.parts)
        self.other = self.ids[None, :] != self.query_ids[:, None]

    def found(self, chosen: np.ndarray) -> pa.Table:
        q, r = np.nonzero(chosen & self.other)
        return pa.table({"query_id": self.query_ids[q], "vec_id": self.ids[r], "score": self.whole[q, r].astype(np.int64)})


def local_best(tile: Tile, k: int) -> pa.Table:
    """Phase 1: per query, the k + 1 best rows of each part (one may be the query itself)."""
    chosen = np.zeros(tile.whole.shape, bool)
    n = min(k + 1, chosen.shape[1])
    for part in tile.parts:
        np.put_along_axis(chosen, np.argpartition(-part, n - 1, axis=1)[:, :n], True, 1)
    return tile.found(chosen)


def above_cutoff(tile: Tile, cutoff: np.ndarray) -> pa.Table:
    """Phases 2 and 3: rows that reach cutoff / parts in one part; of those, the ones that reach the cutoff."""
    enough = np.zeros(tile.whole.shape, bool)
    for part in tile.parts:
        enough |= part * len(tile.parts) >= cutoff[:, None]
    return tile.found(enough & (tile.whole >= cutoff[:, None]))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row for which `is_query` holds, the k other rows with the best scores."""
    spark = vectors.sparkSession
    path = run_folder(spark, "top_scores")
    (vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("query"),
                    quantized(F.col(vector_col), scale).alias("vector"))
     .filter("id IS NOT NULL AND vector IS NOT NULL").write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    row_blocks, query_blocks = -(-n // ROWS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
        """Each row in a block of its own side, once for each block of the other side."""
        return (df.withColumn("width", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    candidates = dealt(rows.select("id", "vector"), row_blocks, query_blocks, "r", "q").groupBy("width", "r", "q")

    def tiles(queries: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        return candidates.cogroup(dealt(queries, query_blocks, row_blocks, "q", "r").groupBy("width", "r", "q")).applyInArrow(
            lambda a, b: step(a, b) if len(a) and len(b) else NONE, FOUND)

    queries = rows.filter("query").select(F.col("id").alias("id"), F.col("vector").alias("vector"))  # columns of its own
    first = tiles(queries, lambda a, b: local_best(Tile(a, b), k))
    cutoffs = best_of(first.distinct(), k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(-2 ** 62)).alias("cutoff"))
    cutoffs.write.parquet(f"{path}/cutoffs")
    bounded = queries.join(spark.read.parquet(f"{path}/cutoffs"), F.col("id") == F.col("query_id")).drop("query_id")
    enough = tiles(bounded, lambda a, b: above_cutoff(Tile(a, b), np.asarray(b["cutoff"])))
    return best_of(enough, k).select("query_id", "rank", "vec_id", "score")
