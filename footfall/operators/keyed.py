"""Keyed tables: bulk put, get, delete and range scan on an ordinary table with a key column.

A put upserts cell by cell: a column the put leaves null keeps its stored value,
unlike a type-1 merge, which replaces whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_put(table: DataFrame, puts: DataFrame, key: str, seq: str, tie_break: list[str]) -> DataFrame:
    """Apply `puts` to `table` in `seq` order; each cell takes the last non-null value put.

    Puts with equal `seq` are ordered by `tie_break` columns (nulls lowest). Stored rows
    count as older than every put. One aggregation per key, combined map-side.
    """
    cols = [c for c in table.columns if c != key]
    stored = table.select(key, *cols, F.lit(0).alias("_is_put"))
    put_rows = puts.select(key, *cols, F.lit(1).alias("_is_put"))
    both = stored.unionByName(put_rows)
    order = F.struct(F.col("_is_put"), F.col(seq).alias("_seq"), *[F.col(c).alias(f"_t_{c}") for c in tie_break])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
    return both.groupBy(key).agg(*aggs).select(key, *cols)


def bulk_get(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """One row per requested key; a missing key gives nulls in the other columns."""
    return keys.select(key).distinct().join(table, key, "left")


def bulk_delete(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The table without the listed keys; absent keys do nothing."""
    return table.join(keys.select(key), key, "left_anti")


def store_by_key(table: DataFrame, key: str, path: str, n_files: int | None = None) -> DataFrame:
    """Write a table in key order, so that file statistics let a range scan skip all other files.

    Without `n_files`, Spark chooses their number by size.
    """
    ranged = table.repartitionByRange(n_files, key) if n_files else table.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def range_scan(table: DataFrame, key: str, start, stop, columns: list[str]) -> DataFrame:
    """Rows with start <= key < stop, projected; the filter and projection reach the scan."""
    return table.filter((F.col(key) >= start) & (F.col(key) < stop)).select(key, *columns)
