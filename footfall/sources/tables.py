"""Reading the input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table `name` under `base_dir` (a folder or a `<name>.parquet` file)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def size_in_bytes(df: DataFrame) -> int:
    """Spark's estimate; for a table, the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_if_small(df: DataFrame, small_bytes: int = 256 << 20) -> DataFrame:
    """Deal the rows of a small table over all cores, for work that is heavy for each row.

    One small file is often a single row group, which one task reads and works on alone. Larger
    tables have many, and are left as they are.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size_in_bytes(df) < small_bytes else df


def file_lines(spark: SparkSession, base_dir: str, table: str, file: str) -> DataFrame:
    """Rows of one logical file held in a (file, line_no, line) table."""
    return read_table(spark, base_dir, table).filter(f"file = '{file}'").select("line_no", "line")
