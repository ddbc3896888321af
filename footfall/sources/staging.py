"""Writing tables: catalog tables, date-partitioned appends, text stages, day publishing, compaction.

Every job writes below a folder of its own under the shared checkpoint folder
(`spark.checkpoint.dir`), so that outputs and intermediate tables survive lost
executors and never land on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.session import checkpoint_root

NULL_TEXT = r"\N"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/footfall/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once as Parquet in a folder of its own; each use then reads only its columns."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_by(df: DataFrame, job: str, keys: list[str], n_buckets: int) -> DataFrame:
    """`df` written once in buckets by `keys`, so that windows and joins on them need no shuffle of its rows."""
    spark, n = df.sparkSession, n_buckets
    name = f"{job}_{uuid.uuid4().hex}"
    (df.repartition(n, *keys).write.format("parquet").option("compression", "zstd").option("path", run_folder(spark, job))
     .bucketBy(n, *keys).saveAsTable(name))
    return spark.table(name)


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a Parquet catalog table stored at `path`, replacing or appending.

    Replacing writes the new files at a new `path` and then repoints the table, so a
    table is never overwritten while a query reads it.
    """
    spark = df.sparkSession
    w = df.write.format("parquet").mode(mode).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if mode == "overwrite":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    w.saveAsTable(name)
    return spark.table(name)


def append_by_date(df: DataFrame, ts: str, path: str, style: str = "calendar",
                   file_format: str = "parquet") -> None:
    """Append rows into year/month/day partitions of `ts`.

    style 'calendar' gives (2018, 6, 15); 'cumulative' gives (2018, 201806, 20180615).
    The rebalance hint sizes output files per partition without a full sort.
    """
    if style == "calendar":
        parts = [F.year(ts), F.month(ts), F.dayofmonth(ts)]
    elif style == "cumulative":
        parts = [F.year(ts), F.date_format(ts, "yyyyMM").cast("int"), F.date_format(ts, "yyyyMMdd").cast("int")]
    else:
        raise ValueError("style is 'calendar' or 'cumulative'")
    out = df
    for name, c in zip(["year", "month", "day"], parts):
        if name not in df.columns:
            out = out.withColumn(name, c)
    (out.hint("rebalance", "year", "month", "day").write.mode("append").format(file_format)
     .partitionBy("year", "month", "day").save(path))


def _as_text(c: F.Column, dtype: T.DataType, item_sep: str) -> F.Column:
    if isinstance(dtype, T.ArrayType):
        return F.array_join(c, item_sep)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def write_stage(df: DataFrame, path: str, sep: str = "\u0001", item_sep: str = ",") -> None:
    """Land rows as delimited text: one line per row, arrays joined by `item_sep`, nulls as \\N."""
    cols = [F.coalesce(_as_text(F.col(f.name), f.dataType, item_sep), F.lit(NULL_TEXT))
            for f in df.schema.fields]
    df.select(F.concat_ws(sep, *cols).alias("value")).write.mode("overwrite").text(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\u0001",
               item_sep: str = ",") -> DataFrame:
    """Read delimited text written by `write_stage` back with `schema`."""
    parts = F.split(F.col("value"), F.lit(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != NULL_TEXT, raw)
        if isinstance(f.dataType, T.ArrayType):
            c = F.split(raw, F.lit(item_sep), -1).cast(f.dataType)
        else:
            c = raw.cast(f.dataType)
        cols.append(c.alias(f.name))
    return spark.read.text(path).select(*cols)


def publish_day(staged: DataFrame, path: str, day_cols: dict[str, int]) -> None:
    """Replace exactly one day's partition of a year/month/day table with `staged`.

    Only that day's folder is written, so other days stay; a day without staged rows ends empty.
    """
    day = staged
    for k, v in day_cols.items():
        day = day.filter(F.col(k) == v)
    folder = "/".join([path, *(f"{k}={v}" for k, v in day_cols.items())])
    day.drop(*day_cols).write.mode("overwrite").parquet(folder)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The files and folders at `path`, without hidden ones; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [name for name in found if not name.startswith(("_", "."))]


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing has been written there yet.

    Any other failure to read it is raised, so that no caller takes it for an empty table.
    """
    return spark.read.parquet(path) if names_in(spark, path) else None


def compact(spark: SparkSession, src: str, dst: str, n: int = 2, file_format: str = "parquet") -> DataFrame:
    """Rewrite the files under `src` as exactly `n` files at `dst`, leaving `src` in place.

    `repartition(n)` is a round-robin shuffle, so the n files are balanced even when
    the source files are skewed.
    """
    df = spark.read.format(file_format).load(src)
    df.repartition(n).write.mode("errorifexists").format(file_format).save(dst)
    return spark.read.format(file_format).load(dst)


def history_format(spark: SparkSession) -> str:
    """'avro' when the session has the Avro data source, else 'parquet'."""
    try:
        spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "avro", spark._jsparkSession.sessionState().conf())
        return "avro"
    except Exception:
        return "parquet"


def write_history(df: DataFrame, path: str, ts: str, style: str = "calendar") -> str:
    """Append to an append-only history in Avro where available, Parquet otherwise."""
    fmt = history_format(df.sparkSession)
    append_by_date(df, ts, path, style=style, file_format=fmt)
    return fmt


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(history_format(spark)).load(path)
