"""Apply a stream of puts and deletes to a keyed table, rewriting only touched partitions.

The stored table keeps, per cell, the sequence number of the put that set it, and per
key the sequence of the latest delete. A put or delete only wins over what is stored
when its sequence is higher, so the result depends on neither batching nor arrival
order, and replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.staging import read_if_written

BUCKETS = 16


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_changes(stored: DataFrame | None, changes: DataFrame, key: str, columns: list[str],
                  seq: str, tie_break: list[str], buckets: int = BUCKETS) -> DataFrame:
    """New state rows for the keys in `changes`.

    `changes` has key, columns, `seq` and `op` ('put' or 'delete'). State rows have the
    key, each column with `<col>__ord` (the sequence and tie-break values of the put that
    set it) and `deleted__seq`. Ties at one sequence number resolve by `tie_break`
    columns, greatest first, in this batch and against stored cells alike.
    """
    order = F.struct(F.col(seq).alias("s"), *[F.col(t).alias(f"t_{t}") for t in tie_break])
    puts = changes.filter(F.col("op") == "put")
    dels = changes.filter(F.col("op") == "delete")
    cand = [F.max_by(F.struct(F.col(c).alias("v"), order.alias("o")),
                     F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in columns]
    new_cells = puts.groupBy(key).agg(*cand)
    new_dels = dels.groupBy(key).agg(F.max(seq).alias("_new_del"))
    touched = new_cells.join(new_dels, key, "full")
    ord_type = changes.select(order.alias("o")).schema["o"].dataType
    if stored is not None:
        touched = touched.join(stored, key, "left")
    else:
        for c in columns:
            touched = (touched.withColumn(c, F.lit(None).cast(changes.schema[c].dataType))
                       .withColumn(f"{c}__ord", F.lit(None).cast(ord_type)))
        touched = touched.withColumn("deleted__seq", F.lit(None).cast(changes.schema[seq].dataType))
    out = touched.withColumn("deleted__seq", F.greatest(F.col("deleted__seq"), F.col("_new_del")))
    for c in columns:
        new_ord = F.col(f"_new_{c}.o")
        newer = new_ord.isNotNull() & (F.col(f"{c}__ord").isNull() | (new_ord > F.col(f"{c}__ord")))
        out = (out.withColumn(c, F.when(newer, F.col(f"_new_{c}.v")).otherwise(F.col(c)))
               .withColumn(f"{c}__ord", F.when(newer, new_ord).otherwise(F.col(f"{c}__ord"))))
    keep = [key] + [x for c in columns for x in (c, f"{c}__ord")] + ["deleted__seq"]
    return out.select(*keep).withColumn("bucket", _bucket(key, buckets))


def current_rows(state: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Visible rows: cells set after the key's latest delete; keys with no such cell are gone."""
    def live(c: str):
        return F.col(f"{c}__ord").isNotNull() & (F.col("deleted__seq").isNull()
                                                 | (F.col(f"{c}__ord.s") > F.col("deleted__seq")))
    alive = None
    for c in columns:
        alive = live(c) if alive is None else alive | live(c)
    return state.filter(alive).select(key, *[F.when(live(c), F.col(c)).alias(c) for c in columns])


def apply_changes(changes: DataFrame, table_path: str, checkpoint: str, key: str, columns: list[str],
                  seq: str, tie_break: list[str], buckets: int = BUCKETS) -> StreamingQuery:
    """Run `merge_changes` per micro-batch, overwriting only the bucket partitions it touched.

    `buckets` fixes the table's layout: choose so many that a batch touches few of them.
    """

    def batch(df: DataFrame, _batch_id: int) -> None:
        spark: SparkSession = df.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        touched_buckets = [r[0] for r in df.select(_bucket(key, buckets)).distinct().collect()]
        if not touched_buckets:
            return
        stored = read_if_written(spark, table_path)
        if stored is not None:
            # Materialized in the shared checkpoint folder before the same partitions are rewritten.
            stored = stored.filter(F.col("bucket").isin(touched_buckets)).checkpoint(eager=True)
        merged = merge_changes(stored.drop("bucket") if stored is not None else None, df, key, columns, seq,
                               tie_break, buckets)
        if stored is not None:
            untouched = stored.drop("bucket").join(merged.select(key), key, "left_anti") \
                .withColumn("bucket", _bucket(key, buckets))
            merged = merged.unionByName(untouched)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(table_path)

    return (changes.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
