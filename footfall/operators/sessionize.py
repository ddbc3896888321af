"""Gap-based sessionization that stays balanced when one key holds a large share of rows.

Rows are windowed per (key, time bucket) rather than per key, so a crawler or a
shared address is spread over as many tasks as it has buckets. Sessions are first
found inside each bucket; a small per-(key, bucket) summary then decides whether a
bucket's first session continues the previous bucket's last one, carrying the
session's first event forward across any number of buckets. Only the summary is
windowed per key. The summary branch re-reads the input with its own shuffle, but
column pruning narrows it to the key, bucket, time and order columns, which measured
cheaper than materializing the wide windowed rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str, seconds: int = 3600) -> Column:
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (seconds * 1_000_000))


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
               order: list[str] | None = None, force_new: Column | None = None,
               bucket_seconds: int = 3600, bucket: str | None = None, rank: str | None = None) -> DataFrame:
    """Add `session_start` and `session_id` to every row.

    A row starts a new session when it is its key's first, when it comes `gap_seconds`
    or more after the key's previous row, or when `force_new` is true for it. Rows of a
    key are ordered by `ts` and then `order`. `session_id` is a 64-bit hash of the key and
    the position of the session's first row, equal rows counted; `session_start` is that row's time. Keys must be
    non-null. Buckets must be longer than the gap for sessions to span them correctly;
    any bucket length gives the same result, only the balance changes. `bucket` names a column
    that already holds each row's bucket: a table stored by it and the keys is then not shuffled.
    `rank` names a column to add: the row's rank in its bucket, equal for equal rows, which later
    steps can order by in place of long `order` columns.
    """
    order = order or []
    gap_us = int(round(gap_seconds * 1_000_000))
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    d = (df.withColumn("_bucket", time_bucket(ts, bucket_seconds) if bucket is None else F.col(bucket))
         .withColumn("_us", micros)
         .withColumn("_forced", F.coalesce(force_new, F.lit(False)) if force_new is not None else F.lit(False)))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_us", *order)
    copy = F.row_number().over(w) - F.rank().over(w)  # tells rows apart that are equal in time and order
    d = (d.withColumn("_prev_us", F.lag("_us").over(w))
         .withColumn("_pos", F.struct(F.col(ts).alias("t"), *[F.col(c) for c in order], copy.alias("copy")))
         .withColumn("_break", F.col("_prev_us").isNotNull()
                     & (((F.col("_us") - F.col("_prev_us")) >= gap_us) | F.col("_forced"))))
    if rank is not None:
        d = d.withColumn(rank, F.dense_rank().over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (d.withColumn("_local_no", F.sum(F.col("_break").cast("int")).over(running))
         .withColumn("_local_anchor",
                     F.last(F.when(F.col("_prev_us").isNull() | F.col("_break"), F.col("_pos")), True).over(running)))

    summary = (d.groupBy(*keys, "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.min("_pos").alias("_first_pos"),
        F.min_by("_forced", "_pos").alias("_first_forced"),
        F.sum(F.col("_break").cast("int")).alias("_breaks"),
        F.max_by("_local_anchor", "_pos").alias("_last_anchor")))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (summary
               .withColumn("_prev_last", F.lag("_last_us").over(ws))
               .withColumn("_continues", F.col("_prev_last").isNotNull()
                           & ((F.col("_first_us") - F.col("_prev_last")) < gap_us) & ~F.col("_first_forced"))
               .withColumn("_carry_out", F.when(~F.col("_continues") | (F.col("_breaks") > 0), F.col("_last_anchor")))
               .withColumn("_inherited", F.last("_carry_out", True).over(
                   ws.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, "_bucket",
                       F.when(F.col("_continues"), F.col("_inherited")).otherwise(F.col("_first_pos"))
                       .alias("_bucket_first_anchor")))
    joined = d.join(summary, [*keys, "_bucket"], "inner")
    anchor = F.when(F.col("_local_no") == 0, F.col("_bucket_first_anchor")).otherwise(F.col("_local_anchor"))
    return (joined.withColumn("_anchor", anchor)
            .withColumn("session_start", F.col("_anchor.t"))
            .withColumn("session_id", F.xxhash64(*[F.col(k) for k in keys], F.col("_anchor")))
            .drop("_bucket", "_us", "_pos", "_forced", "_prev_us", "_break", "_local_no",
                  "_local_anchor", "_bucket_first_anchor", "_anchor"))
