"""Drop lines that an earlier document already holds.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased. A key of at
least `min_chars` characters found in two or more documents keeps its lines only in the
document with the smallest id. Only 128-bit hashes of the keys are shuffled: they are
range-partitioned and sorted by hash, document and position, so that the first occurrence
of each key streams past before its repeats. What comes out per document is a sparse bitmap
of the lines that go, not text.

A few keys may be on a large share of all lines. The most frequent ones (at most
`HOT_KEYS`, found by a frequent-items sketch) are settled by an aggregation, which combines
on each task, and do not enter the sorted ranges. Either way gives the same answer.

Defined results: a null or empty text is one empty line; documents without an id are kept
whole and count for nothing; rows repeated under one id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.staging import run_folder

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOT_KEYS = 1000
TRACKED_KEYS = 16384


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, all other letters as they are."""
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(text)


def dropped_lines(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc, row, pos) of every line that repeats a line of a document with a smaller id."""
    spark = docs.sparkSession
    text = F.col(text_col)
    keyed = (docs.filter(F.col(id_col).isNotNull() & (F.length(text) >= min_chars))
             .select(F.col(id_col).alias("doc"), _row_key(text).alias("row"), F.posexplode(_lines(text)).alias("pos", "line"))
             .select("doc", "row", "pos", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("key"))
             .filter(F.length("key") >= min_chars)
             .select("doc", "row", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    path = run_folder(spark, "line_hashes")
    keyed.write.parquet(path)
    hashes = spark.read.parquet(path)

    hot = (hashes.agg(F.expr(f"approx_top_k(h1, {HOT_KEYS}, {TRACKED_KEYS})").alias("top"))
           .select(F.explode("top.item").alias("h1")))
    hot_first = F.broadcast(  # at most HOT_KEYS values of h1
        hashes.join(F.broadcast(hot), "h1", "left_semi").groupBy("h1", "h2").agg(F.min("doc").alias("first")))
    hot_repeats = hashes.join(hot_first, ["h1", "h2"]).filter("doc > first")

    by_key = Window.partitionBy("h1", "h2").orderBy("doc", "pos")
    repeats = (hashes.join(F.broadcast(hot), "h1", "left_anti")
               .repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", "doc", "pos")
               .withColumn("first", F.first("doc").over(by_key)).filter("doc > first"))
    columns = ["doc", "row", "pos"]
    return hot_repeats.select(columns).unionByName(repeats.select(columns))


def drop_bitmaps(dropped: DataFrame) -> DataFrame:
    """(doc, row, bits): for each document that loses lines, 64-line words with a bit set per lost line.

    Words without a set bit are left out, which keeps the bitmap of a long document small.
    """
    words = (dropped.groupBy("doc", "row", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    return words.groupBy("doc", "row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with `text` replaced by the lines that stay, plus `n_lines` (before) and `n_dropped`.

    A document that loses no line keeps its text as it is; null becomes an empty text.
    """
    bitmaps = drop_bitmaps(dropped_lines(docs, min_chars, id_col, text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    lost = F.aggregate(F.map_values("__bits"), F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))

    def stays(_: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.try_element_at("__bits", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0

    kept = F.concat_ws("\n", F.filter(_lines(text), stays))
    joined = docs.join(
        bitmaps.select(F.col("doc").alias("__doc"), F.col("row").alias("__row"), F.col("bits").alias("__bits")),
        (docs[id_col] == F.col("__doc")) & (_row_key(docs[text_col]) == F.col("__row")), "left")
    return (joined
            .withColumn("n_lines", F.size(_lines(text)).cast("long"))
            .withColumn("n_dropped", F.coalesce(lost, F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("__bits").isNull(), text).otherwise(kept))
            .drop("__doc", "__row", "__bits"))
