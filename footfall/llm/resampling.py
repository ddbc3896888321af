"""Draw documents that resemble target texts, by importance resampling on hashed words and word pairs.

Words are runs of letters a-z, digits and characters above ASCII, with A-Z lower-cased. A text's
features are its words and its pairs of neighbouring words, each in the bucket that the CRC-32 of
its bytes gives. A bucket's gain is the log-ratio of its share in the target texts to its share in
all documents; a document weighs the mean gain of its features. A random number made from its id
is added (the Gumbel trick), so that the highest scores are a draw without replacement by weight.

Each worker process keeps a dictionary of the words that it meets, as an automaton over words with a blank
on both sides; what it finds carries the word's CRC and length. The CRC of a pair comes from those
of its words, without reading the pair. Words that are not in the dictionary are hashed one by one
and join it until it is full, so its size changes the speed alone.

Null and empty texts have no features, weight 0 and are never drawn. Rows with equal ids are
ranked in any order. An empty target makes all gains depend on the documents alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.text_batches import IS_WORD, Texts, text_slices
from footfall.sources.staging import run_folder

BUCKETS = 10_000
DICTIONARY_WORDS = 100_000
FIRST_WORDS = 2_000

#: Word bytes in lower case, all others as blanks.
PLAIN = np.where(IS_WORD, np.arange(256), 0x20).astype(np.uint8)
PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def shift_tables(levels: int = 40) -> list[np.ndarray]:
    """For each k a table, by byte position and value, that moves a CRC past 2**k further bytes."""
    step = np.zeros(256, np.uint32)
    for b in range(256):
        step[b ^ 0xFF] = zlib.crc32(bytes([b])) ^ 0xFF000000
    value = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [(value >> np.uint32(8)) ^ step[value & np.uint32(0xFF)]]
    for _ in range(levels - 1):
        tables.append(moved(tables[-1], tables[-1]))
    return tables


def moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & np.uint32(0xFF)] ^ table[1][(crc >> np.uint32(8)) & np.uint32(0xFF)]
            ^ table[2][(crc >> np.uint32(16)) & np.uint32(0xFF)] ^ table[3][crc >> np.uint32(24)])


SHIFTS = shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of joined strings, from the CRCs of both parts and the length of the second one."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero((length >> k) & 1)
        out[some] = moved(SHIFTS[k], out[some])
    return out ^ second


@dataclass
class Features:
    """Per word its own bucket and that of the pair it ends (-1: none); text i has the words from `first[i]`."""

    words: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


class Dictionary:
    """Words by automaton, each with its CRC and that of the word and a blank."""

    def __init__(self, limit: int = DICTIONARY_WORDS) -> None:
        self.limit, self.waiting, self.known = limit, {}, []
        self.automaton = self.own = self.blank = None

    def learn(self) -> None:
        """Take in the waiting words once there are as many of them as known ones."""
        if len(self.waiting) < max(FIRST_WORDS, len(self.known)) or len(self.known) >= self.limit:
            return
        self.known.extend(list(self.waiting.items())[:self.limit - len(self.known)])
        self.waiting = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (word, _) in enumerate(self.known):
            self.automaton.add_word(f" {word} ", i)
        self.automaton.make_automaton()
        self.own, self.blank = np.array([crc for _, crc in self.known], np.uint32).T

    def features(self, texts: Texts, buckets: int) -> Features:
        data = np.insert(PLAIN[texts.data], texts.offsets, 0x20)  # a blank before each text and behind the last
        edges = np.diff((data != 0x20).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        text = data.tobytes().decode("latin-1")
        own, blank, missing = np.zeros(len(ends), np.uint32), np.zeros(len(ends), np.uint32), np.ones(len(ends), bool)
        if self.automaton is not None:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
            at, word = np.searchsorted(ends, found[:, 0]), found[:, 1]
            own[at], blank[at], missing[at] = self.own[word], self.blank[word], False
        room = len(self.known) < self.limit
        for i in np.flatnonzero(missing).tolist():
            word = text[starts[i]:ends[i]]
            crc = self.waiting.get(word)
            if crc is None:
                plain = zlib.crc32(word.encode("latin-1"))
                crc = plain, zlib.crc32(b" ", plain)
                if room:
                    self.waiting[word] = crc
            own[i], blank[i] = crc
        self.learn()
        first = np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets)))
        pairs = np.full(len(ends), -1, np.int64)
        if len(ends) > 1:
            pairs[1:] = joined_crc(blank[:-1], own[1:], (ends - starts)[1:]) % np.uint32(buckets)
            pairs[first[first < len(ends)]] = -1
        return Features((own % np.uint32(buckets)).astype(np.int64), pairs, first)


_dictionary = Dictionary()


def features_of(texts: Texts, buckets: int) -> Features:
    """Features by the one dictionary that all tasks of a worker process share."""
    return _dictionary.features(texts, buckets)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts are in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for texts in text_slices(batches, "text"):
            found = features_of(texts, buckets)
            total += np.bincount(found.words, minlength=buckets)
            total += np.bincount(found.pairs[found.pairs >= 0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    for r in (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # at most one row a bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed shares in target and source, rounded down."""
    n, all_target, all_source = float(len(target)), float(target.sum()), float(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, `n_words`, `n_features` and `weight`, the mean gain of its features rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.append(shared.value, 0)  # the last one is for words that end no pair
        for texts in text_slices(batches, "text"):
            found = features_of(texts, len(own) - 1)
            sums = np.concatenate([[0], np.cumsum(own[found.words] + own[found.pairs])])
            words = np.diff(found.first)
            features = np.maximum(2 * words - 1, 0)
            weight = np.diff(sums[found.first]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([texts.rows.column("id"), pa.array(words), pa.array(features), pa.array(weight)],
                                             ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(measure, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col))


def rank_draw(weighed: DataFrame, percent: int, least_words: int, seed: int, id_col: str = "doc_id") -> DataFrame:
    """`weighed` with `score` and, for the drawn ones, `rank` from 1.

    Scores are whole numbers from a range of some ten thousands, whatever the number of documents.
    So a count for each score tells where its documents begin in the order, and only documents of
    one score are sorted together.
    """
    spark = weighed.sparkSession
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    path = run_folder(spark, "draw")
    (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
     .withColumn("able", F.col("n_words") >= least_words).write.parquet(path))
    scored = spark.read.parquet(path)
    levels = scored.filter("able").groupBy("score").agg(F.count("*").alias("n"))
    drawn = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.lit(True).alias("able"), "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"))
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("able", "score").orderBy(id_col))
    return (scored.join(levels, ["able", "score"], "left").withColumn("rank", rank)
            .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .select(*weighed.columns, "score", "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `n_words`, `n_features`, `weight`, `score`, and `rank` for the drawn `percent`
    of those with at least `least_words` words. `target` holds the texts to resemble."""
    gains = bucket_gains(bucket_counts(target, text_col, buckets), bucket_counts(docs, text_col, buckets))
    return rank_draw(weigh(docs, gains, id_col, text_col), percent, least_words, seed, id_col)


def drawn_documents(docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` that were drawn."""
    return docs.join(ranked.filter("rank IS NOT NULL").select(id_col), id_col, "left_semi").select(docs.columns)
