"""Name the language of texts by the nearest of several centroids per language.

A text is a vector over its runs of two to four bytes, with A-Z lower-cased and everything
but letters as a blank. Runs are hashed to a fixed number of dimensions and weighted by
TF-IDF. Each language has several centroids, clustered by cosine, so that prose, tables and
lists of one language need not share one. A text much farther from its nearest centroid than
labelled texts of its length mostly are is rejected as none of the known languages. That
distance is measured on labelled texts kept out of the fit, and at their median, so a few
wrong labels do not move it. Centroids of few texts are dropped, as wrong labels make such
ones; a foreign language behind more than `LEAST_SHARE` of a language's labels counts as part of it.

Document frequencies cover all labelled texts; centroids are fitted on about
`PER_LANGUAGE` different texts of each language. Texts that are null or hold no letter are `und`, with
score 0, and rejected. A table without labels knows no language and makes all texts `und`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_batches import Texts, extended_schema, text_slices, with_column
from footfall.sources.staging import run_folder

BITS = 13
PER_LANGUAGE = 2000
CENTROIDS = 8
TEXTS_AT_ONCE = 256
UNKNOWN = "und"
#: A text is rejected at less than this share of the median similarity among labelled texts of its length.
REJECT_SHARE = 0.3
#: A centroid needs this share of its language's texts.
LEAST_SHARE = 0.03
#: One in so many labelled texts is kept out of the centroids' fit, but none of a language with few texts.
KEPT_OUT = 5
FEW_TEXTS = 50


def _letters() -> np.ndarray:
    table = np.full(256, 0x20, np.uint32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


LETTERS = _letters()


def gram_counts(texts: Texts, first: int, last: int) -> np.ndarray:
    """How often each hashed run of bytes is in texts `first` to before `last`: one row per text."""
    at, n = texts.offsets[first:last + 1], last - first
    # A blank stands before and behind each text, so that runs never span two.
    size = np.diff(at)
    begin = np.concatenate([[0], np.cumsum(size + 2)])
    data = np.full(begin[-1] + 3, 0x20, np.uint32)
    text = np.repeat(np.arange(n), size)
    data[np.arange(at[-1] - at[0]) + 1 + 2 * text] = LETTERS[texts.data[at[0]:at[-1]]]
    owner = np.repeat(np.arange(n), size + 2)
    blank = data == 0x20
    counts = np.zeros(n << BITS)
    code, usable, length = data[:-3], ~(blank[:-3] & blank[1:-2]), len(owner)
    for k in range(1, 4):
        part = data[k:len(data) - 3 + k]
        code = code | (part << np.uint32(8 * k))
        if k > 1:
            usable = usable & ~(blank[k - 1:len(data) - 4 + k] & blank[k:len(data) - 3 + k])
        slot = ((code[:length] + np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        keep = usable[:length]
        counts += np.bincount((owner[keep] << BITS) + slot[keep], minlength=n << BITS)
    return counts.reshape(n, 1 << BITS)


def counts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """`gram_counts` of all texts, some at a time."""
    for texts in text_slices(iter(batches), "text"):
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            yield gram_counts(texts, first, min(first + TEXTS_AT_ONCE, len(texts)))


def has_letter(data: np.ndarray) -> bool:
    some = LETTERS[data] != 0x20
    ascii_letters = some & (data < 0x80)
    return bool(ascii_letters.any()) or (bool(some.any()) and any(c.isalpha() for c in data.tobytes().decode()))


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    of: np.ndarray  # the language of each centroid
    lowest: np.ndarray  # by length (log2 of the number of runs): the lowest similarity that passes

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows((np.log1p(counts) * self.idf).astype(np.float32))

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: its language, a score from 0 to 1, and whether it is too far from all."""
        near = self.vectors(counts) @ self.centroids.T
        by_language = np.stack([near[:, self.of == k].max(1) for k in range(len(self.languages))], 1)
        best = by_language.argmax(1)
        top = by_language.max(1)
        score = 1 / np.exp(20.0 * (by_language - top[:, None])).sum(1)
        return best, score, top < self.lowest[length_class(counts)]


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + counts.sum(1)).astype(int), 31)


def clustered(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly spaced rows, without the centres of few rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        centres = np.stack([x[nearest == j].sum(0) if (nearest == j).any() else centres[j] for j in range(len(centres))])
        centres = unit_rows(centres)
    size = np.bincount((x @ centres.T).argmax(1), minlength=len(centres))
    return centres[size >= min(LEAST_SHARE * len(x), size.max())]


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: in how many of its texts each hashed run is, and how many texts it has."""
    total, n = np.zeros(1 << BITS, np.int64), 0
    for counts in counts_of(batches):
        total += (counts > 0).sum(0)
        n += len(counts)
    yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, 1 << BITS), "df": np.concatenate([[n], total])})


def fit_languages(docs: DataFrame, language: Column, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS,
                  text_col: str = "text") -> LanguageModel | None:
    """A model of the languages of labelled `docs`; None if there are none."""
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).alias("text"), language.alias("language")).filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    size = {r.language: r for r in rows.groupBy("language").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts"), F.min(draw).alias("first")).collect()}
    if not size:
        return None
    df = rows.select("text").mapInArrow(document_frequencies, "slot long, df long").groupBy("slot").agg(F.sum("df").alias("df"))
    df = df.orderBy("slot").toPandas()["df"].to_numpy(float)  # one row per dimension
    idf = np.log((1 + df[0]) / (1 + df[1:])) + 0.1

    languages = sorted(size)
    bound = F.lit(0)
    for name, own in size.items():
        # Copies are drawn together and count once; the first text is always drawn.
        share = min(1.0, per_language / own.texts)
        bound = F.when(F.col("language") == name, max(int(share * (1 << 30)), own.first + 1)).otherwise(bound)
    drawn = rows.filter(draw < bound).distinct()
    path = run_folder(spark, "language_sample")
    many = F.col("language").isin([name for name, own in size.items() if min(own.texts, per_language) >= FEW_TEXTS])
    drawn.withColumn("kept_out", many & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(KEPT_OUT)) == 0)).write.parquet(path)
    sample = spark.read.parquet(path)

    model = LanguageModel(languages, idf.astype(np.float32), np.zeros((0, 1 << BITS), np.float32), np.zeros(0, int), np.zeros(32))
    for k, name in enumerate(languages):
        texts = (sample.filter((F.col("language") == name) & ~F.col("kept_out")).select("text")
                 .orderBy(F.xxhash64("text")).toArrow())
        own = clustered(np.concatenate([model.vectors(counts) for counts in counts_of(texts.to_batches())]), centroids)
        model.centroids = np.concatenate([model.centroids, own])
        model.of = np.concatenate([model.of, np.full(len(own), k)])
    model.lowest = lowest_similarity(sample, model)
    return model


def lowest_similarity(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """What a text of each length class must reach; classes without texts take that of the next shorter one.

    Where no text of a class was kept out of the fit, the fitted ones count.
    """
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in counts_of([batch]):
                top = (shared.value.vectors(counts) @ shared.value.centroids.T).max(1)
                yield pa.RecordBatch.from_pydict({"length": length_class(counts), "similarity": top.astype(float),
                                                  "kept_out": batch.column("kept_out").slice(at, len(counts))})
                at += len(counts)

    found = (sample.select("text", "kept_out").mapInArrow(measure, "length long, similarity double, kept_out boolean")
             .groupBy("length").agg(F.coalesce(F.median(F.when(F.col("kept_out"), F.col("similarity"))),
                                               F.median("similarity")).alias("similarity")).collect())  # at most 32 rows
    lowest, known = {r.length: r.similarity for r in found}, 0.0
    out = np.zeros(32)
    for i in range(32):
        known = lowest.get(i, known)
        out[i] = known * REJECT_SHARE
    return out


def name_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """`docs` with `language`, `language_score` from 0 to 1 and `rejected`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for texts in text_slices(batches, text_col):
            known = np.array([own is not None and has_letter(texts.data[a:b]) for a, b in zip(texts.offsets, texts.offsets[1:])])
            names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            for first in range(0, len(texts) if known.any() else 0, TEXTS_AT_ONCE):
                last = min(first + TEXTS_AT_ONCE, len(texts))
                best, score, far = own.judge(gram_counts(texts, first, last))
                for i in np.flatnonzero(known[first:last]):
                    names[first + i], scores[first + i], rejected[first + i] = own.languages[best[i]], score[i], far[i]
            rows = with_column(texts.rows, "language", pa.array(names, pa.string()))
            rows = with_column(rows, "language_score", pa.array(scores))
            yield with_column(rows, "rejected", pa.array(rejected))

    return docs.mapInArrow(judge, extended_schema(docs, language="string", language_score="double", rejected="boolean"))
