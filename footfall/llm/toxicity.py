"""Find toxic passages and score documents by them.

A word scores by its log-odds in toxic against clean documents, with a Dirichlet prior from
all documents. Words that are not several times as frequent in toxic texts stay unknown, so
that chance ones don't enter when many rows are labelled. Inflected and joined forms share
their beginnings, so beginnings of words count like words, and a word takes the score of the
longest one known. All other words have one slightly negative score. The k-th time in a text
a word is worth 1 / k**2 of its score, as repeating a word says little new. A linear scan
then finds every passage whose score no longer or shorter one around it beats (Ruzzo and
Tompa).

Chance alone makes such passages in clean text; how high they get follows an extreme-value
law in the length of the text. Passages above it add up to the document's evidence, which a
threshold found on labelled rows turns into a score from 0 to 1.

The scorer is fitted on at most `SAMPLE` labelled documents; scoring covers whole texts.
Null and empty texts have no passages and the lowest score. Labels that are neither 0 nor 1
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_batches import (
    VALUES, Texts, Words, extended_schema, mixed, powers, text_slices, with_column, words_of)
from footfall.sources.staging import run_folder

SAMPLE = 24_000
BEGINNINGS = (4, 5, 6, 7, 8)
LEAST_DOCS = 4
LEAST_Z = 3.0
LEAST_RATIO = 4.0
PRIOR = 500.0
SLOTS = 1 << 20


def units_of(texts: Texts, words: Words) -> Iterator[np.ndarray]:
    """Hashes of what each word is known by, the longest first: itself, then its first bytes (0: too short)."""
    yield words.hashes
    if not len(words.hashes):
        return
    up, down = powers(len(texts.data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[texts.data] * up)])
    for n in reversed(BEGINNINGS):
        end = np.minimum(words.starts + n, words.ends)
        begun = mixed((sums[end] - sums[words.starts]) * down[words.starts] + np.uint64(n))
        yield np.where(words.ends - words.starts >= n, begun, np.uint64(0))


@dataclass
class Passage:
    """Words `first` to before `last` of a text."""

    first: int
    last: int
    score: float


def best_passages(at: list[int], scores: list[float], rest: float) -> list[Passage]:
    """All maximal scoring passages, given the positions and scores of known words and the score of the rest."""
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum behind, first, last, nearest one with a lower sum before
    total, last = 0.0, 0
    for i, score in zip(at, scores):
        total += rest * (i - last)
        last = i + 1
        before, total = total, total + score
        if score <= 0:
            continue
        low, first, j = before, i, len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= total:
                break
            low, _, first, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((low, total, first, i + 1, j))
    return [Passage(a, b, high - low) for low, high, a, b, _ in found]


def occurrence(units: np.ndarray) -> np.ndarray:
    """For each unit the how manieth of its kind it is."""
    order = np.argsort(units, kind="stable")
    _, first, count = np.unique(units[order], return_index=True, return_counts=True)
    out = np.empty(len(units))
    out[order] = np.arange(len(units)) - np.repeat(first, count) + 1
    return out


class Scorer:
    """Known words by hash, and the extreme-value law of passages in clean text."""

    def __init__(self, units: np.ndarray, scores: np.ndarray, clean_share: np.ndarray, rest: float) -> None:
        order = np.argsort(units)
        self.units, self.scores, self.rest = units[order], scores[order], rest
        self.known = np.zeros(SLOTS, bool)
        self.known[(self.units % np.uint64(SLOTS)).astype(np.int64)] = True
        self.decay, self.cut = self._decay(scores, clean_share), 0.0

    def _decay(self, scores: np.ndarray, share: np.ndarray) -> float:
        """The positive solution of E[exp(decay * score)] = 1 over words of clean text."""
        low, high = 0.0, 50.0
        for _ in range(60):
            mid = (low + high) / 2
            mean = (share * np.exp(np.minimum(mid * scores, 700))).sum() + (1 - share.sum()) * np.exp(mid * self.rest)
            low, high = (low, mid) if mean > 1 else (mid, high)
        return max(low, 1e-3)

    def passages(self, texts: Texts) -> Iterator[tuple[int, list[Passage]]]:
        """The number of words and the passages of each text."""
        words = words_of(texts)
        score, unit = np.zeros(len(words.hashes)), np.zeros(len(words.hashes), np.int64)
        for units in units_of(texts, words) if len(self.units) else ():
            maybe = np.flatnonzero(self.known[(units % np.uint64(SLOTS)).astype(np.int64)] & (score == 0))
            if len(maybe):
                slot = np.minimum(np.searchsorted(self.units, units[maybe]), len(self.units) - 1)
                same = self.units[slot] == units[maybe]
                score[maybe[same]], unit[maybe[same]] = self.scores[slot[same]], slot[same]
        hits = np.flatnonzero(score)
        bounds = np.searchsorted(hits, words.first)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own, passages = hits[a:b], []
            if a < b:
                worth = score[own] / occurrence(unit[own]) ** 2
                passages = best_passages((own - words.first[i]).tolist(), worth.tolist(), self.rest)
            yield int(words.first[i + 1] - words.first[i]), passages

    def evidence(self, n_words: int, passages: list[Passage]) -> float:
        """How far passages exceed what chance gives in a clean text of this length, in nats."""
        above = [self.decay * p.score - np.log(n_words) for p in passages]
        return float(sum(x for x in above if x > 0) or max(above, default=-20.0))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(np.clip(self.cut - evidence, -50, 50))))


def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(unit, toxic, clean): in how many texts of each label a unit is; unit 0 counts all words."""
    for texts in text_slices(batches, "text"):
        words, label = words_of(texts), np.asarray(texts.rows.column("toxic"))
        count = np.diff(words.first)
        text = np.repeat(np.arange(len(count)), count)
        units, sums = [np.zeros(1, np.uint64)], [np.array([[count[label == 1].sum(), count[label == 0].sum()]])]
        for own in units_of(texts, words):
            if not len(own):
                continue
            order = np.lexsort((text, own))
            own, by = own[order], text[order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (by[1:] != by[:-1])
            own, by = own[new], label[by[new]]
            each, first = np.unique(own, return_index=True)
            units.append(each[each > 0])
            sums.append(np.add.reduceat(np.stack([by == 1, by == 0], 1).astype(np.int64), first)[each > 0])
        toxic, clean = np.concatenate(sums).T
        yield pa.RecordBatch.from_pydict({"unit": np.concatenate(units).view(np.int64), "toxic": toxic, "clean": clean})


def fit_scorer(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
               text_col: str = "text") -> Scorer:
    """A scorer from `labels` (doc_id, toxic: 1 or 0) of some of the `docs`.

    At most half of the sample is of either label. Equal texts count once. A quarter of the
    texts is kept back to set the threshold at which fewest documents of the labels' own mix
    are judged wrongly. Without toxic rows nothing is known and nothing scores.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    drawn = [labels.filter(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for t in (0, 1)]
    mix = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    path = run_folder(spark, "toxicity_sample")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("length(text) > 0")
     .join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")  # at most `sample` ids
     .groupBy(F.xxhash64("text").alias("h"), "toxic").agg(F.any_value("text").alias("text")).write.parquet(path))
    texts = spark.read.parquet(path)
    fitted, kept = texts.filter("h % 4 != 0"), texts.filter("h % 4 = 0")

    n = {r.toxic: r["count"] for r in fitted.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    counted = (fitted.select("text", "toxic").mapInArrow(count_units, "unit long, toxic long, clean long")
               .groupBy("unit").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
               .filter(f"unit = 0 OR t >= {LEAST_DOCS}"))
    prior = F.lit(PRIOR) * (F.col("t") + F.col("c")) / max(n_toxic + n_clean, 1) + 1e-9

    def log_odds(has: Column, total: int) -> Column:
        return F.log((has + prior) / F.greatest(F.lit(total + PRIOR) - has - prior, F.lit(0.5)))

    score = log_odds(F.col("t"), n_toxic) - log_odds(F.col("c"), n_clean)
    spread = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    known = (counted.withColumn("score", score).withColumn("z", F.col("score") / spread)
             .filter(f"unit = 0 OR z >= {LEAST_Z} AND t * {n_clean} >= {LEAST_RATIO} * c * {n_toxic}")
             .select("unit", "t", "c", "score").toPandas())
    total, known = known[known.unit == 0], known[known.unit != 0]
    words_toxic, words_clean = (max(int(total[x].sum()), 1) for x in ("t", "c"))
    rest = np.log((1 - min(0.5, known.t.sum() / words_toxic)) / (1 - min(0.4, known.c.sum() / words_clean)))
    scorer = Scorer(known.unit.to_numpy(np.int64).view(np.uint64), known.score.to_numpy(float),
                    (known.c.to_numpy(float) + 0.5) / words_clean, min(rest, -0.01))

    judged = score_texts(kept, scorer).select("toxic", "evidence").toPandas().sort_values("evidence")
    share = [mix.get(t, 0) / max((judged.toxic == t).sum(), 1) for t in (0, 1)]
    wrong = np.concatenate([[0], np.cumsum(np.where(judged.toxic == 1, share[1], -share[0]))])
    best, edges = int(wrong.argmin()), np.concatenate([[-20.0], judged.evidence, [50.0]])
    scorer.cut = float((edges[best] + edges[best + 1]) / 2)
    return scorer


def score_texts(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """`docs` with `toxicity` from 0 to 1, the `evidence` behind it and `passages` (first and last word, score)."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    names = ["toxicity", "evidence", "passages"]
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for texts in text_slices(batches, text_col):
            scored, evidence = [], []
            for n, passages in own.passages(texts):
                evidence.append(own.evidence(n, passages))
                scored.append([{"first": p.first, "last": p.last - 1, "score": p.score} for p in passages])
            rows = texts.rows
            for name, values in zip(names, [pa.array([own.score(e) for e in evidence], pa.float64()),
                                            pa.array(evidence, pa.float64()), pa.array(scored, kind)]):
                rows = with_column(rows, name, values)
            yield rows

    return docs.mapInArrow(score, extended_schema(
        docs, toxicity="double", evidence="double", passages="array<struct<first:int,last:int,score:double>>"))
