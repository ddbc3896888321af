"""Language and toxicity on small made-up rows and on held-out documents."""
import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.language import fit_languages, name_languages
from footfall.llm.queries import document_languages, toxic_documents
from footfall.llm.toxicity import best_passages, fit_scorer, score_texts

ODD = [(1, None), (2, ""), (3, " 12 !?"), (4, "the dog and this cat " * 10_000), (5, "日本語の文章です"), (6, "a"), (7, "the cat"), (7, "the cat")]


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog went with this", "en"), ("der Hund und die Katze gehen nicht", "de")] * 20
    labelled = spark.createDataFrame([*rows, (None, "en"), ("text", None), ("...", "fr")], "text string, lang string")
    model = fit_languages(labelled, F.col("lang"))
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([(*r, "old") for r in ODD], "doc_id long, text string, language string")
    got = {r.doc_id: r for r in name_languages(docs, model).collect()}
    assert all((got[i].language, got[i].language_score, got[i].rejected) == ("und", 0, True) for i in (1, 2, 3))
    assert all(got[i].language == "en" and not got[i].rejected for i in (4, 7))
    assert got[5].language in model.languages and got[5].rejected
    assert all(0 <= r.language_score <= 1 for r in got.values())


def test_languages_of_many_copies_and_small_samples(spark):
    copies = [(f"der Hund und die Katze gehen nicht nach Haus {'ja ' * i}", "de") for i in range(3)] * 2000
    others = [(f"the cat and the dog went with this number {'one ' * i}", "en") for i in range(40)]
    labelled = spark.createDataFrame(copies + others, "text string, lang string")
    docs = spark.createDataFrame([(1, "die Katze und der Hund"), (2, "the dog and the cat")], "doc_id long, text string")
    for per_language in (10, 1):
        model = fit_languages(labelled, F.col("lang"), per_language)
        assert set(model.of) == {0, 1} and (per_language == 1 or sum(model.of == 0) == 3)
        assert {r.doc_id: r.language for r in name_languages(docs, model).collect()} == {1: "de", 2: "en"}


def test_unknown_language_among_some_wrong_labels(spark):
    """The languages are made up: each has words of its own letters."""
    r = np.random.default_rng(5)
    words = {name: ["".join(r.choice(list(letters), 5)) for _ in range(150)]
             for name, letters in (("aa", "abcdefgh"), ("ii", "ijklmnop"), ("unknown", "qrstuvwxyz"))}

    def texts(name, n):
        return [" ".join(r.choice(words[name], 60)) for _ in range(n)]

    labelled = [(t, name) for name in ("aa", "ii") for t in texts(name, 400)] + [(t, "aa") for t in texts("unknown", 8)]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"), F.col("lang"))
    docs = spark.createDataFrame([(t, name) for name in words for t in texts(name, 100)], "text string, truth string")
    got = name_languages(docs, model).groupBy("truth").agg(F.sum(F.col("rejected").cast("int")).alias("n")).collect()
    assert {g.truth: g.n for g in got} == {"aa": 0, "ii": 0, "unknown": 100}


def test_no_labels_name_no_language(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert fit_languages(docs, F.lit(None).cast("string")) is None
    assert {r.language for r in name_languages(docs, None).collect()} == {"und"}
    assert name_languages(docs.limit(0), None).collect() == []


def test_held_out_languages(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id").filter("held_out AND lang IS NOT NULL")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def maximal(scores):
    """Passages no longer or shorter passage beats, by the definition: best first, then left and right of it."""
    def within(a, b):
        spans = [(-sum(scores[i:j]), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not spans or min(spans)[0] >= 0:
            return []
        _, _, i, j = min(spans)
        return [*within(a, i), (i, j), *within(j, b)]
    return within(0, len(scores))


@pytest.mark.parametrize("pattern", list(itertools.product([-1, 4, 7], repeat=5)))
def test_passages_equal_their_definition(pattern):
    scores = [x for s in pattern for x in (s, -1, -1, -1)]
    at = [i for i, s in enumerate(scores) if s > 0]
    found = best_passages(at, [scores[i] for i in at], -1)
    assert sum(p.score for p in found) == sum(sum(scores[i:j]) for i, j in maximal(scores))
    assert all(p.score == sum(scores[p.first:p.last]) for p in found)


def test_many_passages_take_linear_time():
    began = time.process_time()
    assert len(best_passages(list(range(0, 900_000, 3)), [1.0] * 300_000, -5.0)) == 300_000
    assert time.process_time() - began < 10


def test_chance_words_stay_unknown_with_many_labels(spark):
    r = np.random.default_rng(3)
    words = ["".join(r.choice(list("abcdefghijklmnop"), 7)) for _ in range(3000)]
    texts = [" ".join(r.choice(words, 60)) + (" nastyword" if i % 4 == 0 else "") for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scorer = fit_scorer(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    assert len(scorer.units) == 6  # the word and its five beginnings


def test_toxicity_of_odd_texts(spark):
    clean = [f"a quiet text about place {i} and its weather today" for i in range(300)]
    toxic = [f"a quiet text about you nastyword{i % 9} and place {i} nastyword today" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 300).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(0, None), (1, 7)], labels.schema))
    scorer = fit_scorer(docs, labels)
    odd = spark.createDataFrame([*ODD, (8, "you nastywords and nastyword! " + "fine words here " * 50)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(odd, scorer).collect()}
    assert got[8].toxicity > 0.5 and got[8].passages[0].last == 3
    assert all(0 <= r.toxicity < 0.5 and not r.passages for i, r in got.items() if i != 8)
    assert score_texts(odd.limit(0), scorer).collect() == []
    nothing = fit_scorer(docs, labels.limit(0))
    assert {r.toxicity < 0.5 for r in score_texts(odd, nothing).collect()} == {True}


def test_held_out_toxicity(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = toxic_documents(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").filter("held_out AND toxic IS NOT NULL")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] > 0.85 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) < 0.02 * n[0, 0]
