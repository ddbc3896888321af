import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from footfall.llm import resampling as R
from footfall.llm.queries import benchmark_like_documents


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target, percent=25, least=20):
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([x for _, x in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))

    rows = []
    for i, text in docs:
        n, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n >= least])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:percent * len(able) // 100], 1):
        r[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def made_up_docs():
    r = np.random.default_rng(2)
    words = ["a", "B", "Straße", "ÉCOLE", "日本", "x1", "don't", "w" * 700, *("".join(r.choice(list("abcde"), 3)) for _ in range(60))]
    texts = [r.choice([" ", "\n", "--"]).join(r.choice(words, r.integers(0, 60))) for _ in range(400)]
    return list(enumerate([*texts, None, "", " .! ", texts[0], texts[0], "one " * 50_000]))


@pytest.mark.parametrize("limit, first", [(0, 1), (30, 5), (100_000, 1)])
def test_equals_plain_python_whatever_the_dictionary(spark, monkeypatch, limit, first):
    docs, target = made_up_docs(), ["abc abd B", None, "a Straße 日本"]
    monkeypatch.setattr(R, "FIRST_WORDS", first)
    dictionary = R.Dictionary(limit)
    for _ in range(3):
        for _, text in docs[:100]:
            data = (text or "").encode()
            found = dictionary.features(R.Texts(None, np.frombuffer(data, np.uint8), np.array([0, len(data)])), 10_000)
            assert sorted([*found.words, *found.pairs[found.pairs >= 0]]) == sorted(features(text)[1])
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int")
    got = R.resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()) == expected(docs, target)


def test_drawn_rows_and_odd_tables(spark):
    df = spark.createDataFrame([(i, f"{i} " * 30) for i in range(8)] + [(None, "b " * 30), (None, "b " * 30)], "doc_id long, text string")
    ranked = R.resample(df, df.limit(0))
    assert sorted(r.rank for r in ranked.collect() if r.rank) == [1, 2]
    assert R.drawn_documents(df, ranked.filter("doc_id IS NOT NULL OR rank IS NULL")).columns == df.columns
    assert R.resample(df.limit(0), df).collect() == []


def test_whole_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    assert sorted(tuple(r) for r in benchmark_like_documents(spark, base).collect()) == expected(docs, target)
