"""Near copies of texts and vectors against a comparison of all pairs."""
import random
import re

import numpy as np
import pytest

from footfall.llm.near_copies import banding, near_copy_links
from footfall.llm.near_vectors import near_vector_links


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected(ids, links):
    label = components(ids, links)
    return {i: (sum(i in x for x in links), label[i], label[i] == i) for i in ids}


def shingles(text, n=5):
    w = re.findall("[^\x00-/:-`{-\x7f]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def text_links(texts, threshold=0.8):
    sets = {i: shingles(t) for i, t in texts.items()}
    ids = sorted(i for i in sets if sets[i])
    return [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold]


def by_id(rows):
    out = {tuple(r)[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_texts(spark):
    r = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(500)]
    texts = {}
    for base in range(40):
        words = r.choices(vocabulary, k=r.randint(3, 300))
        for _ in range(r.choice([1, 1, 2, 7])):
            own = list(words)
            for _ in range(r.choice([0, 0, 1, 3, 9])):
                own[r.randrange(len(own))] = r.choice(vocabulary)
            texts[1000 - len(texts)] = r.choice([" ", "\n", ", "]).join(own)
    texts |= {-1: None, -2: "", -3: "", -4: "...", 0: "One two", 1: "one TWO!", 2: "one two three"}
    rows = near_copy_links(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    got, want = by_id(rows), expected(texts, text_links(texts))
    assert got == want


def test_a_large_group_is_dealt_over_blocks(spark, monkeypatch):
    from footfall.llm import linking

    monkeypatch.setattr(linking.bucket_tiles, "__defaults__", (16,))
    r = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(130):
        own = list(words)
        own[r.randrange(200)] = "other"
        if i % 3 == 0:
            own[r.randrange(200)] = "more"
        texts[i] = " ".join(own)
    rows = near_copy_links(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert by_id(rows) == expected(texts, text_links(texts))


def test_repeated_rows_empty_tables_and_clashing_names(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 2), (2, "a b c d e f", 3), (None, "a b c d e f", 4)]
    got = near_copy_links(spark.createDataFrame(rows, "doc_id long, text string, n_links int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)], key=str)
    assert near_copy_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert near_vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_banding_reaches_its_recall():
    bands, rows = banding(0.8)
    assert rows > 4 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def cosine_links(vectors, threshold=0.9):
    usable = {i: v for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = []
    for length in {len(v) for v in usable.values()}:
        ids = sorted(i for i, v in usable.items() if len(v) == length)
        x = np.array([vectors[i] for i in ids], float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = np.triu(x @ x.T >= threshold, 1)
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))]
    return links


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors(spark, kind):
    r = np.random.default_rng(3)
    vectors = {}
    for base in r.normal(size=(150, 16)):
        for _ in range(r.choice([1, 2, 6])):
            noise = r.choice([0, 0.02, 0.1, 0.2])
            vectors[500 - len(vectors)] = (base + noise * r.normal(size=16)).astype(np.float32).tolist()
    nan, inf = float("nan"), float("inf")
    vectors |= {-1: None, -2: [], -3: [0.0] * 16, -4: [None] + [1.0] * 15, -5: [nan] * 16, -6: [inf] + [1.0] * 15,
                -7: [1.0] * 16, -8: [3.0] * 16, -9: [1.0] * 8, -10: [1.0] * 16, -11: [1e-30] * 16,
                -12: [2.0] * 8, -13: [-1.0], -14: [5.0], -15: [0.5]}
    df = spark.createDataFrame(list(vectors.items()), f"vec_id long, embedding array<{kind}>")
    got, want = by_id(near_vector_links(df).collect()), expected(vectors, cosine_links(vectors))
    found = sum(v[0] for v in got.values())
    assert found >= 0.99 * sum(v[0] for v in want.values())
    assert all(got[i][0] <= want[i][0] for i in want) and got[-9] == (1, -12, False)
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
    assert [got[i] for i in (-13, -14, -15)] == [(0, -13, True), (1, -15, False), (1, -15, True)]


def test_recall_on_a_table(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in df.collect()}
    got = by_id(near_vector_links(df).collect())
    x = np.array([vectors[i] for i in sorted(vectors)], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    assert [got[i][0] for i in sorted(vectors)] == want.tolist()
