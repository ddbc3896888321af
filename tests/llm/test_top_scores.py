import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import top_scores as T


def expected(vectors, queries, k):
    """Every query against every row, in whole numbers."""
    q = {i: [math.floor(256 * x) for x in v] for i, v in vectors
         if i is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for i in sorted(q):
        if queries(i):
            scores = sorted((-sum(a * b for a, b in zip(q[i], v)), j) for j, v in q.items() if j != i and len(v) == len(q[i]))
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])]
    return out


def run(spark, vectors, condition, k, kind="float"):
    df = spark.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>")
    return sorted(tuple(r) for r in T.top_scores(df, condition, k).collect())


@pytest.mark.parametrize("n, block", [(3, 8192), (400, 8192), (400, 64)])
def test_equals_all_scores(spark, monkeypatch, n, block):
    monkeypatch.setattr(T, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(T, "QUERIES_PER_BLOCK", block // 8)
    r = np.random.default_rng(n)
    vectors = [(i, (r.integers(-3, 4, 7) / 4 - 0.001).astype(np.float32).tolist()) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    vectors += [(1000, None), (1005, []), (1010, [nan] * 7), (1015, [None] * 7), (1020, [inf] * 7), (1025, [0.0] * 7),
                (1030, [1.0] * 3), (1031, [2.0] * 3), (1040, [1.0] * 2), (None, [1.0] * 7), (1035, [-1.0] * 7)]
    assert run(spark, vectors, F.col("vec_id") % 5 == 0, 5) == expected(vectors, lambda i: i % 5 == 0, 5)


def test_large_components(spark):
    vectors = [(i, [1e6 + i / 256, -1e4 * i, 3.0]) for i in range(9)]
    assert run(spark, vectors, F.col("vec_id") < 2, 3, "double") == expected(vectors, lambda i: i < 2, 3)


def test_no_rows_or_no_queries(spark):
    assert run(spark, [], F.lit(True), 5) == []
    assert run(spark, [(1, [1.0]), (2, [2.0])], F.lit(False), 5) == []
    assert run(spark, [(1, [1.0])], F.lit(True), 5) == []
