from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pytest

from footfall.llm.queries import whitened_vectors
from footfall.llm.whitening import pair_squares, whiten


def expected(vectors, k):
    """Whole numbers and fractions throughout, but for the components themselves."""
    x = {i: tuple(floor(64 * c) + 1_000_000 for c in v) for i, v in vectors
         if v and all(c is not None and isfinite(c) for c in v)}
    distinct = sorted(set(x.values()))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = {i: [n * c - s for c, s in zip(v, sums)] for i, v in x.items()}
    fit = [[n * c - s for c, s in zip(v, sums)] for v in distinct]
    cov = np.array([[float(Fraction(sum(v[i] * v[j] for v in fit), n**3)) for j in range(len(sums))] for i in range(len(sums))])
    values, components = np.linalg.eigh(cov)
    return n, {i: sum(c * c for c in v) for i, v in centred.items()}, {i: np.array(v, float) / n for i, v in centred.items()}, \
        values[::-1][:k], components[:, ::-1][:, :k], np.trace(cov)


def check(got, vectors, k):
    n, deviation, centred, values, components, total = expected(vectors, k)
    ids = sorted(i for i, _ in vectors if i in deviation)
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c + 1) for i in ids for c in range(len(values)))
    signs = {}
    for r in got:
        c = r.component - 1
        assert r.n == n and r.deviation == deviation[r.vec_id]
        assert r.explained == pytest.approx(max(values[c], 0) / total, rel=1e-6, abs=1e-12)
        if values[c] > 1e-9 * values[0]:
            want = centred[r.vec_id] @ components[:, c] / np.sqrt(values[c])
            if abs(want) > 1e-6:
                signs.setdefault(c, np.sign(want * r.whitened))
            assert r.whitened * signs.get(c, 1) == pytest.approx(want, abs=1e-6)
            assert r.identity_error < 1e-6
        else:
            assert r.whitened is None


def test_equals_fractions_with_copies_and_odd_vectors(spark):
    r = np.random.default_rng(1)
    vectors = [(i, (r.normal(size=6) * [3, 2, 1, 1, .5, .2]).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)]
    nan, inf = float("nan"), float("inf")
    vectors += [(2000, None), (2001, []), (2002, [nan] * 6), (2003, [None] * 6), (2004, [1.0] * 5 + [-inf]), (2005, [0.0] * 6)]
    df = spark.createDataFrame([(*v, "own") for v in vectors], "vec_id long, embedding array<double>, x string")
    check(whiten(df, k=4).collect(), vectors, 4)


def test_fewer_vectors_than_dimensions_and_large_entries(spark):
    vectors = [(1, [1e9, 0.0, 1.0]), (2, [-1e9, 0.5, 1.0]), (3, [1e9, 0.0, 1.0]), (3, [1e9, 0.0, 1.0])]
    got = whiten(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    check(got, vectors, 16)
    assert max(r.deviation for r in got) > 10**19


def test_lengths_are_fitted_apart(spark):
    vectors = [(i, [float(i), float(i * i % 7)]) for i in range(20)]
    longer = [(100 + i, [float(i % 5), float(i % 3), float(i)]) for i in range(20)]
    got = whiten(spark.createDataFrame(vectors + longer, "vec_id long, embedding array<float>")).collect()
    check([r for r in got if r.vec_id < 100], vectors, 16)
    check([r for r in got if r.vec_id >= 100], longer, 16)


def test_no_vectors_and_one_vector(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (1, None)], "vec_id long, embedding array<float>")
    assert whiten(df.filter("embedding IS NULL")).collect() == []
    got = whiten(df).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in got] == \
        [(None, c, 1, 0, None, 0.0, None) for c in (1, 2)]


def test_squares_beyond_doubles_stay_exact():
    y = np.array([[2**40 + 1, 3], [5, -(2**40)]])
    assert pair_squares(y)[0, 1] == (2**40 + 4)**2 + (5 - 2**40)**2


def test_whole_table(spark, data_dir):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    check(whitened_vectors(spark, f"{data_dir}/sf0.001").collect(), vectors, 16)
