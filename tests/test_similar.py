import numpy as np
import pytest

from footfall.operators import similar
from footfall.operators.similar import most_similar


@pytest.mark.parametrize("rows", [1024, 16])
def test_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", rows)
    r = np.random.default_rng(6)
    centres = r.normal(size=(12, 5))
    v = np.concatenate([c + r.normal(size=(40, 5)) * 0.05 for c in centres])
    v[7], v[9] = v[8], v[8] * 3
    data = [(i * 3, x.astype(np.float32).tolist()) for i, x in enumerate(v)] + [(5000, [0.0] * 5), (5001, None)]
    got = {}
    for g in most_similar(spark.createDataFrame(data, "id long, features array<float>"), 10).collect():
        got.setdefault(g.id, []).append((g.rank, g.similar_id, g.similarity))
    u = np.array([x for _, x in data[:-2]], float)
    u /= np.linalg.norm(u, axis=1)[:, None]
    scores = u @ u.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted(got) == [i for i, _ in data[:-2]]
    for i, own in enumerate(scores):
        rows = sorted(got[i * 3])
        assert [x[0] for x in rows] == list(range(1, 11)) and len({x[1] for x in rows}) == 10
        assert np.allclose([x[2] for x in rows], np.sort(own)[::-1][:10])
        assert all(np.isclose(own[x[1] // 3], x[2]) for x in rows)


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [1.0, 1.0])], "id long, features array<double>")
    assert sorted((r.id, r.rank, r.similar_id) for r in most_similar(df, 10).collect()) == \
        [(1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 1), (3, 1, 1), (3, 2, 2)]
    assert most_similar(df.limit(0), 10).collect() == []
