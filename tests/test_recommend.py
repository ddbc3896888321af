import pytest

from footfall.plans import recommend as plan

CASES = [
    (plan.canonical_plays, "canonical_plays"),
    (plan.interaction_profile, "interaction_profile"),
    (plan.artist_names_load, "artist_names_load"),
    (plan.user_play_history, "user_play_history"),
    (plan.implicit_strength, "implicit_strength"),
]


def test_implicit_recommender_laws(spark, data_dir):
    rows = plan.implicit_recommender(spark, f"{data_dir}/sf0.01").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user) == 3
    for recs in by_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1)) and len(recs) == 5
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))
        assert all(r["name"] is not None for r in recs)


def test_grid_search_draws_negatives_once(spark, data_dir, monkeypatch):
    """All models of the grid are measured on the same samples; the models here are made up and score all alike."""
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from footfall.plans import recommend as P

    draws, sample = [], P.R.sample_negatives
    monkeypatch.setattr(P.R, "sample_negatives", lambda *args: draws.append(1) or sample(*args))
    monkeypatch.setattr(P.R, "fit_als", lambda *args, **settings: SimpleNamespace(
        transform=lambda rows: rows.withColumn("prediction", F.lit(0.5))))
    rows = P.implicit_grid_search(spark, f"{data_dir}/sf0.001").collect()
    assert len(draws) == 1
    assert [r["mean_auc"] for r in rows] == [0.0] * 8
