import pytest
from footfall.plans import warehouse as plan

CASES = [
    (plan.latest_ratings, "latest_ratings"),
    (plan.film_average_rating, "film_average_rating"),
    (plan.rising_films, "rising_films"),
    (plan.viewer_merge, "viewer_merge"),
    (plan.occupation_codes, "occupation_codes"),
    (plan.viewer_dimension, "viewer_dimension"),
    (plan.film_catalog_load, "film_catalog_load"),
    (plan.film_genre_bridge, "film_genre_bridge"),
    (plan.film_dimension, "film_dimension"),
    (plan.stage_text_roundtrip, "film_dimension"),
    (plan.audience_share, "audience_share"),
    (plan.rerating_share, "rerating_share"),
    (plan.rating_history_append, "rating_history_append"),
    (plan.film_rating_trend, "film_rating_trend"),
    (plan.rating_viewer_history, "rating_viewer_history"),
]


WHOLE_JOBS = [
    (plan.rating_warehouse_daily, "film_average_rating"),
    (plan.viewer_dimension_load, "viewer_dimension_load"),
]


def test_whole_jobs_do_not_depend_on_run_boundaries(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    a = plan.rating_warehouse_daily(spark, base, run_bounds=("2026-01-10",)).collect()
    b = plan.rating_warehouse_daily(spark, base, run_bounds=("2025-11-01", "2025-12-24", "2026-03-01")).collect()
    assert sorted(a) == sorted(b)


def test_imports_in_any_order_give_the_same_trend(spark, data_dir, tmp_path):
    from footfall.operators.film_totals import film_trend, import_ratings
    base = f"{data_dir}/sf0.001"
    ratings = plan.ratings(spark, base).filter("film_id % 3 > 0 OR viewer_id < 100")
    parts = [ratings.filter(f"pmod(hash(rating_id), 3) = {k}") for k in range(3)]
    for run, part in enumerate([parts[2], parts[0], parts[0].limit(0), parts[1]]):
        import_ratings(part, f"{tmp_path}/late", run)
    import_ratings(parts[1], f"{tmp_path}/late", 3)  # repeated
    import_ratings(ratings, f"{tmp_path}/once", 0)
    assert sorted(film_trend(spark, f"{tmp_path}/late").collect()) == sorted(film_trend(spark, f"{tmp_path}/once").collect())
    assert film_trend(spark, f"{tmp_path}/none") is None
