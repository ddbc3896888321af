"""Recommender jobs: explicit ratings and implicit play counts.

ALS needs 32-bit ids. Each job numbers its users and items in sorted order and maps
results back by the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators import recommend as R
from footfall.operators.similar import most_similar
from footfall.session import checkpoint_root, use_utc
from footfall.sources.staging import run_folder, stored
from footfall.sources import delimited as D
from footfall.sources.tables import file_lines, read_table

SEED = 42


# ---------------------------------------------------------------- inputs

def artist_names_load(spark: SparkSession, base: str) -> DataFrame:
    """Artist ids and trimmed names from 'id<TAB>name' lines."""
    return D.parse_artist_names(file_lines(use_utc(spark), base, "artist_files", "names"))


def canonical_plays(spark: SparkSession, base: str) -> DataFrame:
    """Play lines with misspelt artist ids replaced by their canonical id (one hop)."""
    plays = D.parse_play_lines(read_table(use_utc(spark), base, "play_lines"))
    aliases = D.parse_aliases(file_lines(spark, base, "artist_files", "aliases"))
    return R.canonical_plays(plays, aliases)


def interaction_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.interaction_profile(canonical_plays(spark, base))


def implicit_strength(spark: SparkSession, base: str) -> DataFrame:
    ratings = read_table(use_utc(spark), base, "rating_rows")
    return R.to_implicit(ratings).select("rating_id", "viewer_id", "film_id", "strength", "label")


def holdout_split(spark: SparkSession, base: str, test_weight: float = 0.2, seed: int = SEED) -> DataFrame:
    """Each rating row in the training or the hold-out set, repeatably for the seed."""
    ratings = read_table(use_utc(spark), base, "rating_rows").select("rating_id")
    return R.split_sets(ratings, ["rating_id"], test_weight, seed).select("rating_id", "set")


# ---------------------------------------------------------------- id mapping

def with_model_ids(df: DataFrame, user: str, item: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with int ids `_u` and `_i` for ALS, and the tables that map them back."""
    umap, imap = R.dense_ids(df, user, "_u"), R.dense_ids(df, item, "_i")
    return df.join(umap, user).join(imap, item), umap, imap


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# ---------------------------------------------------------------- explicit

def explicit_job(ratings: DataFrame, seed: int = SEED, rank: int = 10, reg: float = 0.01, iters: int = 5,
                 k: int = 10) -> dict[str, DataFrame]:
    """Hold out 20%, fit explicit ALS, score the hold-out (unseen ids dropped), top-k both ways.

    `ratings` holds (user, item, rating). Returns 'metrics' (test_rows, scored_rows, rmse),
    'top_items', 'top_users' and 'scored'.
    """
    cols = [c for c in ("user", "item", "rating", "epoch") if c in ratings.columns]
    data, umap, imap = with_model_ids(ratings.select(*cols), "user", "item")
    data = _checkpointed(R.split_sets(data, cols, 0.2, seed))
    train = data.filter("set = 'train'")
    test = data.filter("set = 'test'")
    model = R.fit_als(train, "_u", "_i", "rating", rank=rank, reg=reg, iters=iters, seed=seed)
    scored = model.transform(test)
    metrics = (test.agg(F.count(F.lit(1)).alias("test_rows"))
               .join(R.rmse(scored, "rating"), how="left"))

    def original(top: DataFrame) -> DataFrame:
        return top.withColumnsRenamed({"user": "_u", "item": "_i"}).join(umap, "_u").join(imap, "_i")

    tops, topu = original(R.top_items(model, k)), original(R.top_users(model, k))
    return {"metrics": metrics.select("test_rows", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), "rmse"),
            "top_items": tops.select(F.col("user").cast("bigint"), "rank", F.col("item").cast("int"), "score"),
            "top_users": topu.select(F.col("item").cast("int"), "rank", F.col("user").cast("bigint"), "score"),
            "scored": scored, "model": model, "train": train, "test": test}


def explicit_report(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """The whole explicit job: writes both top-k lists to its run folder and returns the metrics."""
    job = explicit_job(ratings, seed)
    root = run_folder(ratings.sparkSession, "explicit_recommender")
    for name in ("top_items", "top_users"):
        job[name].write.parquet(f"{root}/{name}")
    return job["metrics"]


def explicit_cross_validation_job(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Grid rows (rank, reg, cv_rmse, chosen, holdout_rmse) from 3-fold CV on the 80% training set."""
    spark = ratings.sparkSession
    cols = [c for c in ("user", "item", "rating", "epoch") if c in ratings.columns]
    data, _, _ = with_model_ids(ratings.select(*cols), "user", "item")
    data = _checkpointed(R.split_sets(data, cols, 0.2, seed))
    train = data.filter("set = 'train'")
    test = data.filter("set = 'test'")
    best, rows = R.cross_validate(train, "_u", "_i", "rating", seed=seed)
    holdout = R.rmse(best.transform(test), "rating").first()["rmse"]
    least = min(r[2] for r in rows)
    chosen = [(r[0], r[1], r[2], r[2] == least, holdout if r[2] == least else None) for r in rows]
    return spark.createDataFrame(chosen, "rank int, reg double, cv_rmse double, chosen boolean, holdout_rmse double")


# ---------------------------------------------------------------- implicit

def implicit_rating_als(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Implicit ALS on rating strengths; clamped RMSE of predictions against binary labels."""
    rows = implicit_strength(spark, base)
    data, _, _ = with_model_ids(rows, "viewer_id", "film_id")
    data = _checkpointed(R.split_sets(data, ["rating_id"], 0.2, seed))
    model = R.fit_als(data.filter("set = 'train'"), "_u", "_i", "strength", rank=10, reg=1.0, iters=20,
                      implicit=True, seed=seed)
    scored = model.transform(data.filter("set = 'test'"))
    return R.rmse(scored, "label", clamp=True)


def _implicit_model(spark: SparkSession, base: str, rank=10, reg=0.01, alpha=1.0, iters=5, seed=SEED):
    plays = canonical_plays(spark, base)
    data, umap, imap = with_model_ids(plays, "user_id", "artist_id")
    data = _checkpointed(data)
    model = R.fit_als(data, "_u", "_i", "play_count", rank=rank, reg=reg, iters=iters, implicit=True,
                      alpha=alpha, seed=seed)
    return model, data, umap, imap


def implicit_model_factors(spark: SparkSession, base: str) -> DataFrame:
    """User and artist factor vectors of the implicit model (rank 10, reg 0.01, alpha 1)."""
    model, _, umap, imap = _implicit_model(spark, base)
    f = R.factors(model)
    users = f.filter("side = 'user'").join(umap, f["id"] == umap["_u"]).select(
        "side", F.col("user_id").cast("bigint").alias("id"), "features")
    items = f.filter("side = 'item'").join(imap, f["id"] == imap["_i"]).select(
        "side", F.col("artist_id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def similar_artists(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k artists most similar to each named artist, by the implicit model's factors."""
    names = artist_names_load(spark, base).groupBy(F.col("artist_id").cast("bigint").alias("artist_id")).agg(F.min("name").alias("name"))
    artists = (implicit_model_factors(spark, base).filter("side = 'item'")
               .join(names.select(F.col("artist_id").alias("id")), "id", "left_semi"))
    found = most_similar(stored(artists, "artist_factors"), k)
    return found.join(names, F.col("similar_id") == F.col("artist_id")).select(
        F.col("id").alias("artist_id"), "rank", "similar_id", F.col("name").alias("similar_name"), "similarity")


def chosen_users(plays: DataFrame, n: int = 3) -> DataFrame:
    """The n users with the most play lines, ties to the smaller id (a top-n report)."""
    return (plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_lines"))
            .orderBy(F.desc("_lines"), F.asc("user_id")).limit(n).select("user_id"))


def user_play_history(spark: SparkSession, base: str) -> DataFrame:
    """Names of the artists the three heaviest users played."""
    plays = canonical_plays(spark, base)
    users = chosen_users(plays)
    played = plays.join(F.broadcast(users), "user_id", "left_semi").select("user_id", "artist_id").distinct()
    return played.join(artist_names_load(spark, base), "artist_id").select("user_id", "artist_id", "name")


def implicit_recommender(spark: SparkSession, base: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """The implicit job: profile the plays, list the heaviest users' played artists, score a
    first model (rank 10, reg 0.01, alpha 1) by AUC on a 10% hold-out, then name the top k
    artists for the three heaviest users from the final model (reg 1, alpha 40).

    The profile, play history and first-model AUC are written to the run folder; the
    recommendations are returned. Items already played are not excluded. Only named
    artists count: the model is asked for k plus the number of unnamed artists, then
    unnamed ones are dropped.
    """
    root = run_folder(spark, "implicit_job")
    plays = canonical_plays(spark, base)
    names = artist_names_load(spark, base)
    R.interaction_profile(plays).write.mode("overwrite").parquet(f"{root}/profile")
    users = chosen_users(plays)
    user_play_history(spark, base).write.mode("overwrite").parquet(f"{root}/history")

    first_data, _, _ = with_model_ids(plays, "user_id", "artist_id")
    first_data = _checkpointed(R.split_sets(first_data, ["user_id", "artist_id", "play_count"], 0.1, seed))
    first = R.fit_als(first_data.filter("set = 'train'"), "_u", "_i", "play_count", rank=10, reg=0.01, iters=5,
                      implicit=True, alpha=1.0, seed=seed)
    samples = auc_samples(first_data.filter("set = 'test'"), seed, first_data.select("artist_id", "_i").distinct())
    auc_of_model(first, *samples).write.mode("overwrite").parquet(f"{root}/first_model_auc")

    model, data, umap, imap = _implicit_model(spark, base, rank=10, reg=1.0, alpha=40.0, iters=5)
    subset = users.join(umap, "user_id").select("_u")
    named_ids = names.select("artist_id").distinct()
    unnamed = data.select("artist_id").distinct().join(named_ids, "artist_id", "left_anti").count()
    recs = model.recommendForUserSubset(subset, k + unnamed)
    exploded = recs.select("_u", F.posexplode("recommendations").alias("pos", "r")).select(
        "_u", "pos", F.col("r._i").alias("_i"), F.col("r.rating").alias("score"))
    exploded = exploded.join(umap, "_u").join(imap, "_i")
    one_name = names.groupBy("artist_id").agg(F.min("name").alias("name"))
    named = exploded.join(one_name, "artist_id")
    w = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "pos"))
    return (named.withColumn("rank", w).filter(F.col("rank") <= k)
            .select(F.col("user_id").cast("bigint"), F.col("rank").cast("int"), F.col("artist_id").cast("int"),
                    "name", F.col("score").cast("float")))


def negative_sampling(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    plays = canonical_plays(spark, base)
    return R.sample_negatives(plays, plays.select("artist_id"), seed)


def auc_samples(positives: DataFrame, seed: int, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the AUC of any model is measured on: hold-out plays as positives, sampled non-played artists as negatives."""
    negatives = R.sample_negatives(positives.select("user_id", "artist_id", "_u", "_i"), catalogue, seed)
    pos = positives.select("user_id", "artist_id", "_u", "_i").distinct()
    ids = catalogue.select("artist_id", "_i").distinct()
    return pos, negatives.join(pos.select("user_id", "_u").distinct(), "user_id").join(ids, "artist_id")


def auc_of_model(model, pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Mean AUC of a model over `auc_samples`."""
    ps = model.transform(pos).select("user_id", F.col("prediction").alias("score"))
    ns = model.transform(neg).select("user_id", F.col("prediction").alias("score"))
    return R.mean_auc(ps, ns)


def implicit_grid_search(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Mean AUC on a 10% hold-out for rank {10, 50} x reg {1.0, 0.0001} x alpha {1, 40}, best first."""
    plays = canonical_plays(spark, base)
    data, _, _ = with_model_ids(plays, "user_id", "artist_id")
    data = _checkpointed(R.split_sets(data, ["user_id", "artist_id", "play_count"], 0.1, seed))
    train = data.filter("set = 'train'")
    test = data.filter("set = 'test'")
    # Drawn once: all models are measured on the same samples.
    pos, neg = (stored(d, "auc_samples") for d in auc_samples(test, seed, data.select("artist_id", "_i").distinct()))
    rows = []
    for rank in (10, 50):
        for reg in (1.0, 0.0001):
            for alpha in (1.0, 40.0):
                model = R.fit_als(train, "_u", "_i", "play_count", rank=rank, reg=reg, iters=10,
                                  implicit=True, alpha=alpha, seed=seed)
                auc = auc_of_model(model, pos, neg).first()["mean_auc"]
                rows.append((rank, reg, alpha, float(auc) if auc is not None else None))
    out = spark.createDataFrame(rows, "rank int, reg double, alpha double, mean_auc double")
    return out.orderBy(F.desc_nulls_last("mean_auc"))

