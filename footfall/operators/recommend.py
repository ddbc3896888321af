"""Collaborative filtering: interactions, splits, ALS models, top-k lists and evaluation.

Models are Spark ML `ALS`. Evaluation never forms user x item products: AUC sorts each
user's scored positives and negatives and counts, and negative sampling draws a bounded
number of candidates per user by hashing.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.staging import run_folder

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
HASH_BUCKETS = 1_000_000


def canonical_plays(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace misspelt artist ids by their canonical id, one hop; rows are not summed afterwards.

    The alias table lists one row per misspelt id (a few thousand at most) and is joined
    as the small side.
    """
    return (plays.join(F.broadcast(aliases), plays["artist_id"] == aliases["bad_id"], "left")
            .select("user_id", F.coalesce("good_id", "artist_id").alias("artist_id"), "play_count"))


def interaction_profile(df: DataFrame, user: str = "user_id", item: str = "artist_id") -> DataFrame:
    """Row, user and item counts and id ranges, and whether every id fits in 32 bits."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(user).alias("users"),
        F.count_distinct(item).alias("items"),
        F.min(user).cast("bigint").alias("min_user"), F.max(user).cast("bigint").alias("max_user"),
        F.min(item).cast("bigint").alias("min_item"), F.max(item).cast("bigint").alias("max_item"),
    ).withColumn("ids_fit_32_bits", F.coalesce(
        (F.col("min_user") >= INT_MIN) & (F.col("max_user") <= INT_MAX)
        & (F.col("min_item") >= INT_MIN) & (F.col("max_item") <= INT_MAX), F.lit(True)))


def to_implicit(ratings: DataFrame) -> DataFrame:
    """Strength = rating - 2.5; label 1 when the strength is positive, else 0."""
    strength = F.col("rating") - F.lit(2.5)
    return ratings.withColumn("strength", strength.cast("double")).withColumn(
        "label", F.when(strength > 0, 1).otherwise(0))


def split_sets(df: DataFrame, key: list[str], test_weight: float, seed: int) -> DataFrame:
    """Add `set` ('train' or 'test'), repeatable for a seed however the input is partitioned.

    Each row hashes (key, seed) into one of a million buckets; the test set is the
    lowest buckets up to the one where the running count first reaches the test share, so
    the share is exact to within one bucket. Only the per-bucket counts, at most a
    million rows, are ordered globally.
    """
    h = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(HASH_BUCKETS))
    d = df.withColumn("_h", h)
    counts = d.groupBy("_h").count()
    total = F.sum("count").over(Window.partitionBy())
    cum = F.sum("count").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("_h", (cum / total).alias("_share"))
    cut = ranked.filter(F.col("_share") >= test_weight).agg(F.min("_h").alias("cut")).first()["cut"]
    cut = -1 if cut is None or test_weight <= 0 else int(cut)
    return d.withColumn("set", F.when(F.col("_h") <= cut, "test").otherwise("train")).drop("_h")


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): the rank from 0 of each distinct value in sorted order, as ALS needs 32-bit ids.

    Values are dealt in ranges and written once with the number of their range, so that the
    ranks stay the same each time they are read; each range then counts on from those before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, "dense_ids")
    (df.select(col).filter(F.col(col).isNotNull()).distinct().repartitionByRange(col)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    values = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = values.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(col))
    return values.withColumn("_own", own).join(starts, "_range").select(col, (F.col("_start") + F.col("_own") - 1).cast("int").alias(out))


def fit_als(train: DataFrame, user: str, item: str, rating: str, rank: int = 10, reg: float = 0.01,
            iters: int = 5, implicit: bool = False, alpha: float = 1.0, seed: int = 42,
            blocks: int | None = None) -> ALSModel:
    """Alternating least squares; cold-start predictions are dropped rather than NaN."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg, maxIter=iters,
              implicitPrefs=implicit, alpha=alpha, seed=seed, coldStartStrategy="drop",
              nonnegative=False)
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(train)


def rmse(scored: DataFrame, label: str, prediction: str = "prediction", clamp: bool = False) -> DataFrame:
    """One row: scored rows and root mean squared error (predictions clamped to [0, 1] when asked)."""
    p = F.col(prediction)
    if clamp:
        p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                      F.sqrt(F.avg(F.pow(p - F.col(label), 2))).alias("rmse"))


def factors(model: ALSModel) -> DataFrame:
    """User and item factor vectors as (side, id, features)."""
    return (model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("side"),
                                                  F.col("id").cast("bigint").alias("id"), "features")))


def top_items(model: ALSModel, k: int = 10) -> DataFrame:
    """Top k items for every user: (user, rank, item, score)."""
    recs = model.recommendForAllUsers(k)
    user = model.getUserCol()
    item = model.getItemCol()
    return recs.select(user, F.posexplode("recommendations").alias("pos", "r")).select(
        F.col(user).alias("user"), (F.col("pos") + 1).alias("rank"), F.col(f"r.{item}").alias("item"),
        F.col("r.rating").alias("score"))


def top_users(model: ALSModel, k: int = 10) -> DataFrame:
    """Top k users for every item: (item, rank, user, score)."""
    recs = model.recommendForAllItems(k)
    user = model.getUserCol()
    item = model.getItemCol()
    return recs.select(item, F.posexplode("recommendations").alias("pos", "r")).select(
        F.col(item).alias("item"), (F.col("pos") + 1).alias("rank"), F.col(f"r.{user}").alias("user"),
        F.col("r.rating").alias("score"))


def mean_auc(positives: DataFrame, negatives: DataFrame, user: str = "user_id",
             score: str = "score") -> DataFrame:
    """Per user, the share of (positive, negative) pairs whose positive scores strictly higher,
    then the unweighted mean over users with at least one of each. NaN scores are dropped.

    Scores are grouped per (user, score); a running sum of negatives over a user's distinct
    scores counts the negatives strictly below each positive score.
    """
    both = (positives.select(user, score, F.lit(1).alias("_pos"), F.lit(0).alias("_neg"))
            .unionByName(negatives.select(user, score, F.lit(0).alias("_pos"), F.lit(1).alias("_neg")))
            .filter(F.col(score).isNotNull() & ~F.isnan(score)))
    grouped = both.groupBy(user, score).agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n"))
    w = Window.partitionBy(user).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = grouped.withColumn("_neg_below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    per_user = below.groupBy(user).agg(
        F.sum(F.col("p") * F.col("_neg_below")).alias("_correct"),
        F.sum("p").alias("_p"), F.sum("n").alias("_n"))
    scored = per_user.filter((F.col("_p") > 0) & (F.col("_n") > 0)).withColumn(
        "auc", F.col("_correct") / (F.col("_p") * F.col("_n")))
    return scored.agg(F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("users"))


def sample_negatives(positives: DataFrame, catalogue: DataFrame, seed: int,
                     user: str = "user_id", item: str = "artist_id") -> DataFrame:
    """Per user, as many drawn non-positive items as distinct positives.

    Draws are with replacement from the catalogue; a draw equal to a positive is
    discarded; drawing stops at the quota or after as many draws as catalogue items.
    Draw i of a user is catalogue index hash(seed, user, i) mod size. A first round
    makes 2 x quota + 16 draws per user; users still short take all their allowed draws
    in a second round, so no user x item product is ever formed.
    """
    pos = positives.select(user, item).distinct()
    quota = pos.groupBy(user).agg(F.count(F.lit(1)).alias("_quota"))
    cat = catalogue.select(item).filter(F.col(item).isNotNull()).distinct()
    size = cat.count()
    if size == 0:
        return pos.limit(0)
    idx = dense_ids(cat, item, "_ix")

    def draws(users: DataFrame, how_many) -> DataFrame:
        d = users.withColumn("_i", F.explode(F.sequence(F.lit(1), how_many)))
        d = d.withColumn("_ix", F.pmod(F.xxhash64(F.lit(seed), F.col(user), F.col("_i")), F.lit(size)))
        d = d.join(idx, "_ix").drop("_ix")
        kept = d.join(pos, [user, item], "left_anti")
        w = Window.partitionBy(user).orderBy("_i")
        return kept.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= F.col("_quota"))

    first_n = F.least(F.lit(size), F.col("_quota") * 2 + 16).cast("int")
    round1 = draws(quota, first_n)
    got = round1.groupBy(user).agg(F.count(F.lit(1)).alias("_got"))
    short = (quota.join(got, user, "left")
             .filter((F.coalesce("_got", F.lit(0)) < F.col("_quota")) & (first_n < size))
             .select(user, "_quota"))
    round2 = draws(short, F.lit(size).cast("int"))
    done = round1.join(short.select(user), user, "left_anti")
    return done.select(user, item).unionByName(round2.select(user, item))


def cross_validate(train: DataFrame, user: str, item: str, rating: str, ranks=(10, 20), regs=(0.05, 0.8),
                   iters: int = 5, folds: int = 3, seed: int = 42):
    """Pick rank and regularization by k-fold cross-validated RMSE; returns (best model, grid rows)."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, maxIter=iters, seed=seed, coldStartStrategy="drop")
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs)).build()
    ev = RegressionEvaluator(metricName="rmse", labelCol=rating, predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed)
    model = cv.fit(train)
    rows = [(int(p[als.rank]), float(p[als.regParam]), float(m)) for p, m in zip(grid, model.avgMetrics)]
    return model.bestModel, rows
