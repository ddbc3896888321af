"""Film totals by day that each import of ratings corrects, so that averages need no rebuild.

A viewer counts for a film with their latest rating. Two tables are carried from import to import:
the last rating of each viewer, film and day, and per film and day by how much viewers and the sum of
their ratings changed on it. An import reads the buckets of viewers that it brings ratings of, takes back
what their films' days said before, and adds what they say now. A late rating thus corrects its own day
and the next one on which that viewer rated the film again. A repeated import writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.visitors import held_before, merge_run, stored_table
from footfall.sources.staging import stored

PAIR = ["viewer_id", "film_id"]
CHANGES = {"new_ratings": F.sum, "new_viewers": F.sum, "rating_change": F.sum}


def changes_by_day(last_of_day: DataFrame) -> DataFrame:
    """Per viewer, film and day: whether the viewer is new to the film, and how the rating that counts changes."""
    before = F.lag("last.rating").over(Window.partitionBy(*PAIR).orderBy("day"))
    return last_of_day.select("film_id", "day", before.isNull().cast("long").alias("new_viewers"),
                              (F.col("last.rating") - F.coalesce(before, F.lit(0))).cast("long").alias("rating_change"))


def import_ratings(new: DataFrame, root: str, run: int) -> None:
    """Add ratings to the tables below `root`. Imports are numbered in order; none holds a rating of another."""
    new = stored(new.withColumn("day", F.to_date("rated_at")), "new_ratings")
    if new.isEmpty():
        return
    last = new.groupBy(*PAIR, "day").agg(F.max(F.struct("rated_at", "rating_id", "rating")).alias("last"))
    counted = new.groupBy("film_id", "day").agg(F.count(F.lit(1)).alias("new_ratings"))
    now, changes = last, counted
    held = held_before(new, f"{root}/last_ratings", run, ["viewer_id"])
    if held is not None:
        held = held.join(new.select(*PAIR).distinct(), PAIR, "left_semi")
        now = last.unionByName(held).groupBy(*PAIR, "day").agg(F.max("last").alias("last"))
        taken_back = changes_by_day(held).select(
            "film_id", "day", (-F.col("new_viewers")).alias("new_viewers"), (-F.col("rating_change")).alias("rating_change"))
        changes = changes.unionByName(taken_back, allowMissingColumns=True)
    changes = changes.unionByName(changes_by_day(now), allowMissingColumns=True)
    changes = changes.groupBy("film_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHANGES])
    merge_run(changes, f"{root}/film_days", run, ["film_id", "day"], CHANGES, ["film_id"])
    merge_run(last, f"{root}/last_ratings", run, [*PAIR, "day"], {"last": F.max}, ["viewer_id"])


def film_trend(spark: SparkSession, root: str) -> DataFrame | None:
    """Per film and day with ratings: viewers so far and the mean of their latest ratings; None before any import."""
    days = stored_table(spark, f"{root}/film_days")
    if days is None:
        return None
    so_far = Window.partitionBy("film_id").orderBy("day")  # one row per day of a film
    viewers = F.sum("new_viewers").over(so_far)
    return days.select("film_id", "day", F.col("new_ratings").alias("new_rating_count"), viewers.alias("viewer_count"),
                       (F.sum("rating_change").over(so_far) / viewers).alias("average_rating"))
