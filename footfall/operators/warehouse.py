"""Ratings warehouse: dimensions, history, the latest-rating fact and its analyses.

All reductions to "one row per key" use a hash aggregate over a struct that orders
the candidates (`max(struct(...))`), which Spark combines map-side before the
shuffle, so a hot film or viewer never funnels its whole history into one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import ratio_half_up

VIEWER_COLUMNS = ["viewer_id", "gender", "zip_code", "age", "occupation", "last_modified"]
RATING_COLUMNS = ["rating_id", "viewer_id", "film_id", "rating", "rated_at"]


def with_calendar_parts(df: DataFrame, ts: str = "rated_at") -> DataFrame:
    """Calendar year, month and day of a timestamp (2025, 10, 5), for date partitions."""
    return (df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
            .withColumn("day", F.dayofmonth(ts)))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by `order` (lexicographic, nulls lowest).

    Remaining columns break any tie so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]).select(df.columns)


def latest_ratings(history: DataFrame) -> DataFrame:
    """Newest rating per (viewer, film): greatest rated_at, ties to the greatest rating_id."""
    latest = latest_per_key(history.select(*RATING_COLUMNS), ["viewer_id", "film_id"],
                            ["rated_at", "rating_id"])
    return with_calendar_parts(latest)


def latest_viewers(viewer_rows: DataFrame) -> DataFrame:
    """Latest version per viewer: greatest last_modified, then zip_code, occupation, age."""
    return latest_per_key(viewer_rows.select(*VIEWER_COLUMNS), ["viewer_id"],
                          ["last_modified", "zip_code", "occupation", "age", "gender"])


def viewer_at_rating(ratings: DataFrame, viewer_rows: DataFrame) -> DataFrame:
    """Every rating with its viewer's columns as they stood at `rated_at`.

    Each version holds from its `last_modified` to the next one's, the first also before it, so a
    rating meets one version. Without any version its viewer columns are null.
    """
    versions = latest_per_key(viewer_rows.select(*VIEWER_COLUMNS), ["viewer_id", "last_modified"],
                              ["zip_code", "occupation", "age", "gender"])
    w = Window.partitionBy("viewer_id").orderBy("last_modified")
    spans = (versions.withColumn("_from", F.when(F.row_number().over(w) > 1, F.col("last_modified")))
             .withColumn("_until", F.lead("last_modified").over(w)).withColumnRenamed("viewer_id", "_viewer"))
    held = (F.col("viewer_id") == F.col("_viewer")) & (F.col("_from").isNull() | (F.col("rated_at") >= F.col("_from"))) \
        & (F.col("_until").isNull() | (F.col("rated_at") < F.col("_until")))
    return ratings.join(spans, held, "left").select(*RATING_COLUMNS, "gender", "zip_code", "age", "occupation", "last_modified")


def merge_dimension(current: DataFrame, stage: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 merge: current rows whose key is not staged, plus every staged row whole.

    Staged nulls replace stored values (unlike a cell upsert).
    """
    kept = current.join(stage.select(*keys), keys, "left_anti")
    return kept.unionByName(stage.select(*current.columns))


def encode_dimension(rows: DataFrame, dictionary: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Replace a name by its dictionary id; unknown names get -1. Every input row is kept.

    The dictionary is a fixed-size lookup list and is broadcast.
    """
    return (rows.join(F.broadcast(dictionary), name_col, "left")
            .withColumn(id_col, F.coalesce(F.col(id_col), F.lit(-1)).cast("int")))


def attach_dimension(rows: DataFrame, dictionary: DataFrame, name_col: str) -> DataFrame:
    """Inner join to a broadcast fixed-size dictionary: rows with an unknown name drop out."""
    return rows.join(F.broadcast(dictionary), name_col, "inner")


def film_dimension(films: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Films with their genre names as a sorted array; films with no named genre drop out."""
    named = bridge.join(F.broadcast(genres), "genre_id").groupBy("film_id").agg(
        F.sort_array(F.collect_list("name")).alias("genres"))
    return films.join(named, "film_id", "inner")


def average_rating(fact: DataFrame) -> DataFrame:
    """Mean rating per film, rounded half up to one decimal from the exact mean."""
    return (fact.groupBy("film_id")
            .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n"))
            .select("film_id", ratio_half_up(F.col("_s"), F.col("_n"), 1).alias("rating")))


def iso_week_start(as_of: dt.date | str) -> Column:
    return F.date_trunc("week", F.lit(str(as_of)).cast("timestamp"))


def rising_films(history: DataFrame, as_of: dt.date | str, baseline: str = "all") -> DataFrame:
    """Films whose highest rating in the ISO week of `as_of` beats their baseline maximum.

    baseline 'all' is every rating before the week, 'previous' the seven days before it;
    a film with no baseline rating has a baseline of 0.
    """
    start = iso_week_start(as_of)
    end = start + F.expr("INTERVAL 7 DAYS")
    ts = F.col("rated_at")
    in_week = (ts >= start) & (ts < end)
    if baseline == "all":
        in_base = ts < start
    elif baseline == "previous":
        in_base = (ts >= start - F.expr("INTERVAL 7 DAYS")) & (ts < start)
    else:
        raise ValueError("baseline is 'all' or 'previous'")
    per_film = (history.filter(ts < end)
                .groupBy("film_id")
                .agg(F.max(F.when(in_week, F.col("rating"))).alias("week_max"),
                     F.coalesce(F.max(F.when(in_base, F.col("rating"))), F.lit(0)).alias("baseline_max")))
    return per_film.filter(F.col("week_max").isNotNull() & (F.col("week_max") > F.col("baseline_max")))


def audience_share(fact: DataFrame, titled_films: DataFrame, viewers: DataFrame,
                   min_rating: int = 3, gender: str = "F", ages: tuple[int, int] = (21, 30)) -> DataFrame:
    """Of the latest ratings >= min_rating of the given films by existing viewers, the share in a segment.

    `titled_films` holds the film ids carrying the title (a slice of the fixed-size catalog).
    The share is rounded half up to two decimals and is null for an empty audience.
    """
    audience = (fact.filter(F.col("rating") >= min_rating)
                .join(F.broadcast(titled_films.select("film_id").distinct()), "film_id")
                .join(viewers.select("viewer_id", "gender", "age"), "viewer_id"))
    in_segment = (F.col("gender") == gender) & F.col("age").between(ages[0], ages[1])
    return audience.agg(F.count(F.lit(1)).alias("audience"),
                        F.count_if(in_segment).alias("segment")).select(
        "audience", "segment", ratio_half_up(F.col("segment"), F.col("audience"), 2).alias("share"))


def rerating_share(history: DataFrame, viewers: DataFrame, as_of: dt.date | str, months: int = 3) -> DataFrame:
    """Distinct viewers who rated some film twice or more in the window, over all current viewers.

    The window runs over rated_at dates from `as_of` minus `months` to `as_of`, both inclusive.
    """
    end = F.lit(str(as_of)).cast("date")
    lo = F.add_months(end, -months).cast("timestamp")
    hi = F.date_add(end, 1).cast("timestamp")
    window = history.filter((F.col("rated_at") >= lo) & (F.col("rated_at") < hi))
    reraters = (window.groupBy("viewer_id", "film_id").count().filter("count >= 2")
                .select("viewer_id", F.lit(True).alias("_rerater")))
    everyone = viewers.select("viewer_id", F.lit(False).alias("_rerater"))
    counts = reraters.unionByName(everyone).agg(
        F.count_distinct(F.when(F.col("_rerater"), F.col("viewer_id"))).alias("rerating_viewers"),
        F.count_distinct(F.when(~F.col("_rerater"), F.col("viewer_id"))).alias("all_viewers"))
    return counts.select(
        "rerating_viewers", "all_viewers",
        ratio_half_up(F.col("rerating_viewers"), F.col("all_viewers"), 2).alias("share"))


def genre_audience(fact: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """How viewers of each gender and occupation rate each genre; a film counts once for each of its genres."""
    rated = (fact.select("film_id", "viewer_id", "rating")
             .join(films.select("film_id", F.array_distinct("genres").alias("genres")), "film_id")
             .join(viewers.select("viewer_id", "gender", "occupation"), "viewer_id"))
    return rated.withColumn("genre", F.explode("genres")).groupBy("genre", "gender", "occupation").agg(
        F.count(F.lit(1)).alias("rating_count"), F.count_distinct("viewer_id").alias("viewer_count"),
        F.avg("rating").alias("average_rating"))
