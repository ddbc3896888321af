"""Ratings-warehouse jobs over the operational tables.

Each public function takes a Spark session and the folder holding the input tables
and returns the job's result as a DataFrame. Jobs that persist data write below a
fresh run folder in the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators import warehouse as W
from footfall.session import use_utc
from footfall.sources import delimited as D
from footfall.sources.jdbc import incremental_rows
from footfall.operators.film_totals import film_trend, import_ratings
from footfall.sources.staging import (append_by_date, read_history, read_if_written, read_stage, run_folder, save_table,
                                      write_history, write_stage)
from footfall.sources.tables import file_lines, read_table

TREND_SCHEMA = "film_id int, day date, new_rating_count long, viewer_count long, average_rating double"
FILM_DIMENSION_SCHEMA = T.StructType([
    T.StructField("film_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("video_release_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])


# ---------------------------------------------------------------- inputs

def ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(use_utc(spark), base, "rating_rows").select(*W.RATING_COLUMNS)


def viewer_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(use_utc(spark), base, "viewer_rows").select(*W.VIEWER_COLUMNS)


def occupations(spark: SparkSession, base: str) -> DataFrame:
    return D.parse_occupations(file_lines(spark, base, "catalog_files", "occupations"))


def item_lines(spark: SparkSession, base: str) -> DataFrame:
    return file_lines(use_utc(spark), base, "catalog_files", "items")


# ---------------------------------------------------------------- catalog

def film_catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed films from the pipe-separated item file; malformed lines are set aside."""
    films, _rejects = D.parse_items(item_lines(spark, base))
    return films


def film_genre_bridge(spark: SparkSession, base: str) -> DataFrame:
    """(film, genre id) pairs from the nineteen trailing genre flags."""
    return D.genre_bridge(item_lines(spark, base))


def film_dimension_frame(spark: SparkSession, base: str) -> DataFrame:
    genres = D.parse_genres(file_lines(spark, base, "catalog_files", "genres"))
    return W.film_dimension(film_catalog_load(spark, base), film_genre_bridge(spark, base), genres)


def film_dimension(spark: SparkSession, base: str, table: str = "film_dimension") -> DataFrame:
    """Film dimension with sorted genre names, saved as a Parquet catalog table."""
    dim = film_dimension_frame(spark, base)
    return save_table(dim, table, run_folder(spark, "film_dimension"))


def stage_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The film dimension landed as \\u0001-separated text and read back typed."""
    path = run_folder(spark, "film_stage")
    write_stage(film_dimension_frame(spark, base), path, sep="\u0001", item_sep=",")
    return read_stage(spark, path, FILM_DIMENSION_SCHEMA, sep="\u0001", item_sep=",")


# ---------------------------------------------------------------- viewers

def occupation_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each viewer row with its occupation's list position, -1 when unlisted."""
    rows = viewer_rows(spark, base).select("viewer_id", "occupation", "last_modified")
    return W.encode_dimension(rows, occupations(spark, base), "occupation", "occupation_id").select(
        "viewer_id", "occupation", "last_modified", "occupation_id")


VIEWER_RUNS = ("2026-01-01", "2026-02-15", "2026-03-10")


def viewer_merge(spark: SparkSession, base: str, run_bounds: tuple[str, ...] = VIEWER_RUNS,
                 look_back_seconds: int = 86400) -> DataFrame:
    """Current viewers: changed versions imported run by run and merged whole by key (type 1).

    Each run reads the versions newer than the last ones imported (less a look-back for late
    ones), appends them to a history of every version, and merges them into the current
    table, which is written to a new location and read from there on. A version that comes
    late never replaces a newer one, so the result does not depend on `run_bounds`.
    """
    root = run_folder(spark, "viewer_load")
    source = viewer_rows(spark, base)
    current = source.limit(0)
    for i, bound in enumerate(_runs(run_bounds) + [None]):
        as_of = source if bound is None else source.filter(F.col("last_modified") < F.lit(bound).cast("timestamp"))
        history = read_if_written(spark, f"{root}/history")
        history = as_of.limit(0) if history is None else history.drop("run")
        (incremental_rows(as_of, history, "last_modified", W.VIEWER_COLUMNS, look_back_seconds)
         .write.parquet(f"{root}/history/run={i}"))
        stage = spark.read.parquet(f"{root}/history/run={i}")
        W.latest_viewers(current.unionByName(stage)).write.parquet(f"{root}/current/run={i}")
        current = spark.read.parquet(f"{root}/current/run={i}")
    return current


def viewer_dimension_frame(spark: SparkSession, base: str) -> DataFrame:
    return W.attach_dimension(W.latest_viewers(viewer_rows(spark, base)), occupations(spark, base), "occupation")


def viewer_dimension(spark: SparkSession, base: str, table: str = "viewer_dimension") -> DataFrame:
    """Current viewers with a listed occupation and its id, saved as a catalog table."""
    dim = viewer_dimension_frame(spark, base).select(
        "viewer_id", "gender", "zip_code", "age", "occupation", "occupation_id", "last_modified")
    return save_table(dim, table, run_folder(spark, "viewer_dimension"))


# ---------------------------------------------------------------- ratings

def rating_history_append(spark: SparkSession, base: str,
                          run_bounds: tuple[str, ...] = ("2026-01-01",)) -> DataFrame:
    """Append the staged ratings to a year/month/day history, in runs split at `run_bounds`.

    Every stage row lands once per run that carries it; nothing is updated.
    """
    path = run_folder(spark, "rating_history")
    stage = ratings(spark, base)
    edges = [None, *run_bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        piece = stage
        if lo:
            piece = piece.filter(F.col("rated_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            piece = piece.filter(F.col("rated_at") < F.lit(hi).cast("timestamp"))
        write_history(piece, path, "rated_at", style="calendar")
    return read_history(spark, path).select(*W.RATING_COLUMNS, "year", "month", "day")


def latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The rating fact: newest rating per viewer and film, written partitioned by day."""
    path = run_folder(spark, "rating_fact")
    fact = W.latest_ratings(ratings(spark, base))
    (fact.hint("rebalance", "year", "month", "day").write.mode("overwrite")
     .partitionBy("year", "month", "day").parquet(path))
    return spark.read.parquet(path).select(*W.RATING_COLUMNS, "year", "month", "day")


def film_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean latest rating per film, to one decimal, rounded half up."""
    return W.average_rating(W.latest_ratings(ratings(spark, base)))


def film_rating_trend(spark: SparkSession, base: str, run_bounds: tuple[str, ...] = ("2026-02-01",)) -> DataFrame:
    """Each film's average rating from day to day, from totals that imports split at `run_bounds` keep up to date."""
    root = run_folder(spark, "film_totals")
    edges = [None, *run_bounds, None]
    for run, (lo, hi) in enumerate(zip(edges, edges[1:])):
        new = ratings(spark, base)
        new = new if lo is None else new.filter(F.col("rated_at") >= F.lit(lo).cast("timestamp"))
        new = new if hi is None else new.filter(F.col("rated_at") < F.lit(hi).cast("timestamp"))
        import_ratings(new, root, run)
    trend = film_trend(spark, root)
    return spark.createDataFrame([], TREND_SCHEMA) if trend is None else trend


def rating_viewer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with the viewer's age, occupation and zip code as they stood when it was made."""
    return W.viewer_at_rating(ratings(spark, base), viewer_rows(spark, base))


def genre_audience_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings of each genre by the gender and occupation of those who rate it."""
    return W.genre_audience(W.latest_ratings(ratings(spark, base)), film_dimension_frame(spark, base),
                            viewer_dimension_frame(spark, base))


def rising_films(spark: SparkSession, base: str, as_of: str = "2026-03-25", baseline: str = "all") -> DataFrame:
    """Films whose best rating this ISO week beats their best before it."""
    return W.rising_films(ratings(spark, base), as_of, baseline)


def audience_share(spark: SparkSession, base: str, title: str | None = None, min_rating: int = 3,
                   gender: str = "F", ages: tuple[int, int] = (21, 30)) -> DataFrame:
    """Share of a title's audience (latest ratings >= min_rating) in a gender and age segment.

    Without `title`, the title of film 7 is used, looked up by a join rather than collected.
    """
    films = film_catalog_load(spark, base)
    if title is None:
        wanted = films.filter(F.col("film_id") == 7).select("title")
    else:
        wanted = spark.createDataFrame([(title,)], "title string")
    titled = films.join(F.broadcast(wanted), "title").select("film_id")
    fact = W.latest_ratings(ratings(spark, base))
    return W.audience_share(fact, titled, W.latest_viewers(viewer_rows(spark, base)), min_rating, gender, ages)


def rerating_share(spark: SparkSession, base: str, as_of: str = "2026-03-28", months: int = 3) -> DataFrame:
    """Share of current viewers who re-rated a film in the last `months` months."""
    return W.rerating_share(ratings(spark, base), W.latest_viewers(viewer_rows(spark, base)), dt.date.fromisoformat(as_of), months)


# ---------------------------------------------------------------- whole jobs

def _runs(bounds: tuple[str, ...]) -> list[str | None]:
    return [*bounds, None]


def rating_warehouse_daily(spark: SparkSession, base: str,
                           run_bounds: tuple[str, ...] = ("2025-12-01", "2026-02-01", "2026-03-15"),
                           look_back_seconds: int = 86400) -> DataFrame:
    """The daily ratings job, run once per boundary and then once more with nothing new.

    Each run imports rating rows newer than the history's newest rated_at (less a
    look-back, with an anti join on rating_id for late rows), appends them to the
    year/month/day history, rebuilds the latest-rating fact, averages it per film and
    upserts the averages into the export table by film_id. The export is written to a
    new location each run, then read from there.
    """
    root = run_folder(spark, "rating_warehouse")
    history_path = f"{root}/history"
    source = ratings(spark, base)
    export = None
    for i, bound in enumerate(_runs(run_bounds) + [None]):
        as_of = source if bound is None else source.filter(F.col("rated_at") < F.lit(bound).cast("timestamp"))
        history = read_if_written(spark, history_path)
        history = as_of.limit(0) if history is None else history.select(*W.RATING_COLUMNS)
        new = incremental_rows(as_of, history, "rated_at", ["rating_id", "rated_at"], look_back_seconds)
        append_by_date(new, "rated_at", history_path, style="calendar")
        fact = W.latest_ratings(spark.read.parquet(history_path).select(*W.RATING_COLUMNS))
        averages = W.average_rating(fact)
        merged = averages if export is None else W.merge_dimension(export, averages, ["film_id"])
        path = f"{root}/export/run={i}"
        merged.write.mode("overwrite").parquet(path)
        export = spark.read.parquet(path)
    return export.select("film_id", "rating")


def viewer_dimension_load(spark: SparkSession, base: str, run_bounds: tuple[str, ...] = VIEWER_RUNS,
                          look_back_seconds: int = 86400) -> DataFrame:
    """The viewer job: `viewer_merge`, then the occupation join, written as the dimension table."""
    current = viewer_merge(spark, base, run_bounds, look_back_seconds)
    dim = W.attach_dimension(current, occupations(spark, base), "occupation")
    path = run_folder(spark, "viewer_dimension_load")
    dim.select("viewer_id", "gender", "zip_code", "age", "occupation", "last_modified", "occupation_id").write.parquet(path)
    return spark.read.parquet(path)
