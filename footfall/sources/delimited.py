"""Parsers for the delimited text files the warehouse and recommenders read.

Each parser takes a DataFrame of lines (a `line` column, plus `line_no` where the
file order matters) and returns typed rows. Malformed lines are filtered out by
expressions, never by exceptions, so one bad line cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import INTEGER_TEXT, field, strict_int, strict_long

# English month abbreviations, in calendar order, for day-month-year dates.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

ITEM_FIELDS = 24
GENRE_FLAGS = 19


DMY_PATTERN = r"^\s*([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\s*$"


def day_month_year(c):
    """'4-Feb-1971' (one- or two-digit day, month abbreviation in any case) as a date."""
    d = F.regexp_extract(c, DMY_PATTERN, 1)
    m = F.regexp_extract(c, DMY_PATTERN, 2)
    y = F.regexp_extract(c, DMY_PATTERN, 3)
    month = F.array_position(F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS]), F.lower(m))
    iso = F.concat_ws("-", y, F.lpad(month.cast("string"), 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(DMY_PATTERN) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def item_fields(item_lines: DataFrame) -> DataFrame:
    """Item lines split on '|' with the accepted ones flagged; keeps line_no."""
    parts = F.split(F.col("line"), r"\|", -1)
    return (item_lines
            .withColumn("fields", parts)
            .withColumn("film_id", strict_int(field(F.col("fields"), 1)))
            .withColumn("accepted", (F.size("fields") >= ITEM_FIELDS) & F.col("film_id").isNotNull()))


def parse_items(item_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Film rows and rejected lines from pipe-separated item lines.

    A repeated id keeps its first line (smallest line_no), chosen by an aggregate so
    the work is a partial hash aggregation rather than a sort.
    """
    f = item_fields(item_lines)
    rejects = f.filter(~F.col("accepted")).select("line_no", "line")
    ok = f.filter("accepted")
    first = (ok.groupBy("film_id")
             .agg(F.min_by("fields", "line_no").alias("fields")))
    films = first.select(
        "film_id",
        field(F.col("fields"), 2).alias("title"),
        day_month_year(field(F.col("fields"), 3)).alias("release_date"),
        day_month_year(field(F.col("fields"), 4)).alias("video_release_date"),
        F.nullif(field(F.col("fields"), 5), F.lit("")).alias("url"),
    )
    return films, rejects


def genre_bridge(item_lines: DataFrame) -> DataFrame:
    """(film_id, genre_id) for every genre flag that is exactly '1' on an accepted line.

    Uses the same first-line-per-id rule as `parse_items`.
    """
    ok = item_fields(item_lines).filter("accepted")
    first = ok.groupBy("film_id").agg(F.min_by("fields", "line_no").alias("fields"))
    flags = F.slice("fields", 6, GENRE_FLAGS)
    return (first.select("film_id", F.posexplode(flags).alias("genre_id", "flag"))
            .filter(F.col("flag") == "1")
            .select("film_id", F.col("genre_id").cast("int").alias("genre_id")))


def parse_genres(genre_lines: DataFrame) -> DataFrame:
    """'name|id' lines; lines without an integer id are ignored."""
    parts = F.split(F.col("line"), r"\|", -1)
    return (genre_lines.select(field(parts, 1).alias("name"), strict_int(field(parts, 2)).alias("genre_id"))
            .filter(F.col("genre_id").isNotNull()))


def parse_occupations(occupation_lines: DataFrame) -> DataFrame:
    """One name per line; the id is the zero-based line position. A repeated name keeps its first id."""
    return (occupation_lines.groupBy(F.col("line").alias("occupation"))
            .agg((F.min("line_no") - 1).cast("int").alias("occupation_id")))


def parse_artist_names(name_lines: DataFrame) -> DataFrame:
    """'id<TAB>name' lines: split at the first tab, trim the name, drop lines with no tab or a bad id."""
    parts = F.split(F.col("line"), "\t", 2)
    return (name_lines
            .filter(F.size(parts) == 2)
            .select(strict_int(field(parts, 1)).alias("artist_id"),
                    F.regexp_replace(field(parts, 2), r"^\s+|\s+$", "").alias("name"))
            .filter(F.col("artist_id").isNotNull()))


def parse_aliases(alias_lines: DataFrame) -> DataFrame:
    """'bad<TAB>good' lines as (bad_id, good_id); for a repeated bad id the first line wins."""
    parts = F.split(F.col("line"), "\t", -1)
    rows = (alias_lines
            .select("line_no", strict_int(field(parts, 1)).alias("bad_id"),
                    strict_int(field(parts, 2)).alias("good_id"))
            .filter(F.col("bad_id").isNotNull() & F.col("good_id").isNotNull()))
    return rows.groupBy("bad_id").agg(F.min_by("good_id", "line_no").alias("good_id"))


def parse_play_lines(play_lines: DataFrame) -> DataFrame:
    """'user artist count' lines split on single spaces; lines not giving three integers are dropped."""
    parts = F.split(F.col("line"), " ", -1)
    return (play_lines
            .filter(F.size(parts) == 3)
            .select(strict_long(field(parts, 1)).alias("user_id"),
                    strict_int(field(parts, 2)).alias("artist_id"),
                    strict_int(field(parts, 3)).alias("play_count"))
            .dropna(subset=["user_id", "artist_id", "play_count"]))


def parse_explicit_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """'user::item::rating::epoch' lines; exactly four numeric fields or the line is rejected."""
    parts = F.split(F.col("line"), "::", -1)
    typed = lines.select(
        "line",
        (F.size(parts) == 4).alias("four"),
        strict_long(field(parts, 1)).alias("user"),
        strict_int(field(parts, 2)).alias("item"),
        F.when(field(parts, 3).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
               field(parts, 3).try_cast("float")).alias("rating"),
        strict_long(field(parts, 4)).alias("epoch"),
    )
    good = (F.col("four") & F.col("user").isNotNull() & F.col("item").isNotNull()
            & F.col("rating").isNotNull() & F.col("epoch").isNotNull())
    return (typed.filter(good).select("user", "item", "rating", "epoch"),
            typed.filter(~good).select("line"))


def parse_rating_log(lines: DataFrame, position: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Tab-separated 'viewer film rating epoch-seconds' lines as rating rows.

    `rating_key` is a 64-bit hash of the line and, when given, its position column:
    equal lines in the same position get the same key, and different lines differ.
    The epoch is read as seconds.
    """
    parts = F.split(F.col("line"), "\t", -1)
    ints = [field(parts, i) for i in range(1, 5)]
    four = (F.size(parts) == 4)
    for p in ints:
        four = four & p.rlike(INTEGER_TEXT)
    key_cols = [F.col("line")] + ([F.col(position)] if position else [])
    typed = lines.select(
        "line",
        four.alias("ok"),
        F.xxhash64(*key_cols).alias("rating_key"),
        strict_long(ints[0]).alias("viewer_id"),
        strict_int(ints[1]).alias("film_id"),
        strict_int(ints[2]).alias("rating"),
        F.timestamp_seconds(strict_long(ints[3])).alias("rated_at"),
    )
    good = F.col("ok") & F.col("viewer_id").isNotNull() & F.col("film_id").isNotNull() & F.col("rating").isNotNull()
    return (typed.filter(good).select("rating_key", "viewer_id", "film_id", "rating", "rated_at"),
            typed.filter(~good).select("line"))
