"""Keyed viewer table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import keyed as K
from footfall.operators import warehouse as W
from footfall.session import use_utc
from footfall.sources.staging import run_folder
from footfall.sources.tables import read_table

TIE_BREAK = ["zip_code", "occupation", "age"]


def keyed_viewers(spark: SparkSession, base: str) -> DataFrame:
    """The keyed viewer table: the latest version of each viewer."""
    return W.latest_viewers(read_table(use_utc(spark), base, "viewer_rows"))


def key_range_scan(spark: SparkSession, base: str, start: int = 1, stop: int = 1001,
                   columns: tuple[str, ...] = ("gender", "age")) -> DataFrame:
    """Viewers with start <= viewer_id < stop, projected to `columns`, from a table stored in key order."""
    table = K.store_by_key(keyed_viewers(spark, base), "viewer_id", run_folder(spark, "keyed_viewers"))
    return K.range_scan(table, "viewer_id", start, stop, list(columns))
