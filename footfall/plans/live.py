"""Live-session jobs over a finished access log, answered on event time.

The streaming job (`footfall.streaming.live_sessions`) comes to the same answers batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import live as L
from footfall.session import use_utc
from footfall.sources.staging import run_folder
from footfall.sources.tables import read_table

GAP_SECONDS = 30
TICK_SECONDS = 10
LATENESS_SECONDS = 20 * 60


def access_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(use_utc(spark), base, "access_records")


def access_event_parse(spark: SparkSession, base: str) -> DataFrame:
    """Address, event time and line of every record with a readable bracketed time."""
    return L.access_events(access_records(spark, base)).select(
        "topic", "kafka_partition", "kafka_offset", "ip", "event_time", "line")


def kept_events(spark: SparkSession, base: str) -> DataFrame:
    return L.drop_late(L.access_events(access_records(spark, base)), LATENESS_SECONDS)


def sessioned(spark: SparkSession, base: str) -> DataFrame:
    """Kept events with their sessions, written once to the run folder and read back."""
    path = run_folder(spark, "live_sessions")
    L.sessionized_events(kept_events(spark, base), GAP_SECONDS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_per_tick(spark: SparkSession, base: str) -> DataFrame:
    return L.activity_per_tick(kept_events(spark, base), TICK_SECONDS)


def closed_sessions(spark: SparkSession, base: str) -> DataFrame:
    return L.closed_sessions(sessioned(spark, base)).select("ip", "session_start", "session_end", "event_count")


def session_state_by_tick(spark: SparkSession, base: str) -> DataFrame:
    return L.session_state_by_tick(sessioned(spark, base), TICK_SECONDS)


def active_sessions_at(spark: SparkSession, base: str, as_of: str = "2026-03-02 12:00:00") -> DataFrame:
    return L.active_sessions_at(sessioned(spark, base), as_of, GAP_SECONDS)


def live_session_metrics(spark: SparkSession, base: str) -> DataFrame:
    return L.tick_metrics(sessioned(spark, base), TICK_SECONDS, GAP_SECONDS)


def duration_metrics(spark: SparkSession, base: str) -> DataFrame:
    return live_session_metrics(spark, base).select(
        "tick_end", "total_session_time", "under_a_minute_count", "one_to_ten_minute_count",
        "over_ten_minutes_count")


def volume_metrics(spark: SparkSession, base: str) -> DataFrame:
    return live_session_metrics(spark, base).select(
        "tick_end", "new_session_counts", "total_session_counts", "event_counts", "dead_session_counts",
        "total_session_event_counts")


def metric_history(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Append every tick's metrics to a keyed table, then read back the n newest by key."""
    path = run_folder(spark, "metric_history")
    rows = live_session_metrics(spark, base)
    rows.select(L.metric_row_key(F.col("tick_end")).alias("row_key"), *rows.columns) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path).orderBy("row_key").limit(n)


def tagged_session_events(spark: SparkSession, base: str) -> DataFrame:
    """Every kept event with its address and session start. The log has ended, so every start is final."""
    tagged = L.tagged_lines(sessioned(spark, base))
    path = run_folder(spark, "tagged_events")
    tagged.select("text").write.mode("overwrite").text(path)
    return tagged
