"""Live sessions over an access-log stream, computed on event time.

Records arrive from message topics. An access line is
`IP - - [yyyy-MM-dd HH:mm:ss] "GET /page HTTP/1.1" status bytes "-" "agent"`.
An event more than `lateness` older than the newest event time of records that
arrived before it is late and dropped. Per address, an event `gap` or more after the
previous one starts a new session. Ticks are `tick`-long windows aligned to the epoch;
tick T covers [T - tick, T) and sees only events before T. A session is active at T
when T minus its last event before T is under the gap. Requires tick < gap.

Everything here is batch DataFrame code over event time, so the same answers come
out whatever the batching of the stream that delivered the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sessionize import sessionize

RECORD_ORDER = ["topic", "kafka_partition", "kafka_offset"]
METRIC_COLUMNS = ["total_session_time", "under_a_minute_count", "one_to_ten_minute_count",
                  "over_ten_minutes_count", "new_session_counts", "total_session_counts", "event_counts",
                  "dead_session_counts", "total_session_event_counts"]


def access_events(records: DataFrame) -> DataFrame:
    """Address, event time and line of records whose first '[...]' holds 'yyyy-MM-dd HH:mm:ss'."""
    inner = F.regexp_extract("value", r"\[([^\]]*)\]", 1)
    return (records
            .withColumn("event_time", F.try_to_timestamp(F.when(inner != "", inner), F.lit("yyyy-MM-dd HH:mm:ss")))
            .filter(F.col("event_time").isNotNull())
            .withColumn("ip", F.substring_index("value", " ", 1))
            .withColumn("line", F.col("value")))


def drop_late(events: DataFrame, lateness_seconds: int = 1200, arrival: str = "arrived_at",
              newest_before: int | None = None) -> DataFrame:
    """Drop events over `lateness_seconds` older than the newest event of earlier-arriving records.

    The running maximum over arrival order is split up: within each second of arrival, over
    the seconds of each day, and over days. No window spans the whole stream. A stream's later
    batches pass the newest event of all records before them as `newest_before` (epoch microseconds).
    """
    us = F.unix_micros(F.col(arrival).cast("timestamp"))
    e = events.withColumn("_arr_us", us).withColumn("_arr_s", F.floor(us / 1_000_000))
    w = Window.partitionBy("_arr_s").orderBy("_arr_us").rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_within", F.max("event_time").over(w))
    per_second = (e.groupBy("_arr_s").agg(F.max("event_time").alias("_newest"))
                  .withColumn("_arr_day", F.floor(F.col("_arr_s") / 86_400)))

    def before(*keys: str, order: str):
        return F.max("_newest").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    days = per_second.groupBy("_arr_day").agg(F.max("_newest").alias("_newest"))
    prefix = (per_second.select("_arr_s", "_arr_day", before("_arr_day", order="_arr_s").alias("_same_day"))
              .join(days.select("_arr_day", before(order="_arr_day").alias("_days")), "_arr_day").drop("_arr_day"))
    e = e.join(prefix, "_arr_s", "left")
    mark = F.greatest("_within", "_same_day", "_days", F.timestamp_micros(F.lit(newest_before).cast("bigint")))
    late = mark.isNotNull() & ((F.unix_micros("event_time") + lateness_seconds * 1_000_000)
                               < F.unix_micros(mark))
    return e.filter(~late).drop("_arr_us", "_arr_s", "_within", "_same_day", "_days")


def sessionized_events(events: DataFrame, gap_seconds: float = 30) -> DataFrame:
    """Kept events with `session_id` and `session_start` per address."""
    return sessionize(events, ["ip"], "event_time", gap_seconds, order=RECORD_ORDER, bucket_seconds=3600)


def closed_sessions(sessioned: DataFrame) -> DataFrame:
    """One row per session: first and last event time and event count."""
    return (sessioned.groupBy("ip", "session_id")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("event_count")))


def tick_end(ts, tick_seconds: int):
    """The end of the tick that holds a time."""
    step = tick_seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / step) + 1) * step)


def activity_per_tick(events: DataFrame, tick_seconds: int = 10) -> DataFrame:
    """Per address and tick: first and last event time and event count."""
    start = F.timestamp_micros(F.floor(F.unix_micros("event_time") / (tick_seconds * 1_000_000))
                               * (tick_seconds * 1_000_000))
    return (events.groupBy("ip", start.alias("tick_start"))
            .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
                 F.count(F.lit(1)).alias("event_count")))


def session_ticks(sessioned: DataFrame, tick_seconds: int = 10) -> DataFrame:
    """Per session and tick with events: the tick end, its `n` events, the session's first
    event, its last event before the tick end and its events so far.

    Events are aggregated per (session, tick) first, so the running window runs over at
    most one row per tick of a session, however many events it has.
    """
    per_tick = (sessioned.groupBy("ip", "session_id", tick_end(F.col("event_time"), tick_seconds).alias("tick_end"))
                .agg(F.min("session_start").alias("session_start"), F.max("event_time").alias("session_end"),
                     F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("session_id").orderBy("tick_end")
    return (per_tick
            .withColumn("event_count", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next_tick", F.lead("tick_end").over(w)))


def session_state_by_tick(sessioned: DataFrame, tick_seconds: int = 10) -> DataFrame:
    """Per address and tick with events: its latest session's start, end, count so far and newness."""
    return session_states(session_ticks(sessioned, tick_seconds), tick_seconds)


def session_states(ticks: DataFrame, tick_seconds: int = 10) -> DataFrame:
    """The rows of `session_state_by_tick` from those of `session_ticks`."""
    tick = F.expr(f"INTERVAL {tick_seconds} SECONDS")
    return ticks.select("ip", "tick_end", "session_start", "session_end", "event_count",
                        (F.col("session_start") >= F.col("tick_end") - tick).alias("is_new"))


def active_by_tick(ticks: DataFrame, tick_seconds: int = 10, gap_seconds: float = 30) -> DataFrame:
    """(session, tick) for every tick at which a session is active, with its state there.

    From an event tick the state holds until the next event tick or until the gap runs
    out, so each event tick expands to at most gap / tick + 1 ticks.
    """
    step = tick_seconds * 1_000_000
    gap_us = int(gap_seconds * 1_000_000)
    last_us = F.unix_micros("session_end")
    # Largest tick end T with T - last < gap.
    last_active = F.floor((last_us + gap_us - 1) / step) * step
    until = F.least(last_active, F.coalesce(F.unix_micros("next_tick") - step, last_active))
    ticks_us = F.sequence(F.unix_micros("tick_end"), until, F.lit(step).cast("bigint"))
    return (ticks.withColumn("_t", F.explode(F.when(until >= F.unix_micros("tick_end"), ticks_us)
                                             .otherwise(F.array().cast("array<bigint>"))))
            .withColumn("tick_end", F.timestamp_micros("_t")).drop("_t", "next_tick"))


def tick_metrics(sessioned: DataFrame, tick_seconds: int = 10, gap_seconds: float = 30) -> DataFrame:
    """The nine session metrics per tick, from the first tick with an event to the tick at
    which the last session stops being active. Missing sums are 0.
    """
    return metrics_of_ticks(session_ticks(sessioned, tick_seconds), tick_seconds, gap_seconds)


def metrics_of_ticks(ticks: DataFrame, tick_seconds: int = 10, gap_seconds: float = 30,
                     after: int | None = None, until: int | None = None,
                     ten_minutes_ms: int = 600_000) -> DataFrame:
    """The metrics of `tick_metrics` from rows of `session_ticks`, for ticks after `after` up to `until` (epoch microseconds)."""
    tick = F.expr(f"INTERVAL {tick_seconds} SECONDS")
    active = active_by_tick(ticks, tick_seconds, gap_seconds)
    dur = ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1000).cast("bigint")
    zero = F.lit(0).cast("bigint")
    per_tick_active = active.groupBy("tick_end").agg(
        F.sum(dur).alias("total_session_time"),
        F.count_if(dur < 60_000).alias("under_a_minute_count"),
        F.count_if((dur >= 60_000) & (dur < ten_minutes_ms)).alias("one_to_ten_minute_count"),
        F.count_if(dur >= ten_minutes_ms).alias("over_ten_minutes_count"),
        F.count_if(F.col("session_start") >= F.col("tick_end") - tick).alias("new_session_counts"),
        F.count(F.lit(1)).alias("total_session_counts"),
        F.sum("event_count").alias("total_session_event_counts"))
    dead = (active.groupBy("session_id").agg((F.max("tick_end") + tick).alias("tick_end"))
            .groupBy("tick_end").agg(F.count(F.lit(1)).alias("dead_session_counts")))
    events = ticks.groupBy("tick_end").agg(F.sum("n").alias("event_counts"))

    def widen(df: DataFrame) -> DataFrame:
        return df.select("tick_end", *[F.col(c).cast("bigint").alias(c) if c in df.columns else zero.alias(c)
                                       for c in METRIC_COLUMNS])

    parts = widen(per_tick_active).unionByName(widen(dead)).unionByName(widen(events))
    low, high = F.min("tick_end"), F.max("tick_end")
    if after is not None:
        after_time = F.timestamp_micros(F.lit(after))
        parts, low = parts.filter(F.col("tick_end") > after_time), after_time + tick
    if until is not None:
        high = F.timestamp_micros(F.lit(until))
        parts = parts.filter(F.col("tick_end") <= high)
    summed = parts.groupBy("tick_end").agg(*[F.sum(c).alias(c) for c in METRIC_COLUMNS])
    bounds = parts.agg(low.alias("lo"), high.alias("hi")).filter("lo <= hi")
    spine = bounds.select(F.explode(F.sequence("lo", "hi", tick)).alias("tick_end"))
    return (spine.join(summed, "tick_end", "left")
            .select("tick_end", *[F.coalesce(F.col(c), zero).alias(c) for c in METRIC_COLUMNS]))


def active_sessions_at(sessioned: DataFrame, as_of: str, gap_seconds: float = 30) -> DataFrame:
    """Sessions still active at `as_of`, counting only events before it."""
    t = F.lit(as_of).cast("timestamp")
    before = sessioned.filter(F.col("event_time") < t)
    s = (before.groupBy("ip", "session_id")
         .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
              F.count(F.lit(1)).alias("event_count")))
    return s.filter((F.unix_micros(t) - F.unix_micros("session_end")) < int(gap_seconds * 1_000_000)).select(
        "ip", "session_start", "session_end", "event_count")


def tagged_lines(sessioned: DataFrame) -> DataFrame:
    """Each event tagged with its address and session start, as a tab-separated text line."""
    return sessioned.select(
        "ip", "session_start", "line",
        F.concat_ws("\t", "ip", F.date_format("session_start", "yyyy-MM-dd HH:mm:ss"), "line").alias("text"))


MAX_LONG = 9223372036854775807


def metric_row_key(tick_end) -> F.Column:
    """'C.' + (2^63 - 1 - tick end in epoch ms): ascending keys are the newest ticks first."""
    ms = (F.unix_micros(tick_end) / 1000).cast("bigint")
    return F.concat(F.lit("C."), (F.lit(MAX_LONG).cast("decimal(20,0)") - ms).cast("decimal(20,0)").cast("string"))
