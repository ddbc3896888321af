"""Live sessions over a stream of access records.

`run_live_metrics` is the whole live job. Between batches it keeps a state that does not grow
with the stream's history: records that may still be overtaken by earlier-arriving ones, event
counts per address and tick that are not final, and the open sessions. A batch reads its own
records and the state that the batch before it left, nothing else.

What is final follows from arrival. Arrival times don't fall within a topic partition, so all
records that arrived before A, the earliest of the partitions' newest arrivals, have been read.
With M the newest event time among them, every later event before M - lateness will be dropped.
Ticks up to that time are final: their metrics and session states are written and never change.
The sum of a tick's events is all that is kept of them, so a hot address costs no more than any
other. Lines wait in files by event time and are tagged when their block of ticks is final.

Every batch writes under its own id. A batch that runs again after a stop replaces what it wrote,
so restarts neither lose nor repeat anything. `finish_live_metrics` closes a stream that has ended.

`closed_sessions_stream` and `track_sessions` are single streaming queries on Spark's own state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators import live as L
from footfall.sources.staging import names_in
from footfall.streaming.ingest import RECORD_SCHEMA

BLOCK_SECONDS = 3600
TICK_COLUMNS = ["ip", "tick_end", "session_start", "session_end", "n", "is_open"]


def _state(spark: SparkSession, root: str, batch_id: int, name: str) -> DataFrame | None:
    return None if batch_id < 0 else spark.read.parquet(f"{root}/state/batch_id={batch_id}/{name}")


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.max(c)).alias(c)


def _by_block(df: DataFrame, batch_id: int, path: str) -> None:
    """Write rows by blocks of ticks, replacing what an interrupted run of the same batch wrote."""
    block = F.floor((F.unix_micros("tick_end") - 1) / (BLOCK_SECONDS * 1_000_000))
    (df.withColumn("block", block).withColumn("batch_id", F.lit(batch_id)).repartition("block")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(path))


def _blocks(spark: SparkSession, path: str, first: int, last: int) -> DataFrame | None:
    """Rows of the blocks `first` to before `last`; only their folders are listed."""
    found = [folder for b in range(first, last) if names_in(spark, folder := f"{path}/block={b}")]
    return spark.read.option("basePath", path).parquet(*found).drop("block", "batch_id") if found else None


def states_by_tick(ticks: DataFrame, gap_seconds: float) -> DataFrame:
    """Rows like those of `session_ticks`, from event sums per address and tick and open sessions.

    A tick is shorter than the gap, so its events belong to one session. An open session comes in
    as a row of its last tick, with the session's start and all of its events.
    """
    by_ip = Window.partitionBy("ip").orderBy("tick_end")
    breaks = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(by_ip)) >= int(gap_seconds * 1_000_000)
    of_session = Window.partitionBy("ip", "no").orderBy("tick_end")
    running = of_session.rowsBetween(Window.unboundedPreceding, 0)
    return (ticks.withColumn("breaks", F.coalesce(breaks, F.lit(False)).cast("int"))
            .withColumn("no", F.sum("breaks").over(by_ip.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("is_latest", F.lead("tick_end").over(by_ip).isNull())
            .withColumn("session_start", F.min("session_start").over(running))
            .withColumn("event_count", F.sum("n").over(running))
            .withColumn("next_tick", F.lead("tick_end").over(of_session))
            .withColumn("session_id", F.xxhash64("ip", "session_start"))
            .drop("breaks", "no"))


def process_batch(batch: DataFrame, batch_id: int, root: str, gap_seconds: float = 30, tick_seconds: int = 10,
                  lateness_seconds: int = 1200, ended: bool = False) -> None:
    """Take in one batch of records and write what has become final; all the rest too once the stream has `ended`."""
    spark, step = batch.sparkSession, tick_seconds * 1_000_000
    if tick_seconds >= gap_seconds:
        raise ValueError("ticks must be shorter than the gap")
    out = f"{root}/state/batch_id={batch_id}"
    marks = _state(spark, root, batch_id - 1, "marks")
    marks = {(r.topic, r.kafka_partition): r for r in (marks.collect() if marks else [])}  # one row per partition
    newest = max((r.newest for r in marks.values() if r.newest is not None), default=None)
    written = max((r.written for r in marks.values() if r.written is not None), default=None)

    arrived = {key: r.arrived_at for key, r in marks.items()}
    for r in batch.groupBy("topic", "kafka_partition").agg(_micros("arrived_at")).collect():
        key = r.topic, r.kafka_partition
        arrived[key] = max(arrived.get(key, r.arrived_at), r.arrived_at)
    complete = F.lit(True) if ended else F.unix_micros("arrived_at") < min(arrived.values(), default=0)

    events = L.access_events(batch).select(*L.RECORD_ORDER, "arrived_at", "ip", "event_time", "line")
    waiting = _state(spark, root, batch_id - 1, "waiting")
    events = (events if waiting is None else events.unionByName(waiting)).persist()
    events.filter(~complete).write.mode("overwrite").parquet(f"{out}/waiting")
    kept = (L.drop_late(events.filter(complete), lateness_seconds, newest_before=newest)
            .withColumn("tick_end", L.tick_end(F.col("event_time"), tick_seconds)).persist())
    _by_block(kept.drop("arrived_at"), batch_id, f"{root}/lines")

    newest_now = events.filter(complete).agg(_micros("event_time")).first()[0]
    newest = max((t for t in (newest, newest_now) if t is not None), default=None)
    until = written if newest is None else (newest - lateness_seconds * 1_000_000) // step * step
    until = max((t for t in (written, until) if t is not None), default=None)

    ticks = (kept.groupBy("ip", "tick_end")
             .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                  F.count(F.lit(1)).alias("n"), F.lit(False).alias("is_open")))
    before = _state(spark, root, batch_id - 1, "ticks")
    if before is not None:
        ticks = (ticks.unionByName(before).groupBy("ip", "tick_end", "is_open")
                 .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n")))
    ticks.select(TICK_COLUMNS).write.mode("overwrite").parquet(f"{out}/merged")
    kept.unpersist()
    events.unpersist()
    ticks = spark.read.parquet(f"{out}/merged")
    final = F.lit(True) if ended else F.unix_micros("tick_end") <= F.lit(until)
    states_by_tick(ticks.filter(final), gap_seconds).write.mode("overwrite").parquet(f"{out}/states")
    states = spark.read.parquet(f"{out}/states")

    # A session stays open while a tick at which it is active, or its end is counted, may follow.
    still = F.floor((F.unix_micros("session_end") + int(gap_seconds * 1_000_000) - 1) / step) * step + step > F.lit(until)
    still = states.filter("is_latest").filter(still & F.lit(not ended)).select(
        "ip", "tick_end", "session_start", "session_end", F.col("event_count").alias("n"), F.lit(True).alias("is_open"))
    ticks.filter(~final).unionByName(still).write.mode("overwrite").parquet(f"{out}/ticks")

    metrics = L.metrics_of_ticks(states, tick_seconds, gap_seconds, after=written, until=None if ended else until)
    metrics.select(L.metric_row_key(F.col("tick_end")).alias("row_key"), *metrics.columns) \
        .write.mode("overwrite").parquet(f"{root}/metric_history/batch_id={batch_id}")

    new = states.filter("NOT is_open")
    _by_block(L.session_states(new, tick_seconds), batch_id, f"{root}/session_state")
    size, bounds = BLOCK_SECONDS * 1_000_000, new.agg(F.unix_micros(F.min("tick_end")), _micros("tick_end")).first()
    if written is None and bounds[0] is None:
        until = None  # no event is final yet, so ticks have not begun
    else:
        first = (bounds[0] - 1 if written is None else written) // size
        last = (max(t for t in (written, bounds[1]) if t is not None) - 1) // size + 1 if ended else until // size
        tagged = tagged_events(spark, root, first, last)
        if tagged is not None:
            tagged.select("text").write.mode("overwrite").text(f"{root}/tagged/batch_id={batch_id}")

    rows = [(*key, a, newest, until) for key, a in arrived.items()]
    spark.createDataFrame(rows, "topic string, kafka_partition int, arrived_at long, newest long, written long") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/marks")


def tagged_events(spark: SparkSession, root: str, first: int, last: int) -> DataFrame | None:
    """Events of the blocks of ticks `first` to before `last` with their address and session start; None without any."""
    lines, states = (_blocks(spark, f"{root}/{name}", first, last) for name in ("lines", "session_state"))
    return None if lines is None or states is None else L.tagged_lines(
        lines.join(states.select("ip", "tick_end", "session_start"), ["ip", "tick_end"]))


def spread(records: DataFrame) -> DataFrame:
    """Records dealt over all cores: a trigger's few files would otherwise be parsed by as many tasks."""
    return records.repartition(records.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Shuffles, and the state of streaming queries started inside, have as many partitions as there are cores, at most.

    A trigger's records are limited in number. Opening and committing each partition of a state takes longer than
    its rows do, and so does starting a task for each. A query keeps the number of its first start.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_live_metrics(records: DataFrame, root: str, checkpoint: str, gap_seconds: float = 30,
                     tick_seconds: int = 10, lateness_seconds: int = 1200,
                     available_now: bool = True) -> StreamingQuery:
    """Start or resume the live job over a stream of access records (topic, partition, offset, arrival, value).

    Below `root` it writes `metric_history` (keyed so that the newest tick sorts first),
    `session_state` (per address and tick) and `tagged` (text lines).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        with one_partition_per_core(df.sparkSession):
            df = spread(df).persist()
            process_batch(df, batch_id, root, gap_seconds, tick_seconds, lateness_seconds)
            df.unpersist()

    w = records.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{tick_seconds} seconds")
    return w.start()


def finish_live_metrics(spark: SparkSession, root: str, gap_seconds: float = 30, tick_seconds: int = 10,
                        lateness_seconds: int = 1200) -> None:
    """After a stream's last record: write what has been held back for records that might still come."""
    done = [int(name.split("=")[1]) for name in names_in(spark, f"{root}/state")]
    last = max((b for b in done if names_in(spark, f"{root}/state/batch_id={b}/marks")), default=-1)
    process_batch(spark.createDataFrame([], RECORD_SCHEMA), last + 1, root, gap_seconds, tick_seconds, lateness_seconds, ended=True)


def closed_sessions_stream(events: DataFrame, gap_seconds: float = 30, lateness_seconds: int = 1200) -> DataFrame:
    """Each per-address session once, after the watermark passes its end plus the gap.

    Spark's session window joins events exactly `gap` apart; one microsecond less keeps
    such events in separate sessions.
    """
    gap = f"{int(gap_seconds * 1_000_000) - 1} microseconds"
    return (events.withWatermark("event_time", f"{int(lateness_seconds)} seconds")
            .groupBy("ip", F.session_window("event_time", gap).alias("w"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("ip", "session_start", "session_end", "event_count"))


TRACK_OUTPUT = ("ip string, tick_end timestamp, session_start timestamp, session_end timestamp, "
                "event_count long, is_new boolean")
TRACK_STATE = "start_us long, last_us long, count long, ticks array<long>, firsts array<long>, lasts array<long>, counts array<long>"


def _track(gap_us: int, tick_us: int) -> Callable:
    import numpy as np
    import pandas as pd

    def step(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        start, last, count, ticks = None, None, 0, {}
        if state.exists:
            start, last, count, *sums = state.get
            ticks = {t: own for t, *own in zip(*sums)}
        for events in batches:
            us = np.sort(events["event_us"].to_numpy())
            _, starts, sizes = np.unique(us // tick_us, return_index=True, return_counts=True)
            for low, high, n in zip(us[starts].tolist(), us[starts + sizes - 1].tolist(), sizes.tolist()):
                tick = (low // tick_us + 1) * tick_us
                a, b, c = ticks.get(tick, (low, high, 0))
                ticks[tick] = min(a, low), max(b, high), c + n
        watermark = state.getCurrentWatermarkMs() * 1000
        rows = []
        for tick in sorted(t for t in ticks if t <= watermark):
            low, high, n = ticks.pop(tick)
            if last is None or low - last >= gap_us:
                start, count = low, 0
            last, count = high, count + n
            rows.append((key[0], tick, start, last, count, start >= tick - tick_us))
        if not ticks and (last is None or watermark - last >= gap_us):
            state.remove()
        else:
            held = sorted((int(t), *map(int, own)) for t, own in ticks.items())
            state.update((start, last, count, *([h[i] for h in held] for i in range(4))))
            due = held[0][0] if held else last + gap_us
            state.setTimeoutTimestamp(max(due // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        if rows:
            ip, *times, counts, new = zip(*rows)
            tick_end, session_start, session_end = (np.array(t, "datetime64[us]") for t in times)
            yield pd.DataFrame({"ip": ip, "tick_end": tick_end, "session_start": session_start, "session_end": session_end,
                                "event_count": counts, "is_new": new})

    return step


def track_sessions(events: DataFrame, gap_seconds: float = 30, tick_seconds: int = 10,
                   lateness_seconds: int = 1200) -> DataFrame:
    """Per address and tick with events, the running session state, from a stream of events.

    State per address is its open session and the sums (first and last event, count) of each
    tick not yet behind the watermark, so a hot address holds no more than others. A tick's row
    is emitted once the watermark reaches the tick's end; an address idle for the gap is evicted.
    Ticks must be shorter than the gap.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    if tick_seconds >= gap_seconds:
        raise ValueError("ticks must be shorter than the gap")
    keyed = (events.withWatermark("event_time", f"{int(lateness_seconds)} seconds")
             .select("ip", "event_time", F.unix_micros("event_time").alias("event_us")))
    return keyed.groupBy("ip").applyInPandasWithState(
        _track(int(gap_seconds * 1_000_000), tick_seconds * 1_000_000), TRACK_OUTPUT, TRACK_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """New streaming queries of the session hold their state on local disk with changes in the checkpoint, not in memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
