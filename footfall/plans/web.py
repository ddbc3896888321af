"""Daily web-traffic jobs: tracker logs to typed, enriched, sessionized hits and fact tables.

The pipeline reads the raw lines once, splits and decodes each line once, routes hits
by command, projects each hit kind, enriches page views, sessionizes every hit per
visitor and builds the session, page-view, click, heartbeat and conversion facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import PLATFORM_FIELDS, platform_struct
from footfall.functions.urls import URL_FIELDS, add_url_parts
from footfall.operators import enrich as E
from footfall.operators import hits as H
from footfall.operators import reports as R
from footfall.operators import visitors as V
from footfall.operators import web_sessions as S
from footfall.operators.sessionize import time_bucket
from footfall.session import compile_in_parts, use_utc
from footfall.sources.staging import publish_day as publish_partition
from footfall.sources.staging import names_in, read_if_written, run_folder, stored, stored_by
from footfall.sources.tables import read_table, size_in_bytes, spread_if_small
from footfall.streaming.ingest import user_actions_json

SESSION_GAP_SECONDS = 30 * 60


# ---------------------------------------------------------------- shared steps

def tracker_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw tracker lines. Splitting and decoding them is most of the work of many jobs."""
    return spread_if_small(read_table(compile_in_parts(use_utc(spark)), base, "tracker_lines").select("log_file", "line"))


def decoded_hits(spark: SparkSession, base: str, params: Iterable[str] | None = None) -> DataFrame:
    """Every line with its decoded payload: all parameters, or those named in `params` and the common ones."""
    return H.decode(tracker_lines(spark, base), params)


def valid(spark: SparkSession, base: str, params: Iterable[str] | None = None) -> DataFrame:
    return H.valid_hits(decoded_hits(spark, base, params))


def views(spark: SparkSession, base: str) -> DataFrame:
    return H.page_views(valid(spark, base))


# ---------------------------------------------------------------- parsing

def preparse_tracker_logs(spark: SparkSession, base: str) -> DataFrame:
    """Pre-parsed tracker rows stored partitioned by cumulative year/month/day; short lines set aside."""
    rows, rejects = H.preparse(tracker_lines(spark, base))
    path = run_folder(spark, "preparsed")
    (rows.hint("rebalance", "year", "month", "day").write.mode("overwrite")
     .partitionBy("year", "month", "day").parquet(f"{path}/rows"))
    rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    return spark.read.parquet(f"{path}/rows").select(
        "server_time", "server_ip", "method", "uri_stem", "query_string", "server_port", "client_ip",
        "user_agent", "command", "profile_id", "year", "month", "day")


def decode_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each hit line's decoded parameter map and common hit columns."""
    return decoded_hits(spark, base).filter("well_formed").select(
        "server_time", "client_ip", "profile_id", "tracker_version", "command", "user_id",
        "page_view_id", "params")


def route_hits(spark: SparkSession, base: str) -> DataFrame:
    """Every non-header line with its command and routing status; valid hits and rejects stored apart."""
    routed = H.route(decoded_hits(spark, base)).select("log_file", "line", "command", "status")
    path = run_folder(spark, "routed")
    routed.write.partitionBy("status").parquet(path)
    return spark.read.parquet(path).select("log_file", "line", "command", "status")


def daily_tracker_rejects(spark: SparkSession, base: str, day: str = "2026-03-02") -> DataFrame:
    """One day's lines per log file by outcome (header or routing status), to check before publishing."""
    stamp = dt.date.fromisoformat(day).strftime("%Y%m%d")
    lines = tracker_lines(spark, base).filter(
        F.regexp_extract("log_file", r"([0-9]{8})\.log$", 1) == stamp)
    return H.outcome_counts(lines, H.route(H.decode(lines)))


def split_urls(spark: SparkSession, base: str) -> DataFrame:
    """Parts of every distinct page URL of valid page views."""
    urls = (valid(spark, base).filter(F.col("command") == "pv")
            .select(H.param("gsurl").alias("url")).filter(F.col("url").isNotNull()).distinct())
    return add_url_parts(urls, "url", "_u").select("url", *[F.col(f"_u.{c}").alias(c) for c in URL_FIELDS])


def page_view_hits(spark: SparkSession, base: str) -> DataFrame:
    return views(spark, base).drop("log_file", "line", "params", "user_agent", "hit_id", "tracker_version")


def event_hits(spark: SparkSession, base: str) -> DataFrame:
    return H.events(valid(spark, base)).drop("log_file", "line", "hit_id", "tracker_version")


def click_hits(spark: SparkSession, base: str) -> DataFrame:
    return H.clicks(valid(spark, base)).drop("log_file", "line", "hit_id", "tracker_version")


def heartbeat_hits(spark: SparkSession, base: str) -> DataFrame:
    return H.heartbeats(valid(spark, base)).drop("log_file", "line", "tracker_version", "hit_id")


# ---------------------------------------------------------------- enrichment

def campaign_attribution(spark: SparkSession, base: str) -> DataFrame:
    return E.with_campaign(views(spark, base)).select(
        "page_view_id", "page_url", *E.CAMPAIGN_COLUMNS, "is_paid")


def referrer_search_attribution(spark: SparkSession, base: str) -> DataFrame:
    rules = read_table(spark, base, "search_rules")
    return E.with_referrer(views(spark, base), rules).select(
        "page_view_id", "referrer_url", "referrer_domain", "referrer_query", "search_engine", "keyword")


def enriched_views(spark: SparkSession, base: str) -> DataFrame:
    rules = read_table(spark, base, "search_rules")
    v = E.with_referrer(E.with_campaign(views(spark, base)), rules)
    return E.flag_forced_entrance(E.with_traffic_source(v))


def traffic_source(spark: SparkSession, base: str) -> DataFrame:
    return enriched_views(spark, base).select("page_view_id", "source_type", "channel_name")


def forced_entrances(spark: SparkSession, base: str) -> DataFrame:
    v = add_url_parts(E.with_campaign(views(spark, base)), "referrer_url", "_ref")
    v = E.flag_forced_entrance(v.withColumn("referrer_domain", F.col("_ref.domain")))
    return v.select("page_view_id", "page_domain", "referrer_domain", "is_forced_entrance")


def goal_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each page view's list of matching goal rules, one row per match."""
    m = E.goal_matches(E.with_goals(views(spark, base), read_table(spark, base, "goal_rules")))
    return m.select("page_view_id", "profile_id", "page_url", "rule_id", "goal_name", "is_active")


def page_refreshes(spark: SparkSession, base: str) -> DataFrame:
    return E.flag_refreshes(views(spark, base)).select(
        "page_view_id", "profile_id", "user_id", "server_time", "is_refresh")


def calendar_attributes(spark: SparkSession, base: str) -> DataFrame:
    hits = decoded_hits(spark, base).filter(F.col("well_formed") & F.col("server_time").isNotNull())
    return E.with_calendar(hits).select(
        "server_time", "page_view_id", "hour_of_day", "day_of_week", "month_of_year", "week_of_year")


def all_agents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct agents of tracker hit lines and of collector user actions."""
    tracker = (H.split_fields(tracker_lines(spark, base))
               .filter(F.size("_fields") >= H.MIN_FIELDS)
               .select(F.translate(F.get("_fields", 9), "+", " ").alias("user_agent")))
    records = read_table(spark, base, "action_records")
    actions = records.filter(F.col("channel") == "flume").select(F.get(F.split("body", "\t", -1), 5).alias("user_agent"))
    objects = user_actions_json(records)[0].select("user_agent")
    return tracker.unionByName(actions).unionByName(objects).filter(F.col("user_agent").isNotNull()).distinct()


def platform_detection(spark: SparkSession, base: str) -> DataFrame:
    agents = all_agents(spark, base)
    return agents.select("user_agent", platform_struct(F.col("user_agent")).alias("_p")).select(
        "user_agent", *[F.col(f"_p.{c}").alias(c) for c in PLATFORM_FIELDS])


def device_detection(spark: SparkSession, base: str) -> DataFrame:
    """Browser family and detail, device brand and mobile flag for each distinct agent."""
    return E.with_device(all_agents(spark, base), read_table(spark, base, "device_rules")).select(
        "user_agent", "browser_brief", "browser_detail", "device_brand", "is_mobile")


def geo_ranges(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return E.geo_dimension(read_table(use_utc(spark), base, "geo_files"))


def geo_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Disjoint IP ranges with their location; malformed lines and overlapping blocks stored apart."""
    dim, rejects = geo_ranges(spark, base)
    path = run_folder(spark, "geo")
    dim.write.mode("overwrite").parquet(f"{path}/ranges")
    rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    return spark.read.parquet(f"{path}/ranges")


def geo_lookup(spark: SparkSession, base: str) -> DataFrame:
    ips = (H.split_fields(tracker_lines(spark, base)).filter(F.size("_fields") >= H.MIN_FIELDS)
           .select(F.get("_fields", 8).alias("client_ip")).filter(F.col("client_ip").isNotNull()).distinct())
    dim, _ = geo_ranges(spark, base)
    return E.with_geo(ips, dim).select(
        "client_ip", "ip_number", "country", "region_name", "city", "postal_code", "latitude", "longitude")


# ---------------------------------------------------------------- sessions and facts

#: Size of the table's files that make one bucket of hits: some 250,000 lines.
BUCKET_BYTES = 16 << 20
SESSION_KEYS = [*S.HIT_ORDER, *S.VISITOR, "command"]


def sessionized(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                columns: list[str] | None = None, params: Iterable[str] | None = None) -> DataFrame:
    """Visitor hits with their sessions: all columns, or only `columns`; all parameters, or only `params`.

    Sessionizing reads its input twice and windows it by visitor and hour, so lines are stored that way
    first, with only what sessions need decoded: a line takes less room than its parameters. The others are
    decoded afterwards. `line` then holds the line's rank among the visitor's hits of its hour: it
    orders hits of the same time as the text does.
    """
    lines = tracker_lines(spark, base)
    hits = S.visitor_hits(H.valid_hits(H.decode(lines, S.FORCED_PARAMS))).withColumn("hour", time_bucket("server_time"))
    n_buckets = max(spark.sparkContext.defaultParallelism, size_in_bytes(lines) // BUCKET_BYTES)
    hits = stored_by(hits.select(*SESSION_KEYS, S.FORCED, "hour"), "visitor_hits", [*S.VISITOR, "hour"], n_buckets)
    hits = S.sessionize_hits(hits, gap_seconds, bucket="hour", rank="line_rank").drop("hour")
    if columns is None or set(columns) - set(SESSION_KEYS):
        params = None if params is None else [*S.FORCED_PARAMS, *params]
        hits = H.decode(hits.withColumn("log_file", F.lit(None).cast("string")), params, ["session_id", "session_start", "line_rank"])
    hits = hits.withColumn("line", F.col("line_rank")).drop("line_rank")
    return hits.select(*columns, "session_id", "session_start") if columns else hits


def sessionize_hits(spark: SparkSession, base: str) -> DataFrame:
    return sessionized(spark, base, columns=SESSION_KEYS).select(
        "profile_id", "user_id", "server_time", "command", "page_view_id", "session_id", "session_start")


def visit_history(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Visit numbers of all sessions, found `days` days at a time with a visitor table carried on.

    Each run's visitor table is written to a new location and read from there by the next.
    """
    root = run_folder(spark, "visit_history")
    S.session_keys(sessionized(spark, base, columns=SESSION_KEYS)).write.parquet(f"{root}/sessions")
    sessions = spark.read.parquet(f"{root}/sessions")
    run = F.floor(F.datediff("session_start", F.lit("1970-01-01")) / days)
    visitors = spark.createDataFrame([], S.VISITORS)
    for (k,) in sessions.select(run.alias("run")).distinct().orderBy("run").collect():  # one row per run
        numbered, visitors = S.carry_visits(sessions.filter(run == k), visitors, k)
        numbered.write.parquet(f"{root}/visits/run={k}")
        visitors.write.parquet(f"{root}/visitors/run={k}")
        visitors = spark.read.parquet(f"{root}/visitors/run={k}")
    done = read_if_written(spark, f"{root}/visits")
    return S.visit_history(sessions) if done is None else done.drop("run")


def web_facts(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return S.build_facts(sessionized(spark, base), read_table(spark, base, "search_rules"),
                         read_table(spark, base, "goal_rules"), geo_ranges(spark, base)[0],
                         read_table(spark, base, "device_rules"))


def session_facts(spark: SparkSession, base: str) -> DataFrame:
    return web_facts(spark, base)["session"]


def pageview_facts(spark: SparkSession, base: str) -> DataFrame:
    return web_facts(spark, base)["pageview"]


def click_facts(spark: SparkSession, base: str) -> DataFrame:
    return web_facts(spark, base)["mouseclick"]


def conversion_facts(spark: SparkSession, base: str) -> DataFrame:
    return web_facts(spark, base)["conversion"]


def heartbeat_facts(spark: SparkSession, base: str) -> DataFrame:
    """Heartbeats with session and view ids, written partitioned by the session's start day."""
    hb = S.heartbeat_facts(sessionized(spark, base, columns=[*SESSION_KEYS, "log_file", "tracker_version", "params"],
                                       params=H.HEARTBEAT_PARAMS))
    path = run_folder(spark, "heartbeat")
    hb.write.mode("overwrite").partitionBy("year", "month", "day").parquet(path)
    return spark.read.parquet(path).select(
        "tracker_version", "profile_id", "user_id", "session_id", "server_time", "loading_duration",
        "page_view_id", "year", "month", "day")


def hits_between(spark: SparkSession, base: str, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    """Visitor hits of a span of time. Lines begin with their time, so the scan skips files and row groups of other days."""
    lines = tracker_lines(spark, base).filter(F.col("line") < str(end))
    if start is not None:
        lines = lines.filter(F.col("line") >= str(start))
    return S.visitor_hits(H.valid_hits(H.decode(lines)))


def sessions_starting(spark: SparkSession, base: str, start: dt.datetime | None, end: dt.datetime,
                      gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """All hits of the sessions that start from `start` (None: the first hit) to before `end`.

    Reads the logs of that time and of one gap before it, which shows what goes on from earlier
    sessions. Then it follows the visitors whose session is still open, over ever longer spans,
    until all have ended.
    """
    gap, span = dt.timedelta(seconds=gap_seconds), dt.timedelta(hours=2)
    root = run_folder(spark, "sessions_starting")
    parts = [f"{root}/hits-0"]
    hits_between(spark, base, start and start - gap, end).write.parquet(parts[0])
    read_to = end
    while True:
        found = S.sessionize_hits(spark.read.parquet(*parts), gap_seconds).filter(F.col("session_start") < F.lit(end))
        if start is not None:
            found = found.filter(F.col("session_start") >= F.lit(start))
        still_open = found.filter(F.col("server_time") > F.lit(read_to - gap)).select(*S.VISITOR).distinct()
        still_open.write.parquet(f"{root}/open-{len(parts)}")
        still_open = spark.read.parquet(f"{root}/open-{len(parts)}")
        if still_open.isEmpty():
            return found
        parts.append(f"{root}/hits-{len(parts)}")
        hits_between(spark, base, read_to, read_to + span).join(still_open, S.VISITOR, "left_semi").write.parquet(parts[-1])
        read_to, span = read_to + span, span * 2


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def register_visitors(hits: DataFrame, visitors: str, day: dt.date) -> None:
    V.register_day(S.session_keys(hits), H.page_views(hits), visitors, day.toordinal())


def day_facts(spark: SparkSession, base: str, day: dt.date, visitors: str | None = None) -> dict[str, DataFrame]:
    """The five fact tables of the sessions that start on `day`, from that day's log.

    `visitors` is the folder of the visitor table that the runs of earlier days have left; this run
    adds its own day, and may be repeated. Without it, the table is first built from all earlier logs.
    """
    start, end = midnight(day), midnight(day + dt.timedelta(days=1))
    if visitors is None:
        visitors = f"{run_folder(spark, 'daily_visitors')}/visitors"
        register_visitors(sessions_starting(spark, base, None, start), visitors, day - dt.timedelta(days=1))
    hits = stored(sessions_starting(spark, base, start, end), "day_hits")
    facts = S.build_facts(hits, read_table(spark, base, "search_rules"), read_table(spark, base, "goal_rules"),
                          geo_ranges(spark, base)[0], read_table(spark, base, "device_rules"),
                          V.stored_table(spark, visitors, before=day.toordinal()))
    register_visitors(hits, visitors, day)
    return facts


def newest_day(spark: SparkSession, base: str) -> dt.date | None:
    """The day of the newest visitor hit."""
    days = tracker_lines(spark, base).select(F.try_to_timestamp(F.substring("line", 1, 10), F.lit("yyyy-MM-dd")).alias("day"))
    for (day,) in days.filter("day IS NOT NULL").distinct().orderBy(F.desc("day")).collect():  # one row per day
        if not hits_between(spark, base, day, day + dt.timedelta(days=1)).isEmpty():
            return day.date()
    return None


def web_daily_sessions(spark: SparkSession, base: str, day: str | None = None, visitors: str | None = None) -> DataFrame:
    """Whole daily job: publish the five fact tables for one day and report rows per table.

    Without `day`, every day present in the data is published in one pass. `visitors`: see `day_facts`.
    """
    facts = day_facts(spark, base, dt.date.fromisoformat(day), visitors) if day else web_facts(spark, base)
    root = run_folder(spark, "web")
    counts = []
    for name, df in facts.items():
        df.write.mode("overwrite").partitionBy("year", "month", "day").parquet(f"{root}/{name}")
        counts.append(spark.read.parquet(f"{root}/{name}").groupBy("year", "month", "day")
                      .count().withColumn("table", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table", "year", "month", "day", F.col("count").alias("rows"))


def publish_day(spark: SparkSession, base: str, day: str | None = None, visitors: str | None = None) -> DataFrame:
    """Replace one day of each of the five fact tables with freshly staged rows.

    A session and all its rows belong to the day on which it starts. Without `day`, it is the
    one before the newest hit's. Publishing is repeatable; a day without rows ends empty and
    other days stay. Returns how many rows each table holds for the day. `visitors`: see `day_facts`.
    """
    d = dt.date.fromisoformat(day) if day else (newest_day(spark, base) or dt.date.today()) - dt.timedelta(days=1)
    facts = day_facts(spark, base, d, visitors)
    root = run_folder(spark, "published")
    counts = []
    for name, df in facts.items():
        publish_partition(df, f"{root}/{name}", {"year": d.year, "month": d.month, "day": d.day})
        held = spark.read.parquet(f"{root}/{name}").filter(
            (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
        counts.append(held.agg(F.lit(name).alias("table_name"), F.lit(d).alias("day"), F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- reports

def site_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """From raw logs to daily figures per site."""
    return R.site_traffic(session_facts(spark, base))


def acquisition_report(spark: SparkSession, base: str) -> DataFrame:
    """From raw logs to visits, bounces and conversions by traffic source, channel and campaign."""
    return R.acquisition(session_facts(spark, base))


def visit_location_report(spark: SparkSession, base: str) -> DataFrame:
    """From raw logs to visits, visitors and conversions by place, with subtotals."""
    return R.locations(session_facts(spark, base))


def page_report(spark: SparkSession, base: str) -> DataFrame:
    return R.pages(pageview_facts(spark, base))


def page_flow(spark: SparkSession, base: str) -> DataFrame:
    return R.page_moves(pageview_facts(spark, base))


def goal_report(spark: SparkSession, base: str) -> DataFrame:
    """Every goal rule with the views, visits and visitors that reached it."""
    path, rules = run_folder(spark, "sessionized"), read_table(spark, base, "goal_rules")
    sessionized(spark, base, params=()).write.parquet(path)  # goals look at page URLs, which sessions need too
    hits = spark.read.parquet(path)
    return R.goals(E.goal_matches(E.with_goals(H.page_views(hits), rules)), hits, rules)


def link_click_report(spark: SparkSession, base: str) -> DataFrame:
    return R.link_clicks(click_hits(spark, base))


# ---------------------------------------------------------------- visitors

def _by_run(spark: SparkSession, base: str, run: Column, job: str, register: Callable[[DataFrame, str, int], None]) -> DataFrame | None:
    """Hand the sessions of each run, in order, to `register`; the table that the last one leaves."""
    root = run_folder(spark, job)
    (S.session_keys(sessionized(spark, base, columns=SESSION_KEYS)).withColumn("run", run)
     .write.partitionBy("run").parquet(f"{root}/sessions"))
    for k in sorted(int(name.split("=")[1]) for name in names_in(spark, f"{root}/sessions")):
        register(spark.read.parquet(f"{root}/sessions/run={k}"), f"{root}/visitors", k)
    return V.stored_table(spark, f"{root}/visitors")


def visitor_registry(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """First and latest visit and number of visits of every visitor, from runs over `days` days each."""
    run = F.floor(F.datediff("session_start", F.lit("1970-01-01")) / days)
    table = _by_run(spark, base, run, "visitor_registry", V.register_visits)
    return spark.createDataFrame([], V.REGISTRY_SCHEMA) if table is None else table


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Which share of each week's new visitors comes back later, from runs over one week each."""
    table = _by_run(spark, base, V.week_number(F.col("session_start")), "visitor_weeks", V.register_weeks)
    return V.retention(spark.createDataFrame([], V.WEEKS_SCHEMA) if table is None else table)
