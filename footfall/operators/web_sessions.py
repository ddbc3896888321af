"""Visitor sessions and the daily web fact tables.

A session belongs to one visitor (profile, user). It starts at the visitor's first hit,
after `gap` of inactivity, or at a forced entrance (paid traffic from another domain).
Session facts come from one aggregation per session (partial aggregation keeps a
long-running crawler session cheap); per-view positions and next-view times use the
skew-balanced helpers of `footfall.operators.ordering`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_blank
from footfall.functions.urls import add_url_parts
from footfall.operators import enrich as E
from footfall.operators import hits as H
from footfall.operators.ordering import next_values, positions
from footfall.operators.sessionize import sessionize
from footfall.sources.staging import stored

VISITOR = ["profile_id", "user_id"]
HIT_ORDER = ["server_time", "page_view_id", "line"]
TEXT_TIME = "yyyy-MM-dd HH:mm:ss"
FORCED = "forced_entrance"
FORCED_PARAMS = ("gsurl", "gsref")
VISITORS = ("profile_id int, user_id string, visits int, last_session_start timestamp, run long, "
            "visits_before int, last_before timestamp")


def visitor_hits(valid: DataFrame) -> DataFrame:
    """Valid hits with a user, profile and time, flagged where a forced entrance starts a session.

    Only page views with a campaign key somewhere in their URL can be one, so no other URL is split.
    """
    hits = valid.filter(F.col("user_id").isNotNull() & F.col("profile_id").isNotNull()
                        & F.col("server_time").isNotNull())
    url = H.param("gsurl")
    may_be = (F.col("command") == "pv") & reduce(or_, [url.contains(key) for _, key in E.CAMPAIGN_KEYS])
    d = add_url_parts(hits, F.when(may_be, url), "_fpage", ["domain", "params"])
    d = add_url_parts(d, F.when(may_be, H.param("gsref")), "_fref", ["domain"])
    page, ref = F.col("_fpage"), F.col("_fref")
    paid = F.lit(False)
    for _, key in E.CAMPAIGN_KEYS:
        paid = paid | ~is_blank(F.try_element_at(page["params"], F.lit(key)))
    forced = (F.col("command") == "pv") & paid & ~ref["domain"].eqNullSafe(page["domain"])
    return d.withColumn(FORCED, F.coalesce(forced, F.lit(False))).drop("_fpage", "_fref")


def sessionize_hits(hits: DataFrame, gap_seconds: float = 1800, bucket: str | None = None, rank: str | None = None) -> DataFrame:
    """`visitor_hits`, each with `session_id` and `session_start`; `bucket` and `rank` as in `sessionize`."""
    return sessionize(hits, VISITOR, "server_time", gap_seconds, order=["page_view_id", "line"],
                      force_new=F.col(FORCED), bucket=bucket, rank=rank).drop(FORCED)


def session_keys(sessionized: DataFrame) -> DataFrame:
    return sessionized.select(*VISITOR, "session_id", "session_start").distinct()


def visit_history(sessions: DataFrame) -> DataFrame:
    """Visit number, new-visitor flag and calendar days since the visitor's previous session."""
    day = F.to_date("session_start")
    numbered = positions(sessions, VISITOR, ["session_start", "session_id"], F.date_trunc("month", "session_start"))
    prev = E.previous_in_order(numbered, VISITOR, ["session_start", "session_id"], ["session_start"],
                               F.date_trunc("month", "session_start"), null_keys=False)
    return prev.select(
        *VISITOR, "session_id", "session_start",
        F.col("position").alias("user_visit_number"),
        (F.col("position") == 1).alias("is_new_visitor"),
        F.coalesce(F.datediff(day, F.to_date("prev_session_start")), F.lit(0)).alias("days_since_last_visit"))


def carry_visits(sessions: DataFrame, visitors: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
    """One run of visit numbering with a carried visitor table (`VISITORS`).

    `sessions` are those of the run, which is later than all before it or repeats the last
    one. Returns them numbered, and the visitor table after a type-1 merge. A visitor's row
    also keeps its values from before its last run, so repeating that run changes nothing.
    """
    again = F.col("run").eqNullSafe(F.lit(run))
    before = visitors.select(*VISITOR, F.when(again, F.col("visits_before")).otherwise(F.col("visits")).alias("visit_count"),
                             F.when(again, F.col("last_before")).otherwise(F.col("last_session_start")).alias("last_session_start"))
    numbered = later_visits(sessions, before)
    latest = (numbered.groupBy(*VISITOR).agg(F.max("user_visit_number").alias("visits"), F.max("session_start").alias("latest"))
              .join(before, VISITOR, "left")
              .select(*VISITOR, "visits", F.col("latest").alias("last_session_start"), F.lit(run).cast("long").alias("run"),
                      F.col("visit_count").alias("visits_before"), F.col("last_session_start").alias("last_before")))
    merged = visitors.join(latest.select(*VISITOR), VISITOR, "left_anti").unionByName(latest)
    return numbered, merged


def later_visits(sessions: DataFrame, visitors: DataFrame | None) -> DataFrame:
    """`visit_history` of sessions that are later than all those counted in `visitors`.

    `visitors` holds `visit_count` and `last_session_start` of earlier visitors; None: there were none.
    """
    new = visit_history(sessions)
    if visitors is None:
        return new
    first = F.col("user_visit_number") == 1
    number = (F.col("user_visit_number") + F.coalesce("visit_count", F.lit(0))).cast("int")
    return new.join(visitors.select(*VISITOR, "visit_count", "last_session_start"), VISITOR, "left").select(
        *VISITOR, "session_id", "session_start", number.alias("user_visit_number"), (number == 1).alias("is_new_visitor"),
        F.when(first, F.coalesce(F.datediff("session_start", "last_session_start"), F.lit(0)))
        .otherwise(F.col("days_since_last_visit")).alias("days_since_last_visit"))


def heartbeat_facts(sessionized: DataFrame) -> DataFrame:
    """Heartbeats with their session, by the day on which it starts."""
    return H.heartbeats(sessionized).select(
        "tracker_version", "profile_id", "user_id", "session_id",
        F.date_format("server_time", TEXT_TIME).alias("server_time"),
        F.col("load_time").alias("loading_duration"), "page_view_id",
        F.year("session_start").alias("year"), F.month("session_start").alias("month"),
        F.dayofmonth("session_start").alias("day"))


def build_facts(sessionized: DataFrame, search_rules: DataFrame, goal_rules: DataFrame,
                geo: DataFrame, device_rules: DataFrame, visitors: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five daily fact tables from sessionized hits: session, pageview, mouseclick, heartbeat, conversion.

    Every table carries year, month and day of its session's start: a session belongs
    to the day it starts. All but the heartbeats carry every column of their session.
    `visitors` tells what came before these hits (`footfall.operators.visitors.DAILY`): visits
    are numbered from there, and a first view may refresh the visitor's last one.
    """
    sess_hits = stored(sessionized, "sessionized_hits")
    visits = later_visits(session_keys(sess_hits), visitors)

    pv = H.page_views(sess_hits).drop("params", "log_file", "hit_id", "session_start", "page_query")  # no fact needs them
    if visitors is not None:
        before = visitors.filter("last_view IS NOT NULL").select(*VISITOR, "last_view.*")
        pv = pv.unionByName(before.join(pv.select(*VISITOR).distinct(), VISITOR, "left_semi"), allowMissingColumns=True)
    # Refreshes are found first, while there are few columns to shuffle.
    pv = E.flag_refreshes(pv, null_keys=False).filter("session_id IS NOT NULL")
    pv = E.with_traffic_source(E.with_referrer(E.with_campaign(pv), search_rules))
    # Every fact branch reads the enriched views; they are stored so the URL parsing, rule
    # matching and refresh windows run once.
    pv = stored(E.with_goals(pv.drop("referrer_query"), goal_rules), "enriched_views")
    matches = E.goal_matches(pv)
    ev = H.events(sess_hits)
    hb = H.heartbeats(sess_hits)

    pos = F.struct(*[F.col(c) for c in HIT_ORDER])
    view_cols = ["page_url", "page_original_url", "page_domain", "page_title"]
    landing = pv.groupBy("session_id").agg(
        F.min_by(F.struct(*view_cols, "referrer_url", "referrer_domain", "source_type", "channel_name",
                          "search_engine", "keyword", "is_paid", *E.CAMPAIGN_COLUMNS, "user_agent",
                          "browser_language", "device_type", "device_name", "screen_resolution",
                          "color_depth", "flash_version", "silverlight_version", "java_enabled",
                          "cookie_enabled", "alexa_toolbar", "os_language", "client_ip"), pos).alias("_land"),
        F.min(pos).alias("_land_pos"),
        F.max_by(F.struct(*view_cols), pos).alias("_exit"),
        F.count(F.lit(1)).alias("pv_count"),
        F.sum(F.size(F.coalesce("goals", F.array()))).alias("target_count"))
    # Counted apart: distinct values are shuffled by page first, together with all else that is aggregated.
    pages = pv.groupBy("session_id").agg(F.count_distinct("page_url").alias("pv_distinct_count"))
    second = (pv.join(landing.select("session_id", "_land_pos"), "session_id")
              .filter(pos > F.col("_land_pos"))
              .groupBy("session_id").agg(F.min_by(F.struct(*view_cols), pos).alias("_second")))
    goal_stats = matches.groupBy("session_id").agg(
        F.count_distinct("rule_id").alias("target_distinct_count"),
        F.count_if("is_active").alias("_active_goals"))
    ev_stats = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct(F.struct("category", "action", "label")).alias("event_distinct_count"))
    base = sess_hits.groupBy("session_id").agg(
        F.min_by(F.struct("tracker_version", *VISITOR, "client_ip", "user_agent"), pos).alias("_first"),
        F.min("server_time").alias("_start"), F.max("server_time").alias("_end"),
        F.count_if(F.col("command") == "mc").alias("mouse_click_count"))

    sessions = (base.join(landing, "session_id", "left").join(pages, "session_id", "left").join(second, "session_id", "left")
                .join(goal_stats, "session_id", "left").join(ev_stats, "session_id", "left")
                .join(visits.select("session_id", "user_visit_number", "is_new_visitor", "days_since_last_visit"),
                      "session_id", "left"))
    sessions = E.with_geo(sessions.withColumn("client_ip", F.col("_first.client_ip")), geo)
    sessions = E.with_calendar(sessions, "_start")
    sessions = E.with_device(sessions.withColumn("user_agent", F.col("_first.user_agent")), device_rules)
    zero = F.lit(0)
    session = sessions.select(
        F.col("_first.tracker_version").alias("tracker_version"),
        F.col("_first.profile_id").alias("profile_id"), F.col("_first.user_id").alias("user_id"),
        "days_since_last_visit", "user_visit_number", "is_new_visitor",
        F.col("session_id").alias("server_session_id"),
        (F.unix_timestamp("_end") - F.unix_timestamp("_start")).cast("int").alias("session_duration"),
        F.date_format("_start", TEXT_TIME).alias("session_server_time"),
        "hour_of_day", "month_of_year", "day_of_week", "week_of_year",
        F.col("_land.referrer_url").alias("referrer_url"), F.col("_land.referrer_domain").alias("referrer_hostname"),
        F.col("_land.source_type").alias("source_type"), F.col("_land.channel_name").alias("channel_name"),
        F.col("_land.search_engine").alias("search_engine"), F.col("_land.keyword").alias("keywords"),
        F.coalesce(F.col("_land.is_paid"), F.lit(False)).alias("is_paid_traffic"),
        F.col("_land.ad_campaign").alias("ad_campaign"), F.col("_land.ad_channel").alias("ad_channel"),
        F.col("_land.ad_source").alias("ad_source"), F.col("_land.ad_medium").alias("ad_medium"),
        F.col("_land.ad_keywords").alias("ad_keywords"), F.col("_land.ad_content").alias("ad_content"),
        "user_agent", "browser_brief", "browser_detail",
        F.col("_land.browser_language").alias("browser_language"), "is_mobile", "device_brand",
        F.col("_land.device_type").alias("device_type"), F.col("_land.device_name").alias("device_name"),
        F.col("_land.screen_resolution").alias("screen_resolution"), F.col("_land.color_depth").alias("color_depth"),
        F.col("_land.flash_version").alias("flash_version"),
        F.col("_land.silverlight_version").alias("silverlight_version"),
        F.col("_land.java_enabled").alias("java_enabled"), F.col("_land.cookie_enabled").alias("cookie_enabled"),
        F.col("_land.alexa_toolbar").alias("alexa_toolbar_installed"),
        F.col("_land.os_language").alias("os_language"),
        "country", F.col("region_name").alias("province"), "city", "longitude", "latitude",
        F.col("_first.client_ip").alias("client_ip"),
        F.col("_land.page_url").alias("landing_page_url"),
        F.col("_land.page_original_url").alias("landing_page_original_url"),
        F.col("_land.page_domain").alias("landing_page_hostname"),
        F.col("_land.page_title").alias("landing_page_title"),
        F.col("_second.page_url").alias("second_page_url"),
        F.col("_second.page_original_url").alias("second_page_original_url"),
        F.col("_second.page_domain").alias("second_page_hostname"),
        F.col("_second.page_title").alias("second_page_title"),
        F.col("_exit.page_url").alias("exit_page_url"),
        F.col("_exit.page_original_url").alias("exit_page_original_url"),
        F.col("_exit.page_domain").alias("exit_page_hostname"),
        F.col("_exit.page_title").alias("exit_page_title"),
        (F.coalesce("pv_count", zero) == 1).alias("is_bounced"),
        F.coalesce("pv_count", zero).cast("int").alias("pv_count"),
        F.coalesce("pv_distinct_count", zero).cast("int").alias("pv_distinct_count"),
        (F.coalesce("event_count", zero) + F.coalesce("_active_goals", zero)).cast("int").alias("conversion_count"),
        F.coalesce("event_count", zero).cast("int").alias("event_count"),
        F.coalesce("event_distinct_count", zero).cast("int").alias("event_distinct_count"),
        F.coalesce("target_count", zero).cast("int").alias("target_count"),
        F.coalesce("target_distinct_count", zero).cast("int").alias("target_distinct_count"),
        F.coalesce("mouse_click_count", zero).cast("int").alias("mouse_click_count"),
        F.year("_start").alias("year"), F.month("_start").alias("month"), F.dayofmonth("_start").alias("day"),
    )
    session = stored(session, "session_facts")  # the other tables carry its columns

    def with_session(rows: DataFrame) -> DataFrame:
        return rows.join(session.drop("tracker_version", *VISITOR), "server_session_id")

    hour = F.date_trunc("hour", "server_time")
    order = [*HIT_ORDER, "is_refresh"]  # of equal lines, the first is the one that is no refresh
    pv_pos = positions(pv, ["session_id"], order, hour, {"views": ~F.col("is_refresh")})
    pv_next = next_values(pv_pos, ["session_id"], order, hour, ["server_time"])
    load = hb.groupBy("session_id", "page_view_id").agg(F.max("load_time").alias("loading_duration"))
    ends = base.select("session_id", F.col("_end").alias("_session_end"))
    pageview = pv_next.join(load, ["session_id", "page_view_id"], "left").join(ends, "session_id")
    stay_until = F.coalesce("next_server_time", "_session_end")
    pageview = with_session(pageview.select(
        "tracker_version", "profile_id", "user_id", "page_view_id", "page_url", "page_original_url",
        F.col("page_domain").alias("page_hostname"), "page_title",
        F.col("referrer_url").alias("page_view_referrer_url"),
        F.col("position").alias("access_order"), F.col("next_server_time").isNull().alias("is_exit_page"),
        "is_refresh", F.date_format("server_time", TEXT_TIME).alias("page_view_server_time"),
        F.col("running_views").alias("page_view_depth"),
        F.col("loading_duration").cast("int").alias("loading_duration"),  # null: no heartbeat told it
        (F.unix_timestamp(stay_until) - F.unix_timestamp("server_time")).cast("int").alias("page_duration"),
        "goals", F.col("session_id").alias("server_session_id")))

    mc = add_url_parts(add_url_parts(H.clicks(sess_hits), "click_url", "_click", ["domain"]), "link_url", "_link", ["domain"])
    mouseclick = with_session(mc.select(
        "tracker_version", "profile_id", "user_id", "page_view_id",
        F.col("click_url").alias("click_page_url"), F.col("original_url").alias("click_page_original_url"),
        F.col("_click.domain").alias("click_page_hostname"),
        F.col("page_title").alias("click_page_title"),
        F.date_format("server_time", TEXT_TIME).alias("mouse_click_server_time"),
        "click_x", "click_y", "page_version", F.col("region").alias("region_id"), "snapshot_id",
        F.col("screen_resolution").alias("click_screen_resolution"),
        F.col("_link.domain").alias("link_hostname"), "link_url", "link_text",
        "link_x", "link_y", "link_width", "link_height", "is_link_clicked",
        F.col("session_id").alias("server_session_id")))

    ev_rows = ev.select(
        "tracker_version", "profile_id", "user_id", "page_view_id", "session_id", "server_time",
        F.lit("event").alias("type"), "category", "label", F.col("action").alias("name"),
        F.lit(None).cast("string").alias("conversion_id"), F.col("page_url").alias("conversion_page_url"),
        F.col("page_title").alias("conversion_page_title"), F.col("host_domain").alias("conversion_page_hostname"),
        F.col("event_value").alias("conversion_value"))
    goal_rows = (matches.filter("is_active")
                 .select("tracker_version", "profile_id", "user_id", "page_view_id", "session_id", "server_time",
                         F.lit("target").alias("type"), F.lit(None).cast("string").alias("category"),
                         F.lit(None).cast("string").alias("label"), F.col("goal_name").alias("name"),
                         F.col("rule_id").alias("conversion_id"), F.col("page_url").alias("conversion_page_url"),
                         F.col("page_title").alias("conversion_page_title"),
                         F.col("page_domain").alias("conversion_page_hostname"),
                         F.lit(None).cast("double").alias("conversion_value")))
    conversion = ev_rows.unionByName(goal_rows)
    conversion = with_session(conversion.select(
        "tracker_version", "profile_id", "user_id", "page_view_id", "type", "category", "label", "name",
        "conversion_id", "conversion_page_url", "conversion_page_title", "conversion_page_hostname",
        "conversion_value", F.date_format("server_time", TEXT_TIME).alias("conversion_server_time"),
        F.col("session_id").alias("server_session_id")))

    return {"session": session, "pageview": pageview, "mouseclick": mouseclick,
            "heartbeat": heartbeat_facts(sess_hits), "conversion": conversion}
