"""Page-view enrichment: campaigns, search engines, traffic source, goals, geography,
platform, calendar, forced entrances and refreshes.

Rule tables (search engines, goals, IP ranges) are fixed-size configuration data.
Search rules are compiled into one ordered `CASE` expression with literal patterns, so
each regex is compiled once per task; goal rules join on the profile id; IP ranges
join on a 65,536-address bucket so the range lookup is a hash join, not a nested loop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import sunday_week, weekday_name
from footfall.functions.ip import ipv4_number
from footfall.functions.text import blank_to_null, is_blank, strict_double, strict_long
from footfall.functions.urls import add_url_parts

# utm query keys of a page URL and the campaign columns they fill.
CAMPAIGN_KEYS = [
    ("ad_campaign", "utm_campaign"),
    ("ad_medium", "utm_medium"),
    ("ad_content", "utm_content"),
    ("ad_channel", "utm_channel"),
    ("ad_keywords", "utm_term"),
    ("ad_source", "utm_source"),
    ("ad_group", "utm_adgroup"),
]
CAMPAIGN_COLUMNS = [c for c, _ in CAMPAIGN_KEYS]
GOALS = "array<struct<rule_id:string,name:string,is_active:boolean>>"


def with_campaign(views: DataFrame, url: str = "page_url") -> DataFrame:
    """utm campaign fields of the page URL (blank -> null) and `is_paid` when any is present."""
    may_be = reduce(or_, [F.col(url).contains(key) for _, key in CAMPAIGN_KEYS])  # few URLs name a campaign
    out = add_url_parts(views, F.when(may_be, F.col(url)), "_campaign_url", ["params"])
    params = F.col("_campaign_url.params")
    for name, key in CAMPAIGN_KEYS:
        out = out.withColumn(name, blank_to_null(F.try_element_at(params, F.lit(key))))
    paid = F.lit(False)
    for name in CAMPAIGN_COLUMNS:
        paid = paid | F.col(name).isNotNull()
    return out.withColumn("is_paid", paid).drop("_campaign_url")


def search_engine_expr(ref: Column, rules: DataFrame) -> Column:
    """`engine` and `keyword` as one struct, from the first matching rule by priority, given the referrer's URL parts.

    A rule matches when its pattern is found in the referrer without its query and,
    if it names a keyword key, that key is present in the referrer's query (even blank).
    """
    target = ref["url_without_query"]
    params = ref["params"]
    found = None
    for r in rules.orderBy("priority").collect():  # a fixed table of some twenty rules
        cond = target.rlike(r["pattern"])
        if r["keyword_key"] is not None:
            cond = cond & F.map_contains_key(params, F.lit(r["keyword_key"]))
            kw = blank_to_null(F.try_element_at(params, F.lit(r["keyword_key"])))
        else:
            kw = F.lit(None).cast("string")
        hit = F.struct(F.lit(r["engine"]).alias("engine"), kw.alias("keyword"))
        found = F.when(cond, hit) if found is None else found.when(cond, hit)
    return F.lit(None).cast("struct<engine:string,keyword:string>") if found is None else found


def with_referrer(views: DataFrame, search_rules: DataFrame, referrer: str = "referrer_url") -> DataFrame:
    """Referrer domain and query, and the search engine and keyword of the first matching rule."""
    d = add_url_parts(views, referrer, "_ref", ["domain", "query", "url_without_query", "params"])
    return (d.withColumn("referrer_domain", F.col("_ref.domain"))
            .withColumn("referrer_query", F.col("_ref.query"))
            .withColumn("_found", search_engine_expr(F.col("_ref"), search_rules))
            .withColumn("search_engine", F.col("_found.engine"))
            .withColumn("keyword", F.col("_found.keyword"))
            .drop("_ref", "_found"))


def with_traffic_source(views: DataFrame) -> DataFrame:
    """Channel = utm channel, else engine, else referrer domain; type from engine, paid flag and referrer."""
    engine = F.col("search_engine")
    source = (F.when(engine.isNotNull() & F.col("is_paid"), "paid search")
              .when(engine.isNotNull(), "organic search")
              .when(~is_blank(F.col("referrer_domain")), "referral")
              .otherwise("direct"))
    return (views.withColumn("source_type", source)
            .withColumn("channel_name", F.coalesce("ad_channel", "search_engine", "referrer_domain")))


def flag_forced_entrance(views: DataFrame) -> DataFrame:
    """Paid traffic whose referrer domain differs from the page domain (nulls compare equal)."""
    same = F.col("referrer_domain").eqNullSafe(F.col("page_domain"))
    return views.withColumn("is_forced_entrance", F.col("is_paid") & ~same)


def with_goals(views: DataFrame, goal_rules: DataFrame) -> DataFrame:
    """Add `goals`: each rule of the view's profile that its URL matches, as (rule_id, name, is_active).

    The rules are a fixed table of some ninety rows. They become one expression with literal
    patterns, so views are neither joined nor shuffled. Matching is case-sensitive.
    """
    url = F.col("page_url")
    by_profile: dict[int, list[Column]] = {}
    for r in goal_rules.filter("profile_id IS NOT NULL AND match_pattern IS NOT NULL").orderBy("profile_id", "rule_id").collect():
        text = F.substring_index(url, "?", 1) if r["ignore_query"] else url
        tests = {"REGEX_MATCH": text.rlike, "START_WITH": text.startswith, "END_WITH": text.endswith, "CONTAINS": text.contains}
        if r["match_type"] in tests:
            active = None if r["is_disabled"] is None else not r["is_disabled"]
            goal = F.struct(F.lit(r["rule_id"]).alias("rule_id"), F.lit(r["name"]).alias("name"), F.lit(active).alias("is_active"))
            by_profile.setdefault(r["profile_id"], []).append(F.when(tests[r["match_type"]](r["match_pattern"]), goal))
    goals = F.array().cast(GOALS)
    for profile, own in by_profile.items():
        goals = F.when(F.col("profile_id") == profile, F.array_compact(F.array(*own)).cast(GOALS)).otherwise(goals)
    return views.withColumn("goals", goals)


def goal_matches(views: DataFrame) -> DataFrame:
    """One row per (view, matching goal rule), from the lists of `with_goals`."""
    return views.select("*", F.inline("goals").alias("rule_id", "goal_name", "is_active")).drop("goals")


def with_calendar(hits: DataFrame, ts: str = "server_time") -> DataFrame:
    """Hour, weekday name (Sunday first), month 1-12 and Sunday-based week number."""
    t = F.col(ts)
    return (hits.withColumn("hour_of_day", F.hour(t))
            .withColumn("day_of_week", weekday_name(t))
            .withColumn("month_of_year", F.month(t))
            .withColumn("week_of_year", sunday_week(t)))


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                      bucket: Column, null_keys: bool = True) -> DataFrame:
    """Add `prev_<v>` for each value column: its value on the preceding row of the key in `order`.

    Rows are windowed per (key, bucket) so one hot key is spread over its buckets; the
    first row of a bucket takes the last row of the key's previous non-empty bucket from
    a small per-bucket summary. Adds `has_prev`. Say so if keys and bucket are never null:
    the rows are then shuffled only once.
    """
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    packed = F.struct(*[F.col(v) for v in values])
    d = d.withColumn("_prev", F.lag(packed).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = (d.groupBy(*keys, "_bucket")
               .agg(F.max_by(packed, order_struct).alias("_last")))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_carry", F.lag("_last").over(ws)).drop("_last")
    on = [*keys, "_bucket"]
    joined = _null_safe_join(d, summary, on) if null_keys else d.join(summary, on)
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    for v in values:
        out = out.withColumn(f"prev_{v}", F.col(f"_p.{v}"))
    return (out.withColumn("has_prev", F.col("_p").isNotNull())
            .drop("_p", "_prev", "_first", "_carry", "_bucket"))


def _null_safe_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left join on columns that may be null, treating nulls as equal."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def flag_refreshes(views: DataFrame, keys=("profile_id", "user_id"),
                   order=("server_time", "page_view_id", "line"), null_keys: bool = True) -> DataFrame:
    """A view is a refresh when its URL and referrer equal the preceding view's of the same visitor."""
    d = previous_in_order(views, list(keys), list(order), ["page_url", "referrer_url"],
                          F.date_trunc("hour", "server_time"), null_keys)
    refresh = (F.col("has_prev") & F.col("prev_page_url").eqNullSafe(F.col("page_url"))
               & F.col("prev_referrer_url").eqNullSafe(F.col("referrer_url")))
    return d.withColumn("is_refresh", refresh).drop("prev_page_url", "prev_referrer_url", "has_prev")


# ---------------------------------------------------------------- geography

def _csv_fields(lines: DataFrame) -> DataFrame:
    return (lines.filter(~F.col("line").startswith("#"))
            .withColumn("_f", F.split(F.regexp_replace("line", '"', ""), ",", -1)))


def geo_dimension(geo_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranges, rejects) from the block, location and region CSV lines.

    Blocks need three integers with start <= end; blocks that share any address with
    another kept block are rejected too. Overlaps are found by ordering blocks by start:
    a block overlaps an earlier one when its start is at most the running maximum end
    before it, and a later one when the next block starts at or before its end.
    """
    blocks = _csv_fields(geo_files.filter(F.col("file") == "blocks"))
    parsed = blocks.select(
        "line_no", "line",
        F.when(F.size("_f") == 3, strict_long(F.get("_f", 0))).alias("start_ip"),
        F.when(F.size("_f") == 3, strict_long(F.get("_f", 1))).alias("end_ip"),
        F.when(F.size("_f") == 3, strict_long(F.get("_f", 2))).alias("location_id"))
    good = (F.col("start_ip").isNotNull() & F.col("end_ip").isNotNull() & F.col("location_id").isNotNull()
            & (F.col("start_ip") <= F.col("end_ip")))
    kept = parsed.filter(good)
    w = Window.orderBy("start_ip", "end_ip", "line_no")
    flagged = (kept.withColumn("_max_end_before", F.max("end_ip").over(w.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_next_start", F.lead("start_ip").over(w))
               .withColumn("_overlaps", F.coalesce(F.col("start_ip") <= F.col("_max_end_before"), F.lit(False))
                           | F.coalesce(F.col("_next_start") <= F.col("end_ip"), F.lit(False))))
    rejects = (parsed.filter(~good).select("line_no", "line", F.lit("malformed").alias("reason"))
               .unionByName(flagged.filter("_overlaps").select("line_no", "line", F.lit("overlap").alias("reason"))))
    ranges = flagged.filter(~F.col("_overlaps")).select("start_ip", "end_ip", "location_id")

    loc_cols = ["country", "region_code", "city", "postal_code", "latitude", "longitude"]
    locs = _csv_fields(geo_files.filter(F.col("file") == "locations")).select(
        "line_no", strict_long(F.get("_f", 0)).alias("location_id"),
        blank_empty(F.get("_f", 1)).alias("country"), blank_empty(F.get("_f", 2)).alias("region_code"),
        blank_empty(F.get("_f", 3)).alias("city"), blank_empty(F.get("_f", 4)).alias("postal_code"),
        strict_double(F.get("_f", 5)).alias("latitude"), strict_double(F.get("_f", 6)).alias("longitude"),
    ).filter(F.col("location_id").isNotNull())
    locs = (locs.groupBy("location_id").agg(F.min_by(F.struct(*loc_cols), "line_no").alias("_l"))
            .select("location_id", *[F.col(f"_l.{c}").alias(c) for c in loc_cols]))
    regions = _csv_fields(geo_files.filter(F.col("file") == "regions")).select(
        "line_no", blank_empty(F.get("_f", 0)).alias("country"), blank_empty(F.get("_f", 1)).alias("region_code"),
        blank_empty(F.get("_f", 2)).alias("region_name"),
    ).filter(F.col("country").isNotNull() & F.col("region_code").isNotNull())
    regions = regions.groupBy("country", "region_code").agg(F.min_by("region_name", "line_no").alias("region_name"))
    dim = (ranges.join(locs, "location_id", "left")
           .join(regions, ["country", "region_code"], "left")
           .select("start_ip", "end_ip", "location_id", "country", "region_code", "region_name",
                   "city", "postal_code", "latitude", "longitude"))
    return dim, rejects


def blank_empty(c: Column) -> Column:
    return F.when(c != "", c)


BUCKET_BITS = 16


def with_geo(hits: DataFrame, ranges: DataFrame, ip: str = "client_ip") -> DataFrame:
    """Geography of each address by the range holding it (both ends inclusive); none -> nulls.

    Each range is listed under every 65,536-address bucket it spans, at most the number
    of ranges plus 65,536 rows for disjoint ranges, so the lookup is an equi-join on the
    bucket plus a BETWEEN filter.
    """
    bucketed = ranges.select(
        F.explode(F.sequence(F.shiftright("start_ip", BUCKET_BITS), F.shiftright("end_ip", BUCKET_BITS))).alias("_b"),
        "start_ip", "end_ip", "country", "region_name", "city", "postal_code", "latitude", "longitude")
    h = hits.withColumn("ip_number", ipv4_number(F.col(ip))).withColumn("_b", F.shiftright("ip_number", BUCKET_BITS))
    cond = ((h["_b"] == bucketed["_b"]) & (h["ip_number"] >= bucketed["start_ip"])
            & (h["ip_number"] <= bucketed["end_ip"]))
    return (h.join(bucketed, cond, "left")
            .drop(bucketed["_b"]).drop(h["_b"]).drop("start_ip", "end_ip"))


# ---------------------------------------------------------------- devices

def with_device(hits: DataFrame, rules: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Browser family and detail (with its version), device brand and mobile flag of each agent.

    Each comes from the matching rule of the lowest priority that says something about it; a
    rule's first group, if any, is the browser's version. Agents without a match are not mobile.
    """
    a = F.when(~is_blank(F.col(agent)), F.col(agent))
    own = rules.orderBy("priority").collect()  # a fixed table of some fifteen rules

    def first(column: str, value: Callable[[Row], Column]) -> Column:
        said = [F.when(a.rlike(r["pattern"]), value(r)) for r in own if r[column] is not None]
        return F.coalesce(*said) if said else F.lit(None)

    def detail(r: Row) -> Column:
        # The added empty group is the first one of a pattern that has none.
        version = F.regexp_extract(a, r["pattern"] + "()", 1)
        return F.concat(F.lit(r["browser"]), F.when(version != "", F.concat(F.lit(" "), version)).otherwise(""))

    return (hits.withColumn("browser_brief", first("browser", lambda r: F.lit(r["browser"])).cast("string"))
            .withColumn("browser_detail", first("browser", detail).cast("string"))
            .withColumn("device_brand", first("brand", lambda r: F.lit(r["brand"])).cast("string"))
            .withColumn("is_mobile", F.coalesce(first("is_mobile", lambda r: F.lit(r["is_mobile"])), F.lit(False))))
