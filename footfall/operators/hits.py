"""Tracker logs to typed hits.

A tracker line has ten space-separated fields: date, time, server address, method,
URI stem, query (the payload), port, an unused field, client address and the agent
with '+' for spaces. The payload carries the command (`gscmd`: pv page view, ev event,
mc mouse click, hb heartbeat), the site profile, the visitor and the page-view id,
then per-command keys. Lines are split and decoded once; each hit kind is a projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import field, round_half_up_int, strict_double, strict_int
from footfall.functions.urls import add_payload_params, add_url_parts

COMMANDS = ("pv", "ev", "mc", "hb")
MIN_FIELDS = 10
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _after_first(c: Column, mark: str) -> Column:
    """Text after the first `mark`, null when `mark` is absent."""
    return F.when(F.instr(c, mark) > 0, F.substring(c, F.instr(c, mark) + len(mark), F.length(c)))


def header_flag(line: Column) -> Column:
    return line.startswith("#")


def split_fields(df: DataFrame) -> DataFrame:
    """Non-header rows with their space-separated fields (trailing empty fields dropped)
    and the raw command and site pieces of the payload."""
    d = (df.filter(~header_flag(F.col("line")))
         .withColumn("_fields", F.split(F.rtrim("line"), " ", -1))
         .withColumn("_pieces", F.split(field(F.col("_fields"), 6), "&", 4)))  # the second and third are read
    return (d.withColumn("_cmd_raw", _after_first(F.get("_pieces", 1), "="))
            .withColumn("_site", _after_first(F.get("_pieces", 2), "=")).drop("_pieces"))


def _raw_pieces() -> tuple[Column, Column]:
    site = F.col("_site")
    profile = strict_int(F.coalesce(_after_first(site, "-"), site))
    return F.col("_cmd_raw"), profile


def preparse(tracker_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed pre-parsed rows and rejected short lines.

    `year`, `month`, `day` are the cumulative parts yyyy, yyyyMM and yyyyMMdd of the
    server time, for partitioning.
    """
    f = split_fields(tracker_lines)
    ok = F.size("_fields") >= MIN_FIELDS
    command, profile = _raw_pieces()
    server_time = F.concat_ws(" ", field(F.col("_fields"), 1), field(F.col("_fields"), 2))
    ts = F.try_to_timestamp(server_time, F.lit(TIME_FORMAT))
    rows = f.filter(ok).select(
        server_time.alias("server_time"),
        field(F.col("_fields"), 3).alias("server_ip"),
        field(F.col("_fields"), 4).alias("method"),
        field(F.col("_fields"), 5).alias("uri_stem"),
        field(F.col("_fields"), 6).alias("query_string"),
        strict_int(field(F.col("_fields"), 7)).alias("server_port"),
        field(F.col("_fields"), 9).alias("client_ip"),
        F.translate(field(F.col("_fields"), 10), "+", " ").alias("user_agent"),
        command.alias("command"),
        profile.alias("profile_id"),
        F.year(ts).alias("year"),
        F.date_format(ts, "yyyyMM").cast("int").alias("month"),
        F.date_format(ts, "yyyyMMdd").cast("int").alias("day"),
    )
    rejects = f.filter(~ok).select("log_file", "line")
    return rows, rejects


#: What the common hit columns are read from.
HIT_PARAMS = ("gsver", "gscmd", "gsuid", "pvid")


def decode(tracker_lines: DataFrame, params: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Every non-header row with its routing inputs and, for lines of ten fields or more,
    the decoded payload and the common hit columns.

    The decoded row passes through a one-element array that is exploded. Filters on its
    columns stay above that step; otherwise they would be pushed below the projection that
    builds the parameter map and copy its construction into the predicate.

    Columns: hit_id (unique per line, fixed at the scan), log_file, line, well_formed, server_time, client_ip, user_agent, profile_id,
    tracker_version, command, user_id, page_view_id, params. Decoding is most of the work on a line:
    a job that needs few parameters names them in `params`, and the map holds these and the common ones only.
    `keep` names further columns of the lines to keep.
    """
    f = split_fields(tracker_lines)
    ok = F.size("_fields") >= MIN_FIELDS
    _command, profile = _raw_pieces()
    payload = F.when(ok, field(F.col("_fields"), 6))
    staged = add_payload_params(f.drop("hit_id"), payload, "params", None if params is None else [*HIT_PARAMS, *params]).select(
        F.monotonically_increasing_id().alias("hit_id"),
        *keep, "log_file", "line", ok.alias("well_formed"),
        F.when(ok, F.try_to_timestamp(F.concat_ws(" ", field(F.col("_fields"), 1), field(F.col("_fields"), 2)),
                                      F.lit(TIME_FORMAT))).alias("server_time"),
        F.when(ok, field(F.col("_fields"), 9)).alias("client_ip"),
        F.when(ok, F.replace(field(F.col("_fields"), 10), F.lit("+"), F.lit(" "))).alias("user_agent"),
        F.when(ok, profile).alias("profile_id"),
        "params",
    )
    p = F.col("params")
    row = F.struct(
        "log_file", "line", "well_formed", "server_time", "client_ip", "user_agent", "profile_id",
        F.try_element_at(p, F.lit("gsver")).alias("tracker_version"),
        F.try_element_at(p, F.lit("gscmd")).alias("command"),
        F.try_element_at(p, F.lit("gsuid")).alias("user_id"),
        F.try_element_at(p, F.lit("pvid")).alias("page_view_id"),
        "params",
    )
    return staged.select("hit_id", *keep, F.explode(F.array(row)).alias("_row")).select("hit_id", *keep, "_row.*")


def route(decoded: DataFrame, enabled=COMMANDS, handled=COMMANDS) -> DataFrame:
    """Add `status`: 'malformed' (too few fields), 'not_enabled', 'no_handler' or 'valid'."""
    cmd = F.col("command")
    status = (F.when(~F.col("well_formed"), "malformed")
              .when(cmd.isNull() | ~cmd.isin(*enabled), "not_enabled")
              .when(~cmd.isin(*handled), "no_handler")
              .otherwise("valid"))
    return decoded.withColumn("status", status)


def valid_hits(decoded: DataFrame, command: str | None = None) -> DataFrame:
    """Routed hits with status 'valid', optionally of one command."""
    routed = route(decoded)
    out = routed.filter(F.col("status") == "valid")
    if command:
        out = out.filter(F.col("command") == command)
    return out


def param(name: str) -> Column:
    return F.try_element_at(F.col("params"), F.lit(name))


def flag_param(name: str) -> Column:
    """True only for the exact value '1'; never null."""
    return F.coalesce(param(name) == "1", F.lit(False))


def int_param(name: str, default: int | None = None) -> Column:
    """Integer parameter: `default` when missing, null when present but not an integer."""
    v = param(name)
    parsed = strict_int(v)
    return parsed if default is None else F.when(v.isNull(), F.lit(default)).otherwise(parsed)


HIT_KEYS = ["page_view_id", "user_id", "profile_id", "server_time"]
CARRIED = ("hit_id", "tracker_version", "session_id", "session_start")


def carried(df: DataFrame) -> list[str]:
    """Bookkeeping columns a projection keeps when its input has them."""
    return [c for c in CARRIED if c in df.columns]


def page_views(valid: DataFrame) -> DataFrame:
    """Page-view hits with page and client-feature columns (keeps log_file and line)."""
    pv = add_url_parts(valid.filter(F.col("command") == "pv"), param("gsurl"), "_page", ["domain", "query"])
    return pv.select(
        *HIT_KEYS, *carried(pv), "client_ip", "user_agent", "log_file", "line", "params",
        param("gsurl").alias("page_url"),
        param("gsorurl").alias("page_original_url"),
        param("gstl").alias("page_title"),
        param("gsref").alias("referrer_url"),
        F.col("_page.domain").alias("page_domain"),
        F.col("_page.query").alias("page_query"),
        param("gsbrlang").alias("browser_language"),
        param("gsoslang").alias("os_language"),
        param("gsclr").alias("color_depth"),
        param("gsscr").alias("screen_resolution"),
        param("dvn").alias("device_name"),
        param("dvt").alias("device_type"),
        param("gsflver").alias("flash_version"),
        param("gssil").alias("silverlight_version"),
        flag_param("gsalexaver").alias("alexa_toolbar"),
        flag_param("gsce").alias("cookie_enabled"),
        flag_param("gsje").alias("java_enabled"),
    )


def events(valid: DataFrame) -> DataFrame:
    """Event hits: category, action, label, value (0 when missing), page and host."""
    ev = add_url_parts(valid.filter(F.col("command") == "ev"), param("gsurl"), "_page", ["domain"])
    value = F.when(param("eva").isNull(), F.lit(0.0)).otherwise(strict_double(param("eva")))
    return ev.select(
        *HIT_KEYS, *carried(ev), "log_file", "line",
        param("eca").alias("category"), param("eac").alias("action"), param("ela").alias("label"),
        value.alias("event_value"),
        param("gsurl").alias("page_url"),
        F.coalesce(param("gsorurl"), param("gsourl")).alias("page_original_url"),
        param("gstl").alias("page_title"),
        F.col("_page.domain").alias("host_domain"),
    )


def clamped(number: Column, low: int, high: int) -> Column:
    """The number, or the bound that it is beyond; null stays null."""
    return F.when(number.isNotNull(), F.least(F.greatest(number, F.lit(low)), F.lit(high)))


def clicks(valid: DataFrame) -> DataFrame:
    """Mouse-click hits: click position as given and link geometry clamped to its box."""
    mc = valid.filter(F.col("command") == "mc")
    link_x, link_y = clamped(int_param("lx", 0), -10000, 10000), clamped(int_param("ly", 0), 0, 100000)
    return mc.select(
        *HIT_KEYS, *carried(mc), "log_file", "line",
        param("gsmcurl").alias("click_url"), param("gsorurl").alias("original_url"),
        param("gstl").alias("page_title"), param("gsscr").alias("screen_resolution"),
        param("pageVersion").alias("page_version"), param("lt").alias("link_text"),
        param("lk").alias("link_url"),
        int_param("gssn").alias("snapshot_id"), int_param("gsmcoffsetx").alias("click_x"),
        int_param("gsmcoffsety").alias("click_y"), int_param("re", 0).alias("region"),
        link_x.alias("link_x"), link_y.alias("link_y"),
        int_param("lw", 0).alias("link_width"), int_param("lh", 0).alias("link_height"),
        (param("lk").isNotNull() | param("lt").isNotNull()).alias("is_link_clicked"),
    )


def _rounded_number(name: str) -> Column:
    v = param(name)
    return F.when(v.isNull(), F.lit(0)).otherwise(round_half_up_int(strict_double(v)))


HEARTBEAT_PARAMS = ("plt", "psd")


def heartbeats(valid: DataFrame) -> DataFrame:
    """Heartbeat hits: load time and time on page rounded half up to integers, 0 when missing."""
    hb = valid.filter(F.col("command") == "hb")
    return hb.select(*HIT_KEYS, *carried(hb), "log_file", "line",
                     _rounded_number("plt").alias("load_time"),
                     _rounded_number("psd").alias("time_on_page"))


def outcome_counts(tracker_lines: DataFrame, decoded_routed: DataFrame | None = None) -> DataFrame:
    """Lines per log file and outcome: 'header' or a routing status."""
    headers = (tracker_lines.filter(header_flag(F.col("line")))
               .groupBy("log_file").agg(F.count(F.lit(1)).alias("line_count"))
               .withColumn("outcome", F.lit("header")))
    routed = decoded_routed if decoded_routed is not None else route(decode(tracker_lines))
    body = (routed.groupBy("log_file", F.col("status").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("line_count")))
    return headers.unionByName(body).select("log_file", "outcome", "line_count")
