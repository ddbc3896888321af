"""Edge cases on small rows built here; the values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from footfall.functions.urls import ANY_PIECE, add_payload_params, add_url_parts, form_decode
from footfall.operators import enrich as E
from footfall.operators import hits as H
from footfall.operators import keyed as K
from footfall.operators import recommend as R
from footfall.operators import warehouse as W
from footfall.operators.sessionize import sessionize
from footfall.sources.delimited import day_month_year, parse_aliases, parse_play_lines


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_form_decode_repairs(spark):
    df = one_col(spark, ["x%2520y", "%2520y", "ab%2", "ab%", "100%25", "a+b"])
    got = [r[0] for r in df.select(form_decode(F.col("v"))).collect()]
    assert got == ["x y", "%20y", "ab", None, None, "a b"]


def test_payload_dialect(spark):
    df = one_col(spark, ["a=1&a=2&b=&c=1=2&d=YQ==&e=-&k"])
    m = add_payload_params(df, F.col("v"), "p").select("p").first()[0]
    assert m == {"a": "2", "d": "YQ"}


def test_only_named_payload_parameters(spark):
    df = one_col(spark, ["a=1&a=%32&ab=3&a.b=4&b=5=6&b=&c=7", "ab=1&xa=2", None])
    got = [r[0] for r in add_payload_params(df, F.col("v"), "p", ["a", "a.b", "b"]).select("p").collect()]
    assert got == [{"a": "2", "a.b": "4"}, {}, None]


def test_few_parameters_give_the_same_hits(spark):
    lines = _hit(spark, "gsver=1&gscmd=hb&site=P-1&gsuid=u%2520x&pvid=v&gstl=title&plt=2.5&psd=7")
    whole, few = H.decode(lines).first(), H.decode(lines, H.HEARTBEAT_PARAMS).first()
    assert whole.asDict() | {"params": None} == few.asDict() | {"params": None}
    assert set(whole["params"]) - set(few["params"]) == {"gstl", "site"}
    assert H.heartbeats(H.decode(lines, H.HEARTBEAT_PARAMS)).collect() == H.heartbeats(H.decode(lines)).collect()


def test_long_expressions_are_compiled_in_parts(spark, data_dir):
    from footfall.plans import web
    web.tracker_lines(spark, f"{data_dir}/sf0.001")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_url_parameters_keep_bare_keys(spark):
    queries = ["a&b=&c==", "a=1&&b=2&", "=&==&a=1=2&b==2&=v", "x=1&x=2&x=3=4", ""]
    df = one_col(spark, ["http://h/p?" + q for q in queries])
    got = [r["u"]["params"] for r in add_url_parts(df, "v", "u").select("u").collect()]
    assert got == [{"a": "", "b": "", "c": ""}, {"a": "1", "": "", "b": "2"}, {"": "v"}, {"x": "2"}, {"": ""}]


def test_url_parts(spark):
    df = one_col(spark, ["https://a.example:81/p#f?q=1", "http://h.example/x/./y/../z?w=&n#frag",
                         "no-scheme/path?k=v"])
    rows = add_url_parts(df, "v", "u").select("u").collect()
    a, b, c = (r[0] for r in rows)
    assert (a["scheme"], a["domain"], a["path"], a["fragment"], a["query"]) == ("https", "a.example:81", "/p", "f", "q=1")
    assert a["url_without_query"] == "https://a.example:81/p"
    assert b["path"] == "/x/z" and b["params"] == {"w": "", "n": ""} and b["fragment"] == "frag"
    assert b["path_query_fragment"] == "/x/z?w=&n#frag"
    assert c["scheme"] is None and c["domain"] is None and c["query"] == "k=v"


def _hit(spark, payload, agent="Mozilla/5.0+(Windows+NT+10.0)+Chrome/120.0"):
    line = f"2026-03-01 09:30:00 10.0.0.1 GET /t.gif {payload} 80 - 192.0.2.9 {agent}"
    return spark.createDataFrame([("t00a/20260301.log", line)], "log_file string, line string")


def test_click_geometry_is_clamped(spark):
    lines = _hit(spark, "gsver=1&gscmd=mc&site=P-000007&gsuid=u1&pvid=v1&lx=-20000&ly=-1&gsmcoffsetx=20000&lw=x")
    r = H.clicks(H.valid_hits(H.decode(lines))).first()
    assert (r["link_x"], r["link_y"], r["click_x"], r["link_width"], r["region"]) == (-10000, 0, 20000, None, 0)
    assert r["profile_id"] == 7 and r["is_link_clicked"] is False


@pytest.mark.parametrize("plt,expected", [("2.5", 3), ("-2.5", -2), (None, 0), ("abc", None)])
def test_heartbeat_rounding(spark, plt, expected):
    payload = "gsver=1&gscmd=hb&site=P-1&gsuid=u&pvid=v" + (f"&plt={plt}" if plt else "")
    r = H.heartbeats(H.valid_hits(H.decode(_hit(spark, payload)))).first()
    assert r["load_time"] == expected


def test_routing_statuses(spark):
    rows = [("f.log", "#Fields: x"), ("f.log", "2026-03-01 1 2"),
            ("f.log", "2026-03-01 09:30:00 s GET /t.gif gsver=1&gscmd=zz&site=P-1 80 - c a"),
            ("f.log", "2026-03-01 09:30:00 s GET /t.gif gsver=1&gscmd=pv&site=P-1 80 - c a")]
    df = spark.createDataFrame(rows, "log_file string, line string")
    counts = {r["outcome"]: r["line_count"] for r in H.outcome_counts(df).collect()}
    assert counts == {"header": 1, "malformed": 1, "not_enabled": 1, "valid": 1}
    routed = {r["status"] for r in H.route(H.decode(df), enabled=("pv", "zz"), handled=("pv",)).collect()}
    assert routed == {"malformed", "no_handler", "valid"}


def test_goal_rules_suffix_ignoring_query_and_disabled(spark):
    views = spark.createDataFrame([(1, "https://s.example/a/done?x=1", "v1")], "profile_id int, page_url string, page_view_id string")
    rules = spark.createDataFrame(
        [("r1", 1, "Done", "", "/done", "END_WITH", True, False),
         ("r2", 1, "Off", "", "a/d.ne", "REGEX_MATCH", False, True),
         ("r3", 2, "Other", "", "/", "CONTAINS", False, False)],
        "rule_id string, profile_id int, name string, description string, match_pattern string, "
        "match_type string, ignore_query boolean, is_disabled boolean")
    got = {(r["rule_id"], r["is_active"]) for r in E.goal_matches(E.with_goals(views, rules)).collect()}
    assert got == {("r1", True), ("r2", False)}


def test_search_rule_needs_keyword_key(spark):
    rules = spark.createDataFrame([(1, "seekr", r"search\.seekr\.example", "q")],
                                  "priority int, engine string, pattern string, keyword_key string")
    views = one_col(spark, ["https://search.seekr.example/s?q=", "https://search.seekr.example/s?z=1"], "referrer_url")
    got = [(r["search_engine"], r["keyword"]) for r in E.with_referrer(views, rules).collect()]
    assert got == [("seekr", None), (None, None)]


def test_sessions_split_at_exactly_the_gap(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    times = [t0, t0 + dt.timedelta(seconds=29), t0 + dt.timedelta(seconds=59), t0 + dt.timedelta(seconds=89)]
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], "ip string, event_time timestamp, o int")
    s = sessionize(df, ["ip"], "event_time", 30, order=["o"], bucket_seconds=60)
    starts = [r["session_start"] for r in s.orderBy("o").collect()]
    assert starts == [t0, t0, times[2], times[3]]


def test_late_event_bridges_into_one_session(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    times = [t0, t0 + dt.timedelta(seconds=50), t0 + dt.timedelta(seconds=25)]
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], "ip string, event_time timestamp, o int")
    s = sessionize(df, ["ip"], "event_time", 30, order=["o"], bucket_seconds=60)
    assert s.select("session_id").distinct().count() == 1


def test_sessions_stitch_across_many_buckets(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("a", t0 + dt.timedelta(seconds=20 * i), i) for i in range(40)]
    df = spark.createDataFrame(rows, "ip string, event_time timestamp, o int")
    s = sessionize(df, ["ip"], "event_time", 30, order=["o"], bucket_seconds=60)
    assert s.select("session_id").distinct().count() == 1
    assert s.select(F.min("session_start")).first()[0] == t0


def test_forced_entrance_starts_a_session(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    df = spark.createDataFrame([("u", t0, 0, False), ("u", t0 + dt.timedelta(seconds=5), 1, True)],
                               "u string, t timestamp, o int, f boolean")
    s = sessionize(df, ["u"], "t", 1800, order=["o"], force_new=F.col("f"))
    assert s.select("session_id").distinct().count() == 2


def test_cell_upsert_keeps_stored_cells(spark):
    table = spark.createDataFrame([(1, 1, 2)], "k int, a int, b int").withColumn("ts", F.lit(0))
    puts = spark.createDataFrame([(1, 5, None, 1)], "k int, a int, b int, ts int")
    assert K.bulk_put(table, puts, "k", "ts", []).select("k", "a", "b").first() == (1, 5, 2)
    merged = W.merge_dimension(table.select("k", "a", "b"), puts.select("k", "a", "b"), ["k"])
    assert merged.first() == (1, 5, None)


def test_latest_rating_tie_goes_to_greater_id(spark):
    t = dt.datetime(2026, 1, 1)
    hist = spark.createDataFrame([(1, 9, 3, 4, t), (2, 9, 3, 2, t)],
                                 "rating_id bigint, viewer_id bigint, film_id int, rating int, rated_at timestamp")
    assert W.latest_ratings(hist).first()["rating_id"] == 2


def test_one_digit_day_dates(spark):
    got = [r[0] for r in one_col(spark, ["4-Feb-1971", "", "31-feb-2000", "04-FEB-1971"]).select(
        day_month_year(F.col("v"))).collect()]
    assert got == [dt.date(1971, 2, 4), None, None, dt.date(1971, 2, 4)]


def test_aliases_replace_one_hop(spark):
    aliases = parse_aliases(spark.createDataFrame([(1, "1\t2"), (2, "2\t3"), (3, "\t4")], "line_no int, line string"))
    plays = parse_play_lines(one_col(spark, ["7 1 5", "7 2 1", "bad line"], "line"))
    got = sorted((r["artist_id"], r["play_count"]) for r in R.canonical_plays(plays, aliases).collect())
    assert got == [(2, 5), (3, 1)]


def test_mean_auc_counts_ties_as_wrong(spark):
    pos = spark.createDataFrame([(1, 0.9), (1, 0.5)], "user_id int, score double")
    neg = spark.createDataFrame([(1, 0.5), (1, 0.1), (2, 0.3)], "user_id int, score double")
    r = R.mean_auc(pos, neg).first()
    assert r["mean_auc"] == pytest.approx(0.75) and r["users"] == 1


def test_mean_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    pos = [(u, float(rnd.randint(0, 5))) for u in range(5) for _ in range(rnd.randint(1, 6))]
    neg = [(u, float(rnd.randint(0, 5))) for u in range(5) for _ in range(rnd.randint(1, 6))]
    want = []
    for u in range(5):
        p = [s for x, s in pos if x == u]
        n = [s for x, s in neg if x == u]
        want.append(sum(a > b for a in p for b in n) / (len(p) * len(n)))
    got = R.mean_auc(spark.createDataFrame(pos, "user_id int, score double"),
                     spark.createDataFrame(neg, "user_id int, score double")).first()["mean_auc"]
    assert got == pytest.approx(sum(want) / len(want))


def test_negative_sampling_laws(spark):
    pos = spark.createDataFrame([(u, a) for u in range(20) for a in range(u % 7 + 1)], "user_id long, artist_id int")
    cat = spark.createDataFrame([(a,) for a in range(10)], "artist_id int")
    a = R.sample_negatives(pos, cat, 3)
    assert a.join(pos, ["user_id", "artist_id"], "left_semi").count() == 0
    quota = {r[0]: r[1] for r in pos.groupBy("user_id").count().collect()}
    for r in a.groupBy("user_id").count().collect():
        assert r[1] <= quota[r[0]]
    assert sorted(a.collect()) == sorted(R.sample_negatives(pos, cat, 3).collect())


def test_split_is_repeatable_and_close_to_weight(spark):
    df = spark.range(5000).withColumnRenamed("id", "rating_id")
    a = R.split_sets(df, ["rating_id"], 0.2, 11)
    b = R.split_sets(df.repartition(7), ["rating_id"], 0.2, 11)
    share = a.filter("set = 'test'").count() / 5000
    assert abs(share - 0.2) <= 0.01
    assert sorted(a.collect()) == sorted(b.collect())


def test_streamed_session_state_equals_batch(spark, tmp_path_factory):
    """Events made up for the test, streamed in two files, then flushed by a far-future event."""
    from footfall.operators import live as L
    from footfall.streaming.live_sessions import closed_sessions_stream, track_sessions
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    offs = [0, 4, 12, 29, 59, 61, 95, 130, 131, 200]
    rows = [("a" if i % 3 else "b", t0 + dt.timedelta(seconds=s)) for i, s in enumerate(offs)]
    src = str(tmp_path_factory.mktemp("events"))
    schema = "ip string, event_time timestamp"
    spark.createDataFrame(rows[:5], schema).coalesce(1).write.parquet(f"{src}/p1")
    spark.createDataFrame(rows[5:], schema).coalesce(1).write.parquet(f"{src}/p2")
    spark.createDataFrame([("z", t0 + dt.timedelta(days=1))], schema).coalesce(1).write.parquet(f"{src}/p3")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    out = str(tmp_path_factory.mktemp("out"))
    q = track_sessions(stream, lateness_seconds=0).writeStream.format("parquet") \
        .option("path", f"{out}/state").option("checkpointLocation", f"{out}/cp1").trigger(availableNow=True).start()
    q.awaitTermination()
    q = closed_sessions_stream(stream, lateness_seconds=0).writeStream.format("parquet") \
        .option("path", f"{out}/closed").option("checkpointLocation", f"{out}/cp2").trigger(availableNow=True).start()
    q.awaitTermination()
    batch_events = spark.createDataFrame(rows, schema).withColumn("topic", F.lit("t")) \
        .withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.monotonically_increasing_id())
    sessioned = L.sessionized_events(batch_events, 30)
    want = sorted(L.session_state_by_tick(sessioned, 10).collect())
    got = sorted(spark.read.parquet(f"{out}/state").filter("ip != 'z'").collect())
    assert got == want
    want_closed = sorted(L.closed_sessions(sessioned).select("ip", "session_start", "session_end", "event_count").collect())
    got_closed = sorted(spark.read.parquet(f"{out}/closed").filter("ip != 'z'").collect())
    assert got_closed == want_closed


def test_keyed_changes_do_not_depend_on_batching(spark):
    """Puts and deletes made up for the test, applied in two different batchings and orders."""
    from footfall.streaming.keyed_changes import current_rows, merge_changes
    schema = "k int, a string, b int, seq int, op string"
    changes = [(1, "x", 1, 1, "put"), (1, None, 2, 2, "put"), (2, "y", None, 1, "put"),
               (2, None, None, 3, "delete"), (2, "z", None, 4, "put"), (3, "w", 5, 2, "put"),
               (3, "v", 6, 2, "put")]

    def apply(batches):
        state = None
        for rows in batches:
            df = spark.createDataFrame(rows, schema)
            merged = merge_changes(state, df, "k", ["a", "b"], "seq", ["a", "b"]).drop("bucket")
            if state is not None:
                merged = merged.unionByName(state.join(merged.select("k"), "k", "left_anti"))
            state = merged.checkpoint()
        return sorted(current_rows(state, "k", ["a", "b"]).collect())

    one = apply([changes])
    two = apply([changes[4:], changes[:2], changes[2:4]])
    assert one == two
    assert [tuple(r) for r in one] == [(1, "x", 2), (2, "z", None), (3, "w", 5)]


def test_sessions_do_not_depend_on_bucket_length(spark, data_dir):
    from footfall.operators import live as L
    records = spark.read.parquet(f"{data_dir}/sf0.01/access_records.parquet")
    events = L.drop_late(L.access_events(records), 1200)
    small = sessionize(events, ["ip"], "event_time", 30, order=L.RECORD_ORDER, bucket_seconds=60)
    large = sessionize(events, ["ip"], "event_time", 30, order=L.RECORD_ORDER, bucket_seconds=86400)
    cols = ["topic", "kafka_partition", "kafka_offset", "session_start", "session_id"]
    assert sorted(small.select(*cols).collect()) == sorted(large.select(*cols).collect())


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "rating_id bigint, viewer_id bigint, film_id int, rating int, rated_at timestamp")


def test_rising_films_baselines(spark):
    d = dt.datetime
    hist = _ratings(spark, [(1, 1, 5, 5, d(2026, 3, 1)), (2, 1, 5, 3, d(2026, 3, 17)), (3, 2, 5, 4, d(2026, 3, 24)),
                            (4, 3, 6, 2, d(2026, 3, 25))])
    every = {r["film_id"]: (r["week_max"], r["baseline_max"]) for r in W.rising_films(hist, "2026-03-25").collect()}
    prev = {r["film_id"]: (r["week_max"], r["baseline_max"]) for r in
            W.rising_films(hist, "2026-03-25", "previous").collect()}
    assert every == {6: (2, 0)}
    assert prev == {5: (4, 3), 6: (2, 0)}


def test_audience_share_is_null_without_audience(spark):
    fact = W.latest_ratings(_ratings(spark, [(1, 1, 5, 2, dt.datetime(2026, 3, 1))]))
    titled = spark.createDataFrame([(5,)], "film_id int")
    viewers = spark.createDataFrame([(1, "F", 25)], "viewer_id bigint, gender string, age int")
    r = W.audience_share(fact, titled, viewers).first()
    assert (r["audience"], r["segment"], r["share"]) == (0, 0, None)


def test_rerating_window_is_inclusive(spark):
    d = dt.datetime
    hist = _ratings(spark, [(1, 1, 5, 2, d(2025, 12, 28, 0, 0)), (2, 1, 5, 3, d(2026, 3, 28, 23, 59)),
                            (3, 2, 6, 2, d(2025, 12, 27, 23, 59)), (4, 2, 6, 3, d(2026, 1, 5))])
    viewers = spark.createDataFrame([(1,), (2,), (3,)], "viewer_id bigint")
    r = W.rerating_share(hist, viewers, "2026-03-28").first()
    assert (r["rerating_viewers"], r["all_viewers"], r["share"]) == (1, 3, 0.33)


def test_first_device_rule_that_says_something_wins(spark):
    """Rules made up for the test; each says something about some of the attributes."""
    rules = spark.createDataFrame([(3, "Chrome/([0-9]+)", "Chrome", None, None), (1, "Edg/([0-9]+)", "Edge", None, None),
                                   (2, "Pixel|iPhone", None, "Phones", True), (4, "iPhone|Windows", "Other", "Later", False)],
                                  "priority long, pattern string, browser string, brand string, is_mobile boolean")
    df = one_col(spark, ["Windows Chrome/124.0 Edg/123.0", "Pixel Chrome/9.1", "iPhone", "", "unknown"], "user_agent")
    got = [tuple(r)[1:] for r in E.with_device(df, rules).collect()]
    assert got == [("Edge", "Edge 123", "Later", False), ("Chrome", "Chrome 9", "Phones", True),
                   ("Other", "Other", "Phones", True), (None, None, None, False), (None, None, None, False)]
    assert [r.is_mobile for r in E.with_device(df, rules.limit(0)).collect()] == [False] * 5


def test_clicks_beside_integers_have_no_place(spark):
    from footfall.operators import hits as H
    lines = [f"2026-03-02 01:02:03 192.0.2.1 GET /t.gif gsver=1&gscmd=mc&site=P-7&gsuid=u&pvid=v&{p} 80 - 192.0.2.2 agent"
             for p in ("lx=abc&ly=12.5", "lx=-99999&ly=-5", "lx=20000&ly=7", "re=1")]
    df = spark.createDataFrame([("a/20260302.log", x) for x in lines], "log_file string, line string")
    got = H.clicks(H.valid_hits(H.decode(df))).select("link_x", "link_y").collect()
    assert [tuple(r) for r in got] == [(None, None), (-10000, 0), (10000, 7), (0, 0)]


def test_page_views_split_no_url_parameters(spark):
    """Page views hold domain and query of their page; its parameters, the costly part, are not split for that."""
    line = "2026-03-02 09:30:00 10.0.0.1 GET /t.gif gsver=1&gscmd=pv&site=P-000007&gsuid=u1&pvid=v1&gsurl=http%3A%2F%2Fa.test%2Fp%3Fq%3D1&gsref=&& 80 - 192.0.2.9 A+B  "
    views = H.page_views(H.valid_hits(H.decode(spark.createDataFrame([("a.log", line)], "log_file string, line string"))))
    assert ANY_PIECE not in views._jdf.queryExecution().optimizedPlan().toString()
    row = views.first()
    assert (row["page_domain"], row["page_query"], row["referrer_url"], row["user_agent"]) == ("a.test", "q=1", None, "A B")


def test_payload_pieces_with_and_without_values(spark):
    df = spark.createDataFrame([("a=1&a=&b=2==&c=3=4&=5&d&&",), ("a=&b",), ("",), (None,)], "q string")
    got = [r["p"] for r in add_payload_params(df, df["q"], "p").collect()]
    assert got == [{"a": "1", "b": "2", "": "5"}, {}, {}, None]
