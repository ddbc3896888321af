"""The five daily fact tables reconcile with each other and with the sessionized hits."""

from pyspark.sql import functions as F

from footfall.plans import web


def test_fact_counts_reconcile(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    facts = web.web_facts(spark, base)
    session, pageview = facts["session"], facts["pageview"]
    click, heartbeat, conversion = facts["mouseclick"], facts["heartbeat"], facts["conversion"]
    hits = web.sessionize_hits(spark, base)

    sessions = hits.select("session_id").distinct().count()
    assert session.count() == sessions
    assert session.select("server_session_id").distinct().count() == sessions

    totals = session.agg(F.sum("pv_count"), F.sum("mouse_click_count"), F.sum("event_count"),
                         F.sum(F.col("is_bounced").cast("int")), F.sum("target_count")).first()
    assert totals[0] == pageview.count()
    assert totals[1] == click.count()
    assert totals[2] == conversion.filter("type = 'event'").count()
    assert totals[3] == session.filter("pv_count = 1").count()
    assert heartbeat.count() == hits.filter("command = 'hb'").count()

    # One exit page per session with views; access order runs 1..n within a session.
    per_session = pageview.groupBy("server_session_id").agg(
        F.count("*").alias("n"), F.max("access_order").alias("m"), F.min("access_order").alias("lo"),
        F.sum(F.col("is_exit_page").cast("int")).alias("exits"))
    assert per_session.filter("n != m OR lo != 1 OR exits != 1").count() == 0
    # Depth counts non-refresh views so far, never more than the access order.
    assert pageview.filter("page_view_depth > access_order").count() == 0
    # Sessions never span a gap of 30 minutes or more.
    from pyspark.sql import Window
    w = Window.partitionBy("session_id").orderBy("server_time")
    stepped = hits.withColumn("d", F.unix_timestamp("server_time") - F.unix_timestamp(F.lag("server_time").over(w)))
    assert stepped.filter("d >= 1800").count() == 0


def test_daily_visit_numbering_equals_one_pass(spark, data_dir):
    from footfall.operators import web_sessions as S
    base = f"{data_dir}/sf0.01"
    sessions = S.session_keys(web.sessionized(spark, base)).checkpoint()
    one_pass = S.visit_history(sessions)
    visitors = spark.createDataFrame([], S.VISITORS)
    bounds = ["2026-03-01", "2026-03-08", "2026-03-15", "2026-03-22", "2026-04-30"]
    daily = []
    for run, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = sessions.filter((F.col("session_start") >= lo) & (F.col("session_start") < hi))
        out, visitors = S.carry_visits(part, visitors, run)
        visitors, out = visitors.checkpoint(), sorted(out.collect())
        again, unchanged = S.carry_visits(part, visitors, run)
        assert sorted(again.collect()) == out
        assert sorted(unchanged.collect(), key=str) == sorted(visitors.collect(), key=str)
        daily += out
    assert sorted(daily) == sorted(one_pass.select("profile_id", "user_id", "session_id", "session_start", "user_visit_number",
                                                   "is_new_visitor", "days_since_last_visit").collect())


def test_a_repeated_forced_entrance_starts_two_sessions(spark):
    from footfall.operators.sessionize import sessionize
    rows = [("u", "2026-03-02 10:00:00", "v", True)] * 2 + [("u", "2026-03-02 10:01:00", "w", False)]
    df = spark.createDataFrame(rows, "u string, t string, o string, f boolean").withColumn("t", F.to_timestamp("t"))
    ids = [r.session_id for r in sessionize(df, ["u"], "t", 1800, ["o"], F.col("f")).orderBy("t").collect()]
    assert len(set(ids)) == 2 and ids[2] in ids[:2]


def test_publishing_a_day_again_and_an_empty_one(spark, tmp_path):
    from footfall.sources.staging import publish_day
    rows = spark.createDataFrame([(1, 2026, 3, 1), (2, 2026, 3, 2)], "n int, year int, month int, day int")

    def held():
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/t").select("n", "day").collect()))

    first, second = ({"year": 2026, "month": 3, "day": d} for d in (1, 2))
    for day in (first, second, second):
        publish_day(rows, f"{tmp_path}/t", day)
    assert held() == [(1, 1), (2, 2)]
    publish_day(rows.limit(0), f"{tmp_path}/t", second)
    assert held() == [(1, 1)]


def test_published_rows_per_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = {r.table_name: r for r in web.publish_day(spark, base).collect()}
    assert rows.keys() == {"session", "pageview", "mouseclick", "heartbeat", "conversion"}
    hits = web.sessionize_hits(spark, base)
    newest = hits.agg(F.max(F.to_date("server_time"))).first()[0]
    own = hits.filter(F.to_date("session_start") == F.date_sub(F.lit(newest), 1))
    counts = {r.command: r["count"] for r in own.groupBy("command").count().collect()}
    assert [rows[t].row_count for t in ("pageview", "mouseclick", "heartbeat")] == [counts.get(c, 0) for c in ("pv", "mc", "hb")]
    assert rows["session"].row_count == own.select("session_id").distinct().count()


def test_ranks_order_hits_as_their_lines_do(spark):
    from footfall.operators.sessionize import sessionize, time_bucket
    rows = [("u", "2026-03-02 10:00:00", line) for line in ("b", "a", "b", "c")] + [("u", "2026-03-02 11:00:00", "a")]
    df = spark.createDataFrame(rows, "u string, t string, o string").withColumn("t", F.to_timestamp("t")).withColumn("hour", time_bucket("t"))
    found = sessionize(df, ["u"], "t", 7200, ["o"], bucket="hour", rank="r").orderBy("t", "r").collect()
    assert [(r.o, r.r) for r in found] == [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("a", 1)]
    assert {r.session_id for r in found} == {r.session_id for r in sessionize(df, ["u"], "t", 7200, ["o"]).collect()}


def test_finding_sessions_shuffles_only_summaries_of_hours(spark, data_dir):
    plan = web.sessionized(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("Exchange hashpartitioning") <= 2


def test_of_equal_views_the_first_is_no_refresh(spark, data_dir, tmp_path):
    for name in ("search_rules", "goal_rules", "geo_files", "device_rules"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    line = ("2026-03-02 10:00:00 10.8.0.10 GET /t.gif gsver=3.1&gscmd=pv&site=P-000001&gsuid=made-up&pvid=1"
            "&gsurl=http%3A%2F%2Fmade-up.example%2F 80 - 192.0.2.1 made-up")
    spark.createDataFrame([("a/20260302.log", line)] * 2, "log_file string, line string").write.parquet(f"{tmp_path}/tracker_lines.parquet")
    views = web.pageview_facts(spark, str(tmp_path)).orderBy("access_order").collect()
    assert [(v.is_refresh, v.page_view_depth, v.pv_distinct_count) for v in views] == [(False, 1, 1), (True, 1, 1)]
