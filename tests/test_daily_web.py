"""Facts published day by day equal those of one pass over all logs, and read only what they need."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.plans import web

DAYS = [dt.date(2026, 3, d) for d in range(1, 5)]


def own_days(df):
    return df.filter(F.make_date("year", "month", "day").isin(DAYS))


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_days_in_order_equal_one_pass(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    at_once = {name: rows(own_days(df)) for name, df in web.web_facts(spark, base).items()}
    daily = {name: [] for name in at_once}
    for day in DAYS:
        for name, df in web.day_facts(spark, base, day, f"{tmp_path}/visitors").items():
            daily[name] += rows(df)
    assert {name: sorted(found) for name, found in daily.items()} == at_once
    assert all(at_once.values())

    again = web.day_facts(spark, base, DAYS[-1], f"{tmp_path}/visitors")["session"]
    without_table = web.day_facts(spark, base, DAYS[-1])["session"]
    assert rows(again) == rows(without_table) == [r for r in at_once["session"] if f", day={DAYS[-1].day}," in r]


def test_a_session_is_followed_past_midnight(spark, tmp_path):
    # Made-up log lines: one visitor stays for 28 hours, the other comes twice.
    start = dt.datetime(2026, 3, 2, 23)
    hits = [(start + dt.timedelta(minutes=20 * i), "long") for i in range(28 * 3)]
    hits += [(dt.datetime(2026, 3, 2, 23, 50), "short"), (dt.datetime(2026, 3, 3, 0, 20), "short")]
    lines = [("a.log", f"{t} 10.0.0.1 GET /t.gif gsver=1&gscmd=hb&site=P-1&gsuid={u}&pvid={i}&plt=5 80 - 192.0.2.1 Agent")
             for i, (t, u) in enumerate(hits)]
    lines += [("a.log", "#Fields: date time"), ("a.log", "2026-03-0"), ("a.log", None)]
    spark.createDataFrame(lines, "log_file string, line string").write.parquet(f"{tmp_path}/tracker_lines.parquet")

    def found(day):
        start = dt.datetime(2026, 3, day)
        per_visitor = web.sessions_starting(spark, str(tmp_path), start, start + dt.timedelta(days=1)).groupBy("user_id").count()
        return {r.user_id: r["count"] for r in per_visitor.collect()}

    assert [found(day) for day in (1, 2, 3, 4)] == [{}, {"long": 84, "short": 1}, {"short": 1}, {}]
    assert web.newest_day(spark, str(tmp_path)) == dt.date(2026, 3, 4)


def test_only_the_lines_of_the_time_are_read(spark, data_dir):
    hits = web.hits_between(spark, f"{data_dir}/sf0.001", dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3))
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line,2026-03-02" in plan and "LessThan(line,2026-03-03" in plan
    assert {str(r[0]) for r in hits.select(F.to_date("server_time")).distinct().collect()} == {"2026-03-02"}
