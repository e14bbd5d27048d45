"""Landings applied one by one read the days that they touch, and leave what one pass over everything gives."""

import os

from loglens.operators import dwell as DW
from loglens.operators import traffic as T
from loglens.plans import incremental as INC
from loglens.streaming.jobs import feed_store, land_feed_lines, read_dwell_table
from tests.helpers import line_table, pages_table


def request(day, hour, path="/a"):
    return f'192.0.2.8 - - [{day:02d}/Mar/2026:{hour:02d}:00:01 +0800] "GET {path} HTTP/1.1" 200 10 "-" "made-up/1.0"'


def access_landings(spark):
    days = [[(f"h/log.202603{d:02d}", request(d, h, p)) for h in (1, 1, 5) for p in ("/a", "/b", "/c")] + [(f"h/log.202603{d:02d}", request(d + 1, 0))]
            for d in (4, 5, 6)]
    return [line_table(spark, rows) for rows in (*days, days[1], [("late/log.20260305", request(5, 1)), ("late/log.20260305", "no time")])]


def test_access_landings(spark, scratch):
    landings, pages = access_landings(spark), pages_table(spark, ["/a", "/b"])
    requests, hourly, daily = (os.path.join(scratch, name) for name in ("requests", "hourly", "daily"))
    for lines in landings:
        INC.land_access_lines(spark, lines, requests, hourly, daily, pages)
    everything = landings[0]
    for lines in landings[1:]:
        everything = everything.union(lines)
    hours = {(r.hour, r.views) for r in INC._read_partitioned(spark, hourly, "views bigint, hour string", ["hour", "views"]).collect()}
    assert hours == {(r.hour, r.views) for r in T.hourly_views(everything).collect()}
    days = INC._read_partitioned(spark, daily, "request string, views bigint, day string", ["request", "views"]).groupBy("request").sum("views")
    assert dict(map(tuple, days.collect())) == {r.request: r.views for r in T.page_views(everything, pages).collect()}


def scan_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("PartitionFilters: ")[1].split("], ")[0] for line in plan.splitlines() if "PartitionFilters: [" in line]


def test_feed_landings(spark, scratch):
    def feed(day, own, clock, position):
        return f"POS_202603{day:02d}_n0.txt", f"s1\tx\tx\t{position}\t2026-03-{own:02d} {clock}"

    landings = [line_table(spark, rows) for rows in (
        [feed(5, 5, "10:00:00", "A"), feed(5, 5, "10:20:00", "B")], [feed(6, 6, "09:00:00", "A"), feed(6, 5, "10:40:00", "C")],
        [feed(5, 5, "10:00:00", "A"), feed(5, 5, "10:20:00", "B")])]
    state, table = os.path.join(scratch, "state"), os.path.join(scratch, "dwell")
    for i, lines in enumerate(landings):
        land_feed_lines(spark, lines, i, state, table)
    expected = DW.dwell_time(landings[0].union(landings[1])).select("date", "subject", "position", "slot", "seconds", "minutes")
    assert {tuple(r) for r in read_dwell_table(spark, table).collect()} == {tuple(r) for r in expected.collect()}
    lines, _ = feed_store(spark, state)
    assert any("2026-03-06" in f for f in scan_filters(lines.read().where("obs_date = '2026-03-06'")))
