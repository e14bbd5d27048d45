"""Reports about deliveries, searches, trips, weeks and incidents on small logs made up for the tests."""

import datetime as dt

from loglens.operators.delivery import delivery_audit
from loglens.operators.incidents import incident_hours
from loglens.operators.search import search_terms
from loglens.operators.traffic import weekly_page_review
from loglens.operators.access_log import parse_combined_log, with_request_time
from loglens.operators.trips import origin_destination_trips
from loglens.session import use_wall_clock
from tests.helpers import line_table, pages_table


def request(path="/", time="05/Mar/2026:10:00:00", status=200, referrer="-", ip="192.0.2.1"):
    return f'{ip} - - [{time} +0800] "GET {path} HTTP/1.1" {status} 10 "{referrer}" "made-up/1.0"'


def test_delivery_audit_finds_holes_and_missing_days(spark):
    rows = [("a", "h1/log.20260301", 0, "x" * 9), ("a", "h1/log.20260301", 30, "x" * 69), ("a", "h1/log.20260301", 40, "x"),
            ("a", "h1/log.20260301", 130, "é"), ("a", "h1/log.20260304", 5, ""), ("a", "h2/v20260101/log-2026-03-02", 0, "x"),
            ("a", "h2/v20260101/log-2026-02-30", 0, "x"), ("a", "h1/no-date.123456789", 0, "x"), ("b", "log.20260310.txt", 0, "x")]
    lines = spark.createDataFrame(rows + rows[:3], "log string, file_name string, byte_offset long, value string")
    day = dt.date(2026, 3, 1)
    expected = {("a", "h1/log.*", day, True, 4, 50), ("a", "h1/log.*", day + dt.timedelta(1), False, 0, 0), ("a", "h1/log.*", day + dt.timedelta(2), False, 0, 0),
                ("a", "h1/log.*", day + dt.timedelta(3), True, 1, 5), ("b", "log.*.txt", day + dt.timedelta(9), True, 1, 0)}
    for width in (1 << 26, 16):
        found = {tuple(r) for r in delivery_audit(lines, width).collect()}
        assert expected <= found
        # Only one of the two h2 names ends in a real date; the other one's last real date is its folder's.
        others = {(s, str(d)) for _, s, d, delivered, *_ in found - expected if delivered}
        assert others == {("h2/v20260101/log-*", "2026-03-02"), ("h2/v*/log-2026-02-30", "2026-01-01")}


def test_search_terms_decode_only_whole_escapes(spark):
    asked = {"/search?q=caf%C3%A9+%20A": "café a", "/search?x=1&q=a%2Bb&q=no#q=z": "a+b", "/search?q=100%": "100%", "/search?q=%C3+x": "%c3+x", "/search?q=%zz+y": "%zz+y",
             "/search?q=%0Ab%09": "b", "/search?qq=1&q": None, "/search?q=+%20": None, "/search": None, "/Search?q=x": None, "/search/?q=x": None}
    lines = [("f", request(path)) for path in asked] + [("f", request("/", referrer="https://find.example/?q=Ol%c3%a9#x")), ("f", request("/search?q=A+b", status=500))]
    found = {(r.source, r.term): (r.requests, r.visitors) for r in search_terms(line_table(spark, lines)).collect()}
    assert found == {**{("site", t): (1, 1) for t in asked.values() if t}, ("referrer", "olé"): (1, 1)}


def test_trips_join_stays(spark):
    use_wall_clock(spark)
    start = 1772704800  # 2026-03-05 10:00:00
    track = [(0, "A"), (900, "A"), (1000, "B"), (1100, "C"), (2000, "C"), (2100, "C"), (5800, "C"), (6700, "C"), (6800, "A"), (7700, "A")]
    rows = [("2026-03-05", s, start + t, p) for s in ("s1", "s2") for t, p in track] + [("2026-03-05", "s3", start, "A"), ("2026-03-05", "s3", start + 899, "A")]
    found = origin_destination_trips(spark.createDataFrame(rows, "date string, subject string, epoch long, position string")).collect()
    assert {tuple(r) for r in found} == {("2026-03-05", 10, "A", "C", 2, 2, 200.0), ("2026-03-05", 11, "C", "A", 2, 2, 100.0)}


def test_weekly_review_has_every_page_and_week(spark):
    use_wall_clock(spark)
    lines = [request("/a", "02/Mar/2026:00:00:00"), request("/a", "08/Mar/2026:23:59:59", ip="192.0.2.2"), request("/a", "05/Mar/2026:10:00:00", 404),
             request("/x", "09/Mar/2026:00:00:00"), request("/a", "24/Mar/2026:10:00:00"), request("/b", "17/Mar/2026:10:00:00", 500)]
    parsed = with_request_time(parse_combined_log(line_table(spark, [("f", x) for x in lines])))
    found = {(str(r.week_start), r.request): tuple(r)[2:] for r in weekly_page_review(parsed, pages_table(spark, ["/a", "/b"])).collect()}
    assert found == {("2026-03-02", "/a"): (2, 2, 1, None), ("2026-03-02", "/b"): (0, 0, 0, None), ("2026-03-09", "/a"): (0, 0, 0, 2),
                     ("2026-03-09", "/b"): (0, 0, 0, 0), ("2026-03-23", "/a"): (1, 1, 0, None), ("2026-03-23", "/b"): (0, 0, 0, None)}


def test_incidents_name_the_most_frequent_failure(spark):
    web = [request("/b", status=500), request("/a", status=503), request("/a", "05/Mar/2026:11:00:00", 499), request("/c")]
    app = [f"2026-03-05 {h}:00:00,000 {level} {rest}" for h, level, rest in (
        (10, " ERROR", "z.Z: x"), (10, "FATAL", "a.A: x"), (10, "ERROR", " a.A: y"), (10, "INFO", "b.B: z"), (12, "ERROR", ""), (12, "error", ":"))]
    found = incident_hours(line_table(spark, [("f", x) for x in web]), line_table(spark, [("n/s.log", x) for x in app])).collect()
    assert {tuple(r) for r in found} == {("2026030510", 3, 2, "/a", 4, 3, "a.A"), ("2026030511", 1, 0, None, 0, 0, None), ("2026030512", 0, 0, None, 2, 2, None)}
