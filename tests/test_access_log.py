"""Combined-format parsing, validity and the traffic reports on hand-made lines."""

import datetime as dt

import pytest

from loglens.operators import access_log as AL
from loglens.operators import traffic as T
from tests.helpers import as_dict, line_table, pages_table

SAMPLE = ('198.51.100.7 - - [04/Mar/2026:21:05:33 +0000] "GET /photos/lake.webp HTTP/1.1" 200 5120 '
          '"https://garden.example/tips" "Mozilla/5.0 (Windows NT 11.0; rv:140.0) Made/1.0"')


def req(ip, path, status="200", time="05/Mar/2026:10:00:00", referer='"-"', agent='"curl/8.6.0"'):
    return f'{ip} - - [{time} +0800] "GET {path} HTTP/1.1" {status} 100 {referer} {agent}'


def test_golden_line(spark):
    parsed = AL.with_referrer_domain(AL.with_request_time(AL.parse_combined_log(line_table(spark, [("f", SAMPLE)]))))
    r = parsed.collect()[0]
    assert (r.remote_addr, r.remote_user, r.time_local) == ("198.51.100.7", "-", "04/Mar/2026:21:05:33")
    assert (r.request, r.status, r.body_bytes_sent) == ("/photos/lake.webp", "200", "5120")
    assert r.http_referer == '"https://garden.example/tips"'
    assert r.http_user_agent == '"Mozilla/5.0 (Windows'
    assert r.valid and r.reject_reason is None
    assert (r.hour_key, r.display_time, r.referrer_domain) == ("2026030421", "2026.03.04:21:05:33", "garden.example")


def test_contract_example(spark):
    v = '10.0.0.1 - - [05/Mar/2026:10:00:00 +0800] "GET /about HTTP/1.1" 302 - "-" "curl/8.6.0"'
    r = AL.parse_combined_log(line_table(spark, [("f", v)])).collect()[0]
    assert (r.request, r.status, r.http_user_agent, r.valid) == ("/about", "302", '"curl/8.6.0"', True)


@pytest.mark.parametrize("value,reason", [
    ("a b c d e f g h i j k", "malformed"),            # 11 tokens
    ("a b c d e f g h i j k     ", "malformed"),       # 11 tokens and trailing spaces
    (req("1.1.1.1", "/x", "399"), None),
    (req("1.1.1.1", "/x", "400"), "http_error"),
    (req("1.1.1.1", "/x", "abc"), "bad_status"),
    (req("1.1.1.1", "/x", "2OO"), "bad_status"),
    ("1.1.1.1 - -  +0800] \"GET /x HTTP/1.1\" 200 1 \"-\" \"a\"", "malformed"),  # empty time token
    ("", "malformed"),
])
def test_reject_reasons(spark, value, reason):
    r = AL.parse_combined_log(line_table(spark, [("f", value)])).collect()[0]
    assert r.reject_reason == reason
    assert r.valid == (reason is None)
    if reason == "malformed":
        assert r.request is None and r.remote_addr is None


def test_carriage_return_kept_in_last_token(spark):
    v = req("1.1.1.1", "/x") + "\r"
    r = AL.parse_combined_log(line_table(spark, [("f", v)])).collect()[0]
    assert r.http_user_agent == '"curl/8.6.0"\r' and r.valid


@pytest.mark.parametrize("text,ok", [
    ("05/Mar/2026:10:00:00", True), ("31/Feb/2026:10:00:00", False), ("]", False),
    ("5/Mar/2026:10:00:00", False), ("05/mar/2026:10:00:00", False), ("05/Mar/2026:10:00:00x", False),
    ("05/Mar/2026:24:00:00", False),
])
def test_strict_request_time(spark, text, ok):
    df = spark.createDataFrame([(text,)], "time_local string")
    ts = AL.with_request_time(df).collect()[0].request_ts
    assert (ts is not None) == ok


def test_exact_page_matching_and_garbage_time(spark):
    rows = [("f", req("1.1.1.1", p)) for p in ["/p0", "/p0/", "/p0?x=1", "/P0"]]
    rows.append(("f", req("1.1.1.2", "/p0", time="garbage")))
    lines = line_table(spark, rows)
    pages = pages_table(spark, ["/p0"])
    assert as_dict(T.page_views(lines, pages), "request", "views") == {"/p0": 2}
    hourly = as_dict(T.hourly_views(lines), "hour", "views")
    assert hourly == {"2026030510": 4}


def test_unique_ips_true_and_as_coded(spark):
    rows = [("f", req(ip, p)) for p, ips in [("/a", "12"), ("/b", "23"), ("/c", "1")] for ip in ips]
    lines = line_table(spark, rows)
    pages = pages_table(spark, ["/a", "/b", "/c", "/d"])
    assert as_dict(T.unique_ips_per_page(lines, pages), "request", "unique_ips") == {"/a": 2, "/b": 2, "/c": 1}
    assert as_dict(T.cumulative_unique_ips(lines, pages), "request", "unique_ips") == {"/a": 2, "/b": 3, "/c": 3}


@pytest.mark.parametrize("referer,domain", [
    ('"-"', '"-"'), ('"https://h.example:81/a"', "h.example:81"), ('"/local/path"', "/local/path"),
    ('"android-app://x.example/"', "android-app:"), ('""', '""'), ('"http://WWW.X.example"', "WWW.X.example"),
])
def test_referrer_domain(spark, referer, domain):
    lines = line_table(spark, [("f", req("1.1.1.1", "/", referer=referer))])
    r = AL.with_referrer_domain(AL.parse_combined_log(lines)).collect()[0]
    assert r.referrer_domain == domain


def test_delivery_copies_count_once_equal_lines_at_other_offsets_twice(spark):
    v = req("1.1.1.1", "/p0")
    lines = line_table(spark, [("f", v), ("f", v)])
    doubled = lines.unionByName(lines)
    pages = pages_table(spark, ["/p0"])
    assert as_dict(T.page_views(doubled, pages), "request", "views") == {"/p0": 2}


def test_record_dump(spark):
    lines = line_table(spark, [("f", "short line")])
    r = AL.with_record_dump(AL.parse_combined_log(lines)).collect()[0]
    assert r.record.split("\n")[0] == "valid:false"
    assert r.record.split("\n")[1] == "remote_addr:null"
    assert len(r.record.split("\n")) == 9


def test_sessions_split_after_1800_seconds(spark):
    times = ["05/Mar/2026:10:00:00", "05/Mar/2026:10:30:00", "05/Mar/2026:11:00:01", "05/Mar/2026:11:00:01"]
    rows = [("f", req("9.9.9.9", f"/p{i}", time=t)) for i, t in enumerate(times)]
    rows.append(("f", req("9.9.9.9", "/other", time="05/Mar/2026:10:10:00", agent='"Other/1"')))
    from loglens.operators.sessions import visitor_sessions
    got = sorted((r.http_user_agent, r.session_start, r.requests, r.pages)
                 for r in visitor_sessions(line_table(spark, rows)).collect())
    assert got == [
        ('"Other/1"', dt.datetime(2026, 3, 5, 10, 10), 1, 1),
        ('"curl/8.6.0"', dt.datetime(2026, 3, 5, 10, 0), 2, 2),
        ('"curl/8.6.0"', dt.datetime(2026, 3, 5, 11, 0, 1), 2, 2),
    ]


def test_sessions_stitch_across_hour_buckets(spark):
    """A session running for hours keeps one start even though it spans many hour buckets."""
    times = [f"05/Mar/2026:{h:02d}:{m:02d}:00" for h in range(8, 12) for m in (0, 20, 40)]
    rows = [("f", req("9.9.9.9", "/p", time=t)) for t in times]
    from loglens.operators.sessions import visitor_sessions
    got = visitor_sessions(line_table(spark, rows)).collect()
    assert len(got) == 1 and got[0].requests == len(times)
