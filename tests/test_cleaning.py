"""The common-log cleaner: format match, static drops, method and protocol stripping, day folders."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.functions import common as C
from loglens.operators import cleaning as CL
from loglens.plans.cleaning import run_clean_access_log
from tests.helpers import line_table

SAMPLE = '192.0.2.44 - - [12/Mar/2026:08:15:09 +0800] "GET /static/icons/help.png HTTP/1.1" 200 804'


def common(request, offset="+0800", user="-"):
    return f'10.0.0.9 - {user} [05/Mar/2026:17:38:20 {offset}] "{request}" 200 1127'


def test_golden_common_line(spark):
    r = CL.parse_common_log(line_table(spark, [("h/access_20130530.log", SAMPLE)])).collect()[0]
    assert r.matched
    assert (r.remote_addr, r.time_local, r.request_line, r.status, r.body_bytes_sent) == (
        "192.0.2.44", "12/Mar/2026:08:15:09", "GET /static/icons/help.png HTTP/1.1", "200", "804")
    assert CL.clean_access_log(line_table(spark, [("h/access_20130530.log", SAMPLE)])).count() == 0


@pytest.mark.parametrize("request_line,kept,plain,stripped", [
    ("GET /staticky HTTP/1.1", False, None, None),
    ("POST /static/x HTTP/1.1", True, "static/x HTTP/1.1", "static/x"),
    ("HEAD /static/x HTTP/1.1", True, "HEAD /static/x HTTP/1.1", "HEAD /static/x"),
    ("GET / HTTP/1.1", True, " HTTP/1.1", ""),
    ("HEAD /a--b HTTP/1.0", True, "HEAD /a--b HTTP/1.0", "HEAD /a--b HTTP/1.0"),
    ("GET /POST /x HTTP/1.1", True, "x HTTP/1.1", "x"),
])
def test_cleaner_cases(spark, request_line, kept, plain, stripped):
    lines = line_table(spark, [("h/access_20260305.log", common(request_line))])
    a = CL.clean_access_log(lines).collect()
    b = CL.clean_access_log(lines, strip_protocol=True).collect()
    assert bool(a) == kept
    if kept:
        assert a[0].request_line == plain and b[0].request_line == stripped and a[0].day == "20260305"


@pytest.mark.parametrize("value,matched", [
    (common("GET /x HTTP/1.1", user="alice"), True),
    (common("GET /x HTTP/1.1", offset="-0700"), True),
    (common("GET /x HTTP/1.1") + ' "-" "agent x"', True),
    ('10.0.0.9 - - [05/Mar/2026:17:38:20] "GET /x HTTP/1.1" 200 1127', False),
    ('10.0.0.9 - - [05/Mar/2026:17:38:20 +0800] "GET /x', False),
    ("", False),
])
def test_format_match(spark, value, matched):
    r = CL.parse_common_log(line_table(spark, [("h/access_20260305.log", value)])).collect()[0]
    assert r.matched == matched
    if not matched:
        assert r.remote_addr is None and r.request_line is None


def test_counts_law_and_day_folders(spark, scratch):
    rows = [("h/access_20260305.log", common("GET /a HTTP/1.1")), ("h/access_20260305.log", "junk"),
            ("h/access_20260305.log", common("GET /static/a.css HTTP/1.1")),
            ("h/access_20260306.log", common("GET /static/b.css HTTP/1.1"))]
    lines = line_table(spark, rows)
    counts = {r.day: (r.malformed, r.static, r.kept) for r in CL.clean_log_counts(lines).collect()}
    assert counts == {"20260305": (1, 1, 1), "20260306": (0, 1, 0)}
    out = os.path.join(scratch, "clean")
    run_clean_access_log(spark, lines, out)
    day5 = spark.read.text(os.path.join(out, "day=20260305")).collect()
    assert [r.value for r in day5] == ["10.0.0.9\t05/Mar/2026:17:38:20\ta HTTP/1.1\t200\t1127"]
    assert spark.read.text(os.path.join(out, "day=20260306")).count() == 0
    # rerun of one day replaces only that day
    run_clean_access_log(spark, line_table(spark, [("h/access_20260305.log", "junk")]), out)
    assert spark.read.text(os.path.join(out, "day=20260305")).count() == 0
    assert os.path.isdir(os.path.join(out, "day=20260306"))


def test_clean_log_keeps_file_order(spark, scratch):
    rows = [("h/access_20260305.log", common(f"GET /p{i} HTTP/1.1")) for i in range(200)]
    out = os.path.join(scratch, "ordered")
    run_clean_access_log(spark, line_table(spark, rows).repartition(7), out)
    got = [r.value.split("\t")[2] for r in spark.read.text(os.path.join(out, "day=20260305")).collect()]
    files = sorted(os.listdir(os.path.join(out, "day=20260305")))
    ordered = []
    for f in files:
        if f.startswith("part-"):
            with open(os.path.join(out, "day=20260305", f)) as fh:
                ordered += [ln.split("\t")[2] for ln in fh.read().splitlines()]
    assert ordered == [f"p{i} HTTP/1.1" for i in range(200)]
    assert sorted(got) == sorted(ordered)


def test_one_pass_groups_equal_per_group_extraction(spark):
    base = '10.0.0.9 - - [05/Mar/2026:17:38:20 +0800] "GET /a HTTP/1.1" 200 1127'
    values = [
        base, base + "\r", base + " ", base + " extra fields here",
        '10.0.0.9 - bob [05/Mar/2026:17:38:20 -0500] "GET /$1/\\\\x?q=\\"a\\" HTTP/1.1" 404 -',
        '10.0.0.9 - - [05/Mar/2026:17:38:20 +0800] "GET /a HTTP/1.1" 200 1127 "-" "agent words"',
        '10.0.0.9 - - [05/Mar/2026:17:38:20] "GET /a HTTP/1.1" 200 1127', "", "garbage", base[:30],
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    v = F.col("value")
    matched = v.rlike(C.COMMON_LOG_PATTERN)
    extracted = F.when(matched, F.array(*[F.regexp_extract(v, C.COMMON_LOG_PATTERN, i + 1) for i in range(5)]))
    rows = df.select("value", matched.alias("m"), extracted.alias("want"), C.common_log_groups(v).alias("got")).collect()
    assert any(r.m for r in rows) and not all(r.m for r in rows)
    for r in rows:
        assert r.got == r.want, repr(r.value)
