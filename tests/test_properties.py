"""Properties over generated log lines: counts add up, bounds hold, partitioning does not matter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import access_log as AL
from loglens.operators import dwell as DW
from loglens.operators import traffic as T
from loglens.operators.quality import reject_counts
from loglens.sources.tables import LINE_SCHEMA
from tests.helpers import LANDED, line_table, pages_table

PAGES = ["/a", "/b", "/c/", "/d?x=1"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

access_line = st.builds(
    lambda ip, day, hour, path, status, kind: {
        "ok": f'10.0.0.{ip} - - [{day:02d}/Mar/2026:{hour:02d}:00:00 +0000] "GET {path} HTTP/1.1" {status} 5 "-" "a/1 b"',
        "short": f"10.0.0.{ip} - - [{day:02d}/Mar/2026",
        "bad_status": f'10.0.0.{ip} - - [{day:02d}/Mar/2026:{hour:02d}:00:00 +0000] "GET {path} HTTP/1.1" x 5 "-" "a/1 b"',
        "bad_time": f'10.0.0.{ip} - - [{day:02d}/Mxr/2026:{hour:02d}:00:00 +0000] "GET {path} HTTP/1.1" {status} 5 "-" "a"',
    }[kind],
    st.integers(0, 4), st.integers(1, 3), st.integers(0, 23), st.sampled_from(PAGES + ["/A", "/other"]),
    st.sampled_from([200, 304, 399, 400, 404, 500]), st.sampled_from(["ok", "ok", "ok", "short", "bad_status", "bad_time"]),
)
# Each drawn line is landed once or twice (a redelivered copy).
access_rows = st.lists(st.tuples(st.sampled_from(["h1/x.log", "h2/y.log"]), access_line, st.booleans()),
                       min_size=1, max_size=40)


def landed(spark, rows):
    """A landed table of the drawn lines, offsets in file order, some lines present twice."""
    out, offsets = [], {}
    for name, value, twice in rows:
        off = offsets.get(name, 0)
        offsets[name] = off + len(value.encode("utf-8")) + 1
        out.extend([(name, off, value, LANDED)] * (2 if twice else 1))
    return spark.createDataFrame(out, LINE_SCHEMA)


@SETTINGS
@given(rows=access_rows)
def test_accepted_plus_rejected_is_every_line(spark, rows):
    lines = landed(spark, rows)
    parsed = AL.parse_combined_log(lines).dropDuplicates(["file_name", "byte_offset"])
    total = sum(r.n_rows for r in reject_counts(parsed).collect())
    assert total == len(rows)


@SETTINGS
@given(rows=access_rows, parts=st.integers(1, 5))
def test_page_reports_bounds_and_partitioning(spark, rows, parts):
    lines = landed(spark, rows)
    pages = pages_table(spark, PAGES)
    views = {r.request: r.views for r in T.page_views(lines, pages).collect()}
    assert views == {r.request: r.views for r in T.page_views(lines.repartition(parts), pages).collect()}
    unique = {r.request: r.unique_ips for r in T.unique_ips_per_page(lines, pages).collect()}
    assert unique.keys() == views.keys() and all(unique[p] <= views[p] for p in views)
    running = [r.unique_ips for r in T.cumulative_unique_ips(lines, pages).orderBy("request").collect()]
    assert running == sorted(running)
    every = (AL.valid_page_lines(lines, pages, "remote_addr").select("remote_addr").distinct().count())
    assert (running[-1] if running else 0) == every


observation = st.builds(
    lambda subject, pos, hour, minute, second, feed: (
        f"{feed}_20240115_n0.txt",
        (f"{subject}\tx\tx\t{pos}\t2024-01-15 {hour:02d}:{minute:02d}:{second:02d}" if feed == "POS"
         else f"{subject}\tx\t{pos}\t2024-01-15 {hour:02d}:{minute:02d}:{second:02d}"),
    ),
    st.sampled_from(["s1", "s2"]), st.sampled_from(["A", "B", "C"]), st.integers(0, 23), st.integers(0, 59),
    st.sampled_from([0, 30, 59]), st.sampled_from(["POS", "NET"]),
)


@SETTINGS
@given(rows=st.lists(observation, min_size=1, max_size=40), parts=st.integers(1, 4))
def test_dwell_never_exceeds_the_slot(spark, rows, parts):
    lines = line_table(spark, rows)
    dwell = DW.dwell_time(lines, "09-17-24", "2024-01-15")
    slot_len = {"00-09": 9 * 3600, "09-17": 8 * 3600, "17-24": 7 * 3600}
    totals = dwell.groupBy("subject", "slot").agg(F.sum("seconds").alias("s")).collect()
    assert all(0 < r.s <= slot_len[r.slot] for r in totals)
    again = DW.dwell_time(lines.repartition(parts), "09-17-24", "2024-01-15")
    assert {tuple(r) for r in dwell.collect()} == {tuple(r) for r in again.collect()}
