"""The small composable operators: raw text scans, feed tagging, enrichments, gap steps and sinks."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import access_log as AL
from loglens.operators import app_log as AP
from loglens.operators import dwell as DW
from loglens.operators.ordered import carry_forward_max, restore_line_order
from loglens.operators.quality import reject_counts
from tests.helpers import line_table


def _write(folder, name, text, mode="w"):
    path = os.path.join(folder, name)
    with open(path, mode, newline="") as fh:
        fh.write(text)
    return path


def test_restore_line_order_on_landed_tables(spark):
    t = line_table(spark, [("b.log", "b1"), ("a.log", "a1"), ("a.log", "a2"), ("b.log", "b2")])
    got = [r.value for r in restore_line_order(t.repartition(3)).collect()]
    assert got == ["a1", "a2", "b1", "b2"]
    with pytest.raises(ValueError):
        restore_line_order(t.select("value"))


def test_union_feeds_tags_by_side(spark):
    pos = line_table(spark, [("x/a.txt", "u1\tx\tx\tA\t2024-01-15 10:00:00"), ("x/a.txt", "u3\tx\tx")])
    net = line_table(spark, [("y/b.txt", "u2\tx\tB\t2024-01-15 11:00:00\t\t")])
    both = DW.union_feeds(pos, net)
    got = {r.subject: (r.feed, r.position, r.time, r["__short"]) for r in DW.parse_location_feed(both).collect()}
    assert got == {
        "u1": ("POS", "A", "2024-01-15 10:00:00", False),
        "u2": ("NET", "B", "2024-01-15 11:00:00", False),
        "u3": ("POS", None, None, True),
    }


def test_date_filter_epoch_and_slot(spark):
    df = spark.createDataFrame(
        [("2024-01-15 08:59:59",), ("2024-01-15 09:00:00",), ("2024-01-15 22:00:00",), ("2024-01-150 10:00:00",),
         ("2024-02-30 10:00:00",), ("2024-01-16 10:00:00",)],
        "time string",
    )
    kept = [r.time for r in DW.filter_observation_date(df, "2024-01-15").collect()]
    assert "2024-01-16 10:00:00" not in kept and "2024-01-150 10:00:00" in kept
    with pytest.raises(ValueError):
        DW.filter_observation_date(df, "2024-1-15")
    got = {r.time: (r.epoch, r.slot) for r in DW.with_time_slot(DW.with_epoch_seconds(df), "09-17-22").collect()}
    midnight = int(dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc).timestamp())
    assert got["2024-01-15 08:59:59"] == (midnight + 8 * 3600 + 3599, "00-09")
    assert got["2024-01-15 09:00:00"] == (midnight + 9 * 3600, "09-17")
    assert got["2024-01-15 22:00:00"][1] is None
    assert got["2024-02-30 10:00:00"][0] is None


def test_gap_steps(spark):
    base = int(dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc).timestamp())
    rows = [("2024-01-15", "u1", "09-17", base + 9 * 3600, "A"),
            ("2024-01-15", "u1", "09-17", base + 10 * 3600 - 1, "B"),
            ("2024-01-15", "u1", "09-17", base + 16 * 3600, "C"),
            ("2024-01-15", "u2", "09-17", base + 10 * 3600, "A")]
    df = spark.createDataFrame(rows, "date string, subject string, slot string, epoch long, position string")
    nxt = {(r.subject, r.position): r.next_epoch for r in DW.next_observation_gap(df).collect()}
    assert nxt[("u1", "C")] is None and nxt[("u1", "A")] == base + 10 * 3600 - 1
    closed = DW.close_at_slot_end(DW.next_observation_gap(df), "09-17-24")
    gaps = {(r.subject, r.position): r.gap_seconds for r in closed.collect()}
    assert gaps == {("u1", "A"): 3599, ("u1", "B"): 6 * 3600 + 1, ("u1", "C"): 3600, ("u2", "A"): 7 * 3600}
    kept = {(r.subject, r.position) for r in DW.drop_long_gaps(closed).collect()}
    assert kept == {("u1", "A")}
    assert {(r.subject, r.position) for r in DW.drop_long_gaps(closed, 61).collect()} == {("u1", "A"), ("u1", "C")}


def test_reject_counts(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), ("b",), (None,), (None,)], "reject_reason string")
    got = {r.reject_reason: r.n_rows for r in reject_counts(df).collect()}
    assert got == {None: 3, "a": 2, "b": 1}


def test_access_enrichments(spark):
    lines = line_table(spark, [
        ("a.log", '1.2.3.4 - - [05/Mar/2026:10:04:05 +0000] "GET /p1 HTTP/1.1" 200 10 "-" "Mozilla/5.0 (X11;'),
        ("a.log", '1.2.3.4 - - [05/Mar/2026:10:04:05 +0000] "GET /p1 HTTP/1.1" 200 10 "-" "curl/8.0"'),
        ("a.log", "too short line"),
    ])
    agents = [r.http_user_agent for r in AL.with_user_agent_prefix(lines).orderBy("byte_offset").collect()]
    assert agents == ['"Mozilla/5.0 (X11;', '"curl/8.0"', None]
    timed = AL.with_request_time(AL.parse_combined_log(lines))
    r = timed.filter(F.col("byte_offset") == 0).collect()[0]
    assert (r.hour_key, r.display_time, r.day) == ("2026030510", "2026.03.05:10:04:05", "2026-03-05")
    ts = spark.createDataFrame([(dt.datetime(2026, 1, 2, 3, 4, 5),)], "t timestamp")
    r = AL.with_display_time(AL.with_hour_key(ts, "t"), "t").collect()[0]
    assert (r.hour_key, r.display_time) == ("2026010203", "2026.01.02:03:04:05")


def test_app_log_filter_clock_and_message(spark):
    rows = [("2026-03-05", ["10:00:00", "123"], "ERROR", "c.A", "x", None, "z"),
            ("2026-03-05", None, "ERROR", "c.B", None, None, None),
            ("2026-03-05", ["10:00:01", "5"], "error", "c.C", "m", "n", "o"),
            ("2026-03-06", ["10:00:02", "5"], "ERROR", "c.D", "m", "n", "o")]
    df = spark.createDataFrame(rows, "rdate string, time array<string>, type string, relateclass string, "
                                     "information1 string, information2 string, information3 string")
    picked = AP.with_message(AP.with_clock_time(AP.filter_app_log(df, "ERROR", "2026-03-05")))
    got = {r.relateclass: (r.clock, r.information) for r in picked.collect()}
    assert got == {"c.A": ("10:00:00", "xz"), "c.B": (None, None)}


def test_carry_forward_max_across_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["f1", "f2"]), i, rng.random() < 0.2) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, pos long, marker boolean")
    expected, last = {}, {}
    for g, pos, marker in sorted(rows, key=lambda r: (r[0], r[1])):
        if marker:
            last[g] = pos
        expected[(g, pos)] = last.get(g)
    for width in (1, 7, 1000):
        out = carry_forward_max(df, ["g"], F.floor(F.col("pos") / width), "pos",
                                F.when(F.col("marker"), F.col("pos")), "latest")
        assert {(r.g, r.pos): r.latest for r in out.collect()} == expected
