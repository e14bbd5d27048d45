"""Streams over a landing folder: exactly once across restarts and redelivered files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from loglens.operators import traffic as T
from loglens.plans import incremental as INC
from loglens.sources.tables import LINE_SCHEMA, stream_lines
from loglens.streaming import jobs as SJ
from loglens.streaming.state import BatchTable
from tests.helpers import pages_table


def req(ip, path, time, status="200"):
    return f'{ip} - - [{time} +0800] "GET {path} HTTP/1.1" {status} 10 "-" "agent/1"'


def land(spark, folder, name, rows):
    df = spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + name))
    src = os.path.join(folder, "_tmp_" + name)
    part = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, "access_log.parquet", name + ".parquet"))


def files(day):
    at = dt.datetime(2026, 3, day + 1, 0, 20)
    f = f"edge0/access.log.202603{day:02d}"
    return [(f, i * 100, req(f"10.0.0.{i % 3}", "/p" if i % 2 else "/q", f"{day:02d}/Mar/2026:{10 + i % 3:02d}:00:00"), at)
            for i in range(6)]


def test_stream_parse_and_page_views_restart(spark, scratch):
    os.makedirs(os.path.join(scratch, "access_log.parquet"))
    land(spark, scratch, "d05", files(5))
    land(spark, scratch, "d06", files(6))
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    pages = pages_table(spark, ["/p"])
    first = SJ.stream_page_views(spark, stream_lines(spark, scratch, "access_log", max_files=1), pages, state, ckpt)
    assert {r.request: r.views for r in first.collect()} == {"/p": 6}
    # the d05 file lands again, plus a new day: restart from the checkpoint
    land(spark, scratch, "d05_again", files(5))
    land(spark, scratch, "d07", files(7))
    again = SJ.stream_page_views(spark, stream_lines(spark, scratch, "access_log", max_files=1), pages, state, ckpt)
    assert {r.request: r.views for r in again.collect()} == {"/p": 9}
    table = spark.read.parquet(os.path.join(scratch, "access_log.parquet"))
    assert {r.request: r.views for r in T.page_views(table, pages).collect()} == {"/p": 9}


def test_replayed_batch_is_idempotent(spark, scratch):
    rows = spark.createDataFrame(files(5), LINE_SCHEMA)
    table = BatchTable(spark, os.path.join(scratch, "lines"), rows.schema)
    table.write(rows, 0)
    table.write(rows, 0)
    assert table.read().count() == 6
    table.write_new(rows.union(spark.createDataFrame([("new", 0, "x", None)], LINE_SCHEMA)), ["file_name", "byte_offset"], 1)
    assert [r.file_name for r in table.read().filter("batch = 1").collect()] == ["new"]


def test_streams_take_a_landing_without_new_lines_and_a_cut_short_batch(spark, scratch):
    os.makedirs(os.path.join(scratch, "access_log.parquet"))
    land(spark, scratch, "d05", files(5))
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    # What a first batch leaves when it is killed while writing.
    os.makedirs(os.path.join(state, "requests", "batch=0", "_temporary", "0"))
    for _ in range(2):
        got = SJ.stream_parse_access_log(spark, stream_lines(spark, scratch, "access_log"), state, ckpt)
        assert sorted(r.byte_offset for r in got.collect()) == [0, 100, 200, 300, 400, 500]
        land(spark, scratch, "d05_again", files(5))


def test_each_closed_hour_is_handed_on_once(spark, scratch):
    os.makedirs(os.path.join(scratch, "access_log.parquet"))
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def landing(name, hour, arrived_hour, offset=0):
        land(spark, scratch, name, [(f"f{hour}", offset, req("192.0.2.1", "/", f"05/Mar/2026:{hour:02d}:15:00"),
                                     dt.datetime(2026, 3, 5, arrived_hour))])
        SJ.stream_hourly_views_watermark(spark, stream_lines(spark, scratch, "access_log"), state, ckpt)
        return sorted((r.hour, r.views, r.batch) for r in SJ.closed_hours(spark, state).collect())

    assert landing("a", 1, 2) == []
    assert landing("b", 7, 8) == [("2026030501", 1, 1)]  # hour 1 closed at 8
    assert landing("c", 1, 9, 100) == [("2026030501", 1, 1)]  # a late line changes nothing
    assert landing("d", 13, 14) == [("2026030501", 1, 1), ("2026030507", 1, 3)]


def test_each_alert_is_raised_once(spark, scratch):
    folder = os.path.join(scratch, "app_log_lines.parquet")
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def landing(first, n):
        rows = [("svc/app.log", i, f"2026-03-05 10:0{i % 10}:00,000 ERROR Made.Up: failed", dt.datetime(2026, 3, 5, 10, 30))
                for i in range(first, first + n)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        out = SJ.stream_app_error_alerts(spark, stream_lines(spark, scratch, "app_log_lines"), state, ckpt)
        return [r.errors for r in out.collect()], [(r.errors, r.batch) for r in SJ.raised_alerts(spark, state).collect()]

    assert landing(0, 4) == ([], [])
    assert landing(2, 4) == ([6], [(6, 1)])  # two of the four lines came before
    assert landing(6, 3) == ([9], [(6, 1)])


def test_hourly_watermark_late_lines(spark, scratch):
    os.makedirs(os.path.join(scratch, "access_log.parquet"))
    t = "05/Mar/2026:10:15:00"
    rows = [("f", 0, req("1.1.1.1", "/", t), dt.datetime(2026, 3, 5, 16, 59, 59)),
            ("f", 100, req("1.1.1.1", "/", t), dt.datetime(2026, 3, 5, 17, 0, 0)),
            ("g", 0, req("1.1.1.1", "/", t), None)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(scratch, "access_log.parquet"), mode="append")
    out = SJ.stream_hourly_views_watermark(spark, stream_lines(spark, scratch, "access_log"),
                                           os.path.join(scratch, "s"), os.path.join(scratch, "c")).collect()
    assert [(r.hour, r.views, r.late_lines) for r in out] == [("2026030510", 1, 2)]


def test_incremental_steps_match_replay(spark, scratch):
    rows = []
    for day in (5, 6):
        rows += files(day)
    late = [(f, o, v, None) for f, o, v, _ in files(5)]  # a restored copy with no arrival time
    lines = spark.createDataFrame(rows + late + files(6), LINE_SCHEMA)
    table = os.path.join(scratch, "hourly")
    INC.replay_batches(spark, lines, lambda b, landed: INC.apply_hourly_batch(b, landed, table))
    stepwise = {r.hour: r.views for r in INC._read_partitioned(spark, table, "views bigint, hour string",
                                                              ["hour", "views"]).collect()}
    assert stepwise == {r.hour: r.views for r in T.hourly_views(lines).collect()}
    # replaying the last batch again changes nothing
    INC.apply_hourly_batch(lines.filter(F.col("arrived_at").isNull()), lines, table)
    again = {r.hour: r.views for r in INC._read_partitioned(spark, table, "views bigint, hour string",
                                                           ["hour", "views"]).collect()}
    assert again == stepwise


def test_dwell_replay_matches_stepwise(spark, scratch):
    from loglens.operators import dwell as DW
    def feed(day, clock, pos, at):
        return (f"POS_202603{day:02d}_n0.txt", f"s1\tx\tx\t{pos}\t2026-03-{day:02d} {clock}", at)
    at1, at2 = dt.datetime(2026, 3, 6, 0, 10), dt.datetime(2026, 3, 7, 0, 10)
    raw = [feed(5, "10:00:00", "A", at1), feed(5, "10:20:00", "B", at1), feed(6, "10:00:00", "A", at2),
           feed(6, "10:30:00", "C", at2), feed(5, "10:40:00", "C", None)]
    rows = []
    offsets = {}
    for name, value, at in raw:
        rows.append((name, offsets.get(name, 0), value, at))
        offsets[name] = offsets.get(name, 0) + 100
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    table = os.path.join(scratch, "dwell")
    INC.replay_batches(spark, lines, lambda b, landed: INC.apply_dwell_batch(spark, b, landed, table))
    stepwise = {tuple(r) for r in SJ.read_dwell_table(spark, table).collect()}
    replayed = {tuple(r) for r in INC.replayed_dwell(lines).select(
        "date", "subject", "position", "slot", "seconds", "minutes").collect()}
    assert stepwise == replayed


def land_feed(spark, folder, name, rows):
    """Land one parquet file of feed lines in ``folder/feed_lines.parquet``."""
    target = os.path.join(folder, "feed_lines.parquet")
    os.makedirs(target, exist_ok=True)
    src = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(src)
    part = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(target, name + ".parquet"))


def test_stream_dwell_over_many_batches_and_a_restart(spark, scratch):
    from loglens.operators import dwell as DW

    def feed(file_day, obs_day, clock, subject, pos, offset):
        at = dt.datetime(2026, 3, file_day + 1, 0, 10)
        return (f"POS_202603{file_day:02d}_n0.txt", offset,
                f"{subject}\tx\tx\t{pos}\t2026-03-{obs_day:02d} {clock}", at)

    landings = [
        [feed(5, 5, "10:00:00", "s1", "A", 0), feed(5, 5, "10:20:00", "s1", "B", 100)],
        [feed(6, 6, "10:00:00", "s1", "A", 0), feed(6, 5, "23:30:00", "s2", "C", 100),  # previous-day time
         feed(6, 6, "10:30:00", "s1", "B", 200)],
        [feed(5, 5, "10:00:00", "s1", "A", 0), feed(5, 5, "10:40:00", "s1", "C", 200)],  # redelivery plus a new line
        [feed(7, 7, "09:00:00", "s3", "A", 0), feed(7, 7, "bad time", "s3", "B", 100), feed(7, 7, "09:45:00", "s3", "C", 300),
         ("POS_20260307_n0.txt", 200, "short\tline", dt.datetime(2026, 3, 8))],
    ]
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(landings[:2]):
        land_feed(spark, scratch, f"landing{i}", rows)
    SJ.stream_dwell_time(spark, stream_lines(spark, scratch, "feed_lines", max_files=1), state, ckpt)
    for i, rows in enumerate(landings[2:], start=2):
        land_feed(spark, scratch, f"landing{i}", rows)
    got = SJ.stream_dwell_time(spark, stream_lines(spark, scratch, "feed_lines", max_files=1), state, ckpt)
    all_lines = spark.createDataFrame([r for rows in landings for r in rows], LINE_SCHEMA)
    expected = DW.dwell_time(all_lines).select("date", "subject", "position", "slot", "seconds", "minutes")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
    assert {r.date for r in got.collect()} == {"2026-03-05", "2026-03-06", "2026-03-07"}


def test_newest_row_of_each_key(spark, scratch):
    table = BatchTable(spark, os.path.join(scratch, "counts"), "k string, n long")
    assert table.latest(["k"]).count() == 0
    for batch, rows in enumerate([[("a", 1), (None, 5)], [("b", 2)], [("a", 3)]]):
        table.write(spark.createDataFrame(rows, "k string, n long"), batch)
    assert {r.k: r.n for r in table.latest(["k"]).collect()} == {"a": 3, "b": 2, None: 5}
    assert {r.k: r.n for r in table.latest(["k"], until=1).collect()} == {"a": 1, "b": 2, None: 5}
