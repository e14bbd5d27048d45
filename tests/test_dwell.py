"""Dwell time: the worked example, check order, slots and parameter validation."""

import pytest
from pyspark.sql import functions as F

from loglens.functions.feeds import check_date, parse_cuts
from loglens.operators import dwell as DW
from tests.helpers import line_table

D = "2024-01-15"


def pos(subject, position, clock, day=D):
    return ("POS_20240115_n0.txt", f"{subject}\tx\tx\t{position}\t{day} {clock}")


def net(subject, position, clock, day=D):
    return ("NET_20240115_n0.txt", f"{subject}\tx\t{position}\t{day} {clock}")


WORKED = [
    pos("u1", "A", "08:00:00"), net("u1", "B", "08:20:00"), pos("u1", "A", "08:50:00"),
    pos("u1", "A", "09:00:00"), net("u1", "B", "10:00:00"), pos("u1", "C", "10:59:59"),
    pos("u2", "A", "23:30:00"), net("u2", "B", "23:30:00"),
]


def test_worked_example(spark):
    got = {(r.subject, r.position, r.slot): r.seconds
           for r in DW.dwell_time(line_table(spark, WORKED), "09-17-24", D).collect()}
    assert got == {("u1", "A", "00-09"): 1800, ("u1", "B", "00-09"): 1800, ("u1", "B", "09-17"): 3599,
                   ("u2", "B", "17-24"): 1800}


def test_gap_boundaries_and_ties(spark):
    lines = line_table(spark, WORKED)
    obs = DW.accepted_observations(lines, "09-17-24", D)
    dd = DW.dedupe_observations(obs)
    tie = dd.filter(F.col("subject") == "u2").collect()[0]
    assert tie.position == "B" and tie.n_rows == 2 and tie.had_conflict
    gaps = {r.epoch % 86400: (r.gap_seconds, r.kept) for r in DW.observation_gaps(dd, "09-17-24").collect()
            if r.subject == "u1"}
    assert gaps[9 * 3600] == (3600, False)
    assert gaps[10 * 3600] == (3599, True)


@pytest.mark.parametrize("line,reason", [
    (("POS_20240115_n0.txt", "u1\tx\tx\tA"), "malformed"),
    (("NET_20240115_n0.txt", "u1\tx\tA\t\t\t"), "malformed"),
    (("POS_20240115_n0.txt", "u1\tx\tx\tA\tgarbage"), "out_of_range"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D} xx:00:00"), "bad_time"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D}T10:00:00"), "bad_time"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D} 24:00:00"), "bad_time"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D} 10:00:00.123"), "bad_time"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D} 9:00:00"), "bad_time"),
    (("POS_20240115_n0.txt", f"u1\tx\tx\tA\t{D} 23:00:00"), "out_of_range"),
    (("NET_20240115_n0.txt", f"u1\tx\tA\t{D} 10:00:00\t"), None),
])
def test_check_order(spark, line, reason):
    r = DW.classify(line_table(spark, [line]), "09-17-22", D).collect()[0]
    assert r.reject_reason == reason
    assert (r.epoch is None) == (reason is not None)


def test_slot_labels_keep_spelling(spark):
    slots = parse_cuts("9-17-24")
    assert slots.labels == ("00-9", "9-17", "17-24")


@pytest.mark.parametrize("cuts", ["17-09", "09-25", "a-b", "", "00-12"])
def test_bad_cuts(cuts):
    with pytest.raises(ValueError):
        parse_cuts(cuts)


@pytest.mark.parametrize("date", ["2024-1-15", "2024-02-30", "20240115", None])
def test_bad_dates(date):
    with pytest.raises(ValueError):
        check_date(date)


@pytest.mark.parametrize("name", ["pos_1.txt", "OTHER_20240115.txt"])
def test_unknown_feed_fails(spark, name):
    with pytest.raises(ValueError):
        DW.require_known_feeds(line_table(spark, [(name, "u1\tx\tA\t2024-01-15 10:00:00")]))


def test_all_dates_equals_single_date_runs(spark):
    rows = WORKED + [("POS_20240116_n0.txt", "u3\tx\tx\tZ\t2024-01-16 10:00:00"),
                     ("POS_20240116_n0.txt", "u3\tx\tx\tY\t2024-01-16 10:30:00"),
                     ("POS_20240116_n0.txt", "u1\tx\tx\tA\t2024-01-15 23:50:00")]
    lines = line_table(spark, rows)
    every = {tuple(r) for r in DW.dwell_time(lines).select("date", "subject", "position", "slot", "seconds").collect()}
    single = set()
    for d in ("2024-01-15", "2024-01-16"):
        single |= {tuple(r) for r in DW.dwell_time(lines, date=d).select(
            "date", "subject", "position", "slot", "seconds").collect()}
    assert every == single


def test_reject_counts_law(spark):
    rows = WORKED + [("POS_20240116_n0.txt", "u3\tx\tx\tZ\t2024-01-16 10:00:00"), ("NET_20240116_n0.txt", "bad")]
    lines = line_table(spark, rows)
    counts = DW.reject_counts_all_dates(lines).collect()
    per_date = {}
    for r in counts:
        per_date[r.date] = per_date.get(r.date, 0) + r.n_lines
    assert per_date == {"2024-01-15": len(rows), "2024-01-16": len(rows)}


def test_observation_date_by_feed_layout(spark):
    lines = line_table(spark, [pos("u1", "A", "10:00:00"), net("u1", "B", "11:00:00", day="2024-01-14"),
                               ("POS_20240115_n0.txt", "short\tline"), ("NET_20240115_n0.txt", "u\tx\tA\tgarbage")])
    got = [r.d for r in lines.select(DW.observation_date(lines).alias("d")).collect()]
    assert got == ["2024-01-15", "2024-01-14", None, None]
    tagged = DW.union_feeds(lines.filter("file_name LIKE 'POS%'"), lines.filter("file_name LIKE 'NET%'"))
    got = sorted((r.d or "") for r in tagged.select(DW.observation_date(tagged).alias("d")).collect())
    assert got == ["", "", "2024-01-14", "2024-01-15"]
