"""Kinds of errors on a stream whose lines come in any order, twice, and over restarts."""

import os
import random

import pytest

from loglens.operators.app_log import error_groups
from loglens.plans import streams
from loglens.sources.tables import LINE_SCHEMA, read_lines, stream_lines
from loglens.streaming.new_errors import announced_errors, stream_new_errors
from tests.helpers import line_table


def kinds(df):
    found = [(r.exception_type, r.location) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def app_log(seed):
    """Records made up for the test; some traces have blank lines, no code location or no exception line."""
    rng, lines = random.Random(seed), ["\tat lost.Before(A.java:1)", ""]
    for i in range(60):
        lines.append(f"2026-03-05{rng.choice(' T')}10:00:{i:02d},000 ERROR a.B: failed {i}")
        kind = rng.randrange(9)
        lines += [[], [""], [f"x.E{i % 3}: no {i}"], [f"x.E{i % 3}: no {i}", f"\tat p.Q{i % 4}(Q.java:{i})", "\tat p.R(R.java:1)"],
                  ["", f"\tat p.Q{i % 5}(Q.java:{i})", "Caused by: y.Z"], [f"alone{i % 2}", "", "more: text", "\tat late.Frame(F.java:2)"],
                  ["\t... 3 more"], [], [f"x.E: {i}"] + ["text"] * 5 + ["\tat far.Away(F.java:9)"]][kind]
    return [(f"app{seed}/billing.log.2026-03-05", line) for line in lines]


def land(spark, folder, name, rows):
    path = os.path.join(folder, "_" + name)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(path)
    part = next(p for p in os.listdir(path) if p.endswith(".parquet"))
    os.rename(os.path.join(path, part), os.path.join(folder, "app_log_lines.parquet", name + ".parquet"))


@pytest.mark.parametrize("seed", [1, 2])
def test_each_kind_is_announced_once(spark, scratch, seed):
    os.makedirs(os.path.join(scratch, "app_log_lines.parquet"))
    lines = line_table(spark, app_log(seed) + app_log(seed + 10))
    rows, rng = lines.collect(), random.Random(seed)
    missing = rng.sample(rows, 3)  # holes that are never filled
    rows = [r for r in rows if r not in missing]
    parts = [[] for _ in range(4)]
    for i, row in enumerate(rows):
        parts[(i // 7 + rng.randrange(2)) % 4].append(row)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    seen = []
    for run in range(2):  # the second run starts again from the checkpoint
        for i in (0, 1):
            land(spark, scratch, f"part{run}{i}", parts[2 * run + i] + parts[0][:30])
        found = stream_new_errors(spark, stream_lines(spark, scratch, "app_log_lines", max_files=1), state, checkpoint)
        landed = spark.read.schema(LINE_SCHEMA).parquet(os.path.join(scratch, "app_log_lines.parquet"))
        seen.append(kinds(announced_errors(spark, state)))
    assert kinds(found) == kinds(error_groups(landed))
    assert seen[0] <= seen[1] <= kinds(found) and len(seen[1]) > 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kinds_equal_the_error_groups(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert kinds(streams.stream_new_errors(spark, base)) == kinds(error_groups(read_lines(spark, base, "app_log_lines")))
