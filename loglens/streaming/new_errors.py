"""Announcing each new kind of application error once, while the logs are still coming in.

A record's trace may be read later than the record, in any order, so nothing can be
said of a record before all lines up to the next one are there.  For each file the
stream's state therefore keeps stretches of lines without holes.  A stretch needs only
what its open ends tell: the trace lines before its first record head, and its last
record.  Stretches that meet are joined, and records between two heads are settled.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import applog as AP
from loglens.session import use_wall_clock
from loglens.streaming.jobs import run_stream
from loglens.streaming.state import BatchTable

KIND = ["exception_type", "location"]
FOUND = "file_name string, head_offset long, exception_type string, location string, settled boolean"
ANNOUNCED = "exception_type string, location string, file_name string, head_offset long"


class Trace(NamedTuple):
    """What trace lines tell of their record: the first line's exception type and the first code location."""

    traced: bool = False
    exception_type: str | None = None
    framed: bool = False
    location: str | None = None

    def then(self, later: Trace) -> Trace:
        first, frame = (self if self.traced else later), (self if self.framed else later)
        return Trace(first.traced, first.exception_type, frame.framed, frame.location)


class Stretch(NamedTuple):
    """The bytes from ``start`` to ``end`` of a file, all of whose lines were read."""

    start: int
    end: int
    before: Trace = Trace()
    head: int | None = None
    trace: Trace = Trace()

    def then(self, later: Stretch) -> tuple[Stretch, list[tuple[int, Trace]]]:
        """Both as one, and the record that this settles, if any."""
        if self.head is None:
            return Stretch(self.start, later.end, self.before.then(later.before), later.head, later.trace), []
        trace = self.trace.then(later.before)
        if later.head is None:
            return self._replace(end=later.end, trace=trace), []
        return Stretch(self.start, later.end, self.before, later.head, later.trace), [(self.head, trace)] if trace.traced else []


def join_stretches(stretches: Iterable[Stretch], over_holes: bool = False) -> tuple[list[Stretch], list[tuple[int, Trace]]]:
    """Stretches that meet as one, in order, and the records settled by that; ``over_holes`` joins all."""
    out, settled = [], []
    for stretch in sorted(stretches):
        if out and (over_holes or out[-1].end == stretch.start):
            out[-1], records = out[-1].then(stretch)
            settled += records
        else:
            out.append(stretch)
    return out, settled


def _follow(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add a file's new lines to its stretches; gives its settled records, and those still open as they stand."""
    held = [Stretch(a, b, Trace(*c), d, Trace(*e)) for a, b, c, d, e in json.loads(state.get[0])] if state.exists else []
    settled = []
    for chunk in chunks:
        starts = [s.start for s in held]
        lines, last = [], -1
        for at, end, head, *trace in chunk.sort_values("byte_offset").drop(columns="file_name").itertuples(index=False, name=None):
            place = bisect_right(starts, at) - 1
            if at == last or place >= 0 and at < held[place].end:
                continue  # delivered before
            last = at
            trace = Trace(*(None if x is None or x != x else x for x in trace))
            lines.append(Stretch(at, end, head=at) if head else Stretch(at, end, trace))
        held, records = join_stretches([*held, *lines])
        settled += records
    state.update((json.dumps(held),))
    whole, still_open = join_stretches(held, over_holes=True)
    still_open += [(s.head, s.trace) for s in whole if s.head is not None and s.trace.traced]
    rows = [(*r, True) for r in settled] + [(*r, False) for r in still_open] + [(None, Trace(), False)]
    yield pd.DataFrame([(key[0], head, t.exception_type, t.location, done) for head, t, done in rows],
                       columns=["file_name", "head_offset", *KIND, "settled"]).astype({"head_offset": "Int64"})


def stream_new_errors(spark: SparkSession, source: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """One row per kind of error, a kind being an exception type and a code location; either may be null.

    ``file_name`` and ``head_offset`` name a record of that kind.  A kind is announced by the batch that
    settles its first record; see :func:`announced_errors`.  The result also has the
    kinds of records that may still grow, such as a file's last one, as they stand.
    """
    use_wall_clock(spark)
    value = F.col("value")
    is_head = value.rlike(AP.HEAD_SHAPE) & AP.valid_date(F.substr(value, F.lit(1), F.lit(10)))
    framed = value.startswith(AP.FRAME_PREFIX)
    lines = source.select(
        "file_name", "byte_offset", (F.col("byte_offset") + F.octet_length(value) + 1).alias("end"), is_head.alias("head"),
        (value != "").alias("traced"), F.when(~is_head & (value != ""), AP.exception_type(value)).alias("exception_type"),
        framed.alias("framed"), F.when(framed, AP.frame_location(value)).alias("location"))
    rows = lines.groupBy("file_name").applyInPandasWithState(_follow, FOUND, "stretches string", "append", "NoTimeout")
    found = BatchTable(spark, os.path.join(state, "records"), FOUND)
    announced = BatchTable(spark, os.path.join(state, "announced"), ANNOUNCED)

    def one_each(records: DataFrame) -> DataFrame:
        return records.groupBy(*KIND).agg(F.min(F.struct("file_name", "head_offset")).alias("record")).select(*KIND, "record.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found.write(batch, batch_id)
        new = found.read().where((F.col("batch") == batch_id) & F.col("settled"))
        announced.write_new(one_each(new), KIND, batch_id)

    run_stream(rows, checkpoint, handle, "append")
    latest = F.max("batch").over(Window.partitionBy("file_name"))
    growing = found.read().where("not settled").withColumn("latest", latest).where("batch = latest and head_offset is not null")
    return one_each(announced.read().drop("batch").unionByName(growing.select(*KIND, "file_name", "head_offset")))


def announced_errors(spark: SparkSession, state: str) -> DataFrame:
    """The kinds of errors as they were announced, each once, with the ``batch`` that did."""
    return BatchTable(spark, os.path.join(state, "announced"), ANNOUNCED).read()
