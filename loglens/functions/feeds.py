"""Column expressions and parameter checks for the two location feeds.

Feed files are tab-separated and named ``POS...`` or ``NET...``.  POS lines
carry subject, position and time in fields 0, 3 and 4 (five fields); NET
lines in fields 0, 2 and 3 (four fields).  Times are ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEED_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Field positions (subject, position, time) and the field count each feed needs.
FEED_LAYOUTS = {"POS": (0, 3, 4, 5), "NET": (0, 2, 3, 4)}
# A gap of this many seconds or more is not counted as dwell time.
MAX_GAP_SECONDS = 3600


@dataclass(frozen=True)
class Slots:
    """Time-of-day slots from increasing cut hours, e.g. ``09-17-24``.

    A slot ends at the first cut above the hour and is labelled
    ``previous-cut`` (``00`` before the first cut), keeping the caller's
    spelling.  Hours at or past the last cut belong to no slot.
    """

    labels: tuple[str, ...]
    ends: tuple[int, ...]

    def label(self, hour: Column) -> Column:
        expr = None
        for label, end in zip(self.labels, self.ends):
            expr = F.when(hour < end, F.lit(label)) if expr is None else expr.when(hour < end, F.lit(label))
        return expr

    def end_hour(self, slot: Column) -> Column:
        expr = None
        for label, end in zip(self.labels, self.ends):
            expr = F.when(slot == label, F.lit(end)) if expr is None else expr.when(slot == label, F.lit(end))
        return expr

    @property
    def last_cut(self) -> int:
        return self.ends[-1]


def parse_cuts(cuts: str) -> Slots:
    """Validate ``cuts`` (increasing hours in 0..24, dash-separated) and build the slots."""
    parts = cuts.split("-")
    try:
        hours = [int(p) for p in parts]
    except ValueError:
        raise ValueError(f"cuts must be dash-separated hours, got {cuts!r}") from None
    if not hours or any(h < 0 or h > 24 for h in hours) or any(a >= b for a, b in zip(hours, hours[1:])):
        raise ValueError(f"cuts must be increasing hours between 0 and 24, got {cuts!r}")
    if hours[0] == 0:
        raise ValueError(f"the first cut must be above hour 0, got {cuts!r}")
    previous = ["00", *parts[:-1]]
    return Slots(tuple(f"{a}-{b}" for a, b in zip(previous, parts)), tuple(hours))


def check_date(date: str) -> str:
    """Require a full ``yyyy-MM-dd`` calendar date."""
    try:
        parsed = dt.datetime.strptime(date, "%Y-%m-%d")
    except (TypeError, ValueError):
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}") from None
    if parsed.strftime("%Y-%m-%d") != date:
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}")
    return date


def feed_of(file_name: Column) -> Column:
    """``POS`` or ``NET`` by the (case-sensitive) prefix of the file's base name."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.when(base.startswith("POS"), F.lit("POS")).when(base.startswith("NET"), F.lit("NET"))


def feed_fields(value: Column) -> Column:
    """Tab-separated fields with trailing empty fields dropped."""
    return F.split(F.regexp_replace(value, r"\t+\z", ""), "\t")


def strict_feed_time(time: Column) -> Column:
    """True when the time is exactly ``yyyy-MM-dd HH:mm:ss`` and a real date and time."""
    return time.rlike(FEED_TIME_SHAPE) & F.try_to_timestamp(time, F.lit(FEED_TIME_FORMAT)).isNotNull()


def epoch_seconds(time: Column) -> Column:
    """Whole seconds since 1970 of a valid feed time read as UTC wall-clock (zone independent)."""
    day = F.unix_date(F.to_date(F.substr(time, F.lit(1), F.lit(10))))
    h = F.substr(time, F.lit(12), F.lit(2)).cast("long")
    m = F.substr(time, F.lit(15), F.lit(2)).cast("long")
    s = F.substr(time, F.lit(18), F.lit(2)).cast("long")
    return day.cast("long") * 86400 + h * 3600 + m * 60 + s


def midnight_epoch(date: Column) -> Column:
    """Epoch seconds of midnight of a ``yyyy-MM-dd`` date; null for text that is not a date."""
    return F.unix_date(F.to_date(F.try_to_timestamp(date, F.lit("yyyy-MM-dd")))).cast("long") * 86400
