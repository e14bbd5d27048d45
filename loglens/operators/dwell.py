"""Dwell time from the two location feeds.

Pipeline: tag each line with its feed, project subject/position/time, give it
the first failing check (``malformed``, ``out_of_range``, ``bad_time``) or
none, bucket accepted observations into time-of-day slots, keep one position
per subject, slot and second, measure the gap to the subject's next
observation (or the slot end), drop gaps of an hour or more and sum the rest
per position.

Scale: one subject may report far more often than the others.  The only
shuffle that sees raw rows is the per-second de-duplication, a two-phase
aggregation that collapses a busy subject inside each map task.  After it a
``(date, subject, slot)`` group holds at most one row per second of the day,
at most 86,400 rows, so the gap window is bounded whatever the data volume.

Dates: a line can pass the date check only for the date its own time text
starts with, so the all-dates variants classify every line once against its
own date (restricted to the dates named by the files) instead of looping
over dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import feeds as FD
from loglens.functions.common import file_day
from loglens.operators.lines import each_line_once, line_position

DEFAULT_CUTS = "09-17-24"
# Gaps this long or longer are not counted as dwell time.
MAX_GAP_MINUTES = FD.MAX_GAP_SECONDS // 60


def require_known_feeds(lines: DataFrame) -> None:
    """Fail when any file name starts with neither ``POS`` nor ``NET``.

    Reads only the file-name column; the job stops before any other work.
    """
    bad = lines.select("file_name").filter(FD.feed_of(F.col("file_name")).isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"feed file of unknown type: {bad[0].file_name!r}")


def with_known_feed(lines: DataFrame) -> DataFrame:
    """Add ``feed``; a line whose file name starts with neither ``POS`` nor ``NET`` fails the job."""
    unknown = F.raise_error(F.concat(F.lit("feed file of unknown type: "), F.col("file_name"))).cast("string")
    return lines.withColumn("feed", F.coalesce(FD.feed_of(F.col("file_name")), unknown))


def file_dates(lines: DataFrame) -> DataFrame:
    """Distinct ``yyyy-MM-dd`` dates named by the feed files.

    One row per calendar day at most (a few hundred per year of history), so
    it is broadcast without a size check: the bound comes from the calendar,
    not from the data volume.
    """
    return lines.select(file_date(F.col("file_name")).alias("date")).filter(F.col("date").isNotNull()).distinct()


def parse_location_feed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project either feed layout to ``feed, subject, position, time`` and a ``__short`` flag.

    ``feed`` is taken from a ``feed`` column when the input has one (see
    :func:`union_feeds`), otherwise from the file name.  ``__short`` marks
    lines with fewer fields than their feed needs (trailing empty fields do
    not count).  ``keep`` names input columns to carry along.
    """
    feed_col = F.col("feed") if "feed" in lines.columns else FD.feed_of(F.col("file_name"))
    where = line_position(lines)
    # Fields and feed come out of a one-element generator so that filters on the
    # projected columns are not pushed below it with copies of the split.
    split = lines.select(
        *where, *keep,
        F.inline(F.array(F.struct(FD.feed_fields(F.col("value")).alias("__f"), feed_col.alias("feed")))),
    )
    f = F.col("__f")
    feed = F.col("feed")

    def pick(i: int) -> Column:
        pos, net = FD.FEED_LAYOUTS["POS"][i], FD.FEED_LAYOUTS["NET"][i]
        return F.when(feed == "POS", F.get(f, pos)).otherwise(F.get(f, net))

    need = F.when(feed == "POS", F.lit(FD.FEED_LAYOUTS["POS"][3])).otherwise(F.lit(FD.FEED_LAYOUTS["NET"][3]))
    return split.select(
        *where, *keep, "feed",
        pick(0).alias("subject"), pick(1).alias("position"), pick(2).alias("time"),
        (F.size(f) < need).alias("__short"),
    )


def union_feeds(pos: DataFrame, net: DataFrame) -> DataFrame:
    """``UNION ALL`` of a POS and a NET line table, each row tagged with its ``feed``.

    For feeds kept in separate folders; a mixed folder is tagged by file
    name instead.  No shuffle: the union only concatenates the two scans.
    """
    return pos.withColumn("feed", F.lit("POS")).unionByName(net.withColumn("feed", F.lit("NET")))


def filter_observation_date(df: DataFrame, date: str) -> DataFrame:
    """Rows whose raw ``time`` text starts with ``date`` (a ``yyyy-MM-dd`` string)."""
    FD.check_date(date)
    return df.filter(F.col("time").startswith(date))


def with_epoch_seconds(df: DataFrame) -> DataFrame:
    """Add ``epoch``: whole seconds since 1970 of a valid ``time``, read as UTC wall clock; null otherwise."""
    return df.withColumn("epoch", F.when(FD.strict_feed_time(F.col("time")), FD.epoch_seconds(F.col("time"))))


def with_time_slot(df: DataFrame, cuts: str = DEFAULT_CUTS) -> DataFrame:
    """Add ``slot``: the time-of-day slot label of ``time``'s hour; null at or past the last cut or without an hour."""
    slots = FD.parse_cuts(cuts)
    return df.withColumn("slot", slots.label(F.substr(F.col("time"), F.lit(12), F.lit(2)).try_cast("int")))


def file_date(file_name: Column) -> Column:
    """The ``yyyy-MM-dd`` date a feed file's name carries."""
    d = file_day(file_name)
    return F.when(d != "", F.concat_ws("-", F.substr(d, F.lit(1), F.lit(4)), F.substr(d, F.lit(5), F.lit(2)),
                                       F.substr(d, F.lit(7), F.lit(2))))


def classify(lines: DataFrame, cuts: str = DEFAULT_CUTS, date: str | Column | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``feed``, ``subject``, ``position``, ``time``, ``date``, ``reject_reason``, ``epoch``, ``slot``.

    With a ``date`` string the checks are made against that date; with a
    column (such as :func:`file_date`) against each row's value.  Without it
    each line is checked against the date its own time starts with (``date``
    column); callers keep the dates they want.  ``keep`` names input columns
    to carry along.  Input rows are not de-duplicated here.
    """
    slots = FD.parse_cuts(cuts)
    if isinstance(date, str):
        FD.check_date(date)
    rows = parse_location_feed(lines, tuple(keep))
    time = F.col("time")
    if isinstance(date, str):
        day = F.lit(date)
    elif date is not None:
        rows = rows.withColumn("__date", date)
        day = F.col("__date")
    else:
        day = F.substr(time, F.lit(1), F.lit(10))
    hour = F.substr(time, F.lit(12), F.lit(2)).cast("int")
    valid_time = FD.strict_feed_time(time)
    reason = (
        F.when(F.col("__short"), F.lit("malformed"))
        .when(~time.startswith(day), F.lit("out_of_range"))
        .when(~valid_time, F.lit("bad_time"))
        .when(hour >= slots.last_cut, F.lit("out_of_range"))
    )
    out = rows.select(
        *line_position(rows), *keep, "feed",
        "subject", "position", "time",
        (day if date is not None else F.when(~F.col("__short"), day)).alias("date"),
        reason.alias("reject_reason"),
    )
    accepted = F.col("reject_reason").isNull()
    # Accepted rows already passed the strict time check, so the epoch and slot
    # are computed for them alone, without parsing the time again.
    return out.withColumn("epoch", F.when(accepted, FD.epoch_seconds(F.col("time")))).withColumn(
        "slot", F.when(accepted, slots.label(F.substr(F.col("time"), F.lit(12), F.lit(2)).cast("int")))
    )


def accepted_observations(lines: DataFrame, cuts: str = DEFAULT_CUTS, date: str | None = None,
                          named_dates: DataFrame | None = None) -> DataFrame:
    """Distinct accepted lines as ``date, subject, position, slot, epoch``.

    Without ``date``: every date the files name, each line under its own date.
    ``named_dates`` (one ``date`` column) replaces the dates named by the
    files of ``lines``, for callers that pass only part of the lines.
    """
    if date is not None:
        # An accepted line's time starts with the date, so its text contains it:
        # an exact pre-filter that reaches the scan before any line is split.
        lines = lines.filter(F.col("value").contains(date))
    c = classify(lines, cuts, date).filter(F.col("reject_reason").isNull())
    rows = each_line_once(c, "date", "subject", "position", "slot", "epoch")
    if date is None:
        named = file_dates(lines) if named_dates is None else named_dates.select("date")
        rows = rows.join(F.broadcast(named), "date", "left_semi")
    return rows


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per date, subject, slot and second; the greatest position (binary order) wins."""
    return obs.groupBy("date", "subject", "slot", "epoch").agg(
        F.max("position").alias("position"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.min("position") != F.max("position")).alias("had_conflict"),
    )


def next_observation_gap(deduped: DataFrame) -> DataFrame:
    """Add ``next_epoch``: the subject's next observation in the same date and slot (null for the last).

    The window's groups are ``(date, subject, slot)`` after de-duplication to
    one row per second, so none holds more than 86,400 rows.
    """
    w = Window.partitionBy("date", "subject", "slot").orderBy("epoch")
    return deduped.withColumn("next_epoch", F.lead("epoch").over(w))


def close_at_slot_end(df: DataFrame, cuts: str = DEFAULT_CUTS) -> DataFrame:
    """End each slot's last observation at the slot boundary, and add ``gap_seconds``.

    Plain arithmetic on the date's midnight, so a cut of 24 ends at the next
    midnight.
    """
    slots = FD.parse_cuts(cuts)
    slot_end = FD.midnight_epoch(F.col("date")) + slots.end_hour(F.col("slot")).cast("long") * 3600
    return df.withColumn("next_epoch", F.coalesce(F.col("next_epoch"), slot_end)).withColumn(
        "gap_seconds", F.col("next_epoch") - F.col("epoch")
    )


def long_gap(max_gap_minutes: int = MAX_GAP_MINUTES) -> Column:
    """True for a gap of ``max_gap_minutes`` or more, which is not counted as dwell."""
    return F.col("gap_seconds") >= max_gap_minutes * 60


def drop_long_gaps(gaps: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Keep gaps strictly under ``max_gap_minutes``; longer gaps are dropped, not capped."""
    return gaps.filter(~long_gap(max_gap_minutes))


def observation_gaps(deduped: DataFrame, cuts: str = DEFAULT_CUTS) -> DataFrame:
    """Gap from each observation to the next of its subject and slot, or to the slot end, with ``kept``."""
    return close_at_slot_end(next_observation_gap(deduped), cuts).withColumn("kept", ~long_gap())


def dwell_seconds(gaps: DataFrame) -> DataFrame:
    """Kept gaps summed per date, subject, position and slot, with minutes."""
    return (
        drop_long_gaps(gaps)
        .groupBy("date", "subject", "position", "slot")
        .agg(F.sum("gap_seconds").cast("long").alias("seconds"))
        .withColumn("minutes", F.col("seconds") / 60.0)
    )


def dwell_time(lines: DataFrame, cuts: str = DEFAULT_CUTS, date: str | None = None,
               named_dates: DataFrame | None = None) -> DataFrame:
    """Dwell per date, subject, position and slot (one date, or every date the files name)."""
    obs = accepted_observations(lines, cuts, date, named_dates)
    return dwell_seconds(observation_gaps(dedupe_observations(obs), cuts))


def observation_date(lines: DataFrame) -> Column:
    """The ``yyyy-MM-dd`` prefix of each feed line's time, the only date its dwell can count for.

    Null when the line has no date-shaped time (such lines never count).
    Computed from the raw line, so it can be stored beside it.
    """
    fields = FD.feed_fields(F.col("value"))
    feed = F.col("feed") if "feed" in lines.columns else FD.feed_of(F.col("file_name"))
    time = F.when(feed == "POS", F.get(fields, FD.FEED_LAYOUTS["POS"][2])).otherwise(
        F.get(fields, FD.FEED_LAYOUTS["NET"][2]))
    day = F.substr(time, F.lit(1), F.lit(10))
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day)


def reject_counts_all_dates(lines: DataFrame, cuts: str = DEFAULT_CUTS) -> DataFrame:
    """Lines per date and reason, classifying the whole table once.

    A line fails the date check for every date but its own, so per date D:
    malformed lines are the global malformed count; lines checked against
    their own date D keep their own reason; every other well-formed line is
    ``out_of_range`` for D.  One aggregation per line date (malformed lines
    have none) gives both the per-date counts and, summed, the global ones,
    without pairing lines with dates.
    """
    c = each_line_once(classify(lines, cuts), "date", "reject_reason")
    by_date = c.groupBy("date").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason") == "bad_time").alias("bad_time"),
        F.count_if(F.col("reject_reason") == "out_of_range").alias("late_hour"),
        F.count_if(F.col("reject_reason") == "malformed").alias("malformed_here"),
        F.count(F.lit(1)).alias("own_lines"),
    )
    # Scalar subqueries over the small per-date table; Spark shares its exchange with the main branch.
    malformed = by_date.select(F.coalesce(F.sum("malformed_here"), F.lit(0))).scalar()
    formed = by_date.select(F.coalesce(F.sum(F.col("own_lines") - F.col("malformed_here")), F.lit(0))).scalar()
    dates = F.broadcast(file_dates(lines))
    per_date = dates.join(by_date.filter(F.col("date").isNotNull()), "date", "left").na.fill(
        0, ["accepted", "bad_time", "late_hour", "own_lines"]
    )
    per_date = per_date.withColumn("malformed", malformed).withColumn(
        "out_of_range", formed - F.col("own_lines") + F.col("late_hour")
    )
    long = per_date.select(
        "date",
        F.explode(F.array(
            F.struct(F.lit(None).cast("string").alias("reject_reason"), F.col("accepted").alias("n")),
            F.struct(F.lit("malformed").alias("reject_reason"), F.col("malformed").alias("n")),
            F.struct(F.lit("out_of_range").alias("reject_reason"), F.col("out_of_range").alias("n")),
            F.struct(F.lit("bad_time").alias("reject_reason"), F.col("bad_time").alias("n")),
        )).alias("r"),
    )
    return long.select("date", "r.reject_reason", F.col("r.n").cast("long").alias("n_lines")).filter(
        F.col("n_lines") > 0
    )


def position_occupancy(dwell: DataFrame) -> DataFrame:
    """Per date, slot and position: distinct subjects and total time."""
    return (
        dwell.groupBy("date", "slot", "position")
        .agg(F.count_distinct("subject").alias("subjects"), F.sum("seconds").cast("long").alias("seconds"))
        .withColumn("minutes", F.col("seconds") / 60.0)
    )


def subject_daily_dwell(dwell: DataFrame) -> DataFrame:
    """Per date and subject: total time, distinct positions and the longest-held position."""
    per_pos = dwell.groupBy("date", "subject", "position").agg(F.sum("seconds").alias("s"))
    return per_pos.groupBy("date", "subject").agg(
        F.sum("s").cast("long").alias("seconds"),
        F.count(F.lit(1)).alias("positions"),
        F.min_by("position", F.struct((-F.col("s")).alias("neg"), F.col("position").alias("p"))).alias("top_position"),
    )


def position_transitions(deduped: DataFrame) -> DataFrame:
    """Moves between differing positions of consecutive observations, per date and slot."""
    w = Window.partitionBy("date", "subject", "slot").orderBy("epoch")
    moves = deduped.withColumn("from_position", F.lag("position").over(w)).filter(
        F.col("from_position").isNotNull() & (F.col("from_position") != F.col("position"))
    )
    return moves.groupBy("date", "slot", "from_position", F.col("position").alias("to_position")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("subject").alias("subjects")
    )


def subject_home_positions(dwell: DataFrame, top: int = 3) -> DataFrame:
    """Each subject's usual positions per slot, learned from its dwell history.

    For every subject and slot the positions are ranked by total seconds over
    all dates (ties by position); the ``top`` best are kept with the number of
    days the subject was seen there and their share of the subject's time in
    that slot.  A current observation at a position outside this list is
    unusual for the subject.
    """
    per_pos = dwell.groupBy("subject", "slot", "position").agg(
        F.sum("seconds").cast("long").alias("seconds"), F.count_distinct("date").alias("days")
    )
    w_total = Window.partitionBy("subject", "slot")
    ranked = per_pos.withColumn("share", F.col("seconds") / F.sum("seconds").over(w_total))
    w = Window.partitionBy("subject", "slot").orderBy(F.desc("seconds"), F.asc("position"))
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)


def hourly_occupancy(gaps: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Per date, position and hour of day: subjects present and seconds spent, from kept gaps.

    Each kept gap is credited to its position as in :func:`dwell_seconds`,
    then split at the hour boundary it crosses: a kept gap is shorter than
    an hour, so it touches at most two hours.  Gaps never leave their slot,
    so every hour lies within the observation's date.
    """
    hour_start = F.floor(F.col("epoch") / 3600) * 3600
    boundary = hour_start + 3600
    pieces = F.array(
        F.struct(hour_start.alias("h"), (F.least(F.col("next_epoch"), boundary) - F.col("epoch")).alias("s")),
        F.struct(boundary.alias("h"), (F.col("next_epoch") - boundary).alias("s")),
    )
    split = drop_long_gaps(gaps, max_gap_minutes).select("date", "subject", "position", F.inline(pieces))
    split = split.filter(F.col("s") > 0).withColumn(
        "hour", ((F.col("h") - FD.midnight_epoch(F.col("date"))) / 3600).cast("int")
    )
    per_subject = split.groupBy("date", "position", "hour", "subject").agg(F.sum("s").alias("s"))
    return per_subject.groupBy("date", "position", "hour").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("s").cast("long").alias("seconds")
    )


def unusual_whereabouts(dwell: DataFrame, top: int = 3) -> DataFrame:
    """Dwell rows at positions outside the subject's usual positions for that slot.

    Usual positions are the ``top`` positions by total time over the whole
    history, ties by position (as in :func:`subject_home_positions`).  Both
    steps are windows over the dwell rows of one subject and slot (dates
    times positions, already aggregated), so the lines are read once and no
    join is needed.
    """
    by_position = Window.partitionBy("subject", "slot", "position")
    totals = dwell.withColumn("__total", F.sum("seconds").over(by_position))
    order = Window.partitionBy("subject", "slot").orderBy(F.desc("__total"), F.asc("position"))
    ranked = totals.withColumn("__rank", F.dense_rank().over(order))
    return ranked.filter(F.col("__rank") > top).drop("__total", "__rank")
