"""Line-level operators shared by every log type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.common import file_day
from loglens.sources.tables import LINE_KEY


def distinct_lines(df: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per ``(file_name, byte_offset)``; ``df`` must hold both key columns.

    Copies of a line are identical in every column, and every other column is
    computed from the line, so de-duplicating whole rows equals keeping one
    row per key.  Whole-row ``distinct`` is a hash aggregation on all columns
    (no sort), with a partial aggregation that removes copies inside each map
    task before the exchange.  Apply it after filtering and projecting, so the
    shuffle carries only the rows and columns a report needs.

    ``dealt_by`` names columns that the next steps group by.  Copies agree in
    them too, so one shuffle on these columns serves all steps.  Copies are then
    found in rows sorted by ``dealt_by``, the other columns and the line key:
    windows and joins that follow use the same order and need no sort of their own.
    """
    missing = [k for k in LINE_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns, missing {missing}")
    if not dealt_by:
        return df.distinct()
    rest = [c for c in df.columns if c not in (*dealt_by, *LINE_KEY)]
    copies = Window.partitionBy(*dealt_by, *rest, *LINE_KEY).orderBy(*LINE_KEY)
    dealt = df.repartition(*dealt_by).withColumn("__copy", F.row_number().over(copies))
    return dealt.filter(F.col("__copy") == 1).drop("__copy")


def line_position(df: DataFrame) -> list[str]:
    """The columns that say where a line came from, as present in ``df``."""
    return [c for c in (*LINE_KEY, "block_start", "line_id") if c in df.columns]


def each_line_once(df: DataFrame, *columns: str | Column, dealt_by: Sequence[str] = ()) -> DataFrame:
    """``columns`` of every line, after the columns of its position.

    Landed lines may have been delivered twice, so their copies are removed.
    Lines without the landed key (text files read directly, the stored request
    table) are there once already and need no shuffle.
    For ``dealt_by`` see :func:`distinct_lines`.
    """
    rows = df.select(*line_position(df), *columns)
    return distinct_lines(rows, dealt_by) if set(LINE_KEY) <= set(df.columns) else rows


def distinct_delivered_lines(lines: DataFrame) -> DataFrame:
    """De-duplicate a landed table, counting how many copies each line had."""
    return lines.groupBy(*LINE_KEY).agg(
        F.first("value").alias("value"),
        F.first("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def landing_delays(lines: DataFrame, late_after_hours: float = 6.0) -> DataFrame:
    """How late each host's daily files land, per host.

    A file's day is the 8-digit date in its name and its host the first path
    segment; its delay is ``arrived_at`` minus the end of that day, in hours.
    Files without an arrival time (restored from backups) are counted apart.
    One row per host: files, files with unknown arrival, median and maximum
    delay, and files later than ``late_after_hours``.  Work is one
    aggregation per file, then one per host.
    """
    files = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    day = file_day(F.col("file_name"))
    day_end = F.to_timestamp_ntz(F.concat(day, F.lit("235959")), F.lit("yyyyMMddHHmmss"))
    delay = (F.unix_seconds(F.col("arrived_at").cast("timestamp")) - F.unix_seconds(day_end.cast("timestamp")) - 1) / 3600.0
    per_file = files.select(
        F.substring_index(F.col("file_name"), "/", 1).alias("host"),
        F.when(day != "", delay).alias("delay_hours"),
        F.col("arrived_at").isNull().alias("unknown"),
    )
    return per_file.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("unknown").alias("unknown_arrival"),
        F.percentile_approx("delay_hours", 0.5, 10000).alias("median_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.count_if(F.col("delay_hours") > late_after_hours).alias("late_files"),
    )
