"""Incremental table maintenance: replace what each batch of landed files touches.

A landing batch is the set of files that arrived together (equal
``arrived_at``); batches are applied in arrival order, files restored
without an arrival time last.  For each batch the job finds the keys its
lines touch (hours, days, dates), recomputes exactly those keys from every
line landed so far, and overwrites only their partitions of the target table
(dynamic partition overwrite).  Recomputing from distinct lines makes a
replayed batch, or a file that lands twice, change nothing.

What has landed is best kept by day: :func:`land_access_lines` stores a landing in
the request table and :func:`loglens.streaming.jobs.land_feed_lines` in a table of feed
lines, and both then read only the days that the landing touches.

:func:`apply_hourly_batch`, :func:`apply_daily_page_views_batch` and
:func:`apply_dwell_batch` are the steps a scheduler runs when files land;
:func:`replay_batches` applies them one landing at a time.

Rebuilding a table from the whole landing history does not need one job per
landing: a key's final value is the one computed by the last batch that
touched it, from the lines landed up to that batch.  The ``merge_*`` and
``upsert_*`` jobs compute that state in a single plan and write it through
the same partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import access_log as AL
from loglens.operators import dwell as DW
from loglens.operators.lines import distinct_lines, each_line_once
from loglens.plans.access import on_days, run_load_parsed_access_log, stored_requests
from loglens.session import use_wall_clock, work_dir
from loglens.sources.tables import read_lines, read_table
from loglens.streaming.jobs import read_dwell_table, replace_dwell_dates, touched_dates


def landing_batches(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``(batch lines, lines landed so far)`` per distinct ``arrived_at``, in arrival order, null last.

    Only the distinct arrival times (one per landing event) reach the Spark
    driver; the lines themselves stay distributed.
    """
    times = [r.arrived_at for r in lines.select("arrived_at").distinct()
             .orderBy(F.col("arrived_at").asc_nulls_last()).toLocalIterator()]
    for t in times:
        if t is None:
            yield lines.filter(F.col("arrived_at").isNull()), lines
        else:
            yield lines.filter(F.col("arrived_at") == F.lit(t)), lines.filter(F.col("arrived_at") <= F.lit(t))


def _overwrite_partitions(rows: DataFrame, table: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(table))


def _read_partitioned(spark: SparkSession, table: str, schema: str, columns: list[str]) -> DataFrame:
    return spark.read.option("basePath", table).schema(schema).parquet(table).select(*columns)


def _valid_hours(lines: DataFrame) -> DataFrame:
    timed = AL.with_request_time(AL.filter_valid_requests(AL.parse_combined_log(lines)))
    return each_line_once(timed.filter(F.col("hour_key").isNotNull()), "hour_key", "day")


def _on_touched_days(landed: DataFrame, touched: DataFrame) -> DataFrame:
    """``landed`` without the days that no touched row has, if it is stored by day; the others' folders aren't read."""
    if "day" not in landed.columns:
        return landed
    return landed.where(on_days(F.col("day"), [r.day for r in touched.select("day").distinct().collect()]))


def touched_hours(batch: DataFrame, landed: DataFrame) -> DataFrame:
    """Views of the hours that ``batch`` touches; ``landed`` are raw lines or the stored requests."""
    hours = _valid_hours(batch).select("hour_key", "day").distinct()
    rows = _valid_hours(_on_touched_days(landed, hours)).join(F.broadcast(hours.drop("day")), "hour_key", "left_semi")
    return rows.groupBy(F.col("hour_key").alias("hour")).agg(F.count(F.lit(1)).alias("views"))


def apply_hourly_batch(batch: DataFrame, landed: DataFrame, table: str) -> None:
    """Recompute the hours ``batch`` touches from ``landed`` and replace them in ``table``."""
    _overwrite_partitions(touched_hours(batch, landed), table, "hour")


def merge_hourly_views(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The hourly valid-views table after every landing batch has been applied.

    Every line of an hour lands in a batch that touches that hour, so the
    last batch touching the hour counts all of its lines: the final value is
    the hour's count over all distinct lines.
    """
    use_wall_clock(spark)
    table = table or work_dir(spark, "incremental", "hourly_views")
    counts = _valid_hours(read_lines(spark, base_dir, "access_log")).groupBy(F.col("hour_key").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"))
    _overwrite_partitions(counts, table, "hour")
    return _read_partitioned(spark, table, "views bigint, hour string", ["hour", "views"])


def _valid_page_days(lines: DataFrame, pages: DataFrame) -> DataFrame:
    timed = AL.with_request_time(AL.filter_pages(AL.filter_valid_requests(AL.parse_combined_log(lines)), pages))
    return each_line_once(timed.filter(F.col("day").isNotNull()), "day", "request")


def touched_page_days(batch: DataFrame, landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Views of every tracked page on the days that ``batch`` touches; ``landed`` as in :func:`touched_hours`."""
    days = _valid_page_days(batch, pages).select("day").distinct()
    rows = _valid_page_days(_on_touched_days(landed, days), pages).join(F.broadcast(days), "day", "left_semi")
    return rows.groupBy("day", "request").agg(F.count(F.lit(1)).alias("views"))


def apply_daily_page_views_batch(batch: DataFrame, landed: DataFrame, pages: DataFrame, table: str) -> None:
    """Recompute every tracked page of the days ``batch`` touches and replace those days."""
    _overwrite_partitions(touched_page_days(batch, landed, pages), table, "day")


def land_access_lines(spark: SparkSession, batch: DataFrame, requests: str, hourly: str, daily: str, pages: DataFrame) -> None:
    """Store a landing in the request table and bring the hourly and daily tables up to date.

    Reads the landing and the stored days that it touches, however long the history is.
    """
    run_load_parsed_access_log(spark, batch, requests)
    landed = stored_requests(spark, requests)
    apply_hourly_batch(batch, landed, hourly)
    apply_daily_page_views_batch(batch, landed, pages, daily)


def merge_daily_page_views(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Valid views per day and tracked page after every landing batch has been applied."""
    use_wall_clock(spark)
    table = table or work_dir(spark, "incremental", "daily_page_views")
    pages = read_table(spark, base_dir, "tracked_pages")
    # As for hours: the last batch touching a day sees every line of that day.
    counts = _valid_page_days(read_lines(spark, base_dir, "access_log"), pages).groupBy("day", "request").agg(
        F.count(F.lit(1)).alias("views"))
    _overwrite_partitions(counts, table, "day")
    return _read_partitioned(spark, table, "request string, views bigint, day string", ["day", "request", "views"])


def apply_dwell_batch(spark: SparkSession, batch: DataFrame, landed: DataFrame, table: str,
                      cuts: str = DW.DEFAULT_CUTS) -> None:
    """Recompute the dates ``batch``'s files name (and the day before each) and replace them."""
    replace_dwell_dates(spark, landed, touched_dates(batch), table, cuts)


def replayed_dwell(lines: DataFrame, cuts: str = DW.DEFAULT_CUTS) -> DataFrame:
    """Dwell per date as left by applying every landing batch, in any order.

    A batch touches the dates of its own lines, so each date's final rows count
    every line of the date, however late it arrived.
    """
    obs = DW.classify(lines, cuts).filter(F.col("reject_reason").isNull())
    rows = distinct_lines(obs.select("file_name", "byte_offset", "date", "subject", "position", "slot", "epoch"))
    rows = rows.join(F.broadcast(DW.file_dates(lines)), "date", "left_semi")
    return DW.dwell_seconds(DW.observation_gaps(DW.dedupe_observations(rows), cuts))


def upsert_dwell_by_date(spark: SparkSession, base_dir: str, table: str | None = None,
                         cuts: str = DW.DEFAULT_CUTS) -> DataFrame:
    """The dwell table after every landing batch has replaced the dates it touches."""
    table = table or work_dir(spark, "incremental", "dwell")
    lines = read_lines(spark, base_dir, "feed_lines")
    DW.require_known_feeds(lines)
    dwell = replayed_dwell(lines, cuts).select("date", "subject", "position", "slot", "seconds", "minutes")
    _overwrite_partitions(dwell, table, "date")
    return read_dwell_table(spark, table)


def replay_batches(spark: SparkSession, lines: DataFrame, apply) -> None:
    """Apply a per-batch step to every landing batch in arrival order (one job per landing)."""
    for batch, landed in landing_batches(lines):
        apply(batch, landed)
