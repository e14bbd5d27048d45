"""Streaming jobs: parsed request table, running page views, hourly views with a
lateness cut-off, error-burst alerts, feed quality counters and dwell time.

Each ``stream_*`` function takes a streaming DataFrame of landed lines (see
:func:`loglens.sources.tables.stream_lines`), a state folder and a checkpoint
folder, runs until every available file is processed, and returns the
resulting table as a batch DataFrame.  Restarting with the same folders
continues where the last run stopped, without losing or repeating lines.

A file may land again at any time, so Spark's state keeps the key of every
counted line, on disk.  It grows with the lines: about the size of their file
names and offsets.  Counts are kept in Spark's state too; each batch writes the
counts that it changed.

Lateness is judged by arrival: a line counts for its hour (or ten-minute
window) only when its file landed before the hour's end plus the allowed
delay.  That rule depends on the line alone, so the result is the same
however the lines are cut into micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import access_log as AL
from loglens.operators import app_log as AO
from loglens.operators import dwell as DW
from loglens.session import use_wall_clock
from loglens.sources.tables import LINE_KEY
from loglens.streaming.state import BatchTable, use_disk_state

PARSED_STREAM_COLUMNS = [
    "file_name", "byte_offset", "remote_addr", "time_local", "request", "status", "valid", "reject_reason",
    "arrived_at",
]
HOUR_CLOSE_DELAY_SECONDS = 6 * 3600
ALERT_WINDOW_SECONDS = 600
ALERT_DELAY_SECONDS = 70 * 60
ALERT_MIN_ERRORS = 5
CLOSED_HOUR_SCHEMA = "hour string, views bigint"
ALERT_SCHEMA = "service string, window_start timestamp, errors bigint"


def run_stream(rows: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "update") -> None:
    """Process every available file behind ``rows`` with ``handle(batch, batch_id)``, then stop.

    ``handle`` reads its batch once: every reading runs the stateful steps again.
    """
    use_disk_state(rows.sparkSession)
    query = (
        rows.writeStream.foreachBatch(handle)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_parse_access_log(spark: SparkSession, source: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Append each newly landed access-log line, parsed, to the request table (exactly once)."""
    use_wall_clock(spark)
    rows = AL.parse_combined_log(source).select(*PARSED_STREAM_COLUMNS).dropDuplicates(LINE_KEY)
    table = BatchTable(spark, os.path.join(state, "requests"), rows.schema)
    run_stream(rows, checkpoint, table.write, "append")
    return table.read().drop("batch")


def stream_page_views(spark: SparkSession, source: DataFrame, pages: DataFrame, state: str,
                      checkpoint: str) -> DataFrame:
    """Running valid views per tracked page; a line that lands again isn't counted again."""
    use_wall_clock(spark)
    views = AL.filter_pages(AL.filter_valid_requests(AL.parse_combined_log(source)), pages)
    counts = views.dropDuplicates(LINE_KEY).groupBy("request").agg(F.count(F.lit(1)).alias("views"))
    table = BatchTable(spark, os.path.join(state, "page_views"), counts.schema)
    run_stream(counts, checkpoint, table.write)
    return table.latest(["request"])


def stream_hourly_views_watermark(spark: SparkSession, source: DataFrame, state: str, checkpoint: str,
                                  delay_seconds: int = HOUR_CLOSE_DELAY_SECONDS) -> DataFrame:
    """Hourly valid views, each hour closing ``delay_seconds`` after it ends; later lines count as late.

    A line is on time when its file's arrival time is known and before the
    end of the line's hour plus the delay.  Once a counted line has arrived after
    that point, the hour is closed and handed on; see :func:`closed_hours`.
    """
    use_wall_clock(spark)
    valid = AL.with_request_time(AL.filter_valid_requests(AL.parse_combined_log(source)))
    lines = valid.filter(F.col("hour_key").isNotNull()).dropDuplicates(LINE_KEY)
    close_at = F.unix_seconds(F.date_trunc("hour", "request_ts")) + 3600 + delay_seconds
    arrived = F.unix_seconds(F.col("arrived_at").cast("timestamp"))
    on_time = F.coalesce(arrived < close_at, F.lit(False))
    counts = lines.groupBy(F.col("hour_key").alias("hour")).agg(
        F.count_if(on_time).alias("views"), F.count_if(~on_time).alias("late_lines"),
        F.max(arrived).alias("arrived_s"), F.max(close_at).alias("close_at"),
    )
    table = BatchTable(spark, os.path.join(state, "hourly"), counts.schema)
    closed = BatchTable(spark, os.path.join(state, "closed_hours"), CLOSED_HOUR_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        hours = table.latest(["hour"], until=batch_id)
        now = hours.select(F.max("arrived_s")).scalar()
        closed.write_new(hours.filter(F.col("close_at") <= now), ["hour"], batch_id)

    run_stream(counts, checkpoint, handle)
    return table.latest(["hour"]).select("hour", "views", "late_lines")


def closed_hours(spark: SparkSession, state: str) -> DataFrame:
    """Closed hours with their views, each once, with the ``batch`` that closed it."""
    return BatchTable(spark, os.path.join(state, "closed_hours"), CLOSED_HOUR_SCHEMA).read()


def stream_app_error_alerts(spark: SparkSession, source: DataFrame, state: str, checkpoint: str,
                            min_errors: int = ALERT_MIN_ERRORS) -> DataFrame:
    """Service and ten-minute window pairs with at least ``min_errors`` error records that arrived in time.

    An error line is used when its file arrived before the window start plus
    70 minutes.  The batch in which a window reaches the threshold hands on its
    alert; see :func:`raised_alerts`.  The result has the final counts.
    """
    use_wall_clock(spark)
    arrived = F.unix_seconds(F.col("arrived_at").cast("timestamp"))
    used = AO.error_records(source, ALERT_WINDOW_SECONDS).filter(
        F.col("is_error") & (arrived < F.col("window_s") + ALERT_DELAY_SECONDS))
    counts = used.dropDuplicates(LINE_KEY).groupBy(
        "service", F.timestamp_seconds("window_s").alias("window_start")).agg(F.count(F.lit(1)).alias("errors"))
    table = BatchTable(spark, os.path.join(state, "windows"), counts.schema)
    alerts = BatchTable(spark, os.path.join(state, "alerts"), ALERT_SCHEMA)
    keys = ["service", "window_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        changed = table.read().filter((F.col("batch") == batch_id) & (F.col("errors") >= min_errors))
        alerts.write_new(changed.drop("batch"), keys, batch_id)

    run_stream(counts, checkpoint, handle)
    return table.latest(keys).filter(F.col("errors") >= min_errors)


def raised_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Alerts as they were raised, one per service and window, with the ``batch`` that raised each."""
    return BatchTable(spark, os.path.join(state, "alerts"), ALERT_SCHEMA).read()


def stream_feed_quality(spark: SparkSession, source: DataFrame, state: str, checkpoint: str,
                        cuts: str = DW.DEFAULT_CUTS) -> DataFrame:
    """Running line counts per file day, feed and reason, each day's files checked against that day."""
    lines = DW.classify(DW.with_known_feed(source), cuts, DW.file_date(F.col("file_name")))
    counts = lines.filter(F.col("date").isNotNull()).dropDuplicates(LINE_KEY).groupBy(
        "date", "feed", "reject_reason").agg(F.count(F.lit(1)).alias("n_lines"))
    table = BatchTable(spark, os.path.join(state, "quality"), counts.schema)
    run_stream(counts, checkpoint, table.write)
    return table.latest(["date", "feed", "reject_reason"])


def touched_dates(lines: DataFrame) -> DataFrame:
    """Dates that ``lines`` bear on: those named by their files, the day before each, and those of their own times."""
    named = lines.select(DW.file_date(F.col("file_name")).alias("d")).filter(F.col("d").isNotNull()).distinct()
    before = named.select(F.date_format(F.date_sub(F.to_date("d"), 1), "yyyy-MM-dd").alias("d"))
    own = lines.select(DW.observation_date(lines).alias("d")).filter(F.col("d").isNotNull())
    return named.unionByName(before).unionByName(own).distinct().withColumnRenamed("d", "date")


def replace_dwell_dates(spark: SparkSession, all_lines: DataFrame, dates: DataFrame, table: str,
                        cuts: str = DW.DEFAULT_CUTS, named_dates: DataFrame | None = None) -> None:
    """Recompute the dwell rows of ``dates`` from ``all_lines`` and replace those date partitions.

    ``all_lines`` may be cut down to the lines whose time falls on ``dates``
    when ``named_dates`` gives the dates named by all files so far.  Without
    it, the dates come from the file names of ``all_lines`` and only lines
    whose own time falls on ``dates`` go on to the dwell computation (a
    date's rows depend on no other line).
    """
    if named_dates is None:
        named_dates = DW.file_dates(all_lines)
        # Dates come from file names and the calendar: a few per landing.
        days = [r.date for r in dates.select("date").distinct().collect()]
        all_lines = all_lines.filter(DW.observation_date(all_lines).isin(days))
    dwell = DW.dwell_time(all_lines, cuts, named_dates=named_dates).join(F.broadcast(dates), "date", "left_semi")
    (dwell.select("date", "subject", "position", "slot", "seconds", "minutes")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table))


def read_dwell_table(spark: SparkSession, table: str) -> DataFrame:
    """The date-partitioned dwell table, with ``date`` as ``yyyy-MM-dd`` text."""
    t = spark.read.option("basePath", table).schema(
        "subject string, position string, slot string, seconds bigint, minutes double, date string").parquet(table)
    return t.select("date", "subject", "position", "slot", "seconds", "minutes")


def stream_dwell_time(spark: SparkSession, source: DataFrame, state: str, checkpoint: str,
                      cuts: str = DW.DEFAULT_CUTS) -> DataFrame:
    """Dwell per date, subject, position and slot, kept current as feed files land.

    Each batch stores its new lines and recomputes the dates that they bear on
    from all lines so far; those date partitions of the dwell table are replaced.
    A date's dwell depends only on lines whose time falls on that date, so
    lines are stored by that date and a batch reads only the dates it recomputes.
    """
    tagged = DW.with_known_feed(source)
    rows = tagged.select(*LINE_KEY, "value", "feed").dropDuplicates(LINE_KEY)
    table = os.path.join(state, "dwell")
    run_stream(rows, checkpoint, lambda batch, batch_id: land_feed_lines(spark, batch, batch_id, state, table, cuts), "append")
    return read_dwell_table(spark, table)


def feed_store(spark: SparkSession, state: str) -> tuple[BatchTable, BatchTable]:
    """The feed lines landed so far, by the date of their time, and the dates that their files name."""
    lines = BatchTable(spark, os.path.join(state, "lines"), "file_name string, byte_offset long, value string, feed string, obs_date string",
                       partition_by=["obs_date"])
    return lines, BatchTable(spark, os.path.join(state, "named_dates"), "date string")


def land_feed_lines(spark: SparkSession, lines: DataFrame, landing: int, state: str, table: str, cuts: str = DW.DEFAULT_CUTS) -> None:
    """Store a landing's feed lines below ``state`` and replace the dates in the dwell ``table`` that they bear on.

    Only the stored lines of those dates are read again.  ``landing`` grows from landing to
    landing; one that runs again replaces its own lines.
    """
    store, named = feed_store(spark, state)
    tagged = lines if "feed" in lines.columns else DW.with_known_feed(lines)
    store.write(tagged.withColumn("obs_date", DW.observation_date(tagged)), landing)
    so_far = store.read().filter(F.col("batch") <= landing)
    new = so_far.filter(F.col("batch") == landing)
    named.write(DW.file_dates(new), landing)
    touched = touched_dates(new)
    # Dates come from file names and the calendar: a few per landing.
    days = [r.date for r in touched.collect()]
    lines = so_far.filter(F.col("obs_date").isin(days)).drop("obs_date", "batch")
    replace_dwell_dates(spark, lines, touched, table, cuts, named_dates=named.read().select("date").distinct())
