"""Streaming jobs over a folder of landed tables.

Each function streams the landed table's files, keeping its checkpoint and
state in a fresh folder under the session's shared checkpoint folder, and
returns the final result once every available file has been processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglens.session import use_wall_clock, work_dir
from loglens.sources.tables import read_table, stream_lines
from loglens.streaming import jobs as SJ
from loglens.streaming import new_errors


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, "streams", name)
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")


def stream_parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    state, ckpt = _folders(spark, "parse_access_log")
    return SJ.stream_parse_access_log(spark, stream_lines(spark, base_dir, "access_log"), state, ckpt)


def stream_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    state, ckpt = _folders(spark, "page_views")
    pages = read_table(spark, base_dir, "tracked_pages")
    return SJ.stream_page_views(spark, stream_lines(spark, base_dir, "access_log"), pages, state, ckpt)


def stream_hourly_views_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    state, ckpt = _folders(spark, "hourly_views")
    return SJ.stream_hourly_views_watermark(spark, stream_lines(spark, base_dir, "access_log"), state, ckpt)


def stream_app_error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    state, ckpt = _folders(spark, "app_error_alerts")
    return SJ.stream_app_error_alerts(spark, stream_lines(spark, base_dir, "app_log_lines"), state, ckpt)


def stream_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    state, ckpt = _folders(spark, "feed_quality")
    return SJ.stream_feed_quality(spark, stream_lines(spark, base_dir, "feed_lines"), state, ckpt)


def stream_dwell_time(spark: SparkSession, base_dir: str) -> DataFrame:
    state, ckpt = _folders(spark, "dwell_time")
    return SJ.stream_dwell_time(spark, stream_lines(spark, base_dir, "feed_lines"), state, ckpt)


def stream_new_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kind of application error once, announced as soon as its first record's trace is whole."""
    state, ckpt = _folders(spark, "new_errors")
    return new_errors.stream_new_errors(spark, stream_lines(spark, base_dir, "app_log_lines"), state, ckpt)
