"""Visitor-behaviour jobs: sessions, anomalous hours and crawler detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import behaviour as BH
from loglens.operators import sessions as SE
from loglens.session import use_wall_clock
from loglens.sources.tables import read_lines, read_table


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return read_lines(spark, base_dir, "access_log")


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.visitor_sessions(_access(spark, base_dir)).select(
        "remote_addr", "http_user_agent", "session_start", "session_end", "requests", "pages"
    )


def session_summary_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_summary_per_day(SE.visitor_sessions(_access(spark, base_dir)))


def traffic_anomaly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return BH.traffic_anomaly_hours(_access(spark, base_dir))


def crawler_client_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return BH.crawler_client_detection(_access(spark, base_dir))


def session_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often visitors go from one path to another within a session, and how many visitors do."""
    return SE.session_page_pairs(_access(spark, base_dir))


def crawler_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each tracked page's daily valid views sent by addresses classified as crawlers."""
    lines = _access(spark, base_dir)
    return BH.crawler_traffic_share(lines, read_table(spark, base_dir, "tracked_pages"))
