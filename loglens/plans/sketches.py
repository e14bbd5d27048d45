"""Approximate and sampled traffic report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import sketches as SK
from loglens.session import use_wall_clock
from loglens.sources.tables import read_lines, read_table


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return read_lines(spark, base_dir, "access_log")


def approx_unique_ips_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_unique_ips_per_page(_access(spark, base_dir), read_table(spark, base_dir, "tracked_pages"))


def approx_unique_visitors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_unique_visitors_per_hour(_access(spark, base_dir))


def approx_bytes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_bytes_quantiles(_access(spark, base_dir), read_table(spark, base_dir, "tracked_pages"))


def heavy_hitter_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.heavy_hitter_ips(_access(spark, base_dir))


def sampled_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.sampled_page_views(_access(spark, base_dir), read_table(spark, base_dir, "tracked_pages"))
