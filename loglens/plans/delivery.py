"""Whether the logs arrived whole, across all landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.delivery import delivery_audit
from loglens.sources.tables import read_lines

LOGS = ("access_log", "common_log", "feed_lines", "app_log_lines")


def log_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each log and series of daily files: the days without a file and the bytes missing inside files."""
    lines = [read_lines(spark, base_dir, log).select(F.lit(log).alias("log"), "file_name", "byte_offset", "value") for log in LOGS]
    return delivery_audit(reduce(DataFrame.unionByName, lines))
