"""Reading the landed tables.

A landed line table holds one row per text line: ``file_name``, ``byte_offset``,
``value`` and ``arrived_at``.  A file that was delivered twice appears twice, so
``(file_name, byte_offset)`` identifies a line and its copies are identical.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, byte_offset bigint, value string, arrived_at timestamp_ntz"
LINE_KEY = ["file_name", "byte_offset"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed line table with its declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(base_dir, name))


def stream_lines(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landed line table as a stream of newly landed parquet files.

    The glob lets a single-file table and a folder of landed files be read the
    same way; new files matching it are picked up as they appear.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base_dir, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
