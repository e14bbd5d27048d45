"""Cleaner jobs over the common-format access log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import cleaning as CL
from loglens.operators.lines import distinct_lines, line_position
from loglens.sinks import refuse_overlap, write_partitioned_text
from loglens.sources.tables import read_lines, table_path


def parse_common_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct common-log line with ``matched`` and its five fields."""
    parsed = CL.parse_common_log(read_lines(spark, base_dir, "common_log"))
    return distinct_lines(parsed.select("file_name", "byte_offset", "matched", *CL.CLEAN_COLUMNS))


def clean_access_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, method-stripped lines with their file day."""
    return CL.clean_access_log(read_lines(spark, base_dir, "common_log"))


def clean_access_log_stripped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaner with trailing ``HTTP/1.1`` stripping switched on."""
    return CL.clean_access_log(read_lines(spark, base_dir, "common_log"), strip_protocol=True)


def clean_log_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.clean_log_counts(read_lines(spark, base_dir, "common_log"))


def run_clean_access_log(spark: SparkSession, lines: DataFrame, output: str, strip_protocol: bool = False,
                         inputs: tuple[str, ...] = ()) -> None:
    """Write kept lines tab-joined into ``output/day=<yyyymmdd>``, one folder per day of the input.

    Lines keep file order within a day.  Only the days present in ``lines``
    are replaced; a day whose lines were all dropped is replaced by an empty
    folder.
    """
    refuse_overlap(output, inputs)
    cleaned = CL.clean_access_log(lines, strip_protocol)
    write_partitioned_text(cleaned, output, "day", CL.CLEAN_COLUMNS, "\t", order_by=line_position(lines))
    counts = CL.clean_log_counts(lines).filter(F.col("kept") == 0).select("day")
    for row in counts.toLocalIterator():
        spark.createDataFrame([], "value string").write.mode("overwrite").text(os.path.join(output, f"day={row.day}"))


def run_clean_access_log_job(spark: SparkSession, base_dir: str, output: str, strip_protocol: bool = False) -> None:
    src = table_path(base_dir, "common_log")
    run_clean_access_log(spark, read_lines(spark, base_dir, "common_log"), output, strip_protocol, inputs=(src,))
