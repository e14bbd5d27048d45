"""Scheduled web reports: the nightly run over plain log files and the weekly page review."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import access_log as AL
from loglens.operators import traffic as T
from loglens.operators.incidents import incident_hours as _incident_hours
from loglens.plans.access import run_load_parsed_access_log, stored_requests
from loglens.session import use_wall_clock, work_dir
from loglens.sinks import refuse_overlap, write_report, write_table
from loglens.sources.tables import read_lines, read_table
from loglens.sources.text import scan_log_lines

REPORTS = ("page_views", "unique_ips", "hourly_views", "browsers", "referrers")
REQUEST_COLUMNS = ("file_name", *AL.PARSED_COLUMNS, "valid", "reject_reason", "request_ts", "hour_key", "day")


def nightly_web_reports(spark: SparkSession, folder: str, pages: DataFrame, requests: str) -> DataFrame:
    """All web reports over the plain log files of a folder and its subfolders: ``report, key, n``.

    The files are parsed once, into a table at ``requests`` that replaces the previous run's;
    the reports read it.  Every line counts, equal ones too.
    """
    use_wall_clock(spark)
    refuse_overlap(requests, [folder])
    parsed = AL.with_request_time(AL.parse_combined_log(scan_log_lines(spark, folder, subfolders=True)))
    write_table(parsed.select(*REQUEST_COLUMNS), requests)
    return T.web_reports(spark.read.parquet(requests), pages)


def run_nightly_web_reports(spark: SparkSession, folder: str, pages: DataFrame, output: str) -> None:
    """Write the parsed requests and each report, as sorted ``key<TAB>count`` lines, below ``output``; replaces both."""
    refuse_overlap(output, [folder])
    path = work_dir(spark, "nightly")
    nightly_web_reports(spark, folder, pages, os.path.join(output, "requests")).write.parquet(path)
    counts = spark.read.parquet(path)
    for report in REPORTS:
        write_report(counts.where(F.col("report") == report), os.path.join(output, report), "key", "n")


def weekly_page_review(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Views, visitors and errors of each tracked page and week beside the week before, from the stored request table.

    Without a ``table`` of requests, one is loaded from the landed lines first.
    """
    if table is None:
        table = work_dir(spark, "requests")
        run_load_parsed_access_log(spark, read_lines(spark, base_dir, "access_log"), table)
    return T.weekly_page_review(stored_requests(spark, table), read_table(spark, base_dir, "tracked_pages"))


def incident_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour by hour, the web servers' failures beside the applications' errors."""
    use_wall_clock(spark)
    return _incident_hours(read_lines(spark, base_dir, "access_log"), read_lines(spark, base_dir, "app_log_lines"))
