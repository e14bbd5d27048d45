"""Web failures and application errors side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import access as A
from loglens.functions import applog as AP
from loglens.operators.access_log import parse_combined_log, with_request_time
from loglens.operators.lines import each_line_once


def _by_hour(rows: DataFrame, what: str, total: str, errors: str, worst: str) -> DataFrame:
    """Rows and errors per hour, with the ``what`` that has most errors; the smallest text of several."""
    per_key = rows.groupBy("hour", what).agg(F.count("*").alias("n"), F.count_if("is_error").alias("e"))
    named = (F.col("e") > 0) & (F.col(what) != "")
    return per_key.groupBy("hour").agg(
        F.sum("n").alias(total), F.sum("e").alias(errors),
        F.min(F.when(named, F.struct((-F.col("e")).alias("e"), F.col(what).alias("key")))).getField("key").alias(worst))


def web_failures(lines: DataFrame) -> DataFrame:
    """``hour, responses, server_errors, failing_path`` of an access log."""
    parsed = with_request_time(parse_combined_log(lines)).where("hour_key is not null")
    status = A.status_number(F.col("status"))
    rows = each_line_once(parsed, F.col("hour_key").alias("hour"), "request", F.coalesce(status.between(500, 599), F.lit(False)).alias("is_error"))
    return _by_hour(rows, "request", "responses", "server_errors", "failing_path")


def app_failures(lines: DataFrame) -> DataFrame:
    """``hour, app_records, app_errors, failing_class`` of application logs."""
    v = F.col("value")
    records = lines.where(AP.valid_record_time(F.substr(v, F.lit(1), F.lit(19))) & (F.substr(v, F.lit(20), F.lit(1)) == ","))
    after_time = F.filter(F.slice(AP.app_tokens(v), F.lit(3), F.size(AP.app_tokens(v))), lambda x: x != "")
    rows = each_line_once(
        records, F.regexp_replace(F.substr(v, F.lit(1), F.lit(13)), "[- ]", "").alias("hour"),
        F.regexp_replace(F.get(after_time, F.lit(1)), r":\z", "").alias("class_name"),
        F.coalesce(F.upper(F.get(after_time, F.lit(0))).isin(*AP.ERROR_LEVELS), F.lit(False)).alias("is_error"))
    return _by_hour(rows, "class_name", "app_records", "app_errors", "failing_class")


def incident_hours(access_lines: DataFrame, app_lines: DataFrame) -> DataFrame:
    """Every hour that either log has, with both sides' totals, errors and most frequent failure."""
    both = web_failures(access_lines).join(app_failures(app_lines), "hour", "full")
    return both.fillna(0, ["responses", "server_errors", "app_records", "app_errors"])
