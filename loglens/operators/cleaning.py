"""The access-log cleaner for common-format logs.

Keeps lines that fit the common format, drops static-asset requests and strips
the request method (and, when asked, the ``HTTP/1.1`` protocol).  It is a
narrow, shuffle-free chain of projections and filters apart from removing
repeated delivery rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import common as C
from loglens.operators.lines import each_line_once, line_position

CLEAN_COLUMNS = ["remote_addr", "time_local", "request_line", "status", "body_bytes_sent"]


def parse_common_log(lines: DataFrame) -> DataFrame:
    """Add ``matched`` and the five common-log fields (null when not matched)."""
    # The groups come out of a one-element generator, so filters on the fields
    # are not pushed below it with copies of the regular expression.
    g = lines.select("*", F.explode(F.array(C.common_log_groups(F.col("value")))).alias("__g"))
    return g.select(
        *lines.columns, F.col("__g").isNotNull().alias("matched"),
        *[F.get(F.col("__g"), i).alias(name) for i, name in enumerate(C.COMMON_LOG_GROUPS)],
    )


def drop_static_requests(parsed: DataFrame, prefix: str = C.STATIC_PREFIX) -> DataFrame:
    return parsed.filter(~F.col("request_line").startswith(prefix))


def clean_access_log(lines: DataFrame, strip_protocol: bool = False) -> DataFrame:
    """Kept lines with ``day``, their key and the five cleaned columns.

    Repeated delivery rows count once; equal lines at other offsets all stay.
    """
    parsed = drop_static_requests(parse_common_log(lines).filter(F.col("matched")))
    request = C.strip_request_method(F.col("request_line"))
    if strip_protocol:
        request = C.strip_request_protocol(request)
    cleaned = each_line_once(
        parsed, C.file_day(F.col("file_name")).alias("day"),
        "remote_addr", "time_local", request.alias("request_line"), "status", "body_bytes_sent",
    )
    return cleaned.select("day", *line_position(parsed), *CLEAN_COLUMNS)


def clean_log_counts(lines: DataFrame) -> DataFrame:
    """Per file day: lines dropped as malformed, dropped as static, and kept."""
    parsed = parse_common_log(lines)
    outcome = (
        F.when(~F.col("matched"), F.lit("malformed"))
        .when(F.col("request_line").startswith(C.STATIC_PREFIX), F.lit("static"))
        .otherwise(F.lit("kept"))
    )
    rows = each_line_once(parsed, C.file_day(F.col("file_name")).alias("day"), outcome.alias("o"))
    return rows.groupBy("day").agg(
        F.count_if(F.col("o") == "malformed").alias("malformed"),
        F.count_if(F.col("o") == "static").alias("static"),
        F.count_if(F.col("o") == "kept").alias("kept"),
    )
