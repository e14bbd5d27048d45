"""Parsing and validating combined-format access logs.

``parse_combined_log`` turns landed lines into the request table.  Every line
gets a ``reject_reason``: ``malformed`` (fewer than 12 tokens or an empty time
token), ``bad_status`` (status not an integer), ``http_error`` (status 400 or
more) or null for a valid request.  Reports share this one parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import access as A
from loglens.operators.joins import keep_keys
from loglens.operators.lines import each_line_once

PARSED_COLUMNS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
]


def parse_combined_log(lines: DataFrame) -> DataFrame:
    """Request table of combined-format lines, one row per input row.

    Columns: the input columns, the eight parsed fields, ``valid`` and
    ``reject_reason``.  Malformed lines keep null fields.  Duplicated input
    rows are not removed here; call :func:`each_line_once` where needed.
    Rows of the stored request table are parsed already and come back as they are.
    """
    if "value" not in lines.columns and "reject_reason" in lines.columns:
        return lines
    # The tokens come out of a one-element generator: filters on parsed fields
    # then stay above it instead of being pushed down with a copy of the split.
    tok = lines.select("*", F.explode(F.array(A.access_tokens(F.col("value")))).alias("__t"))
    t = F.col("__t")
    malformed = (F.size(t) < A.MIN_TOKENS) | (A.token(t, 3) == "")
    fields = {
        "remote_addr": A.token(t, 0),
        "remote_user": A.token(t, 1),
        "time_local": F.substr(A.token(t, 3), F.lit(2)),
        "request": A.token(t, 6),
        "status": A.token(t, 8),
        "body_bytes_sent": A.token(t, 9),
        "http_referer": A.token(t, 10),
        "http_user_agent": A.user_agent_prefix(t),
    }
    cols = [F.when(~malformed, expr).alias(name) for name, expr in fields.items()]
    status_int = A.status_number(A.token(t, 8))
    reason = (
        F.when(malformed, F.lit("malformed"))
        .when(status_int.isNull(), F.lit("bad_status"))
        .when(status_int >= 400, F.lit("http_error"))
    )
    out = tok.select(*[c for c in lines.columns], *cols, reason.alias("reject_reason"))
    return out.withColumn("valid", F.col("reject_reason").isNull())


def with_request_time(parsed: DataFrame) -> DataFrame:
    """Add ``request_ts``, ``hour_key``, ``display_time`` and ``day`` (null when the time does not parse).

    A stored ``request_ts`` and ``day`` are kept, so a filter on the day reaches the table's partitions.
    """
    if "request_ts" in parsed.columns and "day" in parsed.columns:
        return with_display_time(with_hour_key(parsed))
    ts = A.request_time(F.col("time_local"))
    timed = parsed.select("*", F.explode(F.array(ts)).alias("request_ts"))
    return with_display_time(with_hour_key(timed)).withColumn("day", A.day_of(F.col("request_ts")))


def with_hour_key(timed: DataFrame, ts_col: str = "request_ts") -> DataFrame:
    """Add ``hour_key``, the calendar hour of ``ts_col`` as ``yyyyMMddHH``."""
    return timed.withColumn("hour_key", A.hour_key(F.col(ts_col)))


def with_display_time(timed: DataFrame, ts_col: str = "request_ts") -> DataFrame:
    """Add ``display_time``, ``ts_col`` in the dotted ``yyyy.MM.dd:HH:mm:ss`` form."""
    return timed.withColumn("display_time", A.display_time(F.col(ts_col)))


def with_user_agent_prefix(lines: DataFrame) -> DataFrame:
    """Add ``http_user_agent`` to raw lines: token 11, plus a space and token 12 when present.

    Lines with fewer than 12 tokens get null, as in :func:`parse_combined_log`.
    """
    t = A.access_tokens(F.col("value"))
    return lines.withColumn(
        "http_user_agent", F.when(F.size(t) >= A.MIN_TOKENS, A.user_agent_prefix(t))
    )


def with_referrer_domain(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("referrer_domain", A.referrer_domain(F.col("http_referer")))


def with_record_dump(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("record", A.record_dump(F.col("valid")))


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("valid"))


def filter_pages(parsed: DataFrame, pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Keep exact, case-sensitive matches of ``request`` against a page allowlist table."""
    return keep_keys(parsed, pages, "request", page_col)


def valid_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct valid requests, narrowed to ``columns`` before the de-duplicating shuffle."""
    parsed = filter_valid_requests(parse_combined_log(lines))
    return each_line_once(parsed, *columns)


def valid_page_lines(lines: DataFrame, pages: DataFrame, *columns: str) -> DataFrame:
    """Distinct valid requests to tracked pages, narrowed to ``columns``."""
    parsed = filter_pages(filter_valid_requests(parse_combined_log(lines)), pages)
    cols = list(dict.fromkeys(["request", *columns]))
    return each_line_once(parsed, *cols)


def timed_valid_lines(lines: DataFrame, *columns: str, dealt_by: Sequence[str] = (), **times: Column) -> DataFrame:
    """Distinct valid requests whose time parses, with ``request_ts``, ``hour_key`` and ``day``.

    Jobs that need other forms of the request time give them as ``times``.
    Their rows have these instead of the three, so that the de-duplicating
    shuffle carries only what they use.  For ``dealt_by`` see :func:`~loglens.operators.lines.distinct_lines`.
    """
    parsed = with_request_time(filter_valid_requests(parse_combined_log(lines)))
    parsed = parsed.filter(F.col("request_ts").isNotNull())
    if times:
        return each_line_once(parsed, *(c.alias(name) for name, c in times.items()), *columns, dealt_by=dealt_by)
    cols = list(dict.fromkeys(["request_ts", "hour_key", "day", *columns]))
    return each_line_once(parsed, *cols, dealt_by=dealt_by)
