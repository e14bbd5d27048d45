"""Column expressions for common-format access logs (no referrer or agent)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common log line: client, ident, user, [time offset], "request line", status, bytes,
# optionally followed by more fields (so combined-format lines match too).
COMMON_LOG_PATTERN = r'^(\S+) \S+ \S+ \[(\S+) [+-]\d{4}\] "(.*?)" (\d{3}) (\S+)(?: .*)?\z'
COMMON_LOG_GROUPS = ("remote_addr", "time_local", "request_line", "status", "body_bytes_sent")
# Requests with this prefix are static assets and are dropped by the cleaner.
STATIC_PREFIX = "GET /static"
# Method prefixes the cleaner strips, in this order.
STRIPPED_METHODS = ("GET /", "POST /")
# The protocol the cleaner can strip from the end of a request line.
STRIPPED_PROTOCOL = r" ?HTTP/1\.1\z"
# The day a landed file covers: the last 8-digit run of its name.
FILE_DAY_PATTERN = r"([0-9]{8})[^/]*$"


def common_log_groups(value: Column) -> Column:
    """The five groups of :data:`COMMON_LOG_PATTERN` as an array, or null when the line does not match.

    One regular-expression pass: a matching line is rewritten into its groups
    joined by newlines, which no group can hold (``.`` and ``\\S`` never match
    one), and split.  A matching line always gains four separators, so "the
    rewrite changed the line" is exactly "it matched".
    """
    joined = F.regexp_replace(value, COMMON_LOG_PATTERN, "\n".join(f"${i + 1}" for i in range(5)))
    return F.when(joined != value, F.split(joined, "\n"))


def strip_request_method(request_line: Column) -> Column:
    """Remove one leading ``GET /``, then one leading ``POST /``; other methods stay."""
    out = request_line
    for prefix in STRIPPED_METHODS:
        out = F.when(out.startswith(prefix), F.substr(out, F.lit(len(prefix) + 1))).otherwise(out)
    return out


def strip_request_protocol(request_line: Column) -> Column:
    """Remove a trailing ``HTTP/1.1`` and one space before it; other versions stay."""
    return F.regexp_replace(request_line, STRIPPED_PROTOCOL, "")


def file_day(file_name: Column) -> Column:
    """``yyyymmdd`` of a landed file, taken from its name."""
    return F.regexp_extract(file_name, FILE_DAY_PATTERN, 1)
