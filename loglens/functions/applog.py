"""Column expressions for application log lines.

A record is ``yyyy-MM-dd HH:mm:ss,SSS LEVEL class: message``.  Stack-trace
lines that follow an error record carry no date.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven columns of the application-log table.
APP_LOG_COLUMNS = ("rdate", "time", "type", "relateclass", "information1", "information2", "information3")
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
RECORD_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A record head starts with a date followed by a space or 'T' (ISO form).
HEAD_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]"
# Levels counted as errors (compared without case where the job says so).
ERROR_LEVELS = ("ERROR", "FATAL")
CAUSE_PREFIX = "Caused by: "
# A trace line that names a code location.
FRAME_PREFIX = "\tat "


# The table's field separator and the separator of items inside its array column.
FIELD_SEP = " "
ITEM_SEP = ","


def app_tokens(value: Column, sep: str = FIELD_SEP) -> Column:
    """Split on every occurrence of ``sep`` (taken literally); empty tokens stay as empty strings."""
    return F.split(value, re.escape(sep))


def app_log_fields(value: Column, sep: str = FIELD_SEP, item_sep: str = ITEM_SEP) -> list[Column]:
    """The seven table columns from the first seven fields (missing ones null, extra ones dropped)."""
    t = app_tokens(value, sep)
    return [
        F.get(t, 0).alias("rdate"),
        F.split(F.get(t, 1), re.escape(item_sep)).alias("time"),
        F.get(t, 2).alias("type"),
        F.get(t, 3).alias("relateclass"),
        F.get(t, 4).alias("information1"),
        F.get(t, 5).alias("information2"),
        F.get(t, 6).alias("information3"),
    ]


def valid_date(text: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and a real calendar date."""
    return text.rlike(DATE_SHAPE) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull()


def valid_record_time(text: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real date and time."""
    return text.rlike(RECORD_TIME_SHAPE) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def first_nonempty_after(tokens: Column, index: int) -> Column:
    """The first non-empty token after position ``index`` (0-based), or null."""
    rest = F.slice(tokens, index + 2, F.greatest(F.size(tokens) - index - 1, F.lit(0)))
    return F.get(F.filter(rest, lambda x: x != ""), 0)


def exception_type(trace_line: Column) -> Column:
    """A trace's first line up to its first colon; null when it is a code location or continuation."""
    return F.when(~trace_line.startswith("\t"), F.substring_index(trace_line, ":", 1))


def frame_location(frame: Column) -> Column:
    """The code location that a trace line names, without its source file and line."""
    return F.substring_index(F.substr(frame, F.lit(len(FRAME_PREFIX) + 1)), "(", 1)


def trace_time(text: Column) -> Column:
    """A record's time from its first 19 characters, with a space or ``T`` in the middle; null if not valid."""
    plain = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    return F.when(valid_record_time(plain), F.try_to_timestamp(plain, F.lit("yyyy-MM-dd HH:mm:ss")))


def service_of(file_name: Column) -> Column:
    """The file name's last path segment up to its first dot."""
    return F.substring_index(F.regexp_extract(file_name, r"([^/]*)$", 1), ".", 1)


def joined_message(*parts: Column) -> Column:
    """Parts joined with no separator; a null part adds nothing; null only when all are null."""
    any_part = None
    for p in parts:
        any_part = p.isNotNull() if any_part is None else (any_part | p.isNotNull())
    return F.when(any_part, F.concat_ws("", *parts))
