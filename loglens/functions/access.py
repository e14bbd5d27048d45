"""Column expressions for combined-format access log lines.

A combined line is split on every single space, quotes ignored::

    ip ident user [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD path PROTO" status bytes "referrer" "agent ..."

Token positions (0-based): 0 client address, 1 ident, 3 time with its
leading ``[``, 6 request path, 8 status, 9 bytes, 10 referrer, 11 and 12 the
first two words of the agent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line needs at least this many tokens to be parsed.
MIN_TOKENS = 12
# Time text of an access log line and its hour key / display forms.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
HOUR_KEY_FORMAT = "yyyyMMddHH"
DISPLAY_TIME_FORMAT = "yyyy.MM.dd:HH:mm:ss"
# Strict shape of the time text: two-digit day, English month, four-digit year.
ACCESS_TIME_SHAPE = r"^\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}$"
# A status is an integer when it is an optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A byte count is usable when it is a non-negative decimal integer.
BYTES_TEXT = r"^[0-9]+\z"


def access_tokens(value: Column) -> Column:
    """Trailing spaces (U+0020 only) removed, then split on every single space."""
    return F.split(F.rtrim(value, F.lit(" ")), " ")


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` or null when the line is shorter."""
    return F.get(tokens, i)


def user_agent_prefix(tokens: Column) -> Column:
    """Token 11, plus a space and token 12 when the line has one."""
    return F.when(F.size(tokens) > MIN_TOKENS, F.concat_ws(" ", token(tokens, 11), token(tokens, 12))).otherwise(
        token(tokens, 11)
    )


def status_number(status: Column) -> Column:
    """The status as a number, or null when it is not integer text; a double holds any number of digits."""
    return F.when(status.rlike(INTEGER_TEXT), status.try_cast("double"))


def request_time(time_local: Column) -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss`` strictly; null for anything else.

    The zone offset token is not part of the text, so the result is the
    wall-clock time read in the (UTC) session zone.  Impossible dates such as
    31 February give null.
    """
    return F.when(
        time_local.rlike(ACCESS_TIME_SHAPE), F.try_to_timestamp(time_local, F.lit(ACCESS_TIME_FORMAT))
    )


def hour_key(ts: Column) -> Column:
    return F.date_format(ts, HOUR_KEY_FORMAT)


def display_time(ts: Column) -> Column:
    return F.date_format(ts, DISPLAY_TIME_FORMAT)


def day_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def referrer_domain(referer: Column) -> Column:
    """Referring domain by the reports' text rule.

    Values under 8 characters are returned unchanged (so ``"-"`` keeps its
    quotes).  Otherwise every double quote, ``http://`` and ``https://`` is
    removed and the rest is cut before the first ``/`` unless that slash is
    the first character.  Port and case are kept.
    """
    stripped = F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    cut = F.when(F.instr(stripped, "/") > 1, F.substring_index(stripped, "/", 1)).otherwise(stripped)
    return F.when(F.length(referer) < 8, referer).otherwise(cut)


def bytes_number(body_bytes_sent: Column) -> Column:
    """Bytes sent as a long, or null for ``-`` and other non-numeric text."""
    return F.when(body_bytes_sent.rlike(BYTES_TEXT), body_bytes_sent.try_cast("long"))


RECORD_FIELDS = (
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)


def record_dump(valid: Column) -> Column:
    """Nine ``name:value`` lines, ``valid`` first; a null field prints ``null``."""
    parts = [F.concat(F.lit("valid:"), F.when(valid, F.lit("true")).otherwise(F.lit("false")))]
    for name in RECORD_FIELDS:
        parts.append(F.concat(F.lit(name + ":"), F.coalesce(F.col(name), F.lit("null"))))
    return F.concat_ws("\n", *parts)
