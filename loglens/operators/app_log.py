"""Application-log operators: the seven-column table, counters, stack traces and templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import applog as AP
from loglens.operators.lines import each_line_once, line_position

# Offsets are bucketed by this many bytes when attaching trace lines to record heads,
# so a very large file is spread over many tasks.
TRACE_BUCKET_BYTES = 1 << 26


def parse_app_log(lines: DataFrame, sep: str = AP.FIELD_SEP, item_sep: str = AP.ITEM_SEP) -> DataFrame:
    """Distinct lines split into the seven table columns, keeping ``file_name`` and ``byte_offset``.

    ``sep`` separates fields and ``item_sep`` the items of the ``time`` array.
    """
    fields = AP.app_log_fields(F.col("value"), sep, item_sep)
    return each_line_once(lines, *fields)


def level_counts(table_rows: DataFrame) -> DataFrame:
    """Records per date and exact level, over rows whose ``rdate`` is a real ``yyyy-MM-dd`` date."""
    return (
        table_rows.filter(AP.valid_date(F.col("rdate")))
        .groupBy("rdate", "type")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def errors_by_class(lines: DataFrame) -> DataFrame:
    """ERROR and FATAL records per date, level and logging class."""
    t = AP.app_tokens(F.col("value"))
    rows = lines.select(
        *line_position(lines), F.get(t, 0).alias("rdate"), F.get(t, 2).alias("type"),
        F.regexp_replace(AP.first_nonempty_after(t, 2), r":\z", "").alias("class_name"),
    ).filter(AP.valid_date(F.col("rdate")) & F.col("type").isin(*AP.ERROR_LEVELS))
    return each_line_once(rows, "rdate", "type", "class_name").groupBy("rdate", "type", "class_name").agg(F.count(F.lit(1)).alias("n_records"))


def error_rate_by_hour(lines: DataFrame) -> DataFrame:
    """Records and error records per service and hour (``yyyy-MM-dd HH``)."""
    v = F.col("value")
    rows = lines.filter(AP.valid_record_time(F.substr(v, F.lit(1), F.lit(19))) & (F.substr(v, F.lit(20), F.lit(1)) == ","))
    level = AP.first_nonempty_after(AP.app_tokens(v), 1)
    rows = each_line_once(
        rows, AP.service_of(F.col("file_name")).alias("service"),
        F.substr(v, F.lit(1), F.lit(13)).alias("hour"),
        F.upper(level).isin(*AP.ERROR_LEVELS).alias("is_error"),
    )
    return (
        rows.groupBy("service", "hour")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("records"))
    )


def stack_traces(lines: DataFrame, bucket_bytes: int = TRACE_BUCKET_BYTES) -> DataFrame:
    """One row per record with trace lines: their number, the first one and the root cause."""
    return traced_records(lines, bucket_bytes).select("file_name", "head_offset", "n_trace_lines", "exception", "root_cause")


def traced_records(lines: DataFrame, bucket_bytes: int = TRACE_BUCKET_BYTES) -> DataFrame:
    """One row per record head followed by trace lines in the same file.

    ``head_time`` is the head's first 19 characters, ``exception`` its first trace
    line, ``frame`` the first one that names a code location and ``root_cause``
    the text of the last cause.

    Every non-empty line that is not a head belongs to the nearest head
    before it (by byte offset); lines before a file's first head, and empty
    lines, belong to nobody.

    Files are cut into offset buckets, so one huge file is not one task.
    Inside a bucket a running window finds each line's latest head; one
    aggregation then summarises the trace lines per head, and the lines
    before the bucket's first head as one fragment.  A per-bucket summary of
    that same aggregate hands each fragment to the last head of the earlier
    buckets, and the pieces are combined per head.  Both branches read the
    same columns, so the lines are shuffled once.
    """
    rows = each_line_once(lines, "value")
    value, offset = F.col("value"), F.col("byte_offset")
    is_head = value.rlike(AP.HEAD_SHAPE) & AP.valid_date(F.substr(value, F.lit(1), F.lit(10)))
    # The offset is never null; the coalesce lets the optimizer know it.
    bucket = F.coalesce(F.floor(offset / bucket_bytes), F.lit(0))
    rows = rows.select("file_name", "byte_offset", "value", is_head.alias("is_head"), bucket.alias("bucket"))
    so_far = Window.partitionBy("file_name", "bucket").orderBy("byte_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("local_head", F.max(F.when(F.col("is_head"), offset)).over(so_far))

    is_trace = ~F.col("is_head") & (value != "")
    is_cause = is_trace & value.startswith(AP.CAUSE_PREFIX)
    cause_text = F.substr(value, F.lit(len(AP.CAUSE_PREFIX) + 1))
    # Per head seen in the bucket; ``local_head`` null is the fragment before the bucket's first head.
    parts = local.groupBy("file_name", "bucket", "local_head").agg(
        F.count_if(is_trace).alias("n"),
        F.min(F.when(is_trace, F.struct(offset.alias("at"), value.alias("text")))).alias("first"),
        F.max(F.when(is_cause, F.struct(offset.alias("at"), cause_text.alias("text")))).alias("cause"),
        F.min(F.when(is_trace & value.startswith(AP.FRAME_PREFIX), F.struct(offset.alias("at"), value.alias("text")))).alias("frame"),
        F.max(F.when(F.col("is_head"), F.substr(value, F.lit(1), F.lit(19)))).alias("head_time"),
    )
    own = parts.filter(F.col("local_head").isNotNull()).select(
        "file_name", F.col("local_head").alias("head_offset"), "n", "first", "cause", "frame", "head_time"
    )
    orphan = F.col("local_head").isNull()
    per_bucket = parts.groupBy("file_name", "bucket").agg(
        F.max("local_head").alias("last_head"),
        F.max(F.when(orphan, F.col("n"))).alias("n"),
        F.max(F.when(orphan, F.col("first"))).alias("first"),
        F.max(F.when(orphan, F.col("cause"))).alias("cause"),
        F.max(F.when(orphan, F.col("frame"))).alias("frame"),
    )
    before = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = per_bucket.withColumn("head_offset", F.max("last_head").over(before)).filter(
        F.col("head_offset").isNotNull() & (F.col("n") > 0)
    ).select("file_name", "head_offset", "n", "first", "cause", "frame", F.lit(None).cast("string").alias("head_time"))
    combined = own.unionByName(handed).groupBy("file_name", "head_offset").agg(
        F.sum("n").alias("n_trace_lines"), F.min("first").alias("first"), F.max("cause").alias("cause"),
        F.min("frame").alias("frame"), F.max("head_time").alias("head_time"),
    )
    return combined.filter(F.col("n_trace_lines") > 0).select(
        "file_name", "head_offset", "head_time", F.col("n_trace_lines").cast("long").alias("n_trace_lines"),
        F.col("first.text").alias("exception"), F.col("cause.text").alias("root_cause"), F.col("frame.text").alias("frame"),
    )


def error_groups(lines: DataFrame) -> DataFrame:
    """Records with a stack trace grouped into bugs, whatever their messages and line numbers.

    A bug is the exception's type and the first code location of its trace; either may be
    null, as a value of its own.  Times are those at the start of the records.
    """
    at = AP.trace_time(F.col("head_time"))
    rows = traced_records(lines).select(AP.exception_type(F.col("exception")).alias("exception_type"), AP.frame_location(F.col("frame")).alias("location"),
                                        F.substring_index("file_name", "/", 1).alias("node"), at.alias("at"))
    per_node = rows.groupBy("exception_type", "location", "node").agg(F.count("*").alias("n"), F.min("at").alias("a"), F.max("at").alias("b"))
    return per_node.groupBy("exception_type", "location").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count("*").alias("nodes"), F.min("a").alias("first_seen"), F.max("b").alias("last_seen"))


def filter_app_log(table_rows: DataFrame, level: str, date: str) -> DataFrame:
    """Rows whose ``type`` equals ``level`` and ``rdate`` equals ``date`` exactly.

    Both are bound as literal values, never spliced into SQL text, so a
    parquet-backed table gets them as pushed-down equality filters.
    """
    return table_rows.filter((F.col("type") == F.lit(level)) & (F.col("rdate") == F.lit(date)))


def with_clock_time(table_rows: DataFrame) -> DataFrame:
    """Add ``clock``, the first element of the ``time`` array (the ``HH:mm:ss`` part), or null."""
    return table_rows.withColumn("clock", F.get(F.col("time"), 0))


def with_message(table_rows: DataFrame) -> DataFrame:
    """Add ``information``: the three message parts joined with no separator; null parts add nothing."""
    return table_rows.withColumn(
        "information",
        AP.joined_message(F.col("information1"), F.col("information2"), F.col("information3")),
    )


def export_rows(table_rows: DataFrame, level: str, date: str) -> DataFrame:
    """Rows of one level on one date, shaped for the relational export."""
    picked = with_message(with_clock_time(filter_app_log(table_rows, level, date)))
    return picked.select("rdate", "clock", "type", "relateclass", "information")


# Variable parts of a message and the placeholder each becomes, applied in this order.
TEMPLATE_MASKS = (
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<UUID>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", "<IP>"),
    (r"\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r"\b[0-9a-fA-F]{16,}\b", "<HEX>"),
    (r'"[^"]*"', '"<STR>"'),
    (r"'[^']*'", "'<STR>'"),
    (r"\d+(?:\.\d+)?", "<NUM>"),
)


def message_template(message: F.Column) -> F.Column:
    """The message with ids, numbers, addresses and quoted text replaced by placeholders."""
    out = message
    for pattern, placeholder in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, placeholder)
    return F.regexp_replace(out, r"\s+", " ")


def message_templates(lines: DataFrame) -> DataFrame:
    """Recurring message templates per level, with record counts.

    Records are lines starting with a valid ``yyyy-MM-dd HH:mm:ss`` time; the
    message is the text after the class token.  Masking runs as native
    regular-expression replacements, and the grouping is a two-phase
    aggregation, so a template used by most records is combined map-side.
    """
    v = F.col("value")
    recs = lines.filter(AP.valid_record_time(F.substr(v, F.lit(1), F.lit(19))))
    recs = each_line_once(recs, F.upper(F.regexp_extract(v, r"^\S+ \S+ +(\S+)", 1)).alias("level"),
        F.regexp_extract(v, r"^\S+ \S+ +\S+ +\S+ ?(.*)$", 1).alias("message"),
        AP.service_of(F.col("file_name")).alias("service"))
    templ = recs.withColumn("template", message_template(F.col("message")))
    return templ.groupBy("level", "template").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("service").alias("services"),
        F.min("message").alias("example"),
    )


# Error bursts: records of an ERROR or FATAL level counted per service in windows of this length.
BURST_WINDOW_SECONDS = 600
BURST_MIN_ERRORS = 5


def error_records(lines: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS) -> DataFrame:
    """Record lines with ``service``, ``is_error`` and the start of their window (``window_s``, epoch seconds).

    A record line starts with a valid ``yyyy-MM-dd HH:mm:ss`` time followed
    by a comma; its level is the first non-empty token after the time token.
    Keeps ``file_name``, ``byte_offset`` and ``arrived_at``; not de-duplicated.
    """
    v = F.col("value")
    ok = AP.valid_record_time(F.substr(v, F.lit(1), F.lit(19))) & (F.substr(v, F.lit(20), F.lit(1)) == ",")
    level = AP.first_nonempty_after(AP.app_tokens(v), 1)
    t = F.unix_seconds(F.try_to_timestamp(F.substr(v, F.lit(1), F.lit(19)), F.lit("yyyy-MM-dd HH:mm:ss")))
    return lines.filter(ok).select(
        "file_name", "byte_offset", "arrived_at",
        AP.service_of(F.col("file_name")).alias("service"),
        F.upper(level).isin(*AP.ERROR_LEVELS).alias("is_error"),
        (F.floor(t / window_seconds) * window_seconds).alias("window_s"),
    )


def error_bursts(lines: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                 min_errors: int = BURST_MIN_ERRORS) -> DataFrame:
    """Service and window pairs with at least ``min_errors`` distinct error records, over the whole log.

    The batch counterpart of the streaming alerts, without an arrival
    cut-off: every record counts.  Two-phase counts per (service, window).
    """
    rows = each_line_once(error_records(lines, window_seconds).filter(F.col("is_error")), "service",
                                                                             "window_s")
    counts = rows.groupBy("service", "window_s").agg(F.count(F.lit(1)).alias("errors"))
    return counts.filter(F.col("errors") >= min_errors).select(
        "service", F.timestamp_seconds("window_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_s") + window_seconds).alias("window_end"), "errors",
    )


def error_class_trend(lines: DataFrame, lag_days: int = 7) -> DataFrame:
    """ERROR and FATAL records per day and logging class against ``lag_days`` earlier.

    A class with records on a day and none ``lag_days`` later still gets a
    row for that later day (zero records) when the log has any error record
    that day, so fixed failures show as drops and new ones as rises.  The
    shift is a join of the per-day counts with themselves, and the covered
    days come from a per-day window over those counts; the lines are
    aggregated once.  A class that cannot be read is kept as null.
    """
    per_day = errors_by_class(lines).groupBy("rdate", "class_name").agg(
        F.sum("n_records").cast("long").alias("errors")
    )
    earlier = per_day.select(
        F.date_format(F.date_add(F.to_date("rdate"), lag_days), "yyyy-MM-dd").alias("e_rdate"),
        F.col("class_name").alias("e_class"), F.col("errors").alias("errors_before"),
    )
    same = (per_day["rdate"] == earlier["e_rdate"]) & per_day["class_name"].eqNullSafe(earlier["e_class"])
    both = per_day.join(earlier, same, "full").select(
        F.coalesce("rdate", "e_rdate").alias("rdate"),
        F.when(F.col("rdate").isNotNull(), F.col("class_name")).otherwise(F.col("e_class")).alias("class_name"),
        F.coalesce("errors", F.lit(0)).alias("errors"), F.coalesce("errors_before", F.lit(0)).alias("errors_before"),
    )
    covered = both.withColumn("__day", F.sum("errors").over(Window.partitionBy("rdate")))
    return covered.filter(F.col("__day") > 0).drop("__day").withColumn(
        "change", F.col("errors") - F.col("errors_before")
    )
