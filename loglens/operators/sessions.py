"""Visitor sessions: a visitor's valid requests split by 30 minutes of inactivity.

A visitor is the pair (client address, user-agent prefix).  One crawler can
send a large share of all requests as a single visitor, so no step orders a
visitor's whole history in one task:

1. Lines are dealt by ``(visitor, time bucket)``.  A bucket is no wider than
   the allowed gap, so all its lines belong to one session.
2. One row per bucket, with the times of its first and last line, goes on to a
   per-visitor window, which decides where sessions start.
3. That table is joined back on ``(visitor, bucket)``, the partitioning the
   lines already have, and sessions are aggregations keyed by ``(visitor,
   session start)``, pre-aggregated per path.

The lines are shuffled once: step 1 also removes their copies, and both sides
of the join read its exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.access_log import timed_valid_lines

SESSION_GAP_SECONDS = 1800
BUCKET_SECONDS = 300
VISITOR = ["remote_addr", "http_user_agent"]
BUCKET = [*VISITOR, "session_bucket"]


def time_bucket(t: Column, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """The time bucket of an epoch second, at most ``gap_seconds`` wide."""
    # ``t`` is never null; the coalesce only tells the optimizer so.  Otherwise
    # the join in session_starts infers a not-null filter on the bucket for one
    # side only, and the two sides would no longer share the lines' shuffle.
    return F.coalesce(F.floor(t / max(1, min(bucket_seconds, gap_seconds))), F.lit(0))


def session_starts(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``start_t``, the epoch second its session started, to rows with ``VISITOR`` and ``t``.

    Equal times share a session; rows without a visitor are left out.  Rows of
    ``visitor_lines(lines, gap_seconds)`` bring their time bucket and are not shuffled again.
    """
    if "session_bucket" not in rows.columns:
        rows = rows.withColumn("session_bucket", time_bucket(F.col("t"), gap_seconds, bucket_seconds))
    inside = Window.partitionBy(*BUCKET).orderBy("t")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = rows.select(
        *BUCKET, F.col("t").alias("first_t"), F.max("t").over(whole).alias("last_t"),
        F.row_number().over(inside).alias("nth"),
    ).filter(F.col("nth") == 1)
    across = Window.partitionBy(*VISITOR).orderBy("session_bucket")
    before = F.lag("last_t").over(across)
    opened = F.when(before.isNull() | ((F.col("first_t") - before) > gap_seconds), F.col("first_t"))
    starts = buckets.select(*BUCKET, opened.alias("opened")).select(
        *BUCKET,
        F.max("opened").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("start_t"),
    )
    return rows.join(starts, BUCKET).drop("session_bucket")


def visitor_lines(lines: DataFrame, gap_seconds: int | None = None) -> DataFrame:
    """Distinct valid, timed requests as ``VISITOR, request, file_name, byte_offset, t`` (epoch seconds).

    With ``gap_seconds`` they also have the time bucket that :func:`session_starts`
    needs for this gap, and are dealt by visitor and bucket.
    """
    t = F.unix_seconds("request_ts")
    columns = [*VISITOR, "request", "file_name", "byte_offset", "t"]
    if gap_seconds is None:
        return timed_valid_lines(lines, *VISITOR, "request", t=t).select(columns)
    return timed_valid_lines(
        lines, *VISITOR, "request", t=t, session_bucket=time_bucket(t, gap_seconds), dealt_by=BUCKET
    ).select(*columns, "session_bucket")


def visitor_sessions(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: visitor, first and last request time, requests and distinct paths."""
    assigned = session_starts(visitor_lines(lines, gap_seconds), gap_seconds)
    return assigned.groupBy(*VISITOR, "start_t").agg(
        F.timestamp_seconds(F.min("t")).alias("session_start"),
        F.timestamp_seconds(F.max("t")).alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("request").alias("pages"),
    ).drop("start_t")


def session_summary_per_day(sessions: DataFrame) -> DataFrame:
    """Per day of session start: sessions, one-request sessions, mean length and mean requests."""
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return sessions.groupBy(F.date_format("session_start", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("requests") == 1).alias("bounces"),
        F.avg(length).alias("avg_seconds"),
        F.avg("requests").alias("avg_requests"),
    )


# Requests are ordered inside buckets of this many seconds when pairing each
# request with the one before it; the carry across buckets handles one row per bucket.
PAIR_BUCKET_SECONDS = 300


def session_page_pairs(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                       bucket_seconds: int = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Consecutive request pairs inside visitor sessions: ``from_page, to_page, transitions, visitors``.

    A visitor's valid, timed requests are ordered by time, then file and
    offset (so equal times keep file order).  Each request is paired with the
    previous one when at most ``gap_seconds`` separate them, that is, when
    both belong to the same session; a reload of the same path is a pair too.

    The previous request is found inside ``(visitor, bucket)`` groups; the
    first request of a bucket takes the last request of the visitor's
    previous active bucket from a one-row-per-bucket table.  A crawler that
    sends a third of all traffic is therefore spread over its active
    buckets, and the pair counts are pre-aggregated per visitor map-side.
    """
    order = ["t", "file_name", "byte_offset"]
    rows = timed_valid_lines(lines, *VISITOR, "request").select(
        *VISITOR, "request", "file_name", "byte_offset", F.unix_seconds("request_ts").alias("t")
    ).withColumn("bucket", F.floor(F.col("t") / bucket_seconds))
    inside = Window.partitionBy(*VISITOR, "bucket").orderBy(*order)
    local = rows.select(
        *VISITOR, "bucket", "request", *order,
        F.lag("request").over(inside).alias("prev"), F.lag("t").over(inside).alias("prev_t"),
        F.lead("t").over(inside).isNull().alias("is_last"),
    )
    within = local.filter(F.col("prev_t").isNotNull()).select(
        *VISITOR, F.col("prev").alias("from_page"), F.col("request").alias("to_page"),
        (F.col("t") - F.col("prev_t")).alias("gap"),
    )
    # The first and last request of every active bucket, at most two rows per
    # bucket: ordered per visitor, a bucket's first request follows the last
    # request of the visitor's previous active bucket.
    edges = local.filter(F.col("prev_t").isNull() | F.col("is_last"))
    across = Window.partitionBy(*VISITOR).orderBy("bucket", *order)
    across_buckets = edges.select(
        *VISITOR, F.col("prev_t").isNull().alias("is_first"),
        F.lag("request").over(across).alias("from_page"), F.col("request").alias("to_page"),
        (F.col("t") - F.lag("t").over(across)).alias("gap"),
    ).filter(F.col("is_first")).drop("is_first")
    moves = within.unionByName(across_buckets)
    moves = moves.filter(F.col("gap").isNotNull() & (F.col("gap") <= gap_seconds))
    per_visitor = moves.groupBy("from_page", "to_page", *VISITOR).agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("from_page", "to_page").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("visitors")
    )
