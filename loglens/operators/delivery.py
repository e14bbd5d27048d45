"""Finding log files that never arrived or arrived with holes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A date in a file name, not touching other digits.
NAMED_DATE = r"(?<!\d)(\d{8}|\d{4}-\d{2}-\d{2})(?!\d)"
# Offsets are bucketed by this many bytes, so a file of any size spreads over tasks.
BUCKET_BYTES = 1 << 26


def named_date(file_name: Column) -> Column:
    """The last valid date in a file's name, as it is written there; null without one."""
    found = F.regexp_extract_all(file_name, F.lit(NAMED_DATE), F.lit(1))
    return F.try_element_at(F.filter(found, lambda d: as_day(d).isNotNull()), F.lit(-1))


def as_day(text: Column) -> Column:
    return F.try_to_timestamp(F.replace(text, F.lit("-"), F.lit("")), F.lit("yyyyMMdd")).cast("date")


def series_of(file_name: Column, date: Column) -> Column:
    """The file's name with ``*`` in place of the last occurrence of ``date``."""
    return F.regexp_replace(file_name, F.concat(F.lit(r"(?s)^(.*)(?<!\d)"), date, F.lit(r"(?!\d)")), F.lit("$1*"))


def file_coverage(lines: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``log, file_name, lines, missing_bytes``: what each file holds, and what no line covers before its end.

    A line covers its text's bytes and its line end.  Holes are found inside
    buckets of offsets; a one-row-per-bucket summary then takes off what lines of
    earlier buckets cover.  Rows that were delivered twice count once.
    """
    rows = lines.select("log", "file_name", "byte_offset", (F.col("byte_offset") + F.octet_length("value") + 1).alias("end"),
                        F.floor(F.col("byte_offset") / bucket_bytes).alias("bucket"))
    order = Window.partitionBy("log", "file_name", "bucket").orderBy("byte_offset")
    rows = rows.withColumns({"covered": F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                             "new": ~F.col("byte_offset").eqNullSafe(F.lag("byte_offset").over(order))})
    hole = F.when(F.col("byte_offset") > F.coalesce("covered", F.lit(-1)), F.struct(F.coalesce("covered", F.lit(0)).alias("a"), F.col("byte_offset").alias("b")))
    buckets = rows.groupBy("log", "file_name", "bucket").agg(
        F.count_if("new").alias("lines"), F.max("end").alias("end"), F.collect_list(hole).alias("holes"))
    earlier = Window.partitionBy("log", "file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    missing = F.aggregate("holes", F.lit(0).cast("long"), lambda n, h: n + F.greatest(F.lit(0), h.b - F.greatest(h.a, F.col("covered"))))
    return buckets.groupBy("log", "file_name").agg(F.sum("lines").alias("lines"), F.sum(missing).alias("missing_bytes"))


def delivery_audit(lines: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``log, series, day, delivered, lines, missing_bytes`` for every day that a series of files should cover.

    ``lines`` has ``log, file_name, byte_offset, value``.  A series is the files whose names differ
    by their date only; it should have a file each day from its first until the latest day of
    its log.  Files without a date in their name are left out.
    """
    files = file_coverage(lines, bucket_bytes).withColumn("date", named_date(F.col("file_name"))).where("date is not null")
    days = files.groupBy("log", series_of(F.col("file_name"), F.col("date")).alias("series"), as_day(F.col("date")).alias("day")).agg(
        F.sum("lines").alias("lines"), F.sum("missing_bytes").alias("missing_bytes"))
    latest = days.groupBy("log").agg(F.max("day").alias("latest"))
    wanted = days.groupBy("log", "series").agg(F.min("day").alias("first")).join(latest, "log").select(
        "log", "series", F.explode(F.sequence("first", "latest")).alias("day"))
    return wanted.join(days, ["log", "series", "day"], "left").select(
        "log", "series", "day", F.col("lines").isNotNull().alias("delivered"), F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("missing_bytes", F.lit(0)).alias("missing_bytes"))
