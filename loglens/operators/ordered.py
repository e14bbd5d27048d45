"""Order-dependent operators that stay bounded when one group is huge.

Attaching each row to the latest "marker" row before it (a log record head,
a session start) is naturally a running window over a whole file or a whole
visitor history.  One big file or one very busy visitor would then land in a
single task.  Here the order is cut into buckets: the running value is
computed inside each ``(group, bucket)``, a one-row-per-bucket summary is
carried forward across buckets, and the two are combined.  No task sees more
than one bucket of rows, and the cross-bucket step handles one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import stored


def carry_forward_max(df: DataFrame, group_cols: Sequence[str], bucket: Column, order_col: str,
                      value: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest non-null ``value`` over rows of the same group at or before this row.

    ``bucket`` must not decrease along ``order_col`` within a group (for
    example ``order_col`` divided by a fixed width).  Use it with values that
    grow along the order (offsets, timestamps), so the greatest value seen is
    the latest marker.
    """
    keys = list(group_cols)
    with_b = df.withColumn("__b", bucket).withColumn("__v", value)
    inside = Window.partitionBy(*keys, "__b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.withColumn("__local", F.max("__v").over(inside))
    summary = with_b.groupBy(*keys, "__b").agg(F.max("__v").alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("__prev", F.max("__bmax").over(before)).drop("__bmax")
    joined = local.join(carried, [*keys, "__b"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__local"), F.col("__prev"))).drop(
        "__b", "__v", "__local", "__prev"
    )


def total_before(counts: DataFrame, order: Sequence[str], n: str, out_col: str = "before") -> DataFrame:
    """Add ``out_col``: the sum of ``n`` over all rows before this one in the order of the whole table.

    Rows are dealt by range and summed up inside each range; only the sums of
    the ranges, one row per task, are ordered as a whole.  The ranges are
    stored first, since other readings could draw them elsewhere.
    """
    dealt = stored(counts.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "totals")
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("__part").agg(F.sum(n).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__earlier"))
    total = F.col("__earlier") + F.coalesce(F.sum(n).over(inside), F.lit(0))
    return dealt.join(parts, "__part").withColumn(out_col, total).drop("__part", "__earlier")


def sequence_number(df: DataFrame, group_col: str, order_col: str, bucket_width: int,
                    out_col: str = "seq") -> DataFrame:
    """1-based position of each row in the order ``(group_col, order_col)`` over the whole table.

    Rows are numbered inside ``(group, order bucket)``; a one-row-per-bucket
    count table gets running totals in key order (:func:`total_before`) and is
    joined back, so the rows stay spread over tasks.  ``(group_col, order_col)`` must be unique.
    """
    b = F.floor(F.col(order_col) / bucket_width)
    with_b = df.withColumn("__b", b)
    inner = with_b.withColumn(
        "__i", F.row_number().over(Window.partitionBy(group_col, "__b").orderBy(order_col))
    )
    counts = with_b.groupBy(group_col, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = total_before(counts, [group_col, "__b"], "__n", "__before").drop("__n")
    return inner.join(offsets, [group_col, "__b"]).withColumn(
        out_col, (F.col("__before") + F.col("__i")).cast("long")
    ).drop("__b", "__i", "__before")


def restore_line_order(df: DataFrame) -> DataFrame:
    """Rows in file order: by file, then position inside the file.

    Landed line tables order by ``(file_name, byte_offset)``; raw text scans
    (see :func:`loglens.sources.text.scan_log_lines`) by ``(file_name,
    block_start, line_id)``.  The global sort range-partitions on the key, so
    one large file is spread over many tasks whose outputs follow each other.
    """
    if {"block_start", "line_id"} <= set(df.columns):
        keys = ["file_name", "block_start", "line_id"]
    else:
        keys = ["file_name", "byte_offset"]
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"restore_line_order needs the line position columns, missing {missing}")
    return df.orderBy(*keys)
