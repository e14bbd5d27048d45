"""Approximate and sampled traffic reports.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna style
quantile summaries) are merged map-side, so each task ships one small sketch
per group no matter how many rows a busy page or hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import access as A
from loglens.operators.access_log import (
    filter_pages,
    filter_valid_requests,
    parse_combined_log,
    timed_valid_lines,
    valid_lines,
    valid_page_lines,
)

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_unique_ips_per_page(lines: DataFrame, pages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct addresses per tracked page.

    Repeated rows do not change a distinct count, so no de-duplicating
    shuffle is needed: one pass with a per-task sketch per page.
    """
    rows = filter_pages(filter_valid_requests(parse_combined_log(lines)), pages)
    return rows.groupBy("request").agg(
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("approx_unique_ips")
    )


def approx_unique_visitors_per_hour(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact valid views and estimated distinct addresses per hour."""
    rows = timed_valid_lines(lines, "remote_addr")
    return rows.groupBy(F.col("hour_key").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("approx_unique_ips"),
    )


def approx_bytes_quantiles(lines: DataFrame, pages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile response size per tracked page."""
    rows = valid_page_lines(lines, pages, "body_bytes_sent").withColumn(
        "b", A.bytes_number(F.col("body_bytes_sent"))
    ).filter(F.col("b").isNotNull())
    q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("request").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "request", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_ips(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``min_share`` of all valid requests.

    Counts are exact two-phase aggregates (a busy address is combined inside
    each map task); the total is a scalar subquery over the same counts, so
    no row is paired with the total by a join.
    """
    counts = valid_lines(lines, "remote_addr").groupBy("remote_addr").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(min_share) * total).select(
        "remote_addr", F.col("n").cast("double").alias("approx_requests"), (F.col("n") / total).alias("share")
    )


def sample_lines(lines: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each line with probability ``fraction``, the same decision for every copy of a line.

    The decision is a hash of the line key, so delivery copies are kept or
    dropped together and sampling can run before de-duplication.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.col("file_name"), F.col("byte_offset"), F.lit(seed)), F.lit(scale))
    return lines.filter(h < F.lit(int(fraction * scale)))


def sampled_page_views(lines: DataFrame, pages: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Views per tracked page estimated from a ``fraction`` sample of the lines."""
    rows = valid_page_lines(sample_lines(lines, fraction, seed), pages)
    return rows.groupBy("request").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_views"))
