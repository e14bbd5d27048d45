"""Data-quality counters over any table that carries a ``reject_reason``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_counts(df: DataFrame, reason_col: str = "reject_reason") -> DataFrame:
    """Rows per reason as ``(reject_reason, n_rows)``; a null reason counts the accepted rows.

    A two-phase aggregation over a handful of keys: each map task ships one
    partial count per reason, whatever the input volume.
    """
    return df.groupBy(F.col(reason_col).alias("reject_reason")).agg(F.count(F.lit(1)).alias("n_rows"))
