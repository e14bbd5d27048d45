"""Top-k per group with a deterministic, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep rows ranked 1..k in each group, with a 1-based ``rank`` column.

    ``order`` must be total (end with a unique tie-breaker) so ranks are
    repeatable.  Filtering ``row_number() <= k`` lets Spark add a partial
    group limit before the exchange, so each map task ships at most ``k`` rows
    per group and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: each partition keeps its own k best before one merge (no full sort)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
