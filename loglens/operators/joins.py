"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_keys(df: DataFrame, keys: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Rows of ``df`` whose ``left_col`` equals some ``right_col`` of ``keys`` (a semi join)."""
    lookup = keys.select(F.col(right_col).alias("__key")).distinct()
    return df.join(lookup, df[left_col] == lookup["__key"], "left_semi")
