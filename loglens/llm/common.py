"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Letters and all bytes of other alphabets stay as they are, the rest becomes a space; A-Z in lower case.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def letter_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Runs of letters of a UTF-8 text, A-Z in lower case, in lists from about ``size`` bytes each."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and LETTERS[text[end]] != 32:  # no run is cut
            end += 1
        yield text[start:end].translate(LETTERS).split()
        start = end


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, "documents.parquet"))


def crc_fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                rows: int = 1000) -> DataFrame:
    """Apply ``fn`` to slices of at most ``rows`` rows, so a task holds one slice's intermediates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield fn(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that later filters and projections use as it is.

    The optimiser may copy a projected expression into each place that uses it; it can't
    copy what comes out of an exploded array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
