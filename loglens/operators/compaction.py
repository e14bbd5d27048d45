"""Merging many small landed log files into a few large ones, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.lines import distinct_lines, line_position
from loglens.operators.ordered import sequence_number, total_before

# Offsets are bucketed by this many bytes when numbering lines, so one huge file spreads over tasks.
SEQ_BUCKET_BYTES = 1 << 26
TRAILER_OFFSET = (1 << 63) - 1


def ordered_lines(lines: DataFrame, trailer: str | None = None) -> DataFrame:
    """Every distinct line once as ``file_name, byte_offset, value``, plus trailer rows when asked.

    A trailer row holds ``trailer`` at the largest long offset, so it sorts
    after its file's last line.
    """
    rows = distinct_lines(lines.select("file_name", "byte_offset", "value"))
    if trailer is not None:
        tails = lines.select("file_name").distinct().select(
            "file_name", F.lit(TRAILER_OFFSET).alias("byte_offset"), F.lit(trailer).alias("value")
        )
        rows = rows.unionByName(tails)
    return rows


def merged_lines(lines: DataFrame, trailer: str | None = None, bucket_bytes: int = SEQ_BUCKET_BYTES) -> DataFrame:
    """Every distinct line once, numbered by ``seq`` in (file name, byte offset) order.

    With ``trailer``, one extra line holding that text follows each file's
    last line (its ``byte_offset`` is the largest long).
    """
    return sequence_number(ordered_lines(lines, trailer), "file_name", "byte_offset", bucket_bytes).select(
        "seq", "file_name", "byte_offset", "value"
    )


def folder_rows(lines: DataFrame, files: DataFrame, trailer: str | None = None) -> DataFrame:
    """Lines of plain files (see :func:`loglens.sources.text.scan_folder`) and a trailer row after each file."""
    if trailer is None:
        return lines
    return lines.unionByName(files.select("file_name", F.lit(TRAILER_OFFSET).alias("block_start"),
                                          F.lit(0).cast("long").alias("line_id"), F.lit(trailer).alias("value")))


def merged_files(lines: DataFrame, files: DataFrame, trailer: str | None = None) -> DataFrame:
    """Lines of plain files as one log: ``seq, file_name, line_no, value``.

    Files follow each other in byte order of their names.  ``seq`` counts all
    rows and ``line_no`` the lines of a file, both from 1; a trailer has no
    ``line_no``.  Each split of a file counts its own lines, and the lines
    before it are the sum over earlier splits, so a file of any size is
    numbered without bringing its lines together.  The lines are read twice;
    should the second reading split a file elsewhere, the job fails rather than
    number wrongly.
    """
    split = ["file_name", "block_start"]
    counts = folder_rows(lines, files, trailer).groupBy(*split).agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    counts = total_before(counts, split, "n").withColumn("file_start", F.min("before").over(Window.partitionBy("file_name")))
    counts = counts.select(F.struct(*split).alias("split"), "first", "before", "file_start")
    rows = folder_rows(lines, files, trailer)
    rows = rows.join(counts, F.struct(*split) == F.col("split"), "left")
    moved = F.raise_error(F.concat(F.lit("file was split differently when read again: "), F.col("file_name"))).cast("long")
    seq = F.coalesce("before", moved) + F.col("line_id") - F.col("first") + 1
    return rows.select(seq.alias("seq"), "file_name", F.when(F.col("block_start") != TRAILER_OFFSET, seq - F.col("file_start")).alias("line_no"), "value")


def write_compacted(rows: DataFrame, output: str, n_files: int) -> None:
    """Write ``n_files`` text files whose lines follow each other by file name and place in the file.

    Range partitioning on the line position gives each file one contiguous
    stretch of the order, so no global numbering is needed.  An existing
    folder is refused.
    """
    order = line_position(rows)
    body = rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    body.select("value").write.mode("errorifexists").text(output)
