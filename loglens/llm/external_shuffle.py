"""Random order and equal shards by a two-pass external shuffle.

The first pass scatters the records into memory-sized buckets by a seeded hash.  The
second pass puts each bucket into a uniformly random order (Fisher-Yates) and writes it.
Buckets laid end to end give the global order, which is cut into shards whose row counts
differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.llm.common import documents
from loglens.session import work_dir

BUCKET_BYTES = 32 << 20
ROW_BYTES = 16


def record_size(text: str = "text"):
    """UTF-8 bytes of the text (none if null) and a fixed part for the other fields."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_records(df: DataFrame, shards: int, seed: int = 0, text: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    The hash covers every column, so a frequent key doesn't fill one bucket; rows that are
    equal in all columns are interchangeable and stay together.  Null and empty texts are
    records like others.  An empty table gives an empty result; columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = df.drop("shard", "slot")
    columns = rows.columns
    total = rows.agg(F.sum(record_size(text)).alias("size"), F.count("*").alias("n")).first()
    buckets = max(1, -(-(total.size or 0) // bucket_bytes))
    hashed = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *(F.col(c) for c in columns)))
    hashed = hashed.withColumn("_bucket", F.pmod(F.xxhash64("_hash", F.lit(seed + 1)), F.lit(buckets)))
    schema = StructType([*hashed.schema, StructField("_place", LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        hashes = bucket.column("_hash").to_numpy()
        generator = np.random.default_rng([seed, int(bucket.column("_bucket")[0].as_py())])
        # Sorted by hash first, so that a repeated task gives the same order.
        order = generator.permutation(np.argsort(hashes, kind="stable"))
        return bucket.take(pa.array(order)).append_column("_place", pa.array(np.arange(len(order))))

    # One row for each bucket of the input: 16 bytes per BUCKET_BYTES, so it may be broadcast.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hashed.groupBy("_bucket").count()
              .select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("_place")
    shard = F.expr(f"cast((_start + _place) * {shards} div {max(1, total.n)} as int)")
    first = F.expr(f"(shard * {total.n} + {shards - 1}) div {shards}")
    return (hashed.groupBy("_bucket").applyInArrow(shuffle, schema)
            .join(F.broadcast(starts), "_bucket")
            .withColumn("shard", shard).withColumn("slot", place - first)
            .select(*columns, "shard", "slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """One folder per shard, each bucket's rows in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Writes all documents into shards of equal row counts and reads the placement back."""
    path = work_dir(spark, "shards")
    write_shards(shuffle_records(documents(spark, base_dir).select("doc_id", "text"), shards), path)
    return spark.read.parquet(path).select(
        "doc_id", record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
