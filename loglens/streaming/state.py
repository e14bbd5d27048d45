"""Tables that a stream's micro-batches write, one folder per batch."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.session import path_exists

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams on the executors' disks; it holds the key of every line seen so far."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)


class BatchTable:
    """Rows of all micro-batches; a batch that runs again replaces its own folder.

    The schema is given, so that batches without rows, or cut short while
    they were written, don't hinder reading.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 partition_by: Sequence[str] = ()):
        self.spark, self.path, self.partition_by = spark, path, list(partition_by)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(*self.schema.names).write.mode("overwrite")
        if self.partition_by:
            out = out.partitionBy(*self.partition_by)
        out.parquet(os.path.join(self.path, f"batch={batch_id}"))

    def read(self) -> DataFrame:
        """All rows with their ``batch``."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def latest(self, keys: Sequence[str], until: int | None = None) -> DataFrame:
        """The newest row of each key, of batches up to ``until`` if given."""
        rows = self.read() if until is None else self.read().filter(F.col("batch") <= until)
        values = [c for c in self.schema.names if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        return newest.select(*keys, "newest.*")

    def write_new(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Write the rows whose key no earlier batch wrote; nulls are keys too."""
        earlier = self.read().filter(F.col("batch") < batch_id).select(F.struct(*keys).alias("__written")).distinct()
        self.write(rows.join(earlier, F.struct(*keys).eqNullSafe(F.col("__written")), "left_anti"), batch_id)
