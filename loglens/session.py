"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


# Target size of one shuffle partition; adaptive execution merges smaller ones up to it.
PARTITION_BYTES = 256 << 20
MIN_SHUFFLE_PARTITIONS = 200


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions for jobs reading ``input_bytes`` of logs.

    Adaptive execution can merge partitions that turn out small but cannot
    split a partition that is too large (outside skewed joins), so the
    initial count must be sized from the input: one partition per
    ``partition_bytes`` of input, never fewer than Spark's usual 200.
    """
    return max(MIN_SHUFFLE_PARTITIONS, -(-int(input_bytes) // partition_bytes))


def build_session(app_name: str = "loglens", master: str | None = None,
                  shuffle_partitions: int | None = None, input_bytes: int | None = None) -> SparkSession:
    """Return a session configured for the log jobs.

    Adaptive execution coalesces small shuffle partitions to the target size
    (not to the core count) and splits skewed join partitions at run time;
    times are wall-clock values, so the session zone is UTC.  Give either
    ``shuffle_partitions`` or the expected ``input_bytes`` to size shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is None and input_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_wall_clock(spark: SparkSession) -> None:
    """Log times carry no trustworthy zone: evaluate them as UTC wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; jobs that need scratch
    tables (incremental state, stream checkpoints) write below it so the data
    survives the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return os.path.join(base, "loglens", *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared work folder and read back: computed once, and safe when executors are lost."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def full_path(spark: SparkSession, path: str) -> str:
    """The path from the root of its store, for a path relative to the working folder too."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(hadoop_path).toUri().getPath()
