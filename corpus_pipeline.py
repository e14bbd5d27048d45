"""From raw documents to token ids: quality, near-duplicates, repeated passages, benchmarks, tokens.

Each stage works on what the one before has kept, written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import byte_bpe, divergence_rules, latent_decontamination, run_length_index, similarity_sketch
from loglens.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    return divergence_rules.judge(rows).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows with equal id and text are one document."""
    kept = similarity_sketch.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without long passages that occur more than once."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    text = F.when(F.col("row.text").isNotNull(), F.col("rest"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return run_length_index.remove_passages(rows, as_text=True).select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(os.path.join(base_dir, "benchmark.parquet"))
    leaks = latent_decontamination.find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    # The decoder gets the ids without the texts.
    decoded = byte_bpe.decode(byte_bpe.encode(docs, model).drop("text"), model)
    text = F.col("data").cast("string").alias("text")
    return decoded.select(*(text if c == "text" else c for c in docs.columns if c not in ("ids", "data")), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    for _, stage in STAGES:
        path = work_dir(spark, "pipeline")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
