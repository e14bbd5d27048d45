"""Quality rules by how far a document's distributions diverge from those of its language.

Each language's reference is gathered from all documents: the shares of character classes
and of the most common words.  A document's own shares are compared with them by the
Jensen-Shannon distance (0: equal, 1: nothing in common).  Short documents have too few
characters or words for a distribution and are judged by the other rules only.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import compute_once, documents
from loglens.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
# Removed from the text one after the other; what is left is the last class.
CLASSES = {"lower": r"\p{Ll}+", "space": SPACE, "upper": r"\p{Lu}+", "digit": r"\p{N}+", "symbol": SYMBOLS,
           "stop": r"[.,]+", "call": "[!?]+"}
COMMON_WORDS = 8
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
           "class_distance", "word_distance")
MIN_CHARS, MIN_WORDS = 200, 50
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.3


def js_distance(p: list[Column], q: list[Column]) -> Column:
    """Jensen-Shannon distance, base 2, of two distributions given as lists of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = reduce(add, (part(a, b) + part(b, a) for a, b in zip(p, q))) / 2
    return F.sqrt(F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0)))


def class_sizes(docs: DataFrame) -> DataFrame:
    """Adds ``_classes``, the number of characters of each class; a null text counts as empty."""
    kept = docs.columns
    docs = docs.withColumn("_t0", F.coalesce("text", F.lit("")))
    for i, pattern in enumerate(CLASSES.values()):
        docs = docs.withColumn(f"_t{i + 1}", F.regexp_replace(f"_t{i}", pattern, ""))
    left = [F.length(f"_t{i}").cast("long") for i in range(len(CLASSES) + 1)]
    return docs.select(*kept, F.array(*(a - b for a, b in zip(left, left[1:])), left[-1]).alias("_classes"))


def text_words() -> Column:
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")


def repeated_lines() -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long")


def repeated_words(words: str) -> Column:
    """Words inside three-word windows that occur at least twice in the array column ``words``."""
    word = F.col(words)
    windows = F.transform(F.sequence(F.lit(0), F.size(word) - 3),
                          lambda i: F.struct(F.xxhash64(word[i], word[i + 1], word[i + 2]).alias("h"), i.alias("i")))

    def next_to(column: Column, pair) -> Column:  # each element with its successor, the last with null
        return F.zip_with(column, F.slice(column, 2, F.greatest(F.size(column), F.lit(1))), pair)

    def of(array: Column, use) -> Column:  # the array is computed once, however often ``use`` names it
        return F.transform(F.array(array), use)[0]

    equal = of(F.sort_array(windows), lambda s: F.flatten(F.filter(
        next_to(s, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))), lambda x: x.isNotNull())))
    covered = of(F.array_sort(F.array_distinct(equal)), lambda p: F.aggregate(
        next_to(p, lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0), lambda total, n: total + n))
    return F.when(F.size(word) > 3, covered).otherwise(0).cast("long")


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: class shares, common words and their shares."""
    classes = range(len(CLASSES) + 1)
    sums = [F.sum(F.col("_classes")[i]).alias(f"c{i}") for i in classes]
    chars = F.greatest(reduce(add, (F.col(f"c{i}") for i in classes)), F.lit(1))
    docs = docs.where("lang is not null")
    totals = class_sizes(docs).groupBy("lang").agg(*sums)
    words = (docs.select(F.col("lang").alias("of"), F.explode(text_words()).alias("word"))
             .groupBy("of").agg(F.count("*").alias("words"), F.expr(f"approx_top_k(word, {COMMON_WORDS}, 4096)").alias("top")))
    return (totals.join(words, F.col("lang") == F.col("of"), "left")
            .select("lang", F.array(*(F.col(f"c{i}") / chars for i in classes)).alias("class_shares"),
                    F.col("top.item").alias("common"),
                    F.transform("top.count", lambda n: n / F.col("words")).alias("word_shares")))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text`` and ``lang``) with the counts, ``base_failed``, ``kept`` and both distances.

    Fails the base rules: under 50 words, or more than half of the words in repeated
    three-word windows.  A distance is null for texts too short for it and for texts without
    a language; it then rejects nothing.  Rows are judged
    one by one, so repeated rows get equal verdicts.
    """
    docs = docs.drop(*RESULTS)
    reference = F.struct("class_shares", "common", "word_shares")
    spark = docs.sparkSession
    path = work_dir(spark, "references")  # their size, known once written, decides how they are joined
    language_references(docs).write.parquet(path)
    references = spark.read.parquet(path).select(F.col("lang").alias("_lang"), reference.alias("_ref"))
    rows = compute_once(class_sizes(docs), "_words", text_words())
    rows = rows.join(references, F.col("lang") == F.col("_lang"), "left")
    n_words = F.size("_words").cast("long")
    shares = [F.coalesce((n_words - F.size(F.array_remove("_words", F.get("_ref.common", F.lit(k))))) / F.greatest(n_words, F.lit(1)), F.lit(0.0))
              for k in range(COMMON_WORDS)]
    rows = compute_once(rows, "_found", F.struct(
        repeated_words("_words").alias("n_repeat_words"), repeated_lines().alias("n_dup_lines"),
        F.array(*shares).alias("words"), F.aggregate("_classes", F.lit(0).cast("long"), lambda total, n: total + n).alias("chars")))
    chars, classes = F.col("_found.chars"), range(len(CLASSES) + 1)

    def with_others(column: str) -> list[Column]:
        values = [F.coalesce(F.get(column, F.lit(k)), F.lit(0.0)) for k in range(COMMON_WORDS)]
        return [*values, F.greatest(1 - reduce(add, values), F.lit(0.0))]

    rows = rows.withColumns({
        "n_words": n_words, "n_repeat_words": F.col("_found.n_repeat_words"), "n_dup_lines": F.col("_found.n_dup_lines"),
        "word_chars": chars - F.col("_classes")[list(CLASSES).index("space")],
        "n_symbols": F.col("_classes")[list(CLASSES).index("symbol")]})
    rows = compute_once(rows, "_distance", F.struct(
        F.when((chars >= MIN_CHARS) & F.col("_ref").isNotNull(), js_distance(
            [F.col("_classes")[i] / chars for i in classes], [F.col("_ref.class_shares")[i] for i in classes])).alias("of_classes"),
        F.when((F.col("n_words") >= MIN_WORDS) & F.col("_ref.common").isNotNull(),
               js_distance(with_others("_found.words"), with_others("_ref.word_shares"))).alias("of_words")))
    class_distance, word_distance = F.col("_distance.of_classes"), F.col("_distance.of_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = (F.coalesce(class_distance <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(word_distance <= MAX_WORD_DISTANCE, F.lit(True)))
    return rows.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & good).alias("kept"),
                       class_distance.alias("class_distance"), word_distance.alias("word_distance"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge(documents(spark, base_dir).select("doc_id", "text", "lang")).drop("text", "lang")
