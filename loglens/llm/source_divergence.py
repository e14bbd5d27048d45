"""How the sources of a corpus differ in the words they use, language by language.

Each source has a distribution over its language's terms, smoothed by one; its distance
from another distribution is the sum of ``(p - q)**2 / q`` in whole billionths.  The audit
names, for each source, how far every other source of the language is, and the terms that it
uses more than the language does.

Counting shuffles terms as 64-bit digests only.  Their text stays where it was counted
and is joined back for the terms reported.  The smallest and largest second hash of a
digest show whether several terms share it; those get numbers of their own and are counted
again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import documents, letter_runs
from loglens.session import work_dir

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# A text is read in pieces of this size; a task hands on its counts after so many terms or bytes.
PIECE, HELD_TERMS, HELD_BYTES = 1 << 20, 400_000, 1 << 27
# Counts of terms by sources that are compared at once, and sources compared with all others at once.
CELLS, SLICE = 1 << 18, 1000


def _store(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "divergence")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def term_digest(term: Column) -> Column:
    return F.xxhash64(term)


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, summed up in part by each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        terms = size = 0

        def settle() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                words = list(n)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(lang, len(words)), "source": pa.repeat(source, len(words)),
                    "term": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                    "docs": pa.array([docs[w] for w in words], pa.int64())})

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                n, in_docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, found = len(n), set()
                text = text.as_py()
                for words in letter_runs(text, PIECE):
                    n.update(words)
                    found.update(words)
                in_docs.update(found)
                terms, size = terms + len(n) - before, size + len(text)
                if terms > HELD_TERMS or size > HELD_BYTES:
                    yield from settle()
                    held, terms, size = {}, 0, 0
        yield from settle()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def _kept(terms: DataFrame) -> DataFrame:
    """Each language's terms in enough documents, with their count in each source that has them."""
    check = F.hash("term")
    counts = terms.groupBy("lang", "source", "digest", "split").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min(check).alias("low"), F.max(check).alias("high"))
    return counts.groupBy("lang", "digest", "split").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"),
        (F.min("low") != F.max("high")).alias("shared")).where(F.col("docs") >= MIN_DOCUMENTS)


def keep_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept terms by ``lang``, ``digest`` and ``split``, and the texts of all terms, which may repeat.

    ``split`` is 0 unless terms of a language share a digest.
    """
    # Digests don't compress, so they are computed again on each reading.
    terms = _store(terms).select("*", term_digest(F.col("term")).alias("digest"), F.lit(0).alias("split"))
    kept = _store(_kept(terms))
    texts, term = terms.select("lang", "digest", "split", "term"), ["lang", "digest"]
    shared = kept.where("shared").select(*term)
    if shared.isEmpty():
        return kept, texts
    numbered = _store(texts.join(shared, term, "left_semi").select(*term, "term").distinct().select(
        *term, F.row_number().over(Window.partitionBy(*term).orderBy("term")).alias("split"), "term"))
    again = _kept(terms.drop("split").join(numbered, [*term, "term"]))
    return _store(kept.where("not shared").unionByName(again)), texts.unionByName(numbered)


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / (total + terms))``, by long division so that no product overflows."""
    rest, below = counts + 1, np.maximum(totals + terms, 1)
    whole = np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // below
        rest = rest % below
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(key: tuple, terms: pa.Table, groups: pa.Table, width: int) -> pa.Table:
    """Distances between sources over some of a language's terms, and each source's candidates for its top terms."""
    lang, first = key[0].as_py(), key[2].as_py() * width
    groups = groups.sort_by("source")
    names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
    size = groups["terms"][0].as_py()
    lists = terms["counts"].combine_chunks()
    cells = lists.flatten()
    rows = np.repeat(np.arange(len(terms)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.zeros((len(terms), len(names)), np.int64)
    counts[rows, pc.index_in(cells.field("source"), names).to_numpy(zero_copy_only=False)] = cells.field("n").to_numpy()
    p, q = shares(counts, totals, size), shares(counts.sum(axis=1), totals.sum(), size)
    out = []
    for i in range(first, min(first + width, len(names))):
        others = np.delete(np.arange(len(names)), i)
        far = distance(p[:, i, None], p).sum(axis=0)[others]
        own = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
        more = distance(p[own, i], q[own])
        if len(own) > TOP_TERMS:  # ties with the last place stay, their text decides
            top = more >= np.partition(more, -TOP_TERMS)[-TOP_TERMS]
            own, more = own[top], more[top]
        source, n = names[i].as_py(), len(others)
        out.append(pa.table({
            "lang": pa.repeat(lang, n + len(own)), "source": pa.repeat(source, n + len(own)),
            "other": pa.concat_arrays([names.take(pa.array(others)), pa.nulls(len(own), pa.string())]),
            "digest": pa.concat_arrays([pa.nulls(n, pa.int64()), terms["digest"].take(pa.array(own)).combine_chunks()]),
            "split": pa.concat_arrays([pa.nulls(n, pa.int32()), terms["split"].take(pa.array(own)).combine_chunks()]),
            "value": np.concatenate([far, more])}))
    return pa.concat_tables(out)


def audit_sources(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` has a row for every other source of the language, ``term`` one for each
    of the ``TOP_TERMS`` terms that set the source apart.  Null texts, languages and sources
    count as empty; repeated rows count as documents each; other columns are ignored.  A
    source without terms is compared too; a lone source has no pairs, an empty table no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept, texts = keep_terms(count_terms(docs))
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source")).agg(F.sum("c.n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0))
    sources = F.count("*").over(Window.partitionBy("lang"))
    groups = _store(groups.withColumns({"parts": F.ceil((F.col("terms") * sources + 1) / CELLS), "slices": F.ceil(sources / SLICE)}))
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    dealt = (kept.join(groups.select("lang", "parts", "slices").distinct(), "lang")
             .select("lang", F.pmod(F.xxhash64("digest"), "parts").alias("part"), slices, "digest", "split", "counts"))
    beside = (groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
              .select("lang", "part", slices, "source", "total", "terms"))
    keys, width = ["lang", "part", "slice"], SLICE
    found = _store(dealt.groupBy(*keys).cogroup(beside.groupBy(*keys)).applyInArrow(
        lambda key, terms, groups: _compare(key, terms, groups, width), "lang string, source string, other string, digest long, split int, value long"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    pairs = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    by_value = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    top = _store(found.where("other is null").withColumn("place", by_value).where(F.col("place") <= TOP_TERMS))
    term = ["lang", "digest", "split"]
    names = texts.join(top.select(*term).distinct(), term, "left_semi").distinct()
    top = top.join(names, term).withColumnRenamed("term", "item")
    return ranked(pairs, "pair").unionByName(ranked(top, "term").where(F.col("rank") <= TOP_TERMS))


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(documents(spark, base_dir))
