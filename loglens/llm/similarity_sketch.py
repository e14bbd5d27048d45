"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct word shingles.  Its sketch has one coordinate per
bin: in each round every element falls into a hashed bin with a hashed value, and a bin
keeps the smallest value of the first round that reached it.  Rounds beyond the number of
bins aim at one bin each, so every coordinate is filled.  Documents that agree in a whole
band of coordinates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, map_batches
from loglens.llm.components import connected_components
from loglens.llm.hashing import BASE, LETTERS, mix, powers
from loglens.session import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
BANDS, BAND_SIZE = 40, 5
BINS = BANDS * BAND_SIZE
# Documents of one band that are compared with each other at a time.
BLOCK = 2000
# Bits of the filter that tells which sets are needed again; a false hit only costs time.
FILTER_BITS = 1 << 27

_U = np.uint64
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, 2 * BINS, np.uint64)


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case; fewer words are one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    up, down = powers(len(data) + 1)
    prefix = np.concatenate(([_U(0)], np.cumsum(LETTERS[data] * up[:-1])))
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)]))
    size = min(size, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    return np.unique(mix((prefix[ends] - prefix[starts]) * down[starts]))


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One 64-bit coordinate per bin of a set of hashes that isn't empty."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 8 * bins // len(elements))
    while at < 2 * bins and (out == np.iinfo(np.uint64).max).any():
        rounds = np.arange(at, min(at + step, 2 * bins))
        hashes = mix(elements ^ _SEEDS[rounds][:, None])
        target = (hashes & _U(0xFFFFFFFF)) * _U(bins) >> _U(32)
        target[rounds >= bins] = (rounds[rounds >= bins] - bins)[:, None].astype(np.uint64)
        np.minimum.at(out, target.ravel().astype(np.int64),
                      (rounds.astype(np.uint64)[:, None] << _U(48) | hashes >> _U(16)).ravel())
        at += step
    return out


def band_keys(coordinates: np.ndarray, bands: int = BANDS) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    for column in coordinates.reshape(bands, -1).T:
        keys = mix(keys * _U(BASE) ^ column)
    return keys


def set_id(elements: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(mix(elements ^ _SEEDS[0]).sum(keepdims=True).view(np.int64)[0])


def text_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return map(shingles, batch.column("text").fill_null("").cast(pa.binary()).to_pylist())


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``; equal sets have equal names, and an empty set has none."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(text_sets(batch))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            "bands": pa.array([band_keys(sketch(s)).view(np.int64) if len(s) else None for s in sets],
                              pa.list_(pa.int64()))})

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_shingles long, set_id long, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, elements`` of the sets named in ``wanted``, made again from the texts.

    A bitmap of fixed size tells each task which sets may be wanted.
    """
    bit = F.pmod("set_id", F.lit(FILTER_BITS))
    words = (wanted.groupBy(F.floor(bit / 64).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(set_id, {FILTER_BITS}) % 64 as int))")).alias("bits"))
             .toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {}
        for elements in text_sets(batch):
            if len(elements):
                name = set_id(elements)
                at = name % FILTER_BITS
                if int(shared.value[at // 64]) >> at % 64 & 1:
                    found[name] = elements.view(np.int64)
        return pa.RecordBatch.from_pydict({"set_id": pa.array(list(found), pa.int64()),
                                           "elements": pa.array(list(found.values()), pa.list_(pa.int64()))})

    return (map_batches(docs.select("text"), run, "set_id long, elements array<long>")
            .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))


def similar(shared, a, b, percent: int = SIMILARITY):
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common elements are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def block_links(block: pa.Table) -> pa.Table:
    """Links from the sets that ask to those that answer, in other components, found by counting common elements."""
    block = block.combine_chunks()
    names, component, asks, answers = (block.column(c).to_numpy() for c in ("set_id", "component", "asks", "answers"))
    sizes = np.array([len(e) for e in block.column("elements")])
    values = block.column("elements").combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(names)), sizes)
    _, element, times = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1  # of the elements that two sets have
    owner, element = owner[times[element] > 1], rank[element[times[element] > 1]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((asks.sum(), answers.sum()), np.float32)
    for start in range(0, (element[-1] + 1) if len(element) else 0, 4096):
        a, b = np.searchsorted(element, (start, start + 4096))
        held = np.zeros((len(names), 4096), np.float32)
        held[owner[a:b], element[a:b] - start] = 1
        common += held[asks] @ held[answers].T
    linked = similar(common, sizes[asks][:, None], sizes[answers]) & (component[asks][:, None] != component[answers])
    a, b = np.nonzero(linked)
    a, b = np.flatnonzero(asks)[a], np.flatnonzero(answers)[b]
    # One link for each pair of components is enough.
    pairs = np.sort(np.stack([component[a], component[b]]), axis=0)
    _, first = np.unique(pairs, axis=1, return_index=True) if len(a) else (None, np.zeros(0, int))
    return pa.table({"a": pa.array(names[a[first]], pa.int64()), "b": pa.array(names[b[first]], pa.int64())})


def deal_blocks(placed: DataFrame, block: int) -> DataFrame:
    """``band, slot, part, set_id, component, asks, answers``: the comparisons that bands of several components need.

    Only sets outside a band's largest component ask, and all sets of the band answer.  Both
    are dealt into blocks of about ``block`` sets, so the work grows with the number of sets
    that ask times the size of the band.
    """
    bands = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("size"))
             .where("top.n < size"))

    def pieces(n: Column) -> Column:
        return F.ceil(n / block).cast("int")

    slots, parts = pieces(F.col("size") - F.col("top.n")), pieces(F.col("size"))
    asks = F.col("component") != F.col("top.component")
    slot, part = (F.pmod(F.xxhash64("set_id", F.lit(k)), n).cast("int") for k, n in enumerate((slots, parts)))

    def places(slot: Column, part: Column, asks: Column, answers: Column) -> Column:
        return F.struct(slot.alias("slot"), part.alias("part"), asks.alias("asks"), answers.alias("answers"))

    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    answering = F.transform(F.sequence(zero, slots - 1), lambda i: places(i, part, no, yes))
    asking = F.transform(F.sequence(zero, parts - 1), lambda i: places(slot, i, yes, no))
    into = (F.when(parts == 1, F.array(places(zero, zero, asks, yes)))
            .when(asks, F.concat(answering, asking)).otherwise(answering))
    return placed.join(bands, "band").select("band", "set_id", "component", F.inline(into))


def similar_sets(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node, component`` of all sets that are linked with another one.

    Sets that share a band are first compared with the band's smallest name.  What these
    links leave apart within a band is then compared with the whole band, in blocks.
    """
    spark = docs.sparkSession
    bands = (sketches.where("set_id is not null").select("set_id", "bands").distinct()
             .select("set_id", F.explode("bands").alias("band")))
    groups = bands.groupBy("band").agg(F.min("set_id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    path = work_dir(spark, "bands")
    bands.join(groups, "band").write.parquet(path)
    members = spark.read.parquet(path)
    path = work_dir(spark, "sets")
    full_sets(docs, members.select("set_id").distinct()).write.parquet(path)
    sets = spark.read.parquet(path)

    pairs = members.where("set_id <> pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    common = F.size(F.array_intersect("x", "y"))
    path = work_dir(spark, "pairs")
    (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a")
     .join(sets.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b")
     .where(similar(common, F.size("x"), F.size("y"))).select("a", "b").write.parquet(path))
    links = spark.read.schema("a long, b long").parquet(path)
    joined = connected_components(links)

    placed = (members.where("size > 2").join(joined, F.col("set_id") == F.col("node"), "left")
              .select("band", "set_id", F.coalesce("component", "set_id").alias("component")))
    more = (deal_blocks(placed, BLOCK).join(sets, "set_id").groupBy("band", "slot", "part")
            .applyInArrow(block_links, "a long, b long"))
    path = work_dir(spark, "pairs")
    more.write.parquet(path)
    more = spark.read.schema("a long, b long").parquet(path)
    return joined if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``SIMILARITY`` per cent; a component is named by its smallest ``doc_id``, and that
    document is kept.  Null and empty texts, and texts without words, are linked with
    nothing.  Rows that repeat a ``doc_id`` are judged by their own texts.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "sketches")
    sketch_documents(docs).write.parquet(path)
    sketches = spark.read.parquet(path)
    component = F.coalesce("component", "set_id")
    named = (sketches.drop("bands").join(similar_sets(docs, sketches), F.col("set_id") == F.col("node"), "left")
             .select("doc_id", "n_shingles", component.alias("component")))
    smallest = (named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
                .withColumnRenamed("component", "of"))
    component_id = F.coalesce("smallest", "doc_id")
    return named.join(smallest, F.col("component") == F.col("of"), "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, base_dir).select("doc_id", "text"))
