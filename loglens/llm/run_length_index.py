"""Long repeated passages, found with run-length compressed suffix indexes.

Two equal strings of ``length`` bytes have the same smallest k-gram hash.  These k-grams
are the anchors of a text.  The strings of each anchor that occurs more than once follow
each other; they are gathered by anchor as one segment, and each group gets an index: the Burrows-Wheeler transform of its
segments in suffix order, cut into runs.  The length of the match with the neighbouring
suffix is sampled at the ends of the runs only.  In text order it falls by one per byte
between samples, so a single sweep streams the match lengths of all positions, and every
match of ``length`` bytes marks its bytes.

An anchor with more segments than an index holds, such as one in a passage that many texts
share, is replaced by longer ones: its segments are cut again around k-grams that have more
of the string in them, up to the whole string, so that equal strings still meet and all
others part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from loglens.llm.common import documents, map_batches
from loglens.llm.hashing import LETTERS, mix, powers
from loglens.session import work_dir

SEGMENTS = "text_id long, anchor long, at int, once boolean, segment binary"
LENGTH = 200
ANCHOR = 50
# Bits of the filter that tells which anchors occur again.
FILTER_BITS = 1 << 27
# Bytes of segments in one index, about; an anchor that has more is replaced by these longer ones in turn.
INDEX_BYTES = 1 << 19
LONGER_ANCHORS = (125, 180, LENGTH)


def slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def window_hashes(data: np.ndarray, size: int, letters: np.ndarray = LETTERS) -> np.ndarray:
    """A hash of the ``size`` bytes that start at each place."""
    up, down = powers(len(data) + 1)
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters[data] * up[:-1])))
    return mix((prefix[size:] - prefix[:-size]) * down[:len(data) - size + 1])


def segments(data: np.ndarray, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of the strings of ``length`` bytes that follow each other with the same anchor.

    An anchor is the hash of the k-gram that is the smallest of a string, so each string has
    one.  Overlapping segments of an anchor, as in text that repeats itself, are one.  The last
    array tells how often the anchor occurs in its strings.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    hashes = window_hashes(data, size)
    width = length - size + 1
    smallest = slide(hashes, width, np.minimum)
    around = np.concatenate((np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)))
    found = hashes[slide(around, width, np.maximum) == hashes]
    # Anchors come in the order of their strings.
    first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    turns = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    starts, ends = np.concatenate(([0], turns)), np.concatenate((turns, [len(smallest)])) - 1 + length
    order = np.lexsort((starts, found[first]))
    anchor, starts, ends, times = found[first][order], starts[order], ends[order], np.diff(np.append(first, len(found)))[order]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (starts[1:] >= ends[:-1]))))
    return anchor[new], starts[new], ends[np.append(new[1:], len(ends)) - 1], np.add.reduceat(times, new)


def suffix_order(data: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Places of ``data`` by group and then by what follows in the segment, equal ends by segment."""
    segment = np.cumsum(np.concatenate(([0], data[:-1] == 0))).astype(np.uint64) + np.uint64(1)
    # As many bytes as fit into 64 bits with the group and the segment.
    done = (63 - (int(group.max()) + 1).bit_length() - int(segment[-1]).bit_length()) * 100 // 802
    key, inside = group.astype(np.uint64), np.ones(len(data), bool)
    padded = np.concatenate((data, np.zeros(done, data.dtype))).astype(np.uint64)
    for i in range(done):
        key = key * np.uint64(258) + padded[i:i + len(data)] * inside
        inside &= padded[i:i + len(data)] > 0
    key = key * (segment[-1] + np.uint64(1)) + segment * ~inside
    rank, order, slots = np.zeros(len(data) + 1, np.int64), np.zeros(len(data), np.int64), np.arange(len(data))
    places = slots
    while len(slots):
        # Suffixes that are still equal fill neighbouring slots; only they are sorted again.
        sorted_ = np.argsort(key)
        places, key = places[sorted_], key[sorted_]
        order[slots] = places
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.concatenate((first, [len(key)])))
        rank[places] = np.repeat(slots[first], size)
        equal = np.repeat(size > 1, size)
        slots, places = slots[equal], places[equal]
        key = rank[places].astype(np.uint64) << np.uint64(32) | rank[np.minimum(places + done, len(data))].astype(np.uint64)
        done *= 2
    return order


def match_lengths(data: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each byte, how far what starts there also occurs elsewhere in its group.

    ``data`` holds bytes plus 2, and each segment ends with 0.
    """
    order = suffix_order(data, group)
    before = data[order - 1]  # the transform; at a segment's start this is the 0 of another one
    edges = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0) | (group[order[1:]] != group[order[:-1]]))
    # Runs end at ``edges`` and begin behind them: there the neighbours' common length is sampled.
    a, b = order[edges], order[edges + 1]
    common, open_, i = np.zeros(len(a), np.int64), np.flatnonzero(group[a] == group[b]), 0
    while len(open_):  # ends at the latest with the segment
        x = data[a[open_] + i]
        open_ = open_[(x == data[b[open_] + i]) & (x > 0)]
        common[open_] += 1
        i += 1
    out = np.zeros(len(data), np.int64)
    places = np.arange(len(data))
    for sampled, outer in ((a, order[-1]), (b, order[0])):
        last = np.full(len(data), -1)
        length = np.zeros(len(data), np.int64)
        last[sampled], length[sampled] = sampled, common
        last[outer] = outer  # the first and the last suffix have one neighbour only
        last = np.maximum.accumulate(last)
        out = np.maximum(out, np.where(last >= 0, length[last] - (places - last), 0))
    return out


def repeated_spans(segments: list[bytes], groups: np.ndarray, copies: np.ndarray,
                   length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number, start and end of the bytes in matches; ``copies`` tells how often a segment occurs."""
    sizes = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8).astype(np.int16) + 2
    data[ends - 1] = 0
    owner = np.repeat(np.arange(len(segments)), sizes)
    lengths = match_lengths(data, groups[owner])
    left = ends[owner] - 1 - np.arange(len(data))
    starts = np.flatnonzero(((lengths >= length) | (copies[owner] > 1)) & (left >= length))
    cover = np.zeros(len(data) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + length, -1)
    inside = np.concatenate(([0], np.cumsum(cover[:-1]) > 0, [0])).astype(np.int8)
    change = np.diff(inside)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    base = ends[owner[first]] - sizes[owner[first]] if len(first) else first
    return owner[first] if len(first) else first, first - base, last - base


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all anchors that occur more than once.

    Other anchors may share a bit; they only add work.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.repeat(hashes, times) for t in batch.column("text").cast(pa.binary()).to_pylist()
                 for hashes, _, _, times in [segments(np.frombuffer(t, np.uint8))]]
        hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        return pa.RecordBatch.from_pydict({"anchor": hashes.view(np.int64), "many": n > 1})

    bit = F.expr(f"cast(anchor & {FILTER_BITS - 1} as int)")
    words = (map_batches(docs, run, "anchor long, many boolean", rows=4000).groupBy("anchor")
             .agg((F.max("many") | (F.count("*") > 1)).alias("many")).where("many").select(bit.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
             .toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap


def cut_segments(docs: DataFrame) -> DataFrame:
    """``text_id, anchor, at, once, segment`` for every anchor that occurs more than once."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs.select("text")))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, keys, at, single, out = [], [], [], [], []
        for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            hashes, starts, ends, times = segments(np.frombuffer(text, np.uint8))
            bits = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
            many = shared.value[bits // 64] >> bits % 64 & 1 == 1
            hashes, starts, ends, once = hashes[many], starts[many], ends[many], times[many] == 1
            ids += [text_id] * len(hashes)
            keys.append(hashes.view(np.int64))
            at += starts.tolist()
            single += once.tolist()
            out += [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        return pa.RecordBatch.from_pydict({
            "text_id": pa.array(ids, pa.int64()), "anchor": np.concatenate([np.zeros(0, np.int64), *keys]),
            "at": pa.array(at, pa.int32()), "once": pa.array(single, pa.bool_()), "segment": pa.array(out, pa.binary())})

    return map_batches(docs.select("text_id", "text"), run, SEGMENTS, rows=500)


def cut_again(cut: DataFrame, size: int) -> DataFrame:
    """The segments of ``cut`` cut around anchors of ``size`` bytes; those of different anchors stay apart."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, keys, at, single, out = [], [], [], [], []
        old = batch.column("anchor").to_numpy().view(np.uint64)
        for i, segment in enumerate(batch.column("segment").to_pylist()):
            hashes, starts, ends, times = segments(np.frombuffer(segment, np.uint8), LENGTH, size)
            row += [i] * len(hashes)
            keys.append(mix(hashes ^ mix(old[i:i + 1])))
            at.append(starts)
            single.append(times == 1)
            out += [segment[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        row = np.array(row, np.int64)
        return pa.RecordBatch.from_pydict({
            "text_id": batch.column("text_id").to_numpy()[row], "anchor": np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64),
            "at": (batch.column("at").to_numpy()[row] + np.concatenate([np.zeros(0, np.int64), *at])).astype(np.int32),
            "once": np.concatenate([np.zeros(0, bool), *single]), "segment": pa.array(out, pa.binary())})

    return map_batches(cut.select("text_id", "anchor", "at", "segment"), run, SEGMENTS, rows=2000)


def index_groups(table: pa.Table) -> pa.Table:
    """The repeated spans of the distinct segments of some anchors."""
    sizes = pc.binary_length(table.column("segment")).to_numpy()
    _, groups = np.unique(table.column("anchor").to_numpy(), return_inverse=True)
    copies, ids = table.column("copies").to_numpy(), table.column("segment_id").to_numpy()
    # An anchor's only segment needs no index: if it has copies it is repeated whole, else it must hold the anchor twice.
    alone = np.bincount(groups)[groups] == 1
    whole = np.flatnonzero(alone & (copies > 1))
    rest = np.flatnonzero(~alone | (copies == 1) & ~table.column("once").to_numpy())
    owner, start, end = (np.zeros(0, np.int64),) * 3
    if len(rest):
        owner, start, end = repeated_spans(table.column("segment").take(pa.array(rest)).to_pylist(), groups[rest], copies[rest])
    return pa.table({"segment_id": np.concatenate([ids[whole], ids[rest][owner]]),
                     "start": np.concatenate([np.zeros(len(whole), np.int32), start.astype(np.int32)]),
                     "end": np.concatenate([sizes[whole].astype(np.int32), end.astype(np.int32)])})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``text_id, spans`` (``start`` and ``end`` in bytes, apart and in order) for texts with repeated passages.

    A passage is repeated if each byte lies in a string of ``LENGTH`` bytes that also starts
    elsewhere, in the same text or another row's.  ``docs`` has ``text_id``, a hash that is
    equal for equal texts only, and ``text``; nulls and short texts have no passages.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    def identified(cut: DataFrame) -> DataFrame:
        return stored(cut.withColumn("segment_id", F.xxhash64("anchor", "segment")), "segments")

    cut, ready = identified(cut_segments(docs.where(F.octet_length("text") >= LENGTH))), []
    for longer in LONGER_ANCHORS:
        distinct = cut.groupBy("anchor", "segment_id").agg(F.max(F.octet_length("segment")).alias("size"))
        large = stored(distinct.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > INDEX_BYTES).select("anchor"), "large-anchors")
        if large.isEmpty():
            break
        ready.append(cut.join(large, "anchor", "left_anti"))
        cut = identified(cut_again(cut.join(large, "anchor", "left_semi"), longer))
    cut = reduce(DataFrame.unionByName, ready, cut)

    # Anchors share an index of a few megabytes; its suffixes are ordered by anchor first.
    size = cut.agg(F.sum(F.octet_length("segment"))).first()[0] or 0
    parts = max(1, size // INDEX_BYTES)
    spans = (cut.groupBy("anchor", "segment_id", "once", "segment").agg(F.count("*").alias("copies"))
             .withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts))).groupBy("part")
             .applyInArrow(index_groups, "segment_id long, start int, end int"))
    placed = (cut.select("text_id", "at", "segment_id").distinct().join(spans, "segment_id")
              .select("text_id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end")))
    return placed.groupBy("text_id").agg(merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"))


def merge_spans(spans: Column) -> Column:
    """Spans that touch or overlap joined into one."""

    def join(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when(last.end >= span.start, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), join)


def remove_passages(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` with ``spans``, the repeated passages of ``text``, and ``rest``, the bytes outside them.

    ``as_text`` gives ``rest`` as text, without the parts of characters that a span cuts.

    Null texts are empty.  Passages are judged on the texts as given, so all places of a
    passage are removed.  Equal texts get equal results; columns named like the new ones
    are replaced.
    """
    docs = docs.drop("spans", "rest")
    text_id = F.xxhash64(F.coalesce("text", F.lit("")))
    found = repeated_passages(docs.select(text_id.alias("text_id"), "text"))
    joined = docs.withColumn("_id", text_id).join(found, F.col("_id") == F.col("text_id"), "left").drop("_id", "text_id")
    schema = StructType([*joined.schema, StructField("rest", StringType() if as_text else BinaryType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rest = []
        for text, spans in zip(batch.column("text").fill_null("").cast(pa.binary()).to_pylist(),
                               batch.column("spans").to_pylist()):
            ends = [0, *(x for s in spans or [] for x in (s["start"], s["end"])), len(text)]
            rest.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
        left = pa.array([r.decode("utf-8", "ignore") for r in rest], pa.string()) if as_text else pa.array(rest, pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns, left], names=schema.names)

    return map_batches(joined, run, schema)


def passage_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, and the digest of what is left."""
    left = remove_passages(documents(spark, base_dir).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("rest")).alias("n_removed"),
                       F.greatest(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                       F.sha2("rest", 256).alias("kept_sha256"))
