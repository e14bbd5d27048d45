"""Language-model scoring by context-tree weighting over bytes.

Each byte is eight binary decisions.  A decision is predicted from the bytes before it:
every context, from none to ``depth`` bytes, has a Krichevsky-Trofimov estimate, and the
tree mixes the estimates of all depths by how well each explained the training text.
The text begins after start marks and closes with an end mark, so the probabilities of all
texts add up to one.

The tree holds every context of the training text.  Its counts stay in a distributed table:
each task weighs the subtrees of some three-byte contexts, and only the nodes of shorter
contexts, whose number the alphabet bounds, are brought together to link them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import crc_fold, documents
from loglens.session import work_dir

DEPTH = 5
# Contexts of up to so many bytes link the subtrees of longer ones.
TOP = 2
# Grams whose subtrees one task weighs, and bytes of texts scored together, about.
PART_GRAMS = 1 << 20
CHUNK_BYTES = 1 << 25
# Neither value occurs in UTF-8.
START, END = b"\xfe", b"\xff"
# Most words whose counts every task holds; the counts of others are joined.
COMMON_WORDS = 1 << 17
# Stands for the end of a text among its words; no word has a line feed.
END_WORD = b"\n"


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte with the ``depth`` bytes before it, and where each text's keys begin."""
    data = np.frombuffer(b"".join(START * depth + t + END for t in texts), np.uint8)
    keys = np.zeros(len(data) - depth, np.uint64)
    for i in range(depth + 1):
        keys = keys << np.uint64(8) | data[i:len(data) - depth + i]
    return keys[data[depth:] != START[0]], np.cumsum([0, *(len(t) + 1 for t in texts)])


def sum_keys(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n[order], first)


def gram_finder(grams: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the places of keys among the sorted, distinct ``grams``, which hold them all.

    A table addressed by hash answers for most keys; those that lost their cell to another gram are searched for.
    """
    shift = np.uint64(62 - len(grams).bit_length())

    def cell(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> shift

    cells = np.zeros(1 << 64 - int(shift), np.int32)
    cells[cell(grams)] = np.arange(len(grams), dtype=np.int32)

    def find(keys: np.ndarray) -> np.ndarray:
        place = cells[cell(keys)]
        missed = np.flatnonzero(grams[place] != keys)
        place[missed] = np.searchsorted(grams, keys[missed])
        return place

    return find


def utf8(column: pa.Array) -> list[bytes]:
    return column.fill_null("").cast(pa.binary()).to_pylist()


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back; these tables are as large as the texts, so they are packed tightly."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def deal_chunks(docs: DataFrame) -> DataFrame:
    """Adds ``chunk``, equal for neighbouring texts of ``CHUNK_BYTES`` in all; ``docs`` has distinct ``row`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = None, 0
        for batch in batches:
            chunks = []
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            for row, length in zip(batch.column("row").to_pylist(), lengths.to_pylist()):
                if chunk is None or size + length > CHUNK_BYTES:
                    chunk, size = row, 0
                size += length
                chunks.append(chunk)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chunks, pa.int64())], names=[*batch.schema.names, "chunk"])

    return docs.mapInArrow(run, docs.withColumn("chunk", F.lit(0).cast("long")).schema)


def count_grams(docs: DataFrame) -> DataFrame:
    """``chunk, gram, n``: how often each byte follows each context of ``DEPTH`` bytes.

    Texts whose ``held_out`` is true or null add their grams, but nothing to ``n``.  A gram has one
    row for each task that read texts of the chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys, n = sum_keys(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_pydict({"chunk": np.full(len(keys), chunk), "gram": keys.view(np.int64), "n": n})

        chunk, held = None, []
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = {*range(0, len(chunks), 500), *(np.flatnonzero(chunks[1:] != chunks[:-1]) + 1).tolist(), len(chunks)}
            for start, end in pairwise(sorted(cuts)):
                if held and chunks[start] != chunk:
                    yield rows()
                    held = []
                chunk = chunks[start]
                rows_here = batch.slice(start, end - start)
                is_out = pc.fill_null(rows_here.column("held_out"), True)
                for out in (False, True):
                    texts = utf8(rows_here.column("text").filter(pc.equal(is_out, out)))
                    if texts:
                        keys, n = np.unique(text_grams(texts, DEPTH)[0], return_counts=True)
                        held.append((keys, n * (not out)))
                if sum(len(k) for k, _ in held[1:]) > 1 << 20:
                    held = [sum_keys(*map(np.concatenate, zip(*held)))]
        if held:
            yield rows()

    return docs.select("chunk", "held_out", "text").mapInArrow(run, "chunk long, gram long, n long")


def log_kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""

    def log_gamma(x: np.ndarray) -> np.ndarray:  # Stirling's series, after moving x beyond 8
        y = x + 8
        series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
        return series - sum(np.log(x + i) for i in range(8))

    known = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1.0) - math.log(math.pi)
    return np.where(total > 0, known, 0.0)


def shorten(ids: np.ndarray, depth: int, bit: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes with only ``depth`` bytes of context, each old node's place among them, and sums of ``values``."""
    ids, place = np.unique(ids & np.uint64((1 << 8 * depth + bit) - 1), return_inverse=True)
    return ids, place, *(np.bincount(place, v, len(ids)) for v in values)


def mix(ids: np.ndarray, ones: np.ndarray, total: np.ndarray, bit: int, longest: int, shortest: int,
        below: np.ndarray | None = None) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Weighs the estimates of the depths from ``longest`` to ``shortest`` for one of the eight decisions.

    ``ids`` are the nodes of the longest contexts and ``below`` what the tree under them
    makes of the training text, if it goes on.  Returns the shortest contexts' nodes, ones,
    totals and mixed log probabilities; and for each of ``ids`` the chance of a 1 from these
    depths and the weight that is left for longer contexts.
    """
    steps = []
    for depth in range(longest, shortest - 1, -1):
        own = log_kt(ones, total)
        mixed = own if below is None else np.logaddexp(own, below) - math.log(2)
        weight = np.ones(len(own)) if below is None else np.exp(own - math.log(2) - mixed)
        steps.append([weight, (ones + 0.5) / (total + 1), slice(None)])
        if depth > shortest:
            ids, steps[-1][2], ones, total, below = shorten(ids, depth - 1, bit, ones, total, mixed)
    done, rest = np.zeros(len(ids)), np.ones(len(ids))
    for weight, estimate, parent in reversed(steps):
        done, rest = done[parent], rest[parent]
        done, rest = done + rest * weight * estimate, rest * (1 - weight)
    return (ids, ones, total, mixed), done, rest


def decisions(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """One task's grams; for each decision whether it is a 1, its node's place, and the nodes with ones and totals."""
    columns = [(b.column("gram").to_numpy(), b.column("n").to_numpy()) for b in batches]
    keys, n = map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, np.int64)), *columns))
    keys, out = keys.astype(np.uint64), []
    for bit in range(8):
        is_one = keys >> np.uint64(7 - bit) & np.uint64(1) == 1
        ids, place, ones, total = shorten(keys >> np.uint64(8 - bit), DEPTH, bit, n * is_one, n)
        out.append((is_one, place, ids, ones, total))
    return keys, out


def score_grams(grams: DataFrame) -> DataFrame:
    """``gram, log10``: the logarithm of each byte's probability after its context.

    ``grams`` has ``gram, n`` with distinct grams; those that the training text lacks have 0.
    """
    spark = grams.sparkSession
    grams = keep(grams, "grams")
    parts = max(spark.sparkContext.defaultParallelism, grams.count() // PART_GRAMS)
    subtree = F.col("gram").bitwiseAND(F.lit((1 << 8 * (TOP + 2)) - 256))
    grams = grams.repartition(parts, subtree)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bit, (_, _, *nodes) in enumerate(decisions(batches)[1]):
            (ids, ones, total, mixed), _, _ = mix(*nodes, bit, DEPTH, TOP + 1)
            ids, _, ones, total, mixed = shorten(ids, TOP, bit, ones, total, mixed)
            yield pa.RecordBatch.from_pydict({"bit": np.full(len(ids), bit, np.int32), "node": ids.view(np.int64),
                                              "ones": ones, "total": total, "below": mixed})

    linked = (grams.mapInArrow(gather, "bit int, node long, ones double, total double, below double")
              .groupBy("bit", "node").agg(*(F.sum(c).alias(c) for c in ("ones", "total", "below"))).toArrow()
              .sort_by([("bit", "ascending"), ("node", "ascending")]))
    of, ids, *sums = (linked.column(c).to_numpy() for c in ("bit", "node", "ones", "total", "below"))
    top = []
    for bit in range(8):
        nodes, (ones, total, below) = ids[of == bit].astype(np.uint64), (s[of == bit] for s in sums)
        top.append((nodes, *mix(nodes, ones, total, bit, TOP, 0, below)[1:]))
    shared = spark.sparkContext.broadcast(top)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = decisions(batches)
        out = np.zeros(len(keys))
        for bit, (is_one, place, *nodes) in enumerate(found):
            if len(keys):
                above, done, rest = shared.value[bit]
                at = np.searchsorted(above, nodes[0] & np.uint64((1 << 8 * TOP + bit) - 1))
                chance = (done[at] + rest[at] * mix(*nodes, bit, DEPTH, TOP + 1)[1])[place]
                out += np.log10(np.where(is_one, chance, 1 - chance))
        yield pa.RecordBatch.from_pydict({"gram": keys.view(np.int64), "log10": out})

    return grams.mapInArrow(score, "gram long, log10 double")


def learn_grams(training: DataFrame | None, asked: DataFrame) -> DataFrame:
    """``gram, log10`` for the grams of ``asked`` under the tree of all texts of ``training``.

    Without ``training``, the tree is that of the counts ``n`` in ``asked``.  A null text is
    empty; without rows every byte is equally likely.
    """
    if training is None:
        counts = asked.select("gram", "n")
    else:
        texts = training.select(F.lit(0).cast("long").alias("chunk"), F.lit(False).alias("held_out"), "text")
        counts = count_grams(texts).select("gram", "n").unionByName(asked.select("gram", F.lit(0).cast("long").alias("n")))
    return score_grams(counts.groupBy("gram").agg(F.sum("n").alias("n")))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of lower-cased words; every text also has one ``END_WORD``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()),
                                               "n": pa.array(list(counts.values()), pa.int64())})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update((text.as_py() or "").encode("utf-8").lower().split())
                counts[END_WORD] += 1
                if len(counts) > 400_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(words: DataFrame, most: int = COMMON_WORDS) -> tuple[dict[bytes, int], int]:
    """At most ``most`` words with all counts above a limit, and that limit; ``words`` has ``word, n``."""
    size = F.floor(F.log2("n") * 8)
    held, limit = 0, 0
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > most:
            limit = row["size"] + 1
            break
    table = words.where(size >= limit).toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("n").to_pylist())), limit


def score_documents(docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """``docs`` columns ``doc_id`` and ``held_out`` with both models' log10 probabilities of each text.

    The models learn from the texts of ``training``, or else from those of ``docs`` that are not ``held_out``.
    ``base_score`` is a word model with one added to every count; ``score`` is the context
    tree's.  ``n_known`` counts the words (and the end) that the models learnt.  A null
    text is empty; rows are scored one by one, so repeated rows and keys stay as they are.
    """
    spark = docs.sparkSession
    # Written once: the row numbers and chunks then stay the same for all uses.
    texts = keep(deal_chunks(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")), "texts")
    asked = keep(count_grams(texts), "asked")
    answers = asked.select("chunk", "gram").join(learn_grams(training, asked), "gram")
    words = keep(count_words(texts.where("not held_out") if training is None else training), "words")
    common, _ = common_words(words)
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    shared = spark.sparkContext.broadcast({w: math.log10(n + 1) for w, n in common.items()})

    def run(batch: pa.Table, find: Callable[[np.ndarray], np.ndarray], log10: np.ndarray) -> pa.Table:
        logs = shared.value
        texts = utf8(batch.column("text"))
        keys, ends = text_grams(texts, DEPTH)
        score = np.add.reduceat(log10[find(keys)], ends[:-1])
        n, known, base, rare = [], [], [], []
        for text in texts:
            tokens = [*text.lower().split(), END_WORD]
            found = [*map(logs.get, tokens)]
            rare.append([t for t, f in zip(tokens, found) if f is None] if None in found else [])
            n.append(len(tokens))
            known.append(len(tokens) - len(rare[-1]))
            base.append(math.fsum(filter(None, found)))
        return pa.table({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
            "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()),
            "logs": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64()),
            "rare": pa.array(rare, pa.list_(pa.binary()))})

    def run_chunk(rows: pa.Table, answers: pa.Table) -> pa.Table:
        grams, log10 = (answers.column(c).to_numpy() for c in ("gram", "log10"))
        order = np.argsort(grams)
        find, log10 = gram_finder(grams[order].astype(np.uint64)), log10[order]
        return pa.concat_tables(run(rows.slice(start, 500), find, log10) for start in range(0, rows.num_rows, 500))

    scored = keep(texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        run_chunk, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, "
        "rare array<binary>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    each = math.log10(totals.n + totals.distinct + 1)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under models of the documents outside one fold of seven."""
    docs = documents(spark, base_dir).select("doc_id", "text").withColumn(
        "held_out", crc_fold(F.col("doc_id"), 7) == 2)
    return score_documents(docs)
