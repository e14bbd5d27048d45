"""Documents that hold benchmark items, found in a latent semantic space.

Passages are windows of words with TF-IDF weights over the benchmark's vocabulary.  A
distributed randomised singular value decomposition of the documents' passages gives the
latent space.  Every passage of every document is compared with the passages of every item
by cosine, and near ones are confirmed on the words themselves: a long common subsequence
with the whole item, and with its last part, which holds the answer.  Words may thus be added, dropped or replaced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, map_batches

PASSAGE, STEP = 24, 12
RANK = 256
# Random directions beyond the rank, so that the leading ones are met well.
SPARE = 32
# Documents whose passages are multiplied at once while the latent space is fitted, and searched at once.
FIT_DOCUMENTS, SEARCHED = 500, 64
# An item weighs as much as it would beside this many documents at most, so that its terms keep their place in a large corpus.
DOCUMENTS_AN_ITEM = 50
# Terms whose sums are added up together.
TERM_BLOCK = 16
MIN_COSINE = 0.5
MIN_COMMON, MIN_ANSWER = 0.75, 0.5
# Terms in more than this share of documents carry no weight, if an item has others.
FREQUENT = 0.1
# ASCII letters in lower case, digits kept, all other ASCII characters as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(PLAIN).split()


class Item:
    """One benchmark item's words as bit masks, for common subsequences by whole-number arithmetic."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.masks: dict[bytes, int] = {}
        for i, token in enumerate(tokens):
            self.masks[token] = self.masks.get(token, 0) | 1 << i

    def common(self, tokens: list[bytes], least: float = MIN_ANSWER) -> float:
        """Length of the longest common subsequence as a share of the item, 0 if below ``least`` at best."""
        if sum(self.masks[t].bit_count() for t in self.masks.keys() & tokens) < least * self.size:
            return 0.0
        full = free = (1 << self.size) - 1
        for mask in filter(None, map(self.masks.get, tokens)):
            used = free & mask
            free = (free + used | free - used) & full
        return 1 - free.bit_count() / self.size


class LatentSearch:
    """The benchmark with its vocabulary, weights and latent space; sent to every task."""

    def __init__(self, items: list[tuple[int, str | None]]):
        tokens = [(i, words(text)) for i, text in items]
        self.tokens = [(i, t) for i, t in tokens if t]
        self.terms = {t: k for k, t in enumerate(sorted({t for _, ts in self.tokens for t in ts}))}
        self.items = [(i, Item(t), Item(t[-max(1, len(t) // 4):])) for i, t in self.tokens]

    def term_ids(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))

    def weigh(self, frequency: np.ndarray, n_documents: int) -> None:
        self.weights = np.log((n_documents + 1) / (frequency + 1)) + 1e-3
        rare = frequency <= FREQUENT * n_documents
        for _, tokens in self.tokens:
            ids = self.term_ids(tokens)
            if rare[ids].sum() < 3:
                rare[ids] = True
        self.weights *= rare

    def passages(self, texts: list[list[bytes]], step: int = STEP) -> tuple[np.ndarray, ...]:
        """Text and number of each passage with two weighted terms or more, and its first and last place in the last array.

        That array holds the weighted terms of all texts in order.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = self.term_ids(list(chain.from_iterable(texts)))
        at = np.flatnonzero(ids >= 0)
        at = at[self.weights[ids[at]] > 0]
        ends, count = np.cumsum(sizes), np.maximum(1, -(-(sizes - PASSAGE + step) // step))
        text = np.repeat(np.arange(len(texts)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        starts = (ends - sizes)[text] + number * step
        first, last = np.searchsorted(at, starts), np.searchsorted(at, np.minimum(starts + PASSAGE, ends[text]))
        which = np.flatnonzero(last - first >= 2)
        return text[which], number[which], first[which], last[which], ids[at]

    def multiply(self, texts: list[list[bytes]], table: np.ndarray, out: np.ndarray) -> None:
        """Adds to ``out`` the matrix of the texts' passages by terms, transposed, times itself, times ``table``."""
        _, _, first, last, ids = self.passages(texts, PASSAGE)
        size = last - first
        passage = np.repeat(np.arange(len(first)), size)
        inside = np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size)
        add_by_term(out, ids[first[passage] + inside], sum_runs(table, ids, first, last), passage)

    def fit(self, space: np.ndarray) -> None:
        """Takes an orthonormal basis of the terms and places the items' passages in it."""
        self.space = (space * self.weights[:, None]).astype(np.float32)
        # As long as the documents' passages, so that an item's length doesn't lower the cosine; the last ends with the item.
        passages = [(k, t[start:start + PASSAGE]) for k, (_, t) in enumerate(self.tokens)
                    for start in (*range(0, len(t) - PASSAGE, PASSAGE), max(0, len(t) - PASSAGE))]
        self.owner = np.array([k for k, _ in passages])
        placed = np.stack([self.space[self.term_ids(t)].sum(axis=0) for _, t in passages])
        self.placed = (placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def find(self, text: str | None) -> list[tuple[int, float]]:
        """Items in the text, with the share of their words found in order."""
        return self.find_all([text])[0]

    def find_all(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """Items in each text."""
        best: list[dict[int, float]] = [{} for _ in texts]
        tokens = [words(text) for text in texts]
        if self.tokens:
            text, number, first, last, ids = self.passages(tokens)
            rows = sum_runs(self.space, ids, first, last)
            near = rows @ self.placed.T >= MIN_COSINE * np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)
            row, column = np.divmod(np.flatnonzero(near), near.shape[1])
            for i, passage, k in sorted(set(zip(text[row].tolist(), number[row].tolist(), self.owner[column].tolist()))):
                item_id, item, answer = self.items[k]
                if best[i].get(k, 0) < 1:
                    around = tokens[i][max(0, passage * STEP - item.size):passage * STEP + PASSAGE + item.size]
                    found = item.common(around, MIN_COMMON)
                    if found >= MIN_COMMON and answer.common(around) >= MIN_ANSWER:
                        best[i][k] = max(found, best[i].get(k, 0))
        return [[(self.items[k][0], found) for k, found in b.items()] for b in best]


def sum_runs(table: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of ``table[ids[first:last]]`` for each run; none is empty, and all are short."""
    sums = table[ids[first]]
    for i in range(1, int((last - first).max(initial=0))):
        longer = np.flatnonzero(last - first > i)
        sums[longer] += table[ids[first[longer] + i]]
    return sums


def add_by_term(out: np.ndarray, terms: np.ndarray, rows: np.ndarray, which: np.ndarray) -> None:
    """Adds ``rows[which]`` to the places of ``terms`` in ``out``."""
    order = np.argsort(terms, kind="stable")
    terms, which = terms[order], which[order]
    # A term's rows are first summed up in runs of a bounded length.
    begin = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))[:len(terms)]
    inside = np.arange(len(terms)) - np.repeat(begin, np.diff(np.append(begin, len(terms))))
    first = np.flatnonzero(inside % PASSAGE == 0)
    np.add.at(out, terms[first], sum_runs(rows, which, first, np.append(first[1:], len(terms))[:len(first)]))


def fit_search(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> LatentSearch:
    """Term frequencies over all documents, then the latent space of all their passages and the benchmark's.

    The benchmark is held by every task, as are ``rank`` numbers for each of its terms.
    """
    search = LatentSearch([tuple(r) for r in benchmark.select("item_id", "text").collect()])
    terms, wide = len(search.terms), rank + SPARE
    if not terms:
        return search

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found[[search.terms[t] for t in search.terms.keys() & set(words(text.as_py()))]] += 1
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(found), "n": found[found > 0]})

    frequency = np.zeros(terms, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect():
        frequency[row[0]] = row[1]
    n_documents = docs.count()
    search.weigh(frequency, n_documents)

    start = np.random.default_rng(5).standard_normal((terms, wide)).astype(np.float32)
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((terms, wide), np.float32)
        weighted = start * search.weights[:, None].astype(np.float32)
        for batch in batches:
            for i in range(0, batch.num_rows, FIT_DOCUMENTS):
                search.multiply([words(text) for text in batch.column("text").slice(i, FIT_DOCUMENTS).to_pylist()], weighted, out)
        blocks = range(0, terms, TERM_BLOCK)
        yield pa.RecordBatch.from_pydict({"first": pa.array(blocks, pa.int64()),
                                          "product": pa.array([out[i:i + TERM_BLOCK].tobytes() for i in blocks], pa.binary())})

    def add(products: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_buffer(), np.float32).astype(np.float64) for p in products["product"])
        return pa.table({"first": products["first"][:1], "product": pa.array([total.tobytes()], pa.binary())})

    # With the items themselves, so that terms which the documents lack have a place too.
    product = np.zeros((terms, wide), np.float64)
    search.multiply([t for _, t in search.tokens], start * search.weights[:, None], product)
    product *= max(1, n_documents / (DOCUMENTS_AN_ITEM * len(search.tokens)))
    schema = "first long, product binary"
    for row in docs.select("text").mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema).collect():
        product[row.first:row.first + TERM_BLOCK] += np.frombuffer(row.product).reshape(-1, wide)
    search.fit(leading_directions(product * search.weights[:, None], start, rank))
    return search


def leading_directions(product: np.ndarray, start: np.ndarray, rank: int) -> np.ndarray:
    """The first ``rank`` singular directions of a matrix M, given M'M times the random ``start``."""
    basis = np.linalg.qr(product)[0]
    # M'M within the basis follows from the product alone, so the passages aren't read again.
    small = np.linalg.lstsq((basis.T @ start).T, (basis.T @ product).T, rcond=None)[0]
    values, turns = np.linalg.eigh((small + small.T) / 2)
    return basis @ turns[:, np.argsort(-values)[:rank]]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common``: each document with each benchmark item that it holds.

    ``common`` is the share of the item's words found in order.  Null and empty texts and
    items match nothing; repeated rows are reported once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_search(docs, benchmark))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shared.value.find_all(batch.column("text").to_pylist())
        rows = [(doc_id, item, common) for doc_id, items in zip(batch.column("doc_id").to_pylist(), found) for item, common in items]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64()))], names=["doc_id", "item_id", "common"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, item_id long, common double", rows=SEARCHED)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(documents(spark, base_dir), spark.read.parquet(os.path.join(base_dir, "benchmark.parquet")))
