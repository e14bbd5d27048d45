"""Toxicity scores from a small recurrent network, learned from labelled documents.

A text is read in windows of ``WINDOW`` words, each half over the next.  A word's input is
the sum of a vector of its own, if it is common, and of its characters' vectors, so misspelt
and rare words have one too.  A gated recurrent unit reads the window in both directions,
attention pools its states, and a text scores as its most toxic window does.

Labels belong to whole documents.  The network is therefore fitted on the window of each
document that it finds most toxic so far: those of clean documents have to score low.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import crc_fold, documents, letter_runs, map_batches
from loglens.session import work_dir

WINDOW, STEP = 48, 24
# Bytes of a text that are split at once, and windows that are scored at once.
PIECE, BATCH = 1 << 18, 512
# Windows that wait until their words' vectors are made, and words whose numbers are kept from text to text.
HELD_WINDOWS, HELD_WORDS = 8192, 20_000
VOCABULARY, GRAMS, INPUT, STATE = 8192, 16384, 16, 8
# The network is fitted on about so many labelled documents, each of at most so many characters.
FIT_DOCUMENTS, FIT_CHARS = 4000, 20_000
STEPS, FIT_BATCH, RATE = 300, 128, 0.01
TOXIC = 0.3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cut_windows(text: str, ids: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The windows of a text as rows of word numbers, which ``ids`` hands out from 1; 0 fills up a short last window."""
    rest, some = [], False
    for words in letter_runs(text.encode("utf-8", "replace"), PIECE):
        rest += [ids.setdefault(w, len(ids) + 1) for w in words]
        full = max(0, (len(rest) - WINDOW) // STEP + 1)
        if full:
            yield np.lib.stride_tricks.sliding_window_view(np.array(rest, np.int32), WINDOW)[::STEP]
            rest, some = rest[full * STEP:], True
    if len(rest) > (WINDOW - STEP if some else 0):
        yield np.array([rest + [0] * (WINDOW - len(rest))], np.int32)


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character triples of all words, edges included, and where each word's begin."""
    codes = np.frombuffer(b"\n".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    inside = np.flatnonzero(codes[1:-1] != 10) + 1
    triples = ((codes[inside - 1] << np.uint64(42)) ^ (codes[inside] << np.uint64(21)) ^ codes[inside + 1]) * np.uint64(0x9E3779B97F4A7C15)
    return (triples >> np.uint64(40)).astype(np.int64) % GRAMS, np.flatnonzero(codes[inside - 1] == 10)


class Network:
    """The network's weights, its scores and the gradients for fitting it."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int = 5):
        rng = np.random.default_rng(seed)
        sizes = {"word": (VOCABULARY, INPUT), "gram": (GRAMS, INPUT), "read": (2, INPUT, 3 * STATE), "bias": (2, 1, 3 * STATE),
                 "keep": (2, 3 * STATE, STATE), "look": (2 * STATE,), "out": (2 * STATE,), "base": (1,)}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in sizes.items()}
        self.weights["base"][:] = -2
        self.vocabulary = vocabulary

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """What the words' vectors are made of: their own number, character triples, triples per word."""
        own = np.array([self.vocabulary.get(w, 0) for w in words], np.int64)
        triples, first = spell(words)
        return own, triples, first, np.diff(np.append(first, len(triples)))

    def vectors(self, own: np.ndarray, triples: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
        w = self.weights
        return w["word"][own] + np.add.reduceat(w["gram"][triples], first) / n[:, None].astype(np.float32)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, by direction and word number."""
        out = np.zeros((2, len(vectors) + 1, 3 * STATE), np.float32)
        out[:, 1:] = vectors @ self.weights["read"] + self.weights["bias"]
        out[:, 0, :STATE] = 30  # where there is no word the state stays as it is
        return out

    def logits(self, parts: tuple, windows: np.ndarray) -> np.ndarray:
        gates = self.gates(self.vectors(*parts))
        return np.concatenate([self.forward(gates, windows[i:i + BATCH])[0] for i in range(0, len(windows), BATCH)])

    def forward(self, gates: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows of word numbers, and all that the gradients need.

        Arrays hold one window per column, so that each step works on whole rows.
        """
        w, (count, steps) = self.weights, windows.shape
        turned = np.stack([windows.T, windows.T[::-1]], axis=1)
        read = np.stack([gates[d][turned[:, d]] for d in (0, 1)], axis=1)
        read = np.ascontiguousarray(read.transpose(0, 1, 3, 2))  # becomes the values of both gates and the new state
        states, olds = np.zeros((steps + 1, 2, STATE, count), np.float32), np.empty((steps, 2, STATE, count), np.float32)
        for t in range(steps):
            old, both, new = w["keep"] @ states[t], read[t, :, :2 * STATE], read[t, :, 2 * STATE:]
            both += old[:, :2 * STATE]
            both *= 0.5
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            olds[t] = old[:, 2 * STATE:]
            new += both[:, STATE:] * olds[t]
            np.tanh(new, out=new)
            np.subtract(states[t], new, out=states[t + 1])
            states[t + 1] *= both[:, :STATE]
            states[t + 1] += new
        seen = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        looks = np.where(windows.T > 0, w["look"] @ seen, -np.inf)
        looks = np.exp(looks - looks.max(axis=0))
        looks /= looks.sum(axis=0)
        pooled = (looks[:, None] * seen).sum(axis=0)
        return w["out"] @ pooled + w["base"], (turned, read, states, olds, seen, looks, pooled)

    def backward(self, parts: tuple, vectors: np.ndarray, cache: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the slope of the loss by each logit."""
        w, (turned, read, states, olds, seen, looks, pooled) = self.weights, cache
        grown = {"out": pooled @ slope, "base": slope.sum(keepdims=True)}
        by_pool = w["out"][:, None] * slope
        by_look = (seen * by_pool).sum(axis=1)
        by_look = looks * (by_look - (looks * by_look).sum(axis=0))
        grown["look"] = (seen * by_look[:, None]).sum(axis=(0, 2))
        by_seen = looks[:, None] * by_pool + by_look[:, None] * w["look"][:, None]
        by_state = np.stack([by_seen[:, :STATE], by_seen[::-1, STATE:]], axis=1)
        grown["keep"], later, by_gates = np.zeros_like(w["keep"]), 0, np.empty_like(read)
        for t in reversed(range(len(read))):
            z, r, new = read[t, :, :STATE], read[t, :, STATE:2 * STATE], read[t, :, 2 * STATE:]
            now = by_state[t] + later
            by_new = now * (1 - z) * (1 - new * new)
            by_gates[t] = np.concatenate([now * (states[t] - new) * z * (1 - z), by_new * olds[t] * r * (1 - r), by_new], axis=1)
            by_old = np.concatenate([by_gates[t, :, :2 * STATE], by_new * r], axis=1)
            grown["keep"] += by_old @ states[t].transpose(0, 2, 1)
            later = now * z + w["keep"].transpose(0, 2, 1) @ by_old
        by_word = np.stack([self.summed(turned[:, d].ravel(), by_gates[:, d].transpose(0, 2, 1).reshape(-1, 3 * STATE), len(vectors) + 1)[1:]
                            for d in (0, 1)])
        grown["read"], grown["bias"] = vectors.T @ by_word, by_word.sum(axis=1, keepdims=True)
        by_vector = (by_word @ w["read"].transpose(0, 2, 1)).sum(axis=0)
        own, triples, _, n = parts
        grown["word"] = self.summed(own, by_vector, VOCABULARY)
        grown["gram"] = self.summed(triples, np.repeat(by_vector / n[:, None], n, axis=0), GRAMS)
        return grown

    @staticmethod
    def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """The values added up by row number."""
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        out = np.zeros((size, values.shape[1]), np.float32)
        out[rows[order][first]] = np.add.reduceat(values[order], first)
        return out

    def score(self, texts: Iterator[str]) -> np.ndarray:
        """Probability that each text is toxic; 0 without a word."""
        best, ids, waiting, owners, count = [], {}, [], [], 0

        def settle() -> None:
            if waiting:
                logits = self.logits(self.inputs(list(ids)), np.concatenate(waiting))
                for owner, logit in zip(np.repeat(owners, [len(w) for w in waiting]).tolist(), logits.tolist()):
                    best[owner] = max(best[owner], logit)
            waiting.clear(), owners.clear()

        for i, text in enumerate(texts):
            best.append(-np.inf)
            for windows in cut_windows(text, ids):
                waiting.append(windows)
                owners.append(i)
                count += len(windows)
                if count > HELD_WINDOWS:
                    settle()
                    count = 0
            if len(ids) > HELD_WORDS:  # only between texts, since a text's windows share their words' numbers
                settle()
                ids.clear()
                count = 0
        settle()
        return np.where(np.isinf(best), 0.0, sigmoid(np.array(best, np.float64)))


def fit_network(rows: list[tuple[str, int]], seed: int = 5) -> Network | None:
    """A network fitted on texts and their labels; None without any text that has a word."""
    ids: dict[bytes, int] = {}
    read = [(list(cut_windows(text, ids)), label) for text, label in rows]
    read = [(np.concatenate(windows), label) for windows, label in read if windows]
    if not read:
        return None
    texts, words = [windows for windows, _ in read], list(ids)
    labels = np.array([label for _, label in read], np.float32)
    often = Counter(i for windows in texts for i in np.unique(windows).tolist())
    common = [words[i - 1] for i, n in often.most_common(VOCABULARY) if i and n > 2][:VOCABULARY - 1]
    network, rng = Network({w: i for i, w in enumerate(common, 1)}, seed), np.random.default_rng(seed)
    parts = network.inputs(words)
    first = np.cumsum([0, *map(len, texts)])
    windows = np.concatenate(texts)
    means = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step, batches = 0, -(-len(texts) // FIT_BATCH)
    for epoch in range(-(-STEPS // batches)):
        if epoch < 2:
            chosen = first[:-1] + rng.integers(0, np.diff(first))
        else:
            logits = network.logits(parts, windows)
            chosen = np.array([a + np.argmax(logits[a:b]) for a, b in zip(first, first[1:])])
        for batch in np.array_split(rng.permutation(len(texts)), batches):
            used, rows_of = np.unique(windows[chosen[batch]], return_inverse=True)
            shift = int(used[0] == 0)  # 0 stays 0, the others count from 1
            mine = network.inputs([words[i - 1] for i in used[shift:]])
            mine[0][rng.random(len(mine[0])) < 0.1] = 0  # now and then only the characters tell a word
            vectors = network.vectors(*mine)
            logits, cache = network.forward(network.gates(vectors), rows_of.reshape(-1, WINDOW) + 1 - shift)
            grown = network.backward(mine, vectors, cache, ((sigmoid(logits) - labels[batch]) / len(batch)).astype(np.float32))
            step += 1
            for name, by in grown.items():
                mean, square = means[name]
                mean += 0.1 * (by - mean)
                square += 0.001 * (by * by - square)
                network.weights[name] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
    return network


def score_texts(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``, whose ``text`` is read to its end.

    A text that is null or has no word scores 0, as do all without a network.  Other
    columns are ignored and repeated rows stay.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = (t.as_py() or "" for t in batch.column("text"))
        scores = np.zeros(batch.num_rows) if network is None else network.score(texts)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": pa.array(scores, pa.float64()),
            "predicted": pa.array((scores >= TOXIC).astype(np.int32))})

    return map_batches(docs.select("doc_id", "held_out", "text"), run, "doc_id long, held_out boolean, score double, predicted int")


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """About ``FIT_DOCUMENTS`` labelled texts, picked by a hash of their id; longer ones than ``FIT_CHARS`` are left out."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    share = max(1, labels.count() // FIT_DOCUMENTS)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    path = work_dir(docs.sparkSession, "labels")
    picked.write.parquet(path)
    rows = docs.where(F.length("text") <= FIT_CHARS).join(docs.sparkSession.read.parquet(path), "doc_id").select("doc_id", "text", "toxic")
    return [(r.text, r.toxic) for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.text, r.toxic))]


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score of every document; one fold of four is held out of the labels learned from."""
    docs = documents(spark, base_dir).select("doc_id", "text").withColumn("held_out", crc_fold(F.col("doc_id"), 4) == 2)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(crc_fold(F.col("doc_id"), 4) != 2)
    return score_texts(docs, fit_network(labelled_sample(docs.where("not held_out"), labels)))
