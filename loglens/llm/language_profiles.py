"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, most frequent
first.  A document is compared with each profile by the out-of-place distance: the sum,
over the document's own most frequent n-grams, of how far each one's rank is from its
rank in the profile.  N-grams that a profile lacks count with the largest distance.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import crc_fold, documents, map_batches

PROFILE_SIZE = 400
LONGEST_GRAM = 3
# Letters counted together before their n-grams are summed up.
CHUNK = 1 << 20
# Bits of a letter in the key of an n-gram; a code point has 21.
BITS = 21
# Whether a code point is a letter.
IS_LETTER = np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text; each run of other characters is one 0, as are both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([0], codes * IS_LETTER[codes], [0]))
    letter = codes > 0
    return codes[np.concatenate(([True], letter[1:] | letter[:-1]))]


def triples(codes: np.ndarray) -> np.ndarray:
    """Keys of the 3-grams around each letter; a word's ends count as letters."""
    return (codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:])[codes[1:-1] > 0]


def grams(codes: np.ndarray, longest: int = LONGEST_GRAM) -> np.ndarray:
    """Keys of all n-grams of 1 to ``longest`` (at most 3) letters; a word's ends count as letters."""
    return np.concatenate((codes[codes > 0], codes[:-1] << BITS | codes[1:], triples(codes))[:longest])


def all_grams(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the n-grams of 1 to 3 letters, from those of the :func:`triples` alone.

    Each letter is the middle of one triple, which also holds the pair that the letter ends,
    and, for the last letter of a word, the pair with the word's end.
    """
    pairs, last = keys >> BITS, keys % (1 << BITS) == 0
    found = np.concatenate((pairs % (1 << BITS), pairs, keys[last] % (1 << 2 * BITS), keys))
    found, where = np.unique(found, return_inverse=True)
    return found, np.bincount(where, np.concatenate((n, n, n[last], n))).astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` summed per task; ``docs`` has ``lang`` (not null) and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)

        def settle(lang: str) -> None:
            keys, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            for k, c in zip(keys.tolist(), n.tolist()):
                counts[lang][k] += c

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                waiting[lang].append(triples(letters(text.as_py() or "")))
                if sum(map(len, waiting[lang][-1:])) > CHUNK or len(waiting[lang]) >= 200:
                    settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, found in counts.items():
            keys, n = all_grams(np.array(list(found)), np.array(list(found.values())))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                              "gram": pa.array(keys, pa.int64()), "n": pa.array(n, pa.int64())})

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, ties in key order.

    Rows with a null language or text are ignored.  What reaches the driver is bounded by
    the number of languages times ``size``.
    """
    totals = (count_grams(docs.where("lang is not null and text is not null"))
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class ProfileMatcher:
    """Distances of a text to every profile at once, from one table of ranks."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.keys = np.unique(np.array([k for p in profiles.values() for k in p] or [0], np.int64))
        self.ranks = np.full((len(self.langs), len(self.keys)), -1)
        for row, lang in enumerate(self.langs):
            self.ranks[row, np.searchsorted(self.keys, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        codes = letters(text or "")
        if not codes.any() or not self.langs:
            return "und", 0.0
        keys, n = np.unique(grams(codes), return_counts=True)
        top = np.argsort(-n, kind="stable")[:self.size]
        keys, n = keys[top], -n[top]
        # A short text has many equally frequent n-grams: all of a tie share its middle rank.
        own = (np.searchsorted(n, n) + np.searchsorted(n, n, "right") - 1) / 2
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = np.flatnonzero(self.keys[at] == keys)
        ranks = self.ranks.take(at[known], axis=1)
        distance = np.where(ranks >= 0, np.abs(ranks - own[known]), self.size).sum(axis=1)
        distance = (distance + self.size * (len(top) - len(known))) / (self.size * len(top))
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - min(1.0, distance[best]))


def predict_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` columns ``doc_id`` and ``held_out`` with ``lang_pred`` and ``score`` (1: every rank in place).

    A text that is null or has no letter gets ``und`` and 0, as does every text when there
    are no profiles; of equally near languages the first by name is taken.
    """

    matcher = ProfileMatcher(profiles)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [matcher.predict(t.as_py()) for t in batch.column("text")]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
            "lang_pred": pa.array([f[0] for f in found], pa.string()),
            "score": pa.array([f[1] for f in found], pa.float64())})

    return map_batches(docs.select("doc_id", "held_out", "text"), run,
                       "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out of the profiles."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang").withColumn(
        "held_out", crc_fold(F.col("doc_id"), 4) == 2)
    return predict_languages(docs, learn_profiles(docs.where(~F.col("held_out"))))
