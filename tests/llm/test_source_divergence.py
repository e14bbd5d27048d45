"""The source audit against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm import source_divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows):
    """Set of (lang, source, part, item, value, rank) for rows of (lang, source, text)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: c for (of, s), c in counts.items() if of == lang}
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:200])):
                ordered = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(ordered, 1)}
    return out


def found_audit(docs):
    rows = [tuple(r) for r in D.audit_sources(docs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "Mo", "é", "ÀB", "日本", "x") for b in "abcdefghij"]
    texts = [" ".join(rng.choice(vocabulary[:rng.choice((5, 60))]) + rng.choice(("", ",", "1", "\n")) for _ in range(rng.randrange(60))) for _ in range(80)]
    rows = [(rng.choice(["en", "en", None, "de"]), rng.choice([None, "a", "é", "hot", "hot", "hot"]), t) for t in texts]
    return rows + rows[:5] + [("xx", "lone", None), ("yy", "s", "one two"), ("yy", "t", "one"), ("en", "silent", "12 3")]


@pytest.mark.parametrize("case", ["plain", "small parts", "shared digests"])
def test_audit_equals_a_plain_count(spark, monkeypatch, case):
    if case == "small parts":
        for name, value in {"CELLS": 40, "SLICE": 2, "PIECE": 7, "HELD_TERMS": 9}.items():
            monkeypatch.setattr(D, name, value)
    if case == "shared digests":
        monkeypatch.setattr(D, "term_digest", lambda term: F.pmod(F.xxhash64(term), F.lit(7)))
    rows = made_up(3)
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, term string")
    assert found_audit(docs.repartition(4)) == plain_audit(rows)
    assert found_audit(docs.where("false")) == set()


def test_audit_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert found_audit(docs) == plain_audit([(r.lang, r.source, r.text) for r in docs.collect()])


def test_texts_and_digests_of_all_terms_are_not_stored_together(spark, monkeypatch):
    stored, store = [], D._store
    monkeypatch.setattr(D, "_store", lambda df: stored.append(set(df.columns)) or store(df))
    docs = spark.createDataFrame(made_up(4), "lang string, source string, text string")
    assert D.audit_sources(docs).count() and not any({"term", "digest"} <= columns for columns in stored)


def test_large_counts_keep_their_value():
    import numpy as np
    count, total = 7_000_000_000_001, 9_000_000_000_000_001
    assert D.shares(np.array([count]), total, 5)[0] == 1 + 10**9 * (count + 1) // (total + 5)
