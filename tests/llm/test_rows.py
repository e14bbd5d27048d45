"""Operators that judge, label or encode each text on its own, on small tables with odd rows."""

import hashlib
import os
import re
from collections import Counter
from functools import lru_cache
from math import lgamma, log, pi

import numpy as np
import pytest
import tiktoken

from loglens.llm import byte_bpe, chat_windows, context_tree, divergence_rules, language_profiles

SCHEMA = "doc_id long, text string, lang string, kept string"
# Texts made up for the tests.
ENGLISH = "the cat sat on the mat and the dog lay in the sun by the old barn while rain fell on green hills "
ODD = [None, "", " \n\t ", "x", "a b a b a b a b", "Zwölf Boxkämpfer jagen\r\nViktor", "ab\x1c cd\u3000ef  gh \n\n ij's 12³",
       "日本語 テキスト 🙂🙂", "\\</turn> <turn user>\n\\\\", "line\nline\n\nline", "w" * 3000]


def table(spark, texts):
    return spark.createDataFrame([(i if i % 7 else None, t, "en" if i % 3 else None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts_equal_a_plain_count(spark):
    texts = [*ODD, ENGLISH * 3, ENGLISH.upper() * 3, "### $$ " + ENGLISH * 4, ENGLISH * 3, *(f"{ENGLISH} {i} {ENGLISH[::-1]}" for i in range(9))]
    rows = divergence_rules.judge(table(spark, texts)).collect()
    assert len(rows) == len(texts)

    def counts(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))

    assert Counter((r.text, *r[3:8]) for r in rows) == Counter((t, *counts(t)) for t in texts)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in rows)


def test_quality_rejects_other_distributions(spark):
    words = [f"{a}{b}" for a in ("ka", "mo", "li", "su") for b in ("ter", "nal", "vis", "dor", "pem")]
    words = [a + b for a in words for b in words]
    rng = np.random.default_rng(1)
    clean = [" ".join(w for pair in zip(["the"] * 60, rng.choice(words, 60), ["of"] * 60, rng.choice(words, 60)) for w in pair) for _ in range(30)]
    junk = ["%%% ".join(rng.choice(words, 120)) + " $$$", "!! ".join(rng.choice(words, 120)).upper()]
    rows = divergence_rules.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in rows.collect() if r.kept} == set(range(30))


def test_every_language_has_its_own_reference(spark):
    docs = spark.range(1100).selectExpr("id doc_id", "repeat(concat('w', id, ' and '), 60) text", "concat('l', id) lang")
    other = spark.createDataFrame([(-1, " ".join(f"日本{i}語テキスト" for i in range(60)), None)], "doc_id long, text string, lang string")
    rows = divergence_rules.judge(docs.union(other)).collect()
    assert all(r.class_distance < 1e-6 and r.word_distance < 1e-6 for r in rows if r.lang)
    assert [(r.kept, r.class_distance, r.word_distance) for r in rows if not r.lang] == [(True, None, None)]


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("false")
    assert divergence_rules.judge(empty).count() == 0
    assert language_profiles.learn_profiles(empty) == {}
    assert context_tree.score_documents(empty.selectExpr("doc_id", "text", "true held_out"), empty).count() == 0
    assert chat_windows.format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_tokens_equal_the_reference_encoding_and_decode_exactly(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.build_model(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, ODD + ODD), model, ids="kept"), model, ids="kept").collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        assert row.kept == plain.encode_ordinary(row.text or "") and bytes(row.data) == (row.text or "").encode()


def test_the_tokenizer_remembers_a_bounded_number_of_words():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    bpe = byte_bpe.ByteBpe(byte_bpe.build_model(ranks))
    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(1000)]
    assert [bpe.decode(np.frombuffer(ids, "<u4")).decode() for ids in bpe.encode(texts)] == texts
    assert len(bpe) < 80_000


def test_languages_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["kor", "tan", "mel", "rud"], "bb": ["çei", "oua", "lèn", "ché"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(30)), lang) for i in range(80) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(docs.where("doc_id < 60"))
    held = {(i, t): lang for i, t, lang in rows if i >= 60}
    found = language_profiles.predict_languages(docs.where("doc_id >= 60").selectExpr("doc_id", "true held_out", "text"), profiles)
    assert Counter(r.lang_pred for r in found.collect()) == {"aa": 20, "bb": 20}
    assert all(language_profiles.ProfileMatcher(profiles).predict(t)[0] == lang for (_, t), lang in held.items())
    odd = language_profiles.predict_languages(table(spark, [None, "", "12 !"]).selectExpr("doc_id", "true held_out", "text"), profiles)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def plain_grams(text):
    """N-grams of 1 to 3 letters, counted one by one; a word's ends are letters with code 0."""
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    codes = [0, *(code for word in words for code in (*map(ord, word), 0))]
    found = Counter(c for c in codes if c)
    found.update(a << 21 | b for a, b in zip(codes, codes[1:]))
    found.update(a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:]) if b)
    return found


def test_language_profiles_equal_a_plain_count(spark):
    texts = [*ODD, ENGLISH * 3, ENGLISH.upper(), "ΑΣ ΟΔΟΣ İstanbul", "𝐀𝐁c 𠀀x"]
    expected = {lang: Counter() for lang in ("en", "xx")}
    for i, text in enumerate(texts):
        expected["en" if i % 3 else "xx"].update(plain_grams(text))
    docs = table(spark, [*texts, ENGLISH]).selectExpr("text", f"if(text = '{ENGLISH}', null, coalesce(lang, 'xx')) lang")
    found = language_profiles.count_grams(docs.where("lang is not null")).collect()
    summed = {lang: Counter() for lang in expected}
    for r in found:
        summed[r.lang][r.gram] += r.n
    assert summed == expected
    best = {lang: sorted(n, key=lambda k: (-n[k], k))[:50] for lang, n in expected.items()}
    assert language_profiles.learn_profiles(docs, 50) == best

    def distance(text, profile):
        grams = plain_grams(text)
        top = sorted(grams, key=lambda k: (-grams[k], k))[:50]
        ties = {n: [i for i, k in enumerate(top) if grams[k] == n] for n in grams.values()}
        return sum(abs(profile.index(k) - np.mean(ties[grams[k]])) if k in profile else 50 for k in top) / (50 * len(top))

    matcher = language_profiles.ProfileMatcher(best, 50)
    for text in filter(plain_grams, texts):
        near = {lang: distance(text, profile) for lang, profile in best.items()}
        assert matcher.predict(text) == (min(near, key=near.get), pytest.approx(1 - min(near.values())))


def test_context_tree_is_a_distribution(spark):
    docs = table(spark, ["abracadabra", "abraham", "", "barbara and abby"] * 5)
    contexts = (b"racab", b"zzzzz", b"\xfe\xfe\xfe\xfe\xfe", b"abbra", b"\xfeabra")
    asked = [(int.from_bytes(context + bytes([b]), "big"),) for context in contexts for b in range(256)]
    found = {r.gram: r.log10 for r in context_tree.learn_grams(docs, spark.createDataFrame(asked, "gram long")).collect()}
    for start in range(0, len(asked), 256):
        assert abs(sum(10 ** found[gram] for gram, in asked[start:start + 256]) - 1) < 1e-9
    texts = spark.createDataFrame([(1, True, "abraham"), (2, True, "qwxzjkv")], "doc_id long, held_out boolean, text string")
    good, bad = (r.score for r in context_tree.score_documents(texts, docs).orderBy("doc_id").collect())
    assert good > bad


def plain_weighting(training, text, depth=context_tree.DEPTH):
    """The text's log10 probability by the recursive definition, with every context."""
    counts = Counter()
    for data in (b"\xfe" * depth + t.encode() + b"\xff" for t in training):
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            counts.update((data[i - d:i], bits[:b], bits[b]) for d in range(depth + 1) for b in range(8))
    children = {}
    for context, bits, _ in counts:
        if context:
            children.setdefault((context[1:], bits), set()).add(context)

    @lru_cache(None)
    def own(context, bits):
        a, b = counts[context, bits, "0"], counts[context, bits, "1"]
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    @lru_cache(None)
    def mixed(context, bits):
        if len(context) == depth:
            return own(context, bits)
        return np.logaddexp(own(context, bits), sum(mixed(c, bits) for c in children.get((context, bits), ()))) - log(2)

    def chance(before, bits, d):
        context = before[len(before) - d:]
        a, b = counts[context, bits, "0"], counts[context, bits, "1"]
        if d == depth:
            return (b + 0.5) / (a + b + 1)
        weight = np.exp(own(context, bits) - log(2) - mixed(context, bits))
        return weight * (b + 0.5) / (a + b + 1) + (1 - weight) * chance(before, bits, d + 1)

    data, total = b"\xfe" * depth + text.encode() + b"\xff", 0.0
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        for b in range(8):
            one = chance(data[i - depth:i], bits[:b], 0)
            total += np.log10(one if bits[b] == "1" else 1 - one)
    return total


def test_context_tree_equals_the_recursive_definition(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 300)
    training = [ENGLISH] * 40 + ["Zwölf Boxkämpfer jagen Viktor"]
    texts = ["Boxkämpfer jagen", "the cat", "", "日本 qq", ENGLISH]
    docs = spark.createDataFrame([(i, True, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    found = context_tree.score_documents(docs, spark.createDataFrame([(t,) for t in training], "text string")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: plain_weighting(training, t) for i, t in enumerate(texts)}, abs=1e-5)


def test_context_tree_learns_from_texts_that_are_not_held_out(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 300)
    texts = [(i, i % 3 == 1, t) for i, t in enumerate([*ODD, ENGLISH, "the cat", None, "Boxkämpfer", ENGLISH, "the cat"])]
    docs = spark.createDataFrame(texts, "doc_id long, held_out boolean, text string")
    one, two = (sorted(context_tree.score_documents(*args).collect()) for args in ((docs,), (docs, docs.where("not held_out"))))
    assert [r[:5] for r in one] == [r[:5] for r in two] and len(one) == len(texts)
    assert [x for r in one for x in r[5:]] == pytest.approx([x for r in two for x in r[5:]], abs=1e-6)


def test_grams_are_found_beside_others_of_their_cell():
    grams = np.unique(np.random.default_rng(5).integers(0, 1 << 48, 5000, np.uint64))
    asked = np.random.default_rng(6).integers(0, len(grams), 20000)
    assert (context_tree.gram_finder(grams)(grams[asked]) == asked).all()


def test_rare_contexts_count_in_a_long_training_text(spark):
    rare = "Zwölf Boxkämpfer jagen Viktor"
    training = spark.range(200).selectExpr("repeat('a b ', 25000) text").union(spark.createDataFrame([(rare,)], "text string"))
    docs = spark.createDataFrame([(1, True, rare), (2, True, rare[::-1])], "doc_id long, held_out boolean, text string")
    known, turned = (r.score for r in context_tree.score_documents(docs, training).orderBy("doc_id").collect())
    assert known > turned + 5


def test_base_scores_equal_a_plain_count(spark):
    texts = ODD + ["the cat the dog"] * 3
    docs = table(spark, texts).selectExpr("doc_id", "text", "false held_out")
    counts = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b"\n"])
    n, v = sum(counts.values()), len(counts)
    expected = Counter((len(w := (t or "").encode().lower().split()) + 1, round(sum(np.log10((counts[x] + 1) / (n + v + 1)) for x in [*w, b"\n"]), 6))
                       for t in texts)
    rows = context_tree.score_documents(docs, docs).collect()
    assert Counter((r.n_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == n and r.score < 0 for r in rows)


def test_chat_windows_keep_every_turn_and_mask_repeats(spark):
    rng = np.random.default_rng(3)
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], ODD[int(rng.integers(len(ODD) - 1))] if t % 5 == 0 else ENGLISH * int(rng.integers(1, 5)))
            for c in range(4) for t in range(600 if c == 1 else 12)] + [(9, None, None, None), (9, 1, "user", "x"), (9, 1, "user", "x")]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 400, 100)
    for row in chat_windows.read_conversations(windows).collect():
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == row.conv_id))
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    long = windows.where("conv_id = 1").collect()
    assert len(long) > 50 and any(s.repeated and s.role != "system" for w in long for s in w.spans)
    assert all(w.spans[0].role == "system" and len(w.formatted.encode()) <= 4 * 400 + 40 for w in long)
    assert all(w.formatted.count("</turn>") == len(w.spans) for w in long)


def test_windows_of_several_turns_keep_their_budget_of_real_tokens(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(7)
    texts = [ENGLISH, "Straßenbahnüberführung für Fußgänger", "日本語の文章です。" * 4, "x = {'a1': [0.5, 17]}; # ok", "qzxv wkjq zzxq"]
    rows = [(c, t, ("user", "assistant")[t % 2], " ".join(rng.choice(texts, int(rng.integers(1, 4))))) for c in range(4) for t in range(60)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 1024, 128).collect()
    several = [len(plain.encode_ordinary(w.formatted)) for w in windows if sum(not s.repeated for s in w.spans) > 1]
    assert len(several) > 20 and max(several) <= 1024
