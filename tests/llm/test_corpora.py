"""Operators that compare, order or store whole tables, against brute force and exact round trips."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import external_shuffle, latent_decontamination, run_length_index, similarity_sketch, warc_archive
from loglens.llm.components import connected_components
from loglens.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdkmst')}{rng.choice('aeiou')}{rng.randrange(vocabulary)}" for _ in range(n))


def near_copies(spark):
    texts = [None, "", "  ", "one two", "One  TWO", made_up(1, 5), made_up(1, 5)]
    for group in range(4):
        words = made_up(group, 120).split()
        for k in range(12):
            copy = list(words)
            for i in random.Random(k).sample(range(120), k % 6):
                copy[i] = f"new{k}"
            texts.append(" ".join(copy))
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("block", [similarity_sketch.BLOCK, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_sketch, "BLOCK", block)
    docs = near_copies(spark)
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in similarity_sketch.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert similarity_sketch.near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_and_rings(spark):
    names = [int(x) for x in np.random.default_rng(4).integers(-1 << 62, 1 << 62, 60)]
    links = [(names[i], names[i + 1]) for i in range(39)] + [(names[40 + i], names[40 + (i + 1) % 20]) for i in range(20)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 60 and len({found[n] for n in names[:40]}) == 1 and len(set(found.values())) == 2


@pytest.mark.parametrize("index_bytes", [run_length_index.INDEX_BYTES, 1500])
def test_repeated_passages_equal_all_substrings(spark, monkeypatch, index_bytes):
    index = run_length_index.index_groups

    def small_index(table):
        held = Counter()
        for anchor, segment in zip(table.column("anchor").to_pylist(), table.column("segment").to_pylist()):
            held[anchor] += len(segment)
        assert max(held.values()) <= index_bytes
        return index(table)

    monkeypatch.setattr(run_length_index, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(run_length_index, "index_groups", small_index)
    rng, shared = random.Random(5), made_up(50, 60)
    texts = [None, "", "short", "ab" * 300, "é" * 250, *(f"{made_up(i, rng.randrange(5, 60))} {shared[rng.randrange(150):]} {made_up(-i, 30)}" for i in range(1, 20))]
    texts += texts[-3:]
    rows = run_length_index.remove_passages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "rest long, text string")
                                            .withColumnRenamed("rest", "doc_id")).collect()
    data, length = {i: (t or "").encode() for i, t in enumerate(texts)}, run_length_index.LENGTH
    often = Counter(t[i:i + length] for t in data.values() for i in range(len(t) - length + 1))
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        gone = {i + k for i in range(len(text) - length + 1) if often[text[i:i + length]] > 1 for k in range(length)}
        assert bytes(row.rest) == bytes(b for i, b in enumerate(text) if i not in gone)


@pytest.mark.parametrize("size", [run_length_index.ANCHOR, *run_length_index.LONGER_ANCHORS])
def test_each_string_lies_in_the_segment_of_its_anchor(size):
    rng = np.random.default_rng(6)
    periodic = [b"x" * 700, b"ab" * 300, rng.integers(0, 2, 5000, np.uint8).tobytes(), made_up(2, 60).encode() * 9]
    for text in periodic + [bytes(range(200)), bytes(199), made_up(1, 900).encode()]:
        data = np.frombuffer(text, np.uint8)
        hashes = run_length_index.window_hashes(data, size) if len(text) >= 200 else data
        found, last = {}, {}
        for anchor, a, b, times in zip(*run_length_index.segments(data, 200, size)):
            assert a >= last.get(anchor, 0) and times >= 1
            last[anchor] = b
            for x in range(a, b - 199):
                found.setdefault(x, []).append(anchor)
        assert all(hashes[x:x + 201 - size].min() in found[x] for x in range(len(text) - 199))
        assert text in periodic or all(len(anchors) == 1 for anchors in found.values())


def test_passages_that_many_texts_share_are_cut_finer(spark, monkeypatch):
    monkeypatch.setattr(run_length_index, "INDEX_BYTES", 3000)
    shared = made_up(9999, 70)
    texts = {i: f"{made_up(i, 40)} {shared if i % 3 == 0 else made_up(5000 + i, 60)} {made_up(1000 + i, 40)}".encode() for i in range(240)}
    rows = run_length_index.remove_passages(spark.createDataFrame([(i, t.decode(), "x", "y") for i, t in texts.items()], "doc_id long, text string, once string, anchor string"))
    often = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in rows.collect():
        text = texts[row.doc_id]
        gone = {i + k for i in range(len(text) - 199) if often[text[i:i + 200]] > 1 for k in range(200)}
        assert bytes(row.rest) == bytes(b for i, b in enumerate(text) if i not in gone) and (row.doc_id % 3 == 0) == bool(gone)


def test_benchmark_items_are_found_with_changed_words(spark):
    items = [(i, made_up(100 + i, 25, 5000)) for i in range(20)] + [(98, None), (99, "")]
    changed = items[3][1].split()
    changed[4], changed[11] = "other", "words"
    docs = [(0, f"{made_up(1, 80, 5000)} {items[7][1].upper()}, {made_up(2, 50, 5000)}"), (1, made_up(3, 200, 5000)), (2, " ".join(changed)),
            (3, None), (4, ""), (5, " ".join(items[5][1].split()[:8])), *((i, made_up(i, 100, 5000)) for i in range(6, 60))]
    found = latent_decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (2, 3)}


def test_benchmarks_without_words_match_nothing(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    for items in ([], [(1, None), (2, ""), (3, " ,.")]):
        assert latent_decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert latent_decontamination.find_leaks(docs.where("false"), items).count() == 0


def test_leading_directions_equal_the_decomposition():
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal((200, 60)) * 0.5 ** np.arange(60)
    start = rng.standard_normal((60, 20))
    found = latent_decontamination.leading_directions(matrix.T @ (matrix @ start), start, 5)
    assert np.allclose(np.abs(np.linalg.svd(matrix)[2][:5] @ found), np.eye(5), atol=1e-3)


def test_the_latent_space_is_that_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(latent_decontamination, "FIT_DOCUMENTS", 7)
    rng, letters = random.Random(4), "abcdefghijklmnopqrst"
    docs = [(i, " ".join(rng.choices(letters[i % 4 * 5:] + "xyz", k=rng.randrange(60)))) for i in range(90)] + [(90, None)]
    items = [(1, " ".join(letters[:10])), (2, " ".join(letters[10:]))]
    search = latent_decontamination.fit_search(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"), rank=6)
    passages = [words[i:i + 24] for _, text in docs + items for words in [(text or "").split()] for i in range(0, len(words), 24)]
    counts = [[p.count(t.decode()) for t in search.terms] for p in passages if sum(w in letters for w in p) > 1]
    leading = np.linalg.svd(np.array(counts) * search.weights)[2][:6]
    found = search.space / search.weights[:, None]
    assert np.allclose(found @ found.T, leading.T @ leading, atol=1e-3)


def test_the_benchmark_stage_learns_from_every_document(spark, monkeypatch, scratch):
    fitted, fit = [], latent_decontamination.fit_search
    monkeypatch.setattr(latent_decontamination, "fit_search", lambda *tables: fitted.append(fit(*tables, rank=6)) or fitted[0])
    letters, counts = "abcdefghijkl", np.random.default_rng(9).integers(0, 3, (25_000, 12))
    docs = [(i, " ".join("".join(map(str.__mul__, letters, row)))) for i, row in enumerate(counts.tolist())]
    spark.createDataFrame([(1, " ".join(letters))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    corpus_pipeline.drop_benchmark_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"), scratch)
    # The item counts once for every 50 documents.
    weights = np.log(25_001 / ((counts > 0).sum(axis=0) + 1)) + 1e-3
    passages = counts[counts.sum(axis=1) > 1]
    leading = np.linalg.eigh((passages.T @ passages + 25_000 / 50) * np.outer(weights, weights))[1][:, -6:]
    found = fitted[0].space / fitted[0].weights[:, None]
    assert np.allclose(fitted[0].weights, weights) and np.allclose(found @ found.T, leading @ leading.T, atol=1e-3)


def test_long_benchmark_items_are_found(spark):
    items = [(i, made_up(300 + i, n, 5000)) for i, n in enumerate((24, 49, 150, 400, 1500))]
    docs = [(i, f"{made_up(i, 31 + i, 5000)} {text} {made_up(-i, 40, 5000)}") for i, text in items]
    docs += [(i, made_up(i, 100, 5000)) for i in range(5, 60)]
    found = latent_decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(5)}


def test_items_with_words_outside_the_fitted_sample_are_found(spark, monkeypatch):
    monkeypatch.setattr(latent_decontamination, "FIT_DOCUMENTS", 25)
    items = [(i, made_up(500 + i, 25, 10**6 if i < 20 else 8)) for i in range(40)]
    docs = [(i, f"{made_up(i, 40, 8)} {items[i][1] if i < 20 else ''} {made_up(-i, 40, 8)}") for i in range(100)]
    search = latent_decontamination.fit_search(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"), rank=8)
    assert {(i, item) for i, text in docs for item, _ in search.find(text) if item < 20} == {(i, i) for i in range(20)}


def test_shards_hold_every_row_once(spark):
    rows = [(i % 5, made_up(i % 9, 20)) for i in range(203)] + [(None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    placed = external_shuffle.shuffle_records(df, 7, seed=3, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {29, 30} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert placed != external_shuffle.shuffle_records(df, 7, seed=4, bucket_bytes=4000).collect()
    assert external_shuffle.shuffle_records(df.where("false"), 7).count() == 0


def test_archives_read_back_in_chunks(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 200
    pages = [(1, "http://a.example/x y\r\n", page), (2, None, page), (3, "http://b.example", None), (4, "u", ""), (5, "u", "small"), (6, "u", "small"), (7, "u", page + "!")]
    folder = work_dir(spark, "archive-test")
    files = warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, payload string"), folder)
    chunks = warc_archive.read_archives(files, folder, chunk_bytes=700).collect()
    texts = defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk)):
        texts[c.record_id] += bytes(c.data)
        if c.record_type == "response":
            assert c.payload_digest == hashlib.sha1(texts[c.record_id]).hexdigest() and c.payload_bytes == len(texts[c.record_id])
    last = {int(c.record_id.split(":")[-1]): c for c in chunks if c.last}
    assert {i: texts[c.record_id] for i, c in last.items()} == {i: b"" if i == 1 else (p or "").encode() for i, _, p in pages}
    assert last[1].record_type == "revisit" and last[1].refers_to.endswith(":2") and last[1].payload_bytes == len(page.encode())


def test_large_payloads_are_written_in_slices():
    page = bytes(range(256)) * 20_000
    parts = list(warc_archive.record(1, "u", memoryview(page), hashlib.sha1(page).hexdigest(), None, "2026-01-01T00:00:00Z"))
    assert max(map(len, parts)) <= warc_archive.CHUNK_BYTES
    (*_, last), = [list(warc_archive.read_records(io.BytesIO(b"".join(parts))))]
    assert last[6:] == (len(page), hashlib.sha1(page).hexdigest(), True)


def test_one_stray_set_is_compared_with_its_band_once(spark):
    placed = spark.range(100_000).selectExpr("7L band", "id set_id", "if(id = 5, 5L, 0L) component")
    blocks = similarity_sketch.deal_blocks(placed, 2000)
    asked, answered = blocks.where("asks"), blocks.where("answers")
    assert answered.count() == 100_000 and asked.select("set_id").distinct().collect() == [(5,)] and asked.count() == 50
    assert blocks.groupBy("slot", "part").count().where("count > 2500").isEmpty()
    assert similarity_sketch.deal_blocks(placed.where("set_id <> 5"), 2000).isEmpty()


def test_every_pair_of_components_meets_in_a_block(spark):
    placed = spark.range(60).selectExpr("id % 2 band", "id set_id", "if(id < 40, id % 2, id) component")
    blocks = similarity_sketch.deal_blocks(placed, 7).collect()
    cells = defaultdict(lambda: ([], []))
    for b in blocks:
        for role, side in zip((b.asks, b.answers), cells[b.band, b.slot, b.part]):
            if role:
                side.append(b.set_id)
    met = {frozenset((x, y)) for asks, answers in cells.values() for x in asks for y in answers}
    component = {r.set_id: (r.band, r.component) for r in placed.collect()}
    assert all(frozenset((x, y)) in met for x in component for y in component
               if component[x][0] == component[y][0] and component[x] != component[y])


def crawl_record(kind, block, *fields):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", *fields, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_a_crawler_are_read_to_their_end(spark):
    # Made up for the test: one record of each type, as crawlers write them.
    http, page = "Content-Type: application/http; msgtype=response", b"caf\xe9\r\n\r\nWARC/1.0\r\n" * 40
    archive = b"".join([
        crawl_record("warcinfo", b"software: x\r\nformat: WARC\r\n\r\n", "Content-Type: application/warc-fields"),
        crawl_record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        crawl_record("response", b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\n" + page, http, "WARC-Target-URI: http://a.example/"),
        crawl_record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\nleft over", http, "WARC-Refers-To: <urn:response>",
                     "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()),
        crawl_record("resource", page, "Content-Type: text/html"),
        crawl_record("metadata", b""),
        crawl_record("response", b"HTTP/1.1 200 OK\r\nCut: sho", http)])
    folder = work_dir(spark, "crawl")
    system, root = warc_archive.open_folder(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/a.warc.gz", compression=None) as out:
        out.write(archive)
    rows = warc_archive.read_archives(spark.createDataFrame([(f"{root}/a.warc.gz",)], "path string"), folder, 100).collect()

    def whole(payload):
        return len(payload), hashlib.sha1(payload).hexdigest()

    assert [(r.record_type, r.payload_bytes, r.payload_digest) for r in rows if r.last] == [
        ("warcinfo", *whole(b"software: x\r\nformat: WARC\r\n\r\n")), ("request", *whole(b"")), ("response", *whole(page)),
        ("revisit", None, hashlib.sha1(page).hexdigest()), ("resource", *whole(page)), ("metadata", *whole(b"")), ("response", *whole(b""))]
    assert b"".join(bytes(r.data) for r in rows if r.record_type == "resource") == page
    with pytest.raises(ValueError, match="no WARC record"):
        list(warc_archive.read_records(io.BytesIO(b"<html>\n")))


def test_pipeline_keeps_columns_and_decodes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(5)).unionByName(docs).withColumn("kept", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        path, before = work_dir(spark, "pipeline-test"), odd.columns
        stage(spark, odd, sf0001).write.parquet(path)
        odd = spark.read.parquet(path)
        assert odd.columns[:len(before)] == before and 0 < odd.count()
    assert odd.where("size(ids) = 0 and length(text) > 0").count() == 0
    assert odd.count() == odd.select("doc_id").distinct().count()
