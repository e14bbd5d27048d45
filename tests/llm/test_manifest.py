"""The dataset manifest against trees built in plain Python."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm import merkle_manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's neighbours up to it."""
    paths, spots, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, spot in zip(paths, spots):
            start = spot - spot % 3
            path += level[start:spot] + level[spot + 1:start + 3]
        level, spots = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)], [s // 3 for s in spots]
    return level[0], paths


def plain_manifest(rows):
    """Counter of (key, leaf, subroot, root, proof) for rows of (source, key, leaf)."""
    trees = {}
    for source, key, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        trees.setdefault(source, []).append((key, leaf))
    built = [plain_tree([leaf for _, leaf in leaves]) for leaves in trees.values()]
    root, above = plain_tree([top for top, _ in built])
    return Counter((key, leaf, top, root, digest(*path, *up))
                   for leaves, (top, paths), up in zip(trees.values(), built, above) for (key, leaf), path in zip(leaves, paths))


@pytest.mark.parametrize("levels", [1, 2, M.LEVELS])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "WIDTH", 3 ** levels)
    rng = random.Random(levels)
    sources = [None, "", "é", "one", *["hot"] * 5, "日本"]
    rows = [(rng.choice(sources), rng.choice([None, *range(-5, 90)]), str(rng.randrange(40))) for _ in range(130)] + [("lone", 1, "x")]
    table = spark.createDataFrame(rows, "source string, doc_id long, path string").repartition(5)
    table = table.withColumn("digest", M.leaf_digest(F.col("path")))
    found = M.verify(M.build_manifest(table, "source", "doc_id", "digest"), "digest").withColumn("proof", M.proof_digest(F.col("path"))).collect()
    leaves = [(s, k, digest(f"{len(p)}:{p}")) for s, k, p in rows]
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == plain_manifest(leaves)
    assert all(r.verified for r in found)


def test_changed_rows_are_found(spark):
    rows = spark.range(50).selectExpr("id", "cast(id % 4 as string) part", "sha2(cast(id as string), 256) digest",
                                      "sha2(cast(if(id = 9, 0, id) as string), 256) claimed")
    checked = M.verify(M.build_manifest(rows, "part", "id", "digest"), "claimed")
    assert [r.id for r in checked.where("not verified").collect()] == [9]


def test_leaf_digests_tell_null_from_text(spark):
    row = spark.sql("select cast(null as string) a, '-' b, 12 c, 'é' d").select(M.leaf_digest(*map(F.col, "abcd")).alias("x")).first()
    assert row.x == digest("-1:-2:122:é")


def test_manifest_of_an_empty_table(spark):
    assert M.build_manifest(spark.createDataFrame([], "s string, k long, d string"), "s", "k", "d").count() == 0


def test_manifest_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    leaves = []
    for d in docs:
        values = [None if v is None else str(v) for v in (d.doc_id, d.source, d.lang, d.n_chars, d.text)]
        leaves.append((d.source, d.doc_id, digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))))
    found = M.document_manifest(spark, odd_dir).collect()
    assert Counter(tuple(r[:5]) for r in found) == plain_manifest(leaves)
    assert {r.verified for r in found} == {True, False} and all(r.verified == (r.folded_root == r.root) for r in found)
