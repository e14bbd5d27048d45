"""Merkle manifest of a dataset: one digest per row, one per source, one for everything.

Rows are the leaves of their source's tree, in key order; the trees' roots are the leaves
of one last tree.  Every ``ARITY`` neighbours become one node of the next level, their
SHA-256, until one is left.  A row's proof holds the neighbours on its way to the root,
so anyone can check one row without the others.

A tree is built in blocks of ``WIDTH`` neighbours.  A block keeps each of its levels as one
string of hexadecimal digests: fixed-width substrings are hashed to the next level, and
what flanks a node inside its run is its part of the proof.  The blocks' tops are the
nodes of the next, much smaller round, so no task holds more than one block of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import documents
from loglens.session import work_dir

ARITY = 3
LEVELS = 6
WIDTH = ARITY ** LEVELS
DIGEST = 64
RUN = ARITY * DIGEST


def _store(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path of ``(before, after)`` neighbours."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all neighbours on the path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def _number(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``nodes`` with their place ``at`` in the tree and its ``size``; also the largest size.

    Rows are sorted by range, so a large tree spreads over tasks; each task's rows of a
    tree are a run, and only the runs are counted up.
    """
    order = ["tree", "rank", "digest", "row"]
    rows = _store(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("spot", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("spot", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", F.sum("n").over(tree).alias("size"),
                    (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("shift")))
    numbered = rows.join(runs, ["tree", "part"]).select("tree", (F.col("spot") - F.col("shift")).alias("at"), "size", "digest", "item")
    return numbered, runs.agg(F.max("size")).first()[0] or 0


def _next_level(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * RUN + 1, F.lit(RUN)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``WIDTH`` neighbours: their ``items`` in order and all ``levels`` above them."""
    rows = nodes.groupBy("tree", "size", F.floor(F.col("at") / WIDTH).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("items"))
    leaves = F.array(F.array_join(F.col("items.digest"), ""))

    def climb(levels: Column, height: Column) -> Column:
        top = F.element_at(levels, -1)  # once one node is left in the tree, it stays as it is
        return F.concat(levels, F.array(F.when(F.col("size") > F.pow(F.lit(ARITY), height), _next_level(top)).otherwise(top)))

    return rows.withColumn("levels", F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), leaves, climb))


def _path(place: Column) -> Column:
    """The neighbours of the block's node ``place`` on each level, as far as the tree goes."""
    heights = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda h: F.col("size") > F.pow(F.lit(ARITY), h))

    def step(height: Column) -> Column:
        spot = F.floor(place / F.pow(F.lit(ARITY), height)).cast("int")
        level, inside = F.get("levels", height), spot % ARITY
        return F.struct(F.substr(level, (spot - inside) * DIGEST + 1, inside * DIGEST).alias("before"),
                        F.substr(level, (spot + 1) * DIGEST + 1, (ARITY - 1 - inside) * DIGEST).alias("after"))

    return F.transform(heights, step)


def _prove(nodes: DataFrame, largest: int, last: bool) -> DataFrame:
    """Each numbered node with its ``path`` to the ``root`` and its own tree's top, ``subroot``."""
    blocks = _store(_blocks(nodes))
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / WIDTH).alias("size"),
                         F.element_at("levels", -1).alias("digest"), F.struct("tree").alias("item"))
    if largest > WIDTH:
        above = _prove(tops, -(-largest // WIDTH), last).select("tree", F.col("at").alias("block"), "path", "subroot", "root")
    elif not last:  # each tree is one block now: its top is a leaf of the tree over all
        roots, count = _number(tops.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.lit(0).alias("row"), "item"))
        above = _prove(roots, count, True).select("item.tree", F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    else:
        above = tops.select("tree", F.col("at").alias("block"), F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    whole = blocks.join(above, ["tree", "block"])
    found = F.transform("items", lambda item, i: F.struct(item.at.alias("at"), item.digest.alias("digest"), item.item.alias("item"),
                                                          F.concat(_path(i), F.col("path")).alias("path")))
    return whole.select("tree", "subroot", "root", F.explode(found).alias("node")).select("tree", "node.*", "subroot", "root")


def build_manifest(rows: DataFrame, tree: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``leaf, subroot, root`` and ``path``, the neighbours that prove the row.

    ``tree`` names the column whose values have a tree each, ordered by their text, null
    first; ``key`` orders a tree's rows, null first, then ``digest``, the leaf.  Equal rows
    are a leaf each.  All columns of ``rows`` are kept, except those named like a result; give
    large texts as digests, since the rows are sorted.  An empty table gives no rows.
    """
    names = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")]
    text = F.col(tree).cast("string")
    leaves = _store(rows.select(
        F.when(text.isNull(), "").otherwise(F.concat(F.lit("="), text)).alias("tree"), F.col(key).alias("rank"),
        F.col(digest).alias("digest"), F.monotonically_increasing_id().alias("row"), F.struct(*names).alias("item")))
    nodes, largest = _number(leaves)
    return _prove(nodes, largest, False).select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def verify(manifest: DataFrame, claimed: str) -> DataFrame:
    """``manifest`` with ``folded_root``, which follows from the leaf digest ``claimed``, and ``verified``."""
    return manifest.withColumn("folded_root", fold(F.col(claimed), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which half lost their line breaks."""
    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = documents(spark, base_dir).select(
        "doc_id", "source", leaf(F.col("text")).alias("digest"),
        leaf(F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))).alias("claimed"))
    return verify(build_manifest(rows, "source", "doc_id", "digest"), "claimed").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")
