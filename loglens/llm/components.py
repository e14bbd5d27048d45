"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import work_dir


def _store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back, which also cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; a component is named by one of its nodes.

    In each round every node joins its smallest neighbour, and links are drawn anew between
    the merged nodes.  Node numbers should be hashes: a constant share of the nodes then
    vanishes in each round, chains included.  Without links the result is empty.
    """
    links = _store(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select("a").union(links.select("b")).distinct()
    found = nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        into = _store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "merges")
        found = _store(found.join(into, found.component == into.a, "left")
                       .select("node", F.coalesce("into", "component").alias("component")), "components")
        ends = links.join(into, "a").select(F.col("into").alias("x"), "b").join(
            into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
        links = _store(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    return found
