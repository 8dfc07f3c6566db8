"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.llm.storage import stored


def roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to their ends, doubling the distance each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("above") < F.col("parent")).alias("moved")), "parents")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node in ``links`` (a, b).

    Each round hangs every node under its smallest neighbour, merges the trees that this makes into their
    roots, and goes on with the links between roots until none is left. All tables stay in shared storage,
    and a node with very many links only ever contributes sums and joins that Spark can split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = None
    while nodes is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        parents = roots(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("parent")))
        if nodes is None:
            nodes = parents.withColumnRenamed("parent", "component")
        else:
            merged = parents.withColumnRenamed("node", "component")
            nodes = nodes.join(merged, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        links = (links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("x")), "a")
                 .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("y")), "b")
                 .where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
        links = stored(links, "links")
    return nodes
