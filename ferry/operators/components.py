"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import shared_root


def star_edges(members: DataFrame) -> DataFrame:
    """Edges ``a, b`` joining all nodes that share a link, given ``node, link`` rows.

    Each node is tied to the smallest node of its link, so a link shared by
    n nodes gives n edges, not n squared.
    """
    hubs = members.groupBy("link").agg(F.min("node").alias("b"))
    return members.join(hubs, "link").select(F.col("node").alias("a"), "b")


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the end of every chain, doubling the step each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        parents = (parents.join(above, "parent", "left")
                   .select("node", F.coalesce("_above", "parent").alias("parent"),
                           F.col("_above").isNotNull().alias("_moved")).checkpoint())
        if parents.where("_moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Each pass hooks every group to its smallest neighbouring group, follows
    those hooks to their ends, and replaces the edges by edges between the
    merged groups, until none is left. The edge list shrinks by a large
    fraction each pass, so a chain of n nodes needs about log n passes.
    Edges with a null end are ignored.
    """
    shared_root(edges.sparkSession)  # reliable checkpoints go to the shared folder
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    labels = (edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
              .withColumn("component", F.col("node")))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _roots(hooks.where("parent < node"))
        up = roots.select(F.col("node").alias("component"), F.col("parent").alias("_root"))
        labels = (labels.join(up, "component", "left")
                  .select("node", F.coalesce("_root", "component").alias("component")).checkpoint())
        for end in ("a", "b"):
            end_up = roots.select(F.col("node").alias(end), F.col("parent").alias("_root"))
            edges = edges.join(end_up, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
        edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    return labels
