"""Connected components of a graph kept as a table of links.

Every round hangs the neighbours of each node below the smallest one
(alternating star contraction), so long chains shrink by halves and no node's
neighbours are ever gathered in one place: each step is a `min` per node and a
join.  Rounds end when no node is both a parent and a child, that is, when
every component is one star around its smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import settled


def _hung(links: DataFrame, towards_larger: bool) -> DataFrame:
    """Links (child > parent) after hanging neighbours below the smallest of each neighbourhood.

    Towards larger: a node's larger neighbours move; otherwise its smaller ones.
    """
    if towards_larger:
        near = links.union(links.select("parent", "child")).toDF("node", "near")
    else:
        near = links.toDF("node", "near")
    smallest = near.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("low", "node"))
    joined = near.join(smallest, "node")
    moved = joined.where("near > node") if towards_larger else joined.where("near != low")
    pairs = moved.select(F.col("near").alias("child"), F.col("low").alias("parent"))
    if not towards_larger:
        pairs = pairs.union(smallest.select("node", "low"))
    return pairs.where("child != parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, a table of two columns of equal type.

    `component` is the smallest node reachable.  Direction, repeats, loops and
    rows with a null end don't matter; a node without a link to another node
    is not returned.
    """
    links = links.toDF("a", "b").where("a != b")
    links = settled(links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    while not links.join(links.select(F.col("child").alias("parent")), "parent", "left_semi").isEmpty() or not (
        links.groupBy("child").count().where("count > 1").isEmpty()
    ):
        links = settled(_hung(_hung(links, towards_larger=True), towards_larger=False))
    roots = links.select("parent").distinct()
    return links.toDF("node", "component").union(roots.select("parent", "parent"))
