"""Connected components of a table of links, by alternating stars.

Each pass hangs every neighbour of a node on the smallest node around it, first
the larger neighbours, then the smaller ones, until nothing changes; the number
of passes grows with the logarithm of the longest chain.  A node with very many
neighbours is reduced to a minimum before anything is joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or not larger) neighbours to the smallest node around it."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("_least"))
    hung = both.join(least, "a")
    ends = hung.where("b > a") if larger else hung
    moved = ends.select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("_least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = cut_lineage(_star(_star(links, larger=True), larger=False), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
