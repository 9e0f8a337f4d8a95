"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.plans.context import stage


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """(u, low): the smallest of each node and its neighbours; combined before the shuffle, and
    written, so that adaptive execution can split a node with very many links when it's joined."""
    return stage(links.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low")), "neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two number columns ``a`` and ``b``.  Returns ``node`` and ``root`` (the
    smallest node it can reach) for every node that is not its own root.

    Every round hangs each node's larger neighbours, then its smaller ones, on its smallest
    neighbour, which at least halves the distances; links stay a table throughout.  Repeated
    links, links to itself and links with a null side change nothing."""
    tree = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    tree, seen = stage(tree, "links"), None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _neighbour_minimum(both)
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = stage(large, "links")
        low = _neighbour_minimum(large)
        small = large.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        tree = stage(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        state = tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
