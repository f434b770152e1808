"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame, keep_own: bool) -> DataFrame:
    """Replace each node's links (u, v) by links from its neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest.withColumnRenamed("u", "w"), F.col("u") == F.col("w"))
    if keep_own:  # links lead down: the neighbours and the node itself go to the smallest neighbour
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v")))
    else:  # links lead both ways: larger neighbours go to the smallest of node and neighbours
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    return moved.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (u, v) but the roots themselves.

    ``root`` is the smallest node reachable.  Links are moved towards smaller nodes, first to
    larger and then to smaller neighbours, until each node has one link, to its root; the
    number of passes grows with the logarithm of the size.  Links stay in the cluster.
    """
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _towards_smallest(_towards_smallest(both, keep_own=False), keep_own=True).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
