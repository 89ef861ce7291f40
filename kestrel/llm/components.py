"""Connected components of a graph given as links between long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import stored


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``.  Links are rewired towards the least
    neighbour, first from the greater neighbours of each node and then from
    the lesser ones, until only stars are left; the number of rounds grows
    with the logarithm of the longest chain.  A node's neighbours are only
    ever reduced to their least, never gathered.  Null ends and links from a
    node to itself are left out.
    """
    edges = stored(_tidy(links.select("a", "b")), "components")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_tidy(small.union(down.select("a", F.col("m").alias("b")))), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links with the greater end first."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
