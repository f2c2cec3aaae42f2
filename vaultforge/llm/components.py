"""Connected components of a graph of any size, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.tables import large, stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or hangs under exactly one."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("above")).union(edges.select("lo", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return seen.filter("above > 1 OR (above = 1 AND least = 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour, until the graph is a set of stars.  The
    number of passes grows with the logarithm of the longest chain.  Nodes are
    never gathered: a pass only needs each node's minimum.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter("hi > lo").distinct(),
        "edges",
    )
    while not _all_stars(edges):
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.filter("other > node")
            .join(large(least), "node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
            .distinct()
        )
        roots = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(large(roots), "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = stored(smaller.union(roots).filter("hi > lo").distinct(), "edges")
    return (
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        .union(edges.select("lo", "lo").distinct())
    )
