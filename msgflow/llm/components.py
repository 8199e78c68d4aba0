"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.saved import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie every neighbour of a node, and the node, to the smallest of them.

    ``links`` are (u, v) pairs in which v may be smaller or larger than u.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionByName(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is named
    after its smallest node.

    Rounds alternate between tying larger neighbours and smaller neighbours to
    the smallest node around, which halves distances however long a chain is,
    until every node hangs directly on its component's smallest node.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    while True:
        # Done when no node is both above and below another one, and none is
        # below two.
        tops = edges.groupBy("u").count()
        open_ends = edges.select("v").distinct().join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
        if tops.where("count > 1").isEmpty() and open_ends.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        edges = saved(_to_smallest(larger).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
