"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxkit.sinks.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a`` and ``b``, long).

    The component is its smallest node.  Large-star and small-star steps take
    turns: every node hands its neighbours on to the smallest node that it knows,
    until all are linked to the smallest one of their component.  The number of
    rounds grows with the logarithm of the longest chain.  Smallest neighbours are
    aggregated before the shuffle and joined back, so a node with very many links
    never has to fit into one task.  Each round is stored in the shared folder.
    Links with a null end are ignored.
    """
    spark = links.sparkSession

    def star(edges: DataFrame, both_ways: bool) -> DataFrame:
        """``edges`` have a > b.  Hangs the neighbours of each node onto the smallest one."""
        ways = edges.union(edges.select("b", "a")) if both_ways else edges
        lowest = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = ways.join(lowest, "a")
        if both_ways:  # larger neighbours only: the smaller ones meet in the other kind of step
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                lowest.select("a", F.col("low").alias("b"))
            )
        return moved.where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        .distinct()
    )
    edges, before, after = stored(spark, edges, "links"), None, None
    while after is None or after != before:
        before = after or state(edges)
        edges = stored(spark, star(star(edges, True), False), "links")
        after = state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
