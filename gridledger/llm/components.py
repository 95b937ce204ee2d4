"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.joins import spread_join
from gridledger.sinks.workspace import checkpoint_root


def _point_to_smallest(pairs: DataFrame) -> DataFrame:
    """``(hub, leaf)`` pairs with the smallest member of each hub's neighbourhood."""
    smallest = pairs.groupBy("hub").agg(F.least(F.min("leaf"), F.col("hub")).alias("root"))
    return spread_join(pairs, smallest, ["hub"], ["leaf"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` ``(a, b)``.

    ``root`` is the smallest node that can be reached. The edges are rewired
    again and again towards the smallest neighbour until every component is a
    star: first each node passes its larger neighbours on to its smallest one,
    then its smaller neighbours. Each pass is a grouping with map-side
    combination and a join that splits busy hubs; nothing is gathered on the
    driver but two numbers a pass. Lineage is cut with reliable checkpoints.
    Edges with a NULL end and edges from a node to itself are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.select(F.col("a").alias("hub"), F.col("b").alias("leaf")).union(
            links.select(F.col("b"), F.col("a"))
        )
        upward = _point_to_smallest(both).where("leaf > hub").select(
            F.greatest("leaf", "root").alias("hub"), F.least("leaf", "root").alias("leaf")
        ).where("hub <> leaf").distinct()
        downward = _point_to_smallest(upward)
        links = (
            downward.select(F.col("leaf").alias("a"), F.col("root").alias("b"))
            .union(downward.select("hub", "root"))
            .where("a <> b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
