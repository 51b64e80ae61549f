"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.staging import staged


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until nothing changes. Neighbours are only ever aggregated to their
    minimum, never gathered, so a node may have any number of them.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node <> other").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        before = now
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_towards_minimum(both), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        roots = _towards_minimum(large)
        edges = staged(
            large.join(roots, "node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .union(roots.select("node", F.col("root").alias("other")))
            .where("node <> other")
            .distinct()
        )
