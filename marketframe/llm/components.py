"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge.

    ``edges`` has the columns a and b, in any direction, repeated or not. In each round
    every node passes its least neighbour on, first to its larger neighbours and then to
    its smaller ones, until all edges point at the least node of their component. The
    number of rounds grows with the logarithm of the longest path. Returns node, root.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = edges.where("node <> root").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("root"))
        larger = (
            both.join(least, "node")
            .where("near > node")
            .select(F.col("near").alias("node"), "root")
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("least").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
                )
            ).alias("edge")
        )
        edges = smaller.select("edge.*").where("node <> root").distinct().checkpoint()
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if after == before:
            return edges
        before = after
