"""Connected components of a table of links, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b) with one node of their component.

    Each round moves every node to the neighbour (or itself) that a hash of the
    round ranks lowest and redraws the links between the chosen nodes.  This
    keeps components connected and apart, and leaves a fixed share of the nodes,
    so the number of rounds grows with the logarithm of the largest component.
    A node with many links is pre-aggregated in every task.  Returns
    (node, component); nodes without links are not in it, an empty table gives
    an empty table.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        ranked = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("to"))
        both = edges.union(edges.select("b", "a"))
        # Links, moves and labels all grow with the nodes, so none is sent whole to every task.
        moves = staged(both.groupBy("a").agg(F.min(ranked).alias("best")).select(F.col("a").alias("old"), F.least("best", own)["to"].alias("new")), "moves")
        labels = staged(labels.join(moves.hint("merge"), F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component")), "labels")
        moved = edges.join(moves.hint("merge"), F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        moved = moved.join(moves.hint("merge"), F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        edges = staged(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        turn += 1
    return labels
