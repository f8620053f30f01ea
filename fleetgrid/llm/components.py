"""Connected components of a link table, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import staged


def _rank(turn: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each pass gives every node a random rank, merges it into the lowest-ranked node
    next to it and keeps the links between the merged nodes. About a third of the nodes
    or more disappear per pass, however long the chains are.
    """
    links = staged(links.select("a", "b").filter("a <> b"), "links")
    merged = staged(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                    .withColumn("into", F.col("node")), "nodes")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        chosen = staged(both.groupBy("a").agg(F.min(_rank(turn, "b")).alias("low"))
                        .select(F.col("a").alias("old"), F.least("low", _rank(turn, "a")).getField("node").alias("new")),
                        "chosen")
        merged = staged(merged.join(chosen.hint("merge"), F.col("into") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "into").alias("into")), "nodes")
        ends = chosen.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        links = staged(links.join(chosen.hint("merge"), F.col("a") == F.col("old"))
                       .join(ends.hint("merge"), F.col("b") == F.col("old_b"))
                       .select(F.col("new").alias("a"), F.col("new_b").alias("b"))
                       .filter("a <> b").distinct(), "links")
    smallest = staged(merged.groupBy("into").agg(F.min("node").alias("component")), "components")
    return merged.join(smallest.hint("merge"), "into").select("node", "component")
