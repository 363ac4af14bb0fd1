"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it reaches.

    Contraction: each round every node joins its first neighbour in an order
    of nodes, and links between joined nodes vanish. The first order is that
    of the ids, which folds a star around its smallest node at once; later
    orders are seeded hashes, so that long chains shrink by a fraction each
    round too. Returns (node, component); no links give no rows.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    label = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not edges.isEmpty():
        def rank(node: str, turn=turn):
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn else F.col(node)).alias("rank"), F.col(node).alias("to"))
        nearest = staged(edges.groupBy("a").agg(F.min(rank("b")).alias("near"))
                         .select("a", F.least("near", rank("a"))["to"].alias("to")), "links")
        label = staged(label.join(nearest, label["component"] == nearest["a"], "left")
                       .select("node", F.coalesce("to", "component").alias("component")), "links")
        ends = nearest.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = staged(edges.join(nearest, "a").join(ends, "b").where("to <> to_b")
                       .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        turn += 1
    smallest = label.groupBy("component").agg(F.min("node").alias("smallest"))
    return label.join(smallest, "component").select("node", F.col("smallest").alias("component"))
