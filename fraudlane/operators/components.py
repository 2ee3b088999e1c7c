"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` (the least node id of its component) for every edge end.

    Randomised contraction: in each round every node picks the best-ranked node among
    itself and its neighbours, and the graph is contracted onto the picked nodes, until
    no edge is left.  Ranks alternate between the node id, which folds a star around its
    least node in one round, and a hash that changes with the round, which shrinks any
    graph by a constant share, so the rounds grow with the logarithm of the nodes and
    the loop always runs to the end.  Each round's graph is checkpointed into the shared
    folder, so a lost executor repeats one round at most.  Edges with a null end and
    loops are ignored."""
    one_way = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(F.col("a") != F.col("b"))
    graph = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    labels = graph.select(F.col("a").alias("node")).distinct().withColumn("at", F.col("node"))
    rounds = 0
    while graph.limit(1).count():
        def ranked(node: str):
            order = F.xxhash64(F.lit(rounds), F.col(node)) if rounds % 2 else F.lit(0).cast("long")
            return F.struct(order.alias("rank"), F.col(node).alias("node"))

        picked = (graph.groupBy("a").agg(F.min(ranked("b")).alias("best"))
                  .select(F.col("a").alias("at"), F.least("best", ranked("a")).getField("node").alias("to"))
                  .checkpoint())
        graph = (graph.join(picked.withColumnsRenamed({"at": "a", "to": "ra"}), "a")
                 .join(picked.withColumnsRenamed({"at": "b", "to": "rb"}), "b")
                 .filter(F.col("ra") != F.col("rb"))
                 .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct().checkpoint())
        labels = (labels.join(picked, "at", "left")
                  .select("node", F.coalesce("to", "at").alias("at"))).checkpoint()
        rounds += 1
    least = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(least, "at").select("node", "component")
