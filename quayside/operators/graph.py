"""Graphs in Spark: shortest hop counts by breadth-first search, and connected components.

For hop counts, each round joins the current frontier (pairs first reached in the previous
round) with the edge list and keeps pairs not seen before, so every pair is
produced once, at its least hop count. The number of rounds is the graph's
diameter. The visited set is checkpointed every round, so the plan does not
grow with the number of rounds and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import materialize


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst",
                  max_rounds: int | None = None) -> DataFrame:
    """All (from, to, hops) with ``to`` reachable from ``from``, from != to.

    ``edges`` holds (src, dst) rows; repeats and self-loops are ignored.
    """
    e = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
         .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
         .distinct())
    e = materialize(e)
    visited = materialize(e.select(F.col("a").alias("from_id"), F.col("b").alias("to_id"),
                                   F.lit(1).alias("hops")))
    frontier = visited
    hops = 1
    while max_rounds is None or hops < max_rounds:
        hops += 1
        step = (frontier.join(e, frontier["to_id"] == e["a"])
                .select(F.col("from_id"), F.col("b").alias("to_id"))
                .where(F.col("from_id") != F.col("to_id"))
                .distinct()
                .join(visited.select("from_id", "to_id"), ["from_id", "to_id"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = materialize(step)
        if step.isEmpty():
            break
        visited = materialize(visited.unionByName(step))
        frontier = step
    return visited


def components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected graph; a component is named by its smallest node.

    Each round ties the neighbours of every node to the smallest node that the
    node knows, first the larger neighbours, then the smaller ones, until no
    link changes. Chains get shorter by a constant factor each time, so a long
    one takes a logarithmic number of rounds, and each round has at most one link
    per node more than the graph. NULLs and links of a node with itself are ignored.
    """
    def tied(known: DataFrame, which: Column) -> DataFrame:
        root = known.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        moved = known.join(root, "a").where(which).select(F.col("b").alias("a"), F.col("root").alias("b"))
        return moved.unionByName(root.select("a", F.col("root").alias("b"))).where("a != b").distinct()

    def both_ways(df: DataFrame) -> DataFrame:
        return df.select("a", "b").union(df.select("b", "a"))

    now = materialize(links.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where("a != b").distinct())
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        now = materialize(tied(tied(both_ways(now), F.col("b") > F.col("a")), F.lit(True)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
