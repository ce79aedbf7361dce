"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b longs, not null); component is its smallest node.

    In each round a node joins the neighbour that comes first in that round's random order, and the graph
    shrinks to the nodes joined.  At least half of the remaining edges' nodes vanish on average, so even long
    chains and huge stars take few rounds.
    """

    def simple(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    edges, joined = stage(simple(edges), "edges"), []
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(F.lit(len(joined)), c)
        neighbours = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = neighbours.groupBy("a").agg(F.min(F.struct(order("b").alias("place"), "b")).alias("first"))
        joins = F.when(F.col("first.place") < order("a"), F.col("first.b")).otherwise(F.col("a"))
        step = stage(first.select(F.col("a").alias("node"), joins.alias("root")), "joined")
        joined.append(step)
        moved = edges.join(step.toDF("a", "root_a"), "a").join(step.toDF("b", "root_b"), "b")
        edges = stage(simple(moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))), "edges")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined[0]
    for step in joined[1:]:
        step = step.toDF("root", "next")
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = stage(found, "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
