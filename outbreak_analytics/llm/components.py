"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_analytics.llm.storage import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (long columns ``a`` and ``b``).

    Nodes of one component get the same root, which is one of them.  In each
    round every node joins the neighbour (or itself) that comes first in an
    order hashed anew for the round, and the graph shrinks to the nodes that
    were joined; long chains therefore at least halve in expectation, and a
    node with very many neighbours costs one aggregate row per task.  Every round
    stores its result and joins by merging, so neither the plans nor what they
    send to every task grow with the graph.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "components-edges")
    nodes = None
    turn = 0
    while not edges.isEmpty():

        def ranked(node: Column, turn=turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(ranked(F.col("b"))).alias("best"))
        joined = joined.select(F.col("a").alias("node"), F.least("best", ranked(F.col("a")))["node"].alias("root"))
        joined = stored(joined, "components-joined")
        left, right = (joined.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
        edges = edges.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where("a_root != b_root")
        edges = stored(edges.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "components-edges")
        if nodes is None:
            nodes = joined
        else:
            further = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            nodes = nodes.join(further.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            nodes = stored(nodes, "components-nodes")
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if nodes is None else nodes
