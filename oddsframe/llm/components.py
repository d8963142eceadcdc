"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.staging import Workspace


def _contract(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``upward`` moves the larger neighbours of every node, the other step the
    node itself and its smaller ones.  Both keep what is connected.
    """
    if upward:
        links = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("node", "near")
        moved = F.col("near") > F.col("node")
    else:
        links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        moved = F.lit(True)
    least = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = links.filter(moved).join(least, "node")
    out = joined.select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not upward:
        out = out.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, not null);
    the component is named by its smallest node.

    Each round is a grouped minimum and a join on the node, both of which hold
    up when one node has a large part of the links.  The rounds grow with the
    logarithm of the longest chain, and each is written to the shared folder.
    """
    edges = work.save(edges.filter("a != b").select("a", "b").distinct(), "links-0")
    state, turn = None, 0
    while True:
        turn += 1
        edges = work.save(_contract(_contract(edges, True), False), f"links-{turn}")
        work.drop(f"links-{turn - 1}")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
