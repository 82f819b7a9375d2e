"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.workspace import Workspace


def connected_components(ws: Workspace, links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: long), the smallest node it is connected to.

    Each pass hooks every group of nodes onto the smallest group next to it,
    follows those hooks to their ends, and redraws the links between the groups
    that remain. A hub's links are summed up before the shuffle, and the joins
    read written tables, so Spark can split a hub's partition. Returns (node,
    component); links from a node to itself only add the node.
    """
    live = ws.save(links.select("a", "b").distinct())
    labels = ws.save(live.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                     .withColumn("component", F.col("node")))
    while True:
        between = live.where("a <> b")
        hooks = ws.save(between.union(between.select("b", "a")).groupBy(F.col("a").alias("group"))
                        .agg(F.min("b").alias("lowest"))
                        .select("group", F.least("group", "lowest").alias("to")))
        if hooks.isEmpty():
            ws.drop(live, hooks)
            return labels
        hooks = _follow(ws, hooks)
        to_a = hooks.select(F.col("group").alias("a"), F.col("to").alias("new_a"))
        to_b = hooks.select(F.col("group").alias("b"), F.col("to").alias("new_b"))
        redrawn = ws.save(between.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                          .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                          .distinct())
        moved = ws.save(labels.join(hooks.select(F.col("group").alias("component"), "to"), "component", "left")
                        .select("node", F.coalesce("to", "component").alias("component")))
        ws.drop(live, labels, hooks)
        live, labels = redrawn, moved


def _follow(ws: Workspace, hooks: DataFrame) -> DataFrame:
    """Point each group at the end of its chain of hooks, doubling the stride."""
    while True:
        ahead = hooks.select(F.col("group").alias("to"), F.col("to").alias("next"))
        further = ws.save(hooks.join(ahead, "to")
                          .select("group", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved")))
        ws.drop(hooks)
        hooks = further
        if hooks.where("moved").isEmpty():
            return hooks
