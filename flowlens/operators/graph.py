"""Connected components of the host graph.

Large-star / small-star iterations (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014): each round is a grouped minimum and
a join over the edge list, and the number of rounds grows with log^2 of
the vertex count rather than with the graph's diameter. Every step's edge
list is checkpointed to the session's checkpoint folder, which cuts the
lineage and lets a lost executor be recovered from the last step.

A hub's edges would all meet in one task. So the minima are written to a
table first: Spark then shuffles both sides of the join anew, and can split
a hub's share of the edges over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import run_folder


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sym(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    s = _sym(edges)
    m = _written(s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), path)
    out = s.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    s = _sym(edges).where(F.col("v") < F.col("u"))
    m = _written(s.groupBy("u").agg(F.min("v").alias("m")), path)
    linked = s.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    out = linked.unionByName(own)
    return out.where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(ip, component, size): ``component`` is the smallest vertex (byte order)
    of the vertex's component.

    ``vertices`` has one column ``ip``; ``edges`` has ``u`` and ``v``
    (self-loops are ignored). Convergence is checked with one count per
    round of the edges that changed.
    """
    cur = _canonical(edges.where(F.col("u") != F.col("v"))).checkpoint()
    folder = run_folder(edges.sparkSession, "components")
    for step in range(max_rounds):
        larger = _large_star(cur, f"{folder}/large{step}").checkpoint()
        nxt = _canonical(_small_star(larger, f"{folder}/small{step}")).checkpoint()
        changed = nxt.exceptAll(cur).limit(1).count() + cur.exceptAll(nxt).limit(1).count()
        cur = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every non-root vertex has one edge, to its component's minimum.
    labels = cur.select(F.col("v").alias("ip"), F.col("u").alias("component"))
    vs = vertices.select("ip").distinct()
    labelled = (vs.join(labels, "ip", "left")
                .select("ip", F.coalesce("component", "ip").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("ip", "component", "size")


def host_graph_components(flows: DataFrame) -> DataFrame:
    """Components of the undirected who-talks-to-whom graph of the flows."""
    ends = flows.select("src_ip", "dst_ip")
    vertices = ends.select(F.explode(F.array("src_ip", "dst_ip")).alias("ip"))
    edges = ends.select(F.col("src_ip").alias("u"), F.col("dst_ip").alias("v"))
    return connected_components(vertices, edges)
