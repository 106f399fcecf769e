"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turns each component into a
star around its smallest node in O(log^2 n) rounds; every round is a few
aggregates and joins over the edge list, and no node's neighbourhood is ever
collected into one row.  Lineage is cut with a reliable checkpoint each
round, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"),
                                                               F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    e = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(linked.select("u", F.col("m").alias("v")).distinct())
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node.

    edges has columns u and v (non-null, same type); direction is ignored.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    cur = edges.select("u", "v").where(F.col("u") != F.col("v")) \
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    cur = cur.checkpoint(eager=True)
    size = cur.count()
    while True:
        nxt = _small_star(_large_star(cur)).checkpoint(eager=True)
        # Both edge lists hold distinct rows, so equal sizes and no new edge mean equal lists.
        last_size, size = size, nxt.count()
        settled = size == last_size and nxt.join(cur, ["u", "v"], "left_anti").isEmpty()
        cur = nxt
        if settled:
            break
    # Now every edge joins a node to its component's smallest node.
    stars = cur.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    roots = cur.select(F.least("u", "v").alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    return stars.groupBy("node").agg(F.min("component").alias("component")) \
        .unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
