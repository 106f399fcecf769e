"""Groups of shops linked by shared products or by shared rejected titles.

Links are built as stars, not pairs: every shop that shares a product (or a
title) with others is linked to the smallest shop of that product, so a
product under k shops adds k - 1 edges instead of k(k - 1) / 2.  Connected
components then chain the links across any number of shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.graph import connected_components
from reviewlens.plans.lifecycle import is_rejected


def _star_edges(pairs: DataFrame, item: str) -> DataFrame:
    """Edges (smallest shop of the item, shop) from distinct (item, mall_id) pairs."""
    pairs = pairs.select(item, "mall_id").distinct()
    hub = pairs.groupBy(item).agg(F.min("mall_id").alias("hub"),
                                  F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return pairs.join(hub.select(item, "hub"), item).where(F.col("mall_id") != F.col("hub")) \
        .select(F.col("hub").alias("u"), F.col("mall_id").alias("v"))


def _groups(edges: DataFrame, id_name: str, size_name: str) -> DataFrame:
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return comp.join(sizes, "component").select(
        F.col("node").alias("mall_id"), F.col("component").alias(id_name),
        size_name).orderBy(id_name, "mall_id")


def shop_groups_by_product_transfer(submissions: DataFrame) -> DataFrame:
    """Shops linked, directly or through others, by products submitted under both."""
    pairs = submissions.where(F.col("mall_id").isNotNull()).select("goods_id", "mall_id")
    return _groups(_star_edges(pairs, "goods_id"), "group_id", "group_size")


def title_shop_clusters(lifecycle: DataFrame) -> DataFrame:
    """Shops linked by first-time rejected products with the same first title."""
    rej = lifecycle.where(is_rejected() & F.col("mall_id").isNotNull()
                          & F.col("fst_goods_name").isNotNull()
                          & (F.col("fst_goods_name") != ""))
    pairs = rej.select(F.col("fst_goods_name").alias("title"), "mall_id")
    return _groups(_star_edges(pairs, "title"), "cluster_id", "cluster_size")
