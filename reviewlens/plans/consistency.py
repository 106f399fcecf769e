"""Why two runs of the funnel differ, and whether equal listings get equal decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.expressions import count_if
from reviewlens.functions.text import normalized_title
from reviewlens.operators.joins import flag_membership
from reviewlens.params import NEW, OLD, RunParams
from reviewlens.plans.lifecycle import excluded_shops, is_eligible, is_failed, is_recovered, is_rejected
from reviewlens.plans.reports import new_merchants, sold_products

ABSENT = "ABSENT"
RUNS = ("before", "after")


def funnel_run_reconciliation(lifecycle: DataFrame, mall_flags: DataFrame, mall_profile: DataFrame,
                              goods_sales: DataFrame, before: RunParams, after: RunParams) -> DataFrame:
    """Funnel products by their merchant type and sales in two runs over one period.

    `lifecycle` still holds the shops that a run excludes; a run does not count
    their products, which are ABSENT and unsold there.  Products are counted per
    shop first, so that the snapshots of the shops meet few rows.
    """
    runs = dict(zip(RUNS, (before, after)))
    products = lifecycle.where(is_eligible()).withColumn("channel", F.col("fst_channel"))
    for run, params in runs.items():
        products = flag_membership(products, sold_products(goods_sales, params), [("goods_id", "goods_id")], f"has_sold_{run}")
    shops = products.groupBy("mall_id", "channel", *[f"has_sold_{run}" for run in RUNS]).agg(
        F.count(F.lit(1)).alias("goods_cnt"), count_if(is_rejected()).alias("first_rejected_cnt"),
        count_if(is_recovered()).alias("recovered_cnt"), count_if(is_failed()).alias("failed_cnt"))
    for run, params in runs.items():
        shops = flag_membership(shops, excluded_shops(mall_flags, params.run_date), [("mall_id", "mall_id")], f"excluded_{run}")
        shops = flag_membership(shops, new_merchants(mall_profile, params), [("mall_id", "mall_id")], f"new_{run}")
    states = [state for run in RUNS for state in _state(run)]
    return shops.where(~F.col("excluded_before") | ~F.col("excluded_after")).groupBy("channel", *states).agg(
        *[F.sum(c).alias(c) for c in ("goods_cnt", "first_rejected_cnt", "recovered_cnt", "failed_cnt")]) \
        .orderBy("channel", *[f"{state}_{run}" for run in RUNS for state in ("merchant_type", "sold")])


def _state(run: str) -> list[Column]:
    excluded = F.col(f"excluded_{run}")
    return [F.when(excluded, ABSENT).when(F.col(f"new_{run}"), NEW).otherwise(OLD).alias(f"merchant_type_{run}"),
            (~excluded & F.col(f"has_sold_{run}")).alias(f"sold_{run}")]


def inconsistent_review_decisions(lifecycle: DataFrame) -> DataFrame:
    """Titles of a category that were approved for some products and rejected for others at first review.

    Titles are compared after normalising case, width and white space.  Equal
    titles of a shop are counted together first, so each is normalised once.
    """
    counts = [F.sum("approved_cnt").alias("approved_cnt"), F.sum("rejected_cnt").alias("rejected_cnt")]
    reviewed = lifecycle.where(is_eligible() & F.col("fst_check_status").isin(2, 3)
                               & F.col("fst_cate_id").isNotNull() & F.col("fst_goods_name").isNotNull())
    written = reviewed.groupBy(F.col("fst_cate_id").alias("cate_id"), "fst_goods_name", "mall_id").agg(
        count_if(F.col("fst_check_status") == 2).alias("approved_cnt"),
        count_if(F.col("fst_check_status") == 3).alias("rejected_cnt"))
    per_shop = written.withColumn("title", normalized_title(F.col("fst_goods_name"))).where("title <> ''") \
        .groupBy("cate_id", "title", "mall_id").agg(*counts)
    return per_shop.groupBy("cate_id", "title").agg(F.count("mall_id").alias("shop_cnt"), *counts) \
        .where("approved_cnt > 0 AND rejected_cnt > 0")
