"""The funnel, resubmission, sample and category-gap reports.

Each takes lifecycle rows (see plans.lifecycle) and the snapshots it joins,
and returns a small lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.expressions import approval_is_new, count_if, safe_ratio
from reviewlens.operators.aggregates import cube_labeled, with_total
from reviewlens.operators.joins import flag_membership
from reviewlens.operators.windows import stratified_sample
from reviewlens.params import NEW, OLD, RunParams
from reviewlens.plans.lifecycle import (
    is_abandoned,
    is_eligible,
    is_failed,
    is_recovered,
    is_rejected,
)
from reviewlens.sources.tables import scan_snapshot


def new_merchants(mall_profile: DataFrame, params: RunParams) -> DataFrame:
    """Shops whose profile on run_date has a readable first approval on or
    after new_merchant_since.  Repeated rows count once."""
    prof = scan_snapshot(mall_profile, params.run_date)
    return prof.where(approval_is_new("fst_aprvd_time", params.new_merchant_since)) \
               .select("mall_id").distinct()


def sold_products(goods_sales: DataFrame, params: RunParams) -> DataFrame:
    """Products with at least one order up to run_date.  Repeated rows count once."""
    return scan_snapshot(goods_sales, params.run_date) \
        .where(F.col("ordr_crt_ordr_cnt_std") > 0).select("goods_id").distinct()


def with_sold(df: DataFrame, goods_sales: DataFrame, params: RunParams) -> DataFrame:
    return flag_membership(df, sold_products(goods_sales, params), [("goods_id", "goods_id")],
                           "sold")


def label_shops(per_shop: DataFrame, mall_profile: DataFrame, params: RunParams) -> DataFrame:
    """Add merchant_type to rows already aggregated per shop.

    Joining the label after aggregating means a shop that holds a large share
    of all products adds a handful of rows to the join, not millions.
    """
    news = new_merchants(mall_profile, params).withColumn("_new", F.lit(True))
    joined = per_shop.join(news, "mall_id", "left")
    return joined.withColumn("merchant_type",
                             F.when(F.col("_new"), F.lit(NEW)).otherwise(F.lit(OLD))).drop("_new")


def review_funnel_report(lifecycle: DataFrame, mall_profile: DataFrame,
                         goods_sales: DataFrame, params: RunParams) -> DataFrame:
    """Funnel of eligible products cubed by merchant type and channel.

    Rates over goods_cnt: sold, first rejected, first approved.  Rates over
    first_rejected_cnt: second approved, recovered, failed.  A zero
    denominator gives NULL.  "Recovered" uses the last attempt in the period,
    so later edits lengthen avg_recovery_seconds.

    Products are reduced to additive counts per (shop, channel) before the
    merchant label is joined, and the cube then sums those counts.
    """
    rejected = F.col("fst_check_status") == 3
    recovered = rejected & (F.col("lst_check_status") == 2)
    rec_secs = F.when(recovered, F.col("lst_checked_time") - F.col("fst_sbmt_time"))
    rec_cnt = F.when(recovered, F.col("cnt"))
    base = with_sold(lifecycle.where(is_eligible()).withColumnRenamed("fst_channel", "channel"),
                     goods_sales, params)
    per_shop = base.groupBy("mall_id", "channel").agg(
        F.count("goods_id").alias("goods_cnt"),
        count_if(F.col("sold")).alias("sold_cnt"),
        count_if(rejected).alias("first_rejected_cnt"),
        count_if(F.col("fst_check_status") == 2).alias("first_approved_cnt"),
        count_if(rejected & (F.col("scnd_check_status") == 2)).alias("second_approved_cnt"),
        count_if(recovered).alias("recovered_cnt"),
        count_if(rejected & F.col("lst_check_status").isin(1, 3)).alias("failed_cnt"),
        F.sum(rec_secs).alias("_sec_sum"), F.count(rec_secs).alias("_sec_n"),
        F.sum(rec_cnt).alias("_att_sum"), F.count(rec_cnt).alias("_att_n"))
    labelled = label_shops(per_shop, mall_profile, params)
    counts = ["goods_cnt", "sold_cnt", "first_rejected_cnt", "first_approved_cnt",
              "second_approved_cnt", "recovered_cnt", "failed_cnt",
              "_sec_sum", "_sec_n", "_att_sum", "_att_n"]
    cube = cube_labeled(labelled, ["merchant_type", "channel"],
                        [F.sum(c).cast("bigint").alias(c) for c in counts])
    return cube.select(
        "merchant_type", "channel",
        "goods_cnt", "sold_cnt", safe_ratio("sold_cnt", "goods_cnt").alias("sold_rate"),
        "first_rejected_cnt",
        safe_ratio("first_rejected_cnt", "goods_cnt").alias("first_rejected_rate"),
        "first_approved_cnt",
        safe_ratio("first_approved_cnt", "goods_cnt").alias("first_approved_rate"),
        "second_approved_cnt",
        safe_ratio("second_approved_cnt", "first_rejected_cnt").alias("second_approved_rate"),
        "recovered_cnt",
        safe_ratio("recovered_cnt", "first_rejected_cnt").alias("recovered_rate"),
        "failed_cnt", safe_ratio("failed_cnt", "first_rejected_cnt").alias("failed_rate"),
        safe_ratio("_sec_sum", "_sec_n").alias("avg_recovery_seconds"),
        safe_ratio("_att_sum", "_att_n").alias("avg_recovery_attempts"),
    ).orderBy("merchant_type", F.col("goods_cnt").desc(), "channel")


def resubmission_report(lifecycle: DataFrame) -> DataFrame:
    """First-time rejected products per channel, and how many were tried again."""
    rej = lifecycle.where(is_rejected()).withColumnRenamed("fst_channel", "channel")
    return with_total(rej, "channel", [
        F.count(F.lit(1)).alias("rejected_cnt"),
        count_if(F.col("cnt") >= 2).alias("resubmitted_cnt"),
    ]).orderBy("channel")


def abandoned_sample_report(lifecycle: DataFrame, params: RunParams) -> DataFrame:
    """sample_size abandoned products per channel, drawn reproducibly by seed."""
    ab = lifecycle.where(is_abandoned()).select(
        F.col("fst_channel").alias("channel"), "mall_id", "goods_id",
        F.col("fst_goods_name").alias("goods_name"))
    return stratified_sample(ab, ["channel"], params.sample_size, params.seed,
                             ["mall_id", "goods_id"]).orderBy("channel", "goods_id", "mall_id")


def on_sale_categories(goods_catalog: DataFrame, day: str) -> DataFrame:
    """(mall_id, cate_id) pairs with a product on sale on day."""
    return scan_snapshot(goods_catalog, day).where(F.col("is_avlb_buy") == 1) \
        .select("mall_id", "cate_id")


def with_familiarity(df: DataFrame, goods_catalog: DataFrame, day: str,
                     flag: str = "familiar") -> DataFrame:
    """Flag rows whose (mall_id, fst_cate_id) had a product on sale on day.
    A NULL shop or category is never familiar."""
    return flag_membership(df, on_sale_categories(goods_catalog, day),
                           [("mall_id", "mall_id"), ("fst_cate_id", "cate_id")], flag)


def category_gap_report(lifecycle: DataFrame, goods_catalog: DataFrame,
                        params: RunParams) -> DataFrame:
    """Failed products first submitted on the cohort day, and how many were in
    a category where the shop had nothing on sale on catalog_day."""
    failed = lifecycle.where(is_failed() & (F.col("fst_pt") == params.cohort_day)) \
        .select("mall_id", "fst_cate_id", F.col("fst_channel").alias("channel"))
    flagged = with_familiarity(failed, goods_catalog, params.catalog_day)
    return with_total(flagged, "channel", [
        F.count(F.lit(1)).alias("failed_cnt"),
        count_if(~F.col("familiar")).alias("no_category_cnt"),
    ]).orderBy("channel")


__all__ = [
    "abandoned_sample_report",
    "category_gap_report",
    "is_recovered",
    "new_merchants",
    "resubmission_report",
    "review_funnel_report",
    "sold_products",
]
