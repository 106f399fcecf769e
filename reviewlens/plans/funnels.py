"""Funnel breakdowns of the product lifecycle: by category, day, shop,
attempt count, review path, merchant type and catalog familiarity, plus
seeded review samples and a data-quality profile of first attempts.

Where a report needs a per-shop label (merchant type), the products are
first aggregated to one row per shop and channel and the label is joined to
those rows: a shop with a large share of all products then adds one row to
the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import (
    approval_is_new,
    count_if,
    readable_day_time,
    safe_ratio,
)
from reviewlens.operators.aggregates import cube_labeled, rollup_labeled
from reviewlens.operators.joins import flag_membership
from reviewlens.operators.windows import stratified_sample
from reviewlens.params import NEW, OLD, RunParams
from reviewlens.plans.lifecycle import is_eligible, is_rejected
from reviewlens.plans.reports import (
    label_shops,
    sold_products,
    with_familiarity,
)
from reviewlens.sources.tables import scan_snapshot



def _rej():
    return F.col("fst_check_status") == 3


def _recovered():
    return _rej() & (F.col("lst_check_status") == 2)


def _failed():
    return _rej() & F.col("lst_check_status").isin(1, 3)


def _abandoned():
    return _rej() & (F.col("cnt") == 1)


def eligible(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.where(is_eligible()).withColumn("channel", F.col("fst_channel"))


def funnel_by_category(lifecycle: DataFrame) -> DataFrame:
    """Funnel per first category and channel; a NULL category is its own group."""
    out = eligible(lifecycle).groupBy(F.col("fst_cate_id").alias("cate_id"), "channel").agg(
        F.count(F.lit(1)).alias("goods_cnt"),
        count_if(_rej()).alias("first_rejected_cnt"),
        count_if(_recovered()).alias("recovered_cnt"),
        count_if(_failed()).alias("failed_cnt"),
        count_if(_abandoned()).alias("abandoned_cnt"))
    return out.withColumn("first_rejected_rate", safe_ratio("first_rejected_cnt", "goods_cnt")) \
              .withColumn("recovered_rate", safe_ratio("recovered_cnt", "first_rejected_cnt"))


def daily_funnel(lifecycle: DataFrame) -> DataFrame:
    """Funnel per first-submission day and channel, with a TOTAL row per day."""
    base = eligible(lifecycle).withColumn("day", F.col("fst_pt"))
    return rollup_labeled(base, ["day"], "channel", [
        F.count(F.lit(1)).alias("goods_cnt"),
        count_if(F.col("fst_check_status") == 2).alias("first_approved_cnt"),
        count_if(_rej()).alias("first_rejected_cnt"),
        count_if(_recovered()).alias("recovered_cnt"),
        count_if(_failed()).alias("failed_cnt"),
        count_if(_abandoned()).alias("abandoned_cnt"),
    ]).orderBy("day", "channel")


def attempts_histogram(lifecycle: DataFrame) -> DataFrame:
    """First-time rejected products by attempt count, with recoveries."""
    rec_secs = F.when(_recovered(), F.col("lst_checked_time") - F.col("fst_sbmt_time"))
    return lifecycle.where(is_rejected()).groupBy(
        F.col("fst_channel").alias("channel"), F.col("cnt").alias("attempts")).agg(
        F.count(F.lit(1)).alias("products"),
        count_if(_recovered()).alias("recovered"),
        F.avg(rec_secs).alias("avg_recovery_seconds")).orderBy("channel", "attempts")


def recovery_days_distribution(lifecycle: DataFrame) -> DataFrame:
    """Recovered products by whole days from first submission to last review."""
    rec = lifecycle.where(is_rejected() & _recovered() & F.col("fst_sbmt_time").isNotNull()
                          & F.col("lst_checked_time").isNotNull())
    days = F.floor((F.col("lst_checked_time") - F.col("fst_sbmt_time")) / 86400).cast("bigint")
    return rec.groupBy(F.col("fst_channel").alias("channel"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("products"), F.avg("cnt").alias("avg_attempts")) \
        .orderBy("channel", "days")


def resubmission_by_merchant_type(lifecycle: DataFrame, mall_profile: DataFrame,
                                  params: RunParams) -> DataFrame:
    """First-time rejections cubed by merchant type and channel."""
    per_shop = lifecycle.where(is_rejected()).groupBy("mall_id", F.col("fst_channel")
                                                      .alias("channel")).agg(
        F.count(F.lit(1)).alias("r"), count_if(F.col("cnt") >= 2).alias("s"),
        count_if(F.col("cnt") == 1).alias("a"))
    labelled = label_shops(per_shop, mall_profile, params)
    cube = cube_labeled(labelled, ["merchant_type", "channel"], [
        F.sum("r").alias("rejected_cnt"), F.sum("s").alias("resubmitted_cnt"),
        F.sum("a").alias("abandoned_cnt")])
    return cube.withColumn("resubmitted_rate", safe_ratio("resubmitted_cnt", "rejected_cnt")) \
        .orderBy("merchant_type", "channel")


def shop_rejection_leaderboard(lifecycle: DataFrame, top: int = 100) -> DataFrame:
    """The `top` shops by first-time rejected products, ranked."""
    per_shop = eligible(lifecycle).where(F.col("mall_id").isNotNull()).groupBy("mall_id").agg(
        F.count(F.lit(1)).alias("goods_cnt"), count_if(_rej()).alias("first_rejected_cnt"),
        count_if(_failed()).alias("failed_cnt"))
    order = [F.col("first_rejected_cnt").desc(), F.col("goods_cnt").desc(), F.col("mall_id").asc()]
    best = per_shop.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "mall_id", "goods_cnt", "first_rejected_cnt", "failed_cnt",
                         safe_ratio("first_rejected_cnt", "goods_cnt").alias("first_rejected_rate")) \
        .orderBy("rank")


def sales_by_review_path(lifecycle: DataFrame, goods_sales: DataFrame,
                         params: RunParams) -> DataFrame:
    """Orders of products approved at once, recovered or failed, per channel."""
    orders = scan_snapshot(goods_sales, params.run_date).groupBy("goods_id") \
        .agg(F.max("ordr_crt_ordr_cnt_std").alias("_orders"))
    path = (F.when(F.col("fst_check_status") == 2, "FIRST_APPROVED")
             .when(_recovered(), "RECOVERED").when(_failed(), "FAILED").otherwise("OTHER"))
    base = eligible(lifecycle).select("goods_id", "channel", path.alias("path")) \
        .join(orders, "goods_id", "left") \
        .withColumn("_orders", F.coalesce(F.col("_orders"), F.lit(0)))
    return base.groupBy("channel", "path").agg(
        F.count(F.lit(1)).alias("goods_cnt"), count_if(F.col("_orders") > 0).alias("sold_cnt"),
        F.sum("_orders").cast("bigint").alias("orders")) \
        .select("channel", "path", "goods_cnt", "sold_cnt",
                safe_ratio("sold_cnt", "goods_cnt").alias("sold_rate"), "orders") \
        .orderBy("channel", "path")


def shop_review_funnel(lifecycle: DataFrame, mall_profile: DataFrame, goods_sales: DataFrame,
                       params: RunParams) -> DataFrame:
    """The review funnel of every shop, with its merchant type."""
    base = eligible(lifecycle).where(F.col("mall_id").isNotNull())
    base = flag_membership(base, sold_products(goods_sales, params),
                           [("goods_id", "goods_id")], "sold")
    rec_secs = F.when(_recovered(), F.col("lst_checked_time") - F.col("fst_sbmt_time"))
    per_shop = base.groupBy("mall_id").agg(
        F.count(F.lit(1)).alias("goods_cnt"), count_if(F.col("sold")).alias("sold_cnt"),
        count_if(_rej()).alias("first_rejected_cnt"), count_if(_recovered()).alias("recovered_cnt"),
        count_if(_failed()).alias("failed_cnt"), count_if(_abandoned()).alias("abandoned_cnt"),
        F.avg(rec_secs).alias("avg_recovery_seconds"))
    return label_shops(per_shop, mall_profile, params).select(
        "mall_id", "merchant_type", "goods_cnt", "sold_cnt", "first_rejected_cnt",
        "recovered_cnt", "failed_cnt", "abandoned_cnt", "avg_recovery_seconds")


def category_familiarity_funnel(lifecycle: DataFrame, goods_catalog: DataFrame,
                                params: RunParams) -> DataFrame:
    """Funnel split by whether the shop had the first category on sale on catalog_day."""
    base = with_familiarity(eligible(lifecycle), goods_catalog, params.catalog_day)
    return base.groupBy("channel", "familiar").agg(
        F.count(F.lit(1)).alias("goods_cnt"), count_if(_rej()).alias("first_rejected_cnt"),
        count_if(_failed()).alias("failed_cnt")) \
        .withColumn("first_rejected_rate", safe_ratio("first_rejected_cnt", "goods_cnt")) \
        .orderBy("channel", "familiar")


def category_gap_by_day(lifecycle: DataFrame, goods_catalog: DataFrame,
                        params: RunParams) -> DataFrame:
    """category_gap_report for every first-submission day D of the period whose
    previous day has a catalog snapshot, against that snapshot."""
    failed = lifecycle.where(is_rejected() & F.col("lst_check_status").isin(1, 3)
                             & F.col("fst_pt").between(params.start_day, params.end_day)) \
        .select(F.col("fst_pt").alias("day"), "mall_id", "fst_cate_id",
                F.col("fst_channel").alias("channel")) \
        .withColumn("prev_day", F.date_sub(F.try_to_date("day"), 1).cast("string"))
    cat_days = goods_catalog.select(F.col("pt").alias("prev_day")).distinct()
    failed = failed.join(cat_days, "prev_day", "left_semi")
    on_sale = goods_catalog.where(F.col("is_avlb_buy") == 1) \
        .select(F.col("pt").alias("prev_day"), "mall_id", F.col("cate_id").alias("fst_cate_id"))
    flagged = flag_membership(failed, on_sale, [("prev_day", "prev_day"), ("mall_id", "mall_id"),
                                                ("fst_cate_id", "fst_cate_id")], "familiar")
    return rollup_labeled(flagged, ["day"], "channel", [
        F.count(F.lit(1)).alias("failed_cnt"), count_if(~F.col("familiar")).alias("no_category_cnt"),
    ]).orderBy("day", "channel")


def lifecycle_quality_report(lifecycle: DataFrame) -> DataFrame:
    """Missing values, moved products and very long titles among first attempts."""
    per_goods = lifecycle.groupBy("goods_id").agg(F.count(F.lit(1)).alias("_rows"))
    base = lifecycle.join(per_goods, "goods_id", "left")
    title = F.col("fst_goods_name")
    return base.groupBy(F.col("fst_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("products"),
        count_if(title.isNull() | (title == "")).alias("null_title"),
        count_if(F.col("fst_cate_id").isNull()).alias("null_category"),
        count_if(F.col("fst_is_shop").isNull()).alias("null_is_shop"),
        count_if(F.col("fst_check_status").isNull()).alias("null_status"),
        count_if(F.col("mall_id").isNull()).alias("null_shop"),
        count_if(F.col("_rows") > 1).alias("moved"),
        count_if(F.char_length(title) > 200).alias("long_title")).orderBy("channel")


def seeded_rejection_sample_by_category(lifecycle: DataFrame, params: RunParams,
                                        per_category: int = 20) -> DataFrame:
    """Up to per_category first-time rejected products per first category, seeded."""
    rej = lifecycle.where(is_rejected()).select(
        F.col("fst_cate_id").alias("cate_id"), "mall_id", "goods_id",
        F.col("fst_goods_name").alias("goods_name"), F.col("fst_channel").alias("channel"))
    return stratified_sample(rej, ["cate_id"], per_category, params.seed, ["mall_id", "goods_id"])


def merchant_segments(submissions: DataFrame, mall_profile: DataFrame,
                      params: RunParams) -> DataFrame:
    """NEW or OLD for every shop active in the period, with its first approval time."""
    shops = submissions.where(F.col("pt").between(params.start_day, params.end_day)
                              & F.col("mall_id").isNotNull()).select("mall_id").distinct()
    prof = scan_snapshot(mall_profile, params.run_date)
    readable = readable_day_time("fst_aprvd_time")
    per_shop = prof.groupBy("mall_id").agg(
        F.max(approval_is_new("fst_aprvd_time", params.new_merchant_since)).alias("_new"),
        F.min(F.when(readable, F.col("fst_aprvd_time"))).alias("first_approved_at"))
    out = shops.join(per_shop, "mall_id", "left")
    return out.select("mall_id", F.when(F.col("_new"), F.lit(NEW)).otherwise(F.lit(OLD))
                      .alias("merchant_type"), "first_approved_at")

