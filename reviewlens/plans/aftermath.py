"""What shops did after a first rejection: try again, list something else, or nothing.

Whether a shop listed *another* product later needs no pairing of products with
listings.  For each shop, day and thing in common (the title, the category, or
nothing) the two latest submissions of different products are kept.  If the
later of the two is the rejected product itself, the other one answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import epoch_unix_day
from reviewlens.operators.aggregates import cube_labeled
from reviewlens.operators.windows import top_n_per_group
from reviewlens.params import TOTAL, RunParams
from reviewlens.plans.lifecycle import is_rejected

RESUBMITTED = "RESUBMITTED"
NO_LISTING = "NO_LISTING"
# What a later listing has in common with the rejected product, the closest first.
LISTINGS = ["SAME_TITLE", "SAME_CATEGORY", "OTHER_LISTING"]


def _in_common(title: str, category: str) -> Column:
    """One row (kind, value) for each kind of listing, the kind being its place in LISTINGS; a null title or category has none."""
    values = [F.col(title), F.col(category).cast("string"), F.lit("")]
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in enumerate(values)])
    return F.inline(F.filter(kinds, lambda k: k["value"].isNotNull()))


def latest_two_products(log: DataFrame) -> DataFrame:
    """(mall_id, day, kind, value, latest, other): per shop, day and thing in common, the latest
    submissions (time, goods_id) of two different products; other is null if there is one product."""
    listings = (log.where((F.col("is_shop") == 0) & F.col("mall_id").isNotNull() & F.col("sbmt_time").isNotNull())
                .groupBy("mall_id", "goods_id", "goods_name", "cate_id", epoch_unix_day("sbmt_time").alias("day"))
                .agg(F.max("sbmt_time").alias("time")))
    group = ["mall_id", "day", "kind", "value"]
    by_product = listings.select("mall_id", "day", "goods_id", "time", _in_common("goods_name", "cate_id")) \
        .groupBy(*group, "goods_id").agg(F.max("time").alias("time"))
    first_two = top_n_per_group(by_product, group, [F.col("time").desc(), F.col("goods_id")], 2, "place")
    submission = F.struct("time", "goods_id")
    return first_two.groupBy(*group).agg(F.max(F.when(F.col("place") == 1, submission)).alias("latest"),
                                         F.max(F.when(F.col("place") == 2, submission)).alias("other"))


def rejection_aftermath(lifecycle: DataFrame, log: DataFrame, params: RunParams) -> DataFrame:
    """First-time rejected products per channel (with a TOTAL) and what the shop did next.

    RESUBMITTED products were tried again.  For the others the shop's listings of
    products not live count, submitted after the review and within followup_days
    calendar days: one of the same title, else of the same category, else any.
    The log may be the period's raw one: repeated deliveries change nothing, and
    products of excluded shops are no part of the lifecycle.
    """
    rejected = lifecycle.where(is_rejected()).select(
        "mall_id", "goods_id", F.col("fst_channel").alias("channel"), "fst_goods_name", "fst_cate_id", F.col("fst_checked_time").alias("checked"), "cnt")
    first_day = epoch_unix_day("checked")
    asked = rejected.where((F.col("cnt") < 2) & F.col("mall_id").isNotNull() & F.col("checked").isNotNull()) \
        .select("mall_id", "goods_id", "checked", F.explode(F.sequence(first_day, first_day + params.followup_days - 1)).alias("day"),
                "fst_goods_name", "fst_cate_id") \
        .select("mall_id", "goods_id", "checked", "day", _in_common("fst_goods_name", "fst_cate_id"))
    two = latest_two_products(log)
    another = F.when(F.col("latest.goods_id") == F.col("goods_id"), F.col("other.time")).otherwise(F.col("latest.time"))
    found = asked.join(two, ["mall_id", "day", "kind", "value"]).where(another > F.col("checked")) \
        .groupBy("mall_id", "goods_id").agg(F.min("kind").alias("closest"))
    aftermath = F.when(F.col("cnt") >= 2, RESUBMITTED) \
        .otherwise(F.coalesce(F.get(F.array(*map(F.lit, LISTINGS)), F.col("closest")), F.lit(NO_LISTING)))
    counts = rejected.join(found, ["mall_id", "goods_id"], "left").groupBy("channel", aftermath.alias("aftermath")) \
        .agg(F.count("*").alias("products"))
    cube = cube_labeled(counts, ["channel", "aftermath"], [F.sum("products").alias("products")]).where(F.col("aftermath") != TOTAL)
    return cube.withColumn("share", F.col("products") / F.sum("products").over(Window.partitionBy("channel"))).orderBy("channel", "aftermath")
