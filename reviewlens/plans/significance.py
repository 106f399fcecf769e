"""Whether differences between groups of products are more than chance.

Products are counted per group first, so the tests themselves work on small
tables whose size depends on the hours of the period or the number of
categories, not on the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import SECONDS_PER_DAY, count_if
from reviewlens.functions.statistics import chi_square_p
from reviewlens.params import NEW, OLD, OTHER, REJECTED, RunParams, unix_day
from reviewlens.plans.lifecycle import is_eligible
from reviewlens.plans.reports import label_shops


def resubmission_survival(sequenced: DataFrame, mall_profile: DataFrame, params: RunParams) -> DataFrame:
    """The share of first-time rejected products not yet submitted again, by hours since the review.

    Products still waiting at the end of the period count as open: they were watched
    until then and say nothing about later (Kaplan-Meier).  The log-rank test compares
    the hours of new and old merchants; its p-value stands on every row.
    """
    end = (unix_day(params.end_day) + 1) * SECONDS_PER_DAY
    first, second = F.col("rn") == 1, F.col("rn") == 2
    attempts = sequenced.where("rn <= 2").groupBy("goods_id").agg(
        F.max(F.when(first, F.struct("mall_id", "channel", "is_shop", "check_status", "checked_time"))).alias("f"),
        count_if(second).alias("again"), F.max(F.when(second, F.col("sbmt_time"))).alias("sbmt_time"))
    rejected = attempts.select("f.*", "again", "sbmt_time").where(
        (F.col("channel") != OTHER) & (F.col("is_shop") == 0) & (F.col("check_status") == REJECTED) & (F.col("checked_time") < end)) \
        .where("again = 0 OR sbmt_time IS NOT NULL")
    done = F.coalesce(F.col("sbmt_time") < end, F.lit(False))
    waited = F.greatest(F.when(done, F.col("sbmt_time")).otherwise(F.lit(end)) - F.col("checked_time"), F.lit(0))
    per_shop = rejected.groupBy("mall_id", F.floor(waited / 3600).alias("hours")).agg(
        count_if(done).alias("resubmitted"), count_if(~done).alias("open"))
    both = {NEW: "new", OLD: "old"}
    columns = [F.coalesce(F.sum(F.when(F.col("merchant_type") == kind, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
               for kind, name in both.items() for c in ("resubmitted", "open")]
    hourly = label_shops(per_shop, mall_profile, params).groupBy("hours").agg(*columns)
    onward, so_far = Window.orderBy(F.col("hours").desc()), Window.orderBy("hours")
    for name in both.values():
        hourly = hourly.withColumn(f"{name}_at_risk", F.sum(F.col(f"{name}_resubmitted") + F.col(f"{name}_open")).over(onward))
    for name in both.values():
        stays = 1 - F.try_divide(F.col(f"{name}_resubmitted"), F.col(f"{name}_at_risk"))
        hourly = hourly.withColumn(f"{name}_share", F.product(stays).over(so_far))
    n, d = F.col("new_at_risk") + F.col("old_at_risk"), F.col("new_resubmitted") + F.col("old_resubmitted")
    share = F.col("new_at_risk") / n
    everything = Window.partitionBy()
    surplus = F.sum(F.col("new_resubmitted") - d * share).over(everything)
    variance = F.sum(F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)).over(everything)
    tested = hourly.withColumn("statistic", F.when(variance > 0, surplus * surplus / variance)).withColumn("p", chi_square_p("statistic"))
    rows = F.array(*[F.struct(F.lit(kind).alias("merchant_type"), *[F.col(f"{name}_{c}").alias(c) for c in ("at_risk", "resubmitted", "open", "share")])
                     for kind, name in both.items()])
    return tested.select("hours", "p", F.explode(rows).alias("r")).where("r.resubmitted + r.open > 0").select(
        "r.merchant_type", "hours", "r.at_risk", "r.resubmitted", "r.open", F.col("r.share").alias("waiting_share"), F.col("p").alias("logrank_p_value"))


def rejection_rate_tests(lifecycle: DataFrame, mall_profile: DataFrame, params: RunParams, level: float = 0.05) -> DataFrame:
    """Leaf categories whose first submissions are rejected more or less often than others.

    Each category is compared with all other products of the same merchant type and
    channel (Cochran-Mantel-Haenszel), so a category is not blamed for who
    sells in it.  Of the categories called significant, about `level` are so by chance
    (Benjamini-Hochberg).
    """
    per_shop = lifecycle.where(is_eligible()).groupBy("mall_id", F.col("fst_channel").alias("channel"), F.col("fst_cate_id").alias("cate_id")).agg(
        F.count("*").alias("goods"), count_if(F.col("fst_check_status") == REJECTED).alias("rejected"))
    cells = label_shops(per_shop, mall_profile, params).groupBy("merchant_type", "channel", "cate_id").agg(
        F.sum("goods").alias("n"), F.sum("rejected").alias("a"))
    stratum = Window.partitionBy("merchant_type", "channel")
    cells = cells.withColumn("all", F.sum("n").over(stratum)).withColumn("all_rejected", F.sum("a").over(stratum))
    n, a, total, rejected = (F.col(c).cast("double") for c in ("n", "a", "all", "all_rejected"))
    counted = F.col("all") > 1
    expected = n * rejected / total
    variance = n * (total - n) * rejected * (total - rejected) / (total * total * (total - 1))
    tests = cells.groupBy("cate_id").agg(
        F.sum("n").alias("goods_cnt"), F.sum("a").alias("rejected_cnt"), F.sum(F.when(counted, a - expected)).alias("surplus"),
        F.sum(F.when(counted, variance)).alias("variance"), F.sum(F.when(counted, a * (total - n - rejected + a) / total)).alias("up"),
        F.sum(F.when(counted, (n - a) * (rejected - a) / total)).alias("down")).where("variance > 0")
    tests = tests.withColumn("statistic", F.col("surplus") * F.col("surplus") / F.col("variance")).withColumn("p_value", chi_square_p("statistic"))
    ranked = tests.withColumn("rank", F.row_number().over(Window.orderBy("p_value", "cate_id"))) \
        .withColumn("scaled", F.col("p_value") * F.count("*").over(Window.partitionBy()) / F.col("rank"))
    adjusted = F.least(F.min("scaled").over(Window.orderBy(F.col("rank").desc())), F.lit(1.0))
    return ranked.withColumn("adjusted_p_value", F.greatest(adjusted, "p_value")).select(
        "cate_id", "goods_cnt", "rejected_cnt", F.when(F.col("down") > 0, F.col("up") / F.col("down")).alias("odds_ratio"), "p_value",
        "adjusted_p_value", (F.col("adjusted_p_value") <= level).alias("significant"))
