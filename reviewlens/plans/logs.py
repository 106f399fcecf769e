"""Reports read straight from the submission log, not from lifecycles:
review latency, backlog, arrival and delivery quality, shop activity,
transfers between shops and attempt-to-attempt transitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import (
    SECONDS_PER_DAY,
    channel_of,
    count_if,
    epoch_day,
    epoch_hour,
    epoch_unix_day,
    safe_ratio,
    status_label,
)
from reviewlens.operators.aggregates import exact_quantile, with_total
from reviewlens.operators.joins import flag_membership
from reviewlens.params import RunParams, unix_day
from reviewlens.plans.lifecycle import excluded_shops, is_eligible
from reviewlens.sources.tables import scan_partition_range


def distinct_submissions(log: DataFrame) -> DataFrame:
    """One row per submission_id; copies are identical, any one is kept."""
    return log.dropDuplicates(["submission_id"])


def period_log(submissions: DataFrame, params: RunParams) -> DataFrame:
    return distinct_submissions(scan_partition_range(submissions, params.start_day,
                                                     params.end_day))


def review_latency_by_channel(submissions: DataFrame, params: RunParams) -> DataFrame:
    """Exact review latency per channel and outcome over the period."""
    rows = period_log(submissions, params).where(
        F.col("check_status").isin(2, 3) & F.col("sbmt_time").isNotNull()
        & F.col("checked_time").isNotNull()).select(
        channel_of("src").alias("channel"), status_label().alias("status"),
        (F.col("checked_time") - F.col("sbmt_time")).alias("latency"))
    return rows.groupBy("channel", "status").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("latency").alias("avg_seconds"),
        exact_quantile("latency", 0.5).alias("p50_seconds"),
        exact_quantile("latency", 0.9).alias("p90_seconds"),
        F.max("latency").alias("max_seconds")).orderBy("channel", "status")


def pending_backlog_daily(submissions: DataFrame, params: RunParams) -> DataFrame:
    """Submissions waiting for review at the end of each day of the period.

    A submission waits at midnight E when it was submitted before E and not
    reviewed before E, so it waits at the end of a contiguous run of days.
    Each row contributes +1 where its run starts and -1 after it ends; a
    running sum over the few change days per channel gives the backlog,
    so the work is one pass over the log however long rows wait.
    """
    p0, p1 = unix_day(params.start_day), unix_day(params.end_day)
    s_day = epoch_unix_day("sbmt_time")
    c_day = epoch_unix_day("checked_time")
    last = F.coalesce(c_day - 1, F.lit(p1))
    log = distinct_submissions(submissions).where(F.col("sbmt_time").isNotNull())
    spans = log.select(channel_of("src").alias("channel"),
                       F.greatest(s_day, F.lit(p0)).alias("w_lo"),
                       F.greatest(s_day + 1, F.lit(p0)).alias("o_lo"),
                       F.least(last, F.lit(p1)).alias("hi"))
    # Spans that are empty within the period contribute nothing.
    valid = spans.where(F.col("w_lo") <= F.col("hi"))
    valid_o = spans.where(F.col("o_lo") <= F.col("hi"))
    deltas = (valid.select("channel", F.col("w_lo").alias("d"), F.lit(1).alias("w"), F.lit(0).alias("o"))
              .unionByName(valid.select("channel", (F.col("hi") + 1).alias("d"), F.lit(-1).alias("w"),
                                        F.lit(0).alias("o")))
              .unionByName(valid_o.select("channel", F.col("o_lo").alias("d"), F.lit(0).alias("w"),
                                          F.lit(1).alias("o")))
              .unionByName(valid_o.select("channel", (F.col("hi") + 1).alias("d"), F.lit(0).alias("w"),
                                          F.lit(-1).alias("o"))))
    change = deltas.groupBy("channel", "d").agg(F.sum("w").alias("dw"), F.sum("o").alias("do"))
    w = Window.partitionBy("channel").orderBy("d")
    levels = (change.withColumn("waiting", F.sum("dw").over(w))
                    .withColumn("waiting_over_day", F.sum("do").over(w))
                    .withColumn("next_d", F.lead("d").over(w)))
    days = levels.where(F.col("d") <= p1).withColumn(
        "day_num", F.explode(F.sequence(F.col("d"),
                                        F.least(F.coalesce(F.col("next_d") - 1, F.lit(p1)),
                                                F.lit(p1)))))
    return days.where(F.col("waiting") > 0).select(
        F.date_from_unix_date("day_num").cast("string").alias("day"), "channel",
        F.col("waiting").cast("bigint").alias("waiting"),
        F.col("waiting_over_day").cast("bigint").alias("waiting_over_day")) \
        .orderBy("day", "channel")


def product_shop_transfers(submissions: DataFrame) -> DataFrame:
    """Products submitted under two or more shops, with their first and last shop."""
    log = distinct_submissions(submissions).where(F.col("mall_id").isNotNull())
    order = F.struct(F.col("create_time").isNotNull(), F.col("create_time"),
                     F.col("submission_id"))
    out = log.groupBy("goods_id").agg(
        F.count_distinct("mall_id").alias("shops"),
        F.min_by("mall_id", order).alias("first_mall_id"),
        F.max_by("mall_id", order).alias("last_mall_id"),
        F.count(F.lit(1)).alias("submissions"))
    return out.where(F.col("shops") >= 2)


def _pairs_of_attempts(sequenced: DataFrame) -> DataFrame:
    """Per goods_id, its rn = 1 and rn = 2 rows side by side."""
    two = sequenced.where(F.col("rn") <= 2)
    fields = ["mall_id", "goods_name", "cate_id", "channel", "check_status", "is_shop",
              "sbmt_time", "checked_time"]
    return two.groupBy("goods_id").agg(
        F.max(F.when(F.col("rn") == 1, F.struct(*fields))).alias("a1"),
        F.max(F.when(F.col("rn") == 2, F.struct(*fields))).alias("a2"))


def time_to_resubmit(sequenced: DataFrame) -> DataFrame:
    """Wait from a first rejection's review to the product's second submission."""
    pairs = _pairs_of_attempts(sequenced).where(
        (F.col("a1.channel") != "OTHER") & (F.col("a1.is_shop") == 0)
        & (F.col("a1.check_status") == 3) & F.col("a1.checked_time").isNotNull()
        & F.col("a2.sbmt_time").isNotNull())
    rows = pairs.select(F.col("a1.channel").alias("channel"),
                        (F.col("a2.sbmt_time") - F.col("a1.checked_time")).alias("wait"))
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("products"), F.avg("wait").alias("avg_wait_seconds"),
        exact_quantile("wait", 0.5).alias("p50_wait_seconds"),
        count_if(F.col("wait") <= SECONDS_PER_DAY).alias("_within")) \
        .select("channel", "products", "avg_wait_seconds", "p50_wait_seconds",
                safe_ratio("_within", "products").alias("share_within_day")).orderBy("channel")


def status_transition_counts(sequenced: DataFrame) -> DataFrame:
    """Counts of (status of attempt k, status of attempt k + 1) per product."""
    w = Window.partitionBy("goods_id").orderBy("rn")
    steps = sequenced.select("goods_id", "rn", "check_status") \
        .withColumn("next_rn", F.lead("rn").over(w)) \
        .withColumn("to_status", F.lead("check_status").over(w))
    return steps.where(F.col("next_rn") == F.col("rn") + 1).groupBy(
        F.col("check_status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("transitions")).orderBy("from_status", "to_status")


def exclusion_impact(submissions: DataFrame, mall_flags: DataFrame,
                     params: RunParams) -> DataFrame:
    """How much of the period's log the shop exclusion removes, per channel."""
    log = period_log(submissions, params).withColumn("channel", channel_of("src"))
    flagged = flag_membership(log, excluded_shops(mall_flags, params.run_date),
                              [("mall_id", "mall_id")], "excluded")
    ex = F.col("excluded")
    return flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("submissions"), count_if(ex).alias("excluded_submissions"),
        F.count_distinct("goods_id").alias("products"),
        F.count_distinct(F.when(ex, F.col("goods_id"))).alias("excluded_products"),
        F.count_distinct(F.when(ex, F.col("mall_id"))).alias("excluded_shops")).orderBy("channel")


def shop_submission_totals(submissions: DataFrame) -> DataFrame:
    """Per-shop totals over the whole log, with even work under a very large shop.

    The log is hash-partitioned once by (shop, product), which spreads a heavy
    shop over every task; repeated deliveries are dropped and rows reduced
    per (shop, product) inside that partitioning, with no further shuffle.
    The per-shop step then combines one partial row per product, merged
    map-side before its small shuffle.  Distinct categories are counted over
    distinct (shop, category) pairs, which copies cannot change.
    """
    by_goods = submissions.repartition("mall_id", "goods_id") \
        .dropDuplicates(["mall_id", "goods_id", "submission_id"])
    per_goods = by_goods.groupBy("mall_id", "goods_id").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("check_status") == 2).alias("a"),
        count_if(F.col("check_status") == 3).alias("r"),
        F.min("pt").alias("lo"), F.max("pt").alias("hi"))
    per_shop = per_goods.groupBy("mall_id").agg(
        F.sum("n").alias("submissions"), F.count(F.lit(1)).alias("products"),
        F.sum("a").alias("approved"), F.sum("r").alias("rejected"),
        F.min("lo").alias("first_day"), F.max("hi").alias("last_day"))
    cats = submissions.where(F.col("cate_id").isNotNull()).select("mall_id", "cate_id") \
        .distinct().groupBy(F.col("mall_id").alias("c_mall_id")) \
        .agg(F.count(F.lit(1)).alias("categories"))
    out = per_shop.join(cats, per_shop["mall_id"].eqNullSafe(cats["c_mall_id"]), "left")
    return out.select("mall_id", F.col("submissions").cast("bigint"), "products",
                      F.col("approved").cast("bigint"), F.col("rejected").cast("bigint"),
                      F.coalesce("categories", F.lit(0)).alias("categories"),
                      "first_day", "last_day")


def late_arrival_report(submissions: DataFrame) -> DataFrame:
    """Per landing day: rows landed after the day of their creation, and how late."""
    log = distinct_submissions(submissions)
    late = F.datediff(F.try_to_date(F.col("pt"), "yyyy-MM-dd"),
                      F.to_date(epoch_day("create_time")))
    rows = log.select("pt", late.alias("late"))
    return rows.groupBy("pt").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("late") >= 1).alias("late_rows"),
        count_if(F.col("late") == 1).alias("late_1d"), count_if(F.col("late") == 2).alias("late_2d"),
        count_if(F.col("late") >= 3).alias("late_3d_plus"),
        count_if(F.col("late") < 0).alias("early_rows"),
        F.max("late").cast("int").alias("max_late_days")).orderBy("pt")


def duplicate_delivery_report(submissions: DataFrame) -> DataFrame:
    """Per landing day: repeated deliveries, and submissions already landed earlier."""
    per_day = submissions.groupBy("pt", "submission_id").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.withColumn("first_pt",
                               F.min("pt").over(Window.partitionBy("submission_id")))
    return first.groupBy("pt").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_submissions"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        count_if(F.col("n") >= 2).alias("repeated_submissions"),
        count_if(F.col("first_pt") < F.col("pt")).alias("seen_earlier")).orderBy("pt")


def shop_daily_submissions(submissions: DataFrame) -> DataFrame:
    """Each shop's submissions, products and outcomes per UTC submission day."""
    log = distinct_submissions(submissions).where(
        F.col("mall_id").isNotNull() & F.col("sbmt_time").isNotNull())
    st = F.col("check_status")
    return log.groupBy("mall_id", epoch_day("sbmt_time").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("goods_id").alias("products"),
        count_if(st == 2).alias("approved"), count_if(st == 3).alias("rejected"),
        count_if(st == 1).alias("pending"),
        count_if(st.isNull() | ~st.isin(1, 2, 3)).alias("other"))


def hourly_submission_profile(submissions: DataFrame, params: RunParams) -> DataFrame:
    """Submissions and rejection share per UTC hour of day and channel."""
    log = period_log(submissions, params).where(F.col("sbmt_time").isNotNull())
    return log.groupBy(epoch_hour("sbmt_time").alias("hour"),
                       channel_of("src").alias("channel")).agg(
        F.count(F.lit(1)).alias("submissions"),
        count_if(F.col("check_status") == 3).alias("rejected")) \
        .withColumn("rejected_share", safe_ratio("rejected", "submissions")) \
        .orderBy("hour", "channel")


def duplicate_listings_by_shop(sequenced: DataFrame) -> DataFrame:
    """Titles a shop submitted as two or more different products in the period."""
    rows = sequenced.where(F.col("mall_id").isNotNull() & F.col("goods_name").isNotNull()
                           & (F.col("goods_name") != ""))
    out = rows.groupBy("mall_id", "goods_name").agg(
        F.count_distinct("goods_id").alias("products"), F.count(F.lit(1)).alias("submissions"),
        count_if(F.col("check_status") == 3).alias("rejected"),
        F.min("sbmt_time").alias("first_sbmt_time"))
    return out.where(F.col("products") >= 2)


def resubmission_changes(sequenced: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """What changes between the first and second attempt of rejected products."""
    two = sequenced.where(F.col("rn") <= 2)
    fields = ["goods_name", "cate_id", "channel", "check_status"]
    per_group = two.groupBy("mall_id", "goods_id").agg(
        F.max(F.when(F.col("rn") == 1, F.struct(*fields))).alias("a1"),
        F.max(F.when(F.col("rn") == 2, F.struct(*fields))).alias("a2"),
        F.max(F.when(F.col("rn") == 2, F.lit(True))).alias("has2"))
    rej = lifecycle.where(is_eligible() & (F.col("fst_check_status") == 3)) \
        .select("mall_id", "goods_id", "fst_channel")
    joined = rej.join(per_group, rej["mall_id"].eqNullSafe(per_group["mall_id"])
                      & (rej["goods_id"] == per_group["goods_id"]), "inner") \
        .where(F.col("has2"))

    def differs(f):
        return ~F.col(f"a1.{f}").eqNullSafe(F.col(f"a2.{f}"))

    base = joined.select(F.col("fst_channel").alias("channel"),
                         differs("goods_name").alias("t"), differs("cate_id").alias("c"),
                         differs("channel").alias("h"),
                         (F.col("a2.check_status") == 2).alias("ok"))
    return with_total(base, "channel", [
        F.count(F.lit(1)).alias("resubmitted"), count_if(F.col("t")).alias("title_changed"),
        count_if(F.col("c")).alias("category_changed"),
        count_if(F.col("h")).alias("channel_changed"),
        count_if(F.col("ok")).alias("second_approved")]).orderBy("channel")


def rejected_after_approval(sequenced: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Eligible products approved once and rejected on a later attempt."""
    per_group = sequenced.groupBy("mall_id", "goods_id").agg(
        F.min(F.when(F.col("check_status") == 2, F.col("rn"))).alias("first_ok"),
        F.max(F.when(F.col("check_status") == 3, F.col("rn"))).alias("last_rej"))
    elig = lifecycle.where(is_eligible()).select("mall_id", "goods_id", "fst_channel",
                                                 "lst_check_status")
    joined = elig.join(per_group, elig["mall_id"].eqNullSafe(per_group["mall_id"])
                       & (elig["goods_id"] == per_group["goods_id"]), "inner") \
        .where(F.col("first_ok") < F.col("last_rej"))
    return joined.groupBy(F.col("fst_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("products"),
        count_if(F.col("lst_check_status") == 3).alias("ended_rejected")).orderBy("channel")

