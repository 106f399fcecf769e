"""Relisting after an abandoned rejection.

For each anchor (a shop's abandoned cohort-day rejection) the question is
whether the same shop submitted something of the same category, or with the
same title, within a few calendar days.  Candidates are pre-aggregated to
one row per (shop, category or title, day) holding the latest submission
time, and each anchor is expanded to one row per day of its window, so the
test is an equi-join with no fan-out: a shop with millions of submissions
contributes one row per category and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.expressions import SECONDS_PER_DAY, count_if, epoch_unix_day
from reviewlens.functions.text import normalized_title
from reviewlens.operators.aggregates import rollup_labeled
from reviewlens.params import RunParams, unix_day
from reviewlens.plans.reports import with_familiarity

AS_WRITTEN = "as_written"
STRICT = "strict"
NORMALIZED = "normalized"


def candidate_rows(log: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Log rows of products not live, submitted (UTC) from first_day to last_day.

    The bounds are epoch seconds on the raw column, so Parquet can skip row
    groups by their statistics.
    """
    lo = unix_day(first_day) * SECONDS_PER_DAY
    hi = (unix_day(last_day) + 1) * SECONDS_PER_DAY
    return (log.where((F.col("is_shop") == 0)
                            & (F.col("sbmt_time") >= lo) & (F.col("sbmt_time") < hi))
                     .withColumn("cday", epoch_unix_day("sbmt_time")))


def _latest_by_day(cands: DataFrame, key: str, key_expr: Column) -> DataFrame:
    return (cands.withColumn(key, key_expr)
                 .where(F.col("mall_id").isNotNull() & F.col(key).isNotNull())
                 .groupBy("mall_id", key, "cday")
                 .agg(F.max("sbmt_time").alias("last_sbmt")))


def relisting_offsets(anchors: DataFrame, log: DataFrame, first_day: str,
                      last_day: str, max_days: int, title_rule: str = STRICT,
                      anchor_day: Column | None = None) -> DataFrame:
    """Per anchor, the first window day (0 = the anchor's day) with a hit.

    Adds cat_off (same category, submitted after the review), title_off
    (same title after the review; with title_rule normalized the titles are
    normalised first) and title_any_off (same title at any time that day,
    used by the as-written title measure).  NULL means no hit within
    max_days.  anchor_day defaults to the day of the anchor's review.
    """
    cands = candidate_rows(log, first_day, last_day)
    if title_rule == NORMALIZED:
        cand_title = normalized_title(F.col("goods_name"))
        anchor_title = normalized_title(F.col("goods_name"))
    else:
        cand_title = anchor_title = F.col("goods_name")
    by_cat = _latest_by_day(cands, "cate_id", F.col("cate_id"))
    by_title = _latest_by_day(cands, "title_key", cand_title)

    a_day = anchor_day if anchor_day is not None else epoch_unix_day("checked_time")
    expanded = (anchors.withColumn("title_key", anchor_title)
                       .withColumn("off", F.explode(F.sequence(F.lit(0), F.lit(max_days - 1))))
                       .withColumn("cday", a_day + F.col("off")))
    cat = by_cat.select("mall_id", "cate_id", "cday", F.col("last_sbmt").alias("cat_last"))
    ttl = by_title.select("mall_id", "title_key", "cday", F.col("last_sbmt").alias("title_last"))
    joined = (expanded.join(cat, ["mall_id", "cate_id", "cday"], "left")
                      .join(ttl, ["mall_id", "title_key", "cday"], "left"))
    keys = [c for c in anchors.columns]
    return joined.groupBy(*keys).agg(
        F.min(F.when(F.col("cat_last") > F.col("checked_time"), F.col("off"))).alias("cat_off"),
        F.min(F.when(F.col("title_last") > F.col("checked_time"), F.col("off")))
         .alias("title_off"),
        F.min(F.when(F.col("title_last").isNotNull(), F.col("off"))).alias("title_any_off"),
    )


def hit_columns(window_days: Column | int, title_rule: str) -> tuple[Column, Column]:
    """(category hit, title hit) for a window of window_days days."""
    last = F.lit(window_days) - 1 if isinstance(window_days, int) else window_days - 1
    cat_hit = F.coalesce(F.col("cat_off") <= last, F.lit(False))
    if title_rule == AS_WRITTEN:
        title_hit = cat_hit & F.coalesce(F.col("title_any_off") <= last, F.lit(False))
    else:
        title_hit = F.coalesce(F.col("title_off") <= last, F.lit(False))
    return cat_hit, title_hit


def _shop_counts(cat_hit: Column, title_hit: Column):
    shop = F.col("mall_id").isNotNull()
    # One anchor per shop (and day), so counting anchors counts distinct shops.
    return [count_if(shop).alias("shop_cnt"),
            count_if(shop & cat_hit).alias("same_category_shop_cnt"),
            count_if(shop & title_hit).alias("same_title_shop_cnt")]


def relisting_report(anchors: DataFrame, log: DataFrame, params: RunParams,
                     title_rule: str = AS_WRITTEN) -> DataFrame:
    """Anchor shops per channel (with a TOTAL) that listed the same category
    or title within followup_days calendar days of the cohort day.

    title_rule: "as_written" counts a title hit only when the category hit
    holds and some candidate in the window has the title, at any time;
    "strict" needs the same-title candidate itself to follow the review;
    "normalized" is strict on titles normalised for case, width and spaces.
    """
    last_day = _day_after(params.cohort_day, params.followup_days - 1)
    offs = relisting_offsets(anchors, log, params.cohort_day, last_day,
                             params.followup_days, title_rule,
                             anchor_day=F.lit(unix_day(params.cohort_day)))
    cat_hit, title_hit = hit_columns(params.followup_days, title_rule)
    return rollup_labeled(offs, [], "channel", _shop_counts(cat_hit, title_hit)) \
        .orderBy("channel")


def relisting_by_window_length(anchors: DataFrame, log: DataFrame, params: RunParams,
                               max_days: int = 7) -> DataFrame:
    """Strict relisting counts for windows of 1 to max_days days from the cohort day."""
    last_day = _day_after(params.cohort_day, max_days - 1)
    offs = relisting_offsets(anchors, log, params.cohort_day, last_day, max_days,
                             STRICT, anchor_day=F.lit(unix_day(params.cohort_day)))
    per_len = offs.withColumn("window_days", F.explode(F.sequence(F.lit(1), F.lit(max_days))))
    cat_hit, title_hit = hit_columns(F.col("window_days"), STRICT)
    return rollup_labeled(per_len, ["window_days"], "channel", _shop_counts(cat_hit, title_hit)) \
        .orderBy("window_days", "channel")


def relisting_by_cohort_day(day_anchors: DataFrame, log: DataFrame, params: RunParams,
                            window_days: int = 3) -> DataFrame:
    """Strict relisting counts for the anchors of every cohort day of the period."""
    last_day = _day_after(params.end_day, window_days - 1)
    offs = relisting_offsets(day_anchors, log, params.start_day, last_day, window_days,
                             STRICT, anchor_day=F.unix_date(F.try_to_date(F.col("day"))))
    cat_hit, title_hit = hit_columns(window_days, STRICT)
    return rollup_labeled(offs, ["day"], "channel", _shop_counts(cat_hit, title_hit)) \
        .orderBy("day", "channel")


def relisting_by_category_familiarity(anchors: DataFrame, log: DataFrame,
                                      goods_catalog: DataFrame, params: RunParams) -> DataFrame:
    """Anchors and same-category relistings, split by whether the shop had the
    anchor's category on sale on catalog_day."""
    last_day = _day_after(params.cohort_day, params.followup_days - 1)
    offs = relisting_offsets(anchors, log, params.cohort_day, last_day,
                             params.followup_days, STRICT,
                             anchor_day=F.lit(unix_day(params.cohort_day)))
    fam = with_familiarity(offs.withColumnRenamed("cate_id", "fst_cate_id"), goods_catalog,
                           params.catalog_day)
    cat_hit, _ = hit_columns(params.followup_days, STRICT)
    return fam.groupBy("channel", "familiar").agg(
        F.count(F.lit(1)).alias("anchors"), count_if(cat_hit).alias("same_category")
    ).orderBy("channel", "familiar")


def _day_after(day: str, n: int) -> str:
    from reviewlens.params import shift_day
    return shift_day(day, n)
