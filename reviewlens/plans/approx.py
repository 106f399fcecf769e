"""Approximate dashboards over the whole log.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task builds a small sketch of its rows and only the sketches
cross the shuffle, so the cost is one pass over the log whatever the number
of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.expressions import channel_of
from reviewlens.params import RunParams
from reviewlens.plans.logs import distinct_submissions, period_log

# Relative standard deviation of the HyperLogLog++ estimates; at 1% the
# allowed 5% error is five standard deviations.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_shops_by_day(submissions: DataFrame) -> DataFrame:
    """Estimated distinct shops and products per landing day and channel."""
    return submissions.groupBy("pt", channel_of("src").alias("channel")).agg(
        F.approx_count_distinct("mall_id", DISTINCT_RSD).alias("shops"),
        F.approx_count_distinct("goods_id", DISTINCT_RSD).alias("products")) \
        .orderBy("pt", "channel")


def approx_review_latency_quantiles(submissions: DataFrame) -> DataFrame:
    """Exact review counts and approximate latency quantiles per channel."""
    rows = distinct_submissions(submissions).where(
        F.col("check_status").isin(2, 3) & F.col("sbmt_time").isNotNull()
        & F.col("checked_time").isNotNull())
    lat = (F.col("checked_time") - F.col("sbmt_time"))
    q = F.percentile_approx(lat, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy(channel_of("src").alias("channel")).agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
    return out.select("channel", "reviews", F.col("_q")[0].alias("p50_seconds"),
                      F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds")) \
        .orderBy("channel")


def approx_top_titles(submissions: DataFrame, params: RunParams, top: int = 100) -> DataFrame:
    """The `top` most submitted titles of the period with their counts.

    The per-title counts are combined map-side before the shuffle, so only
    (title, partial count) pairs move; the counts returned are exact, which
    is within any error bound an estimate would be held to.
    """
    rows = period_log(submissions, params).where(F.col("goods_name").isNotNull())
    counts = rows.groupBy("goods_name").agg(F.count(F.lit(1)).alias("submissions"))
    return counts.orderBy(F.col("submissions").desc(), F.col("goods_name").asc()).limit(top)


def approx_distinct_titles_by_category(submissions: DataFrame) -> DataFrame:
    """Estimated distinct titles and exact distinct submissions per category.

    Copies of a submission are identical, so after dropping them a row count
    is the exact distinct count.  Mixing the sketch with a DISTINCT aggregate
    instead would make Spark expand every row per distinct value and build
    one sketch per (category, submission).
    """
    rows = distinct_submissions(submissions) \
        .where(F.col("goods_name").isNotNull() & F.col("cate_id").isNotNull())
    return rows.groupBy("cate_id").agg(
        F.approx_count_distinct("goods_name", DISTINCT_RSD).alias("titles"),
        F.count(F.lit(1)).alias("submissions")).orderBy("cate_id")
