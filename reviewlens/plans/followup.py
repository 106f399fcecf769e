"""Follow-up trails: what an anchor shop submitted after its abandoned rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.expressions import epoch_text
from reviewlens.operators.joins import bounded_broadcast
from reviewlens.operators.windows import stratified_sample, top_n_per_group
from reviewlens.params import RunParams

TRAIL_COLUMNS = ["channel", "mall_id", "rejected_goods_id", "rejected_goods_name",
                 "rejected_at", "new_goods_id", "new_goods_name", "submitted_at"]


SPREAD = 16


def sample_anchors(anchors: DataFrame, params: RunParams) -> DataFrame:
    """min(sample_size, anchors of the channel) anchors per channel, seeded."""
    return stratified_sample(anchors, ["channel"], params.sample_size, params.seed, ["mall_id"])


def followup_trail(anchors: DataFrame, log: DataFrame, params: RunParams,
                   sampled: bool = True, keep_unmatched: bool = False) -> DataFrame:
    """The first trail_length submissions of each anchor shop after its rejection.

    Pairs each anchor with the shop's log rows of products not live and
    submitted strictly after the review, with no upper time bound and any
    product.  Rows are deduplicated on all eight output columns (times as
    text) before the first trail_length per shop are kept, by submission
    time, new goods id and new title.  The log may be the period's raw one:
    repeated deliveries fall together and ranks play no part.

    A sampled anchor set holds at most sample_size rows for each of the
    known channels, so it is broadcast and the log is read without a
    shuffle.  The full anchor set grows with the data; it is joined on the
    shop and one of SPREAD parts of its products, so that the rows of one
    very large shop meet their anchor in several tasks.
    An anchor with no later submission appears with NULL follow-up columns
    only when keep_unmatched is set, or when its shop is NULL.
    """
    part = F.lit(0)
    if sampled:
        drawn = sample_anchors(anchors, params)
        # Size bound: sample_size rows for each of the three channels an
        # eligible anchor can have, whatever the size of the data.
        right = bounded_broadcast(drawn).withColumn("a_part", part)
    else:
        drawn = anchors
        part = F.pmod(F.xxhash64("goods_id"), F.lit(SPREAD)).cast("int")
        right = anchors.withColumn("a_part", F.explode(F.array(*map(F.lit, range(SPREAD)))))
    a = right.select(
        "channel", "a_part", F.col("mall_id").alias("a_mall_id"),
        F.col("goods_id").alias("rejected_goods_id"),
        F.col("goods_name").alias("rejected_goods_name"),
        F.col("checked_time").alias("a_checked_time"))
    later = log.where((F.col("is_shop") == 0) & F.col("mall_id").isNotNull()).select(
        "mall_id", part.alias("part"), "sbmt_time", F.col("goods_id").alias("new_goods_id"),
        F.col("goods_name").alias("new_goods_name"))
    pairs = later.join(a, (later["mall_id"] == a["a_mall_id"]) & (later["part"] == a["a_part"])
                       & (later["sbmt_time"] > a["a_checked_time"]), "inner")
    rows = pairs.select(
        "channel", "mall_id", "rejected_goods_id", "rejected_goods_name",
        epoch_text("a_checked_time").alias("rejected_at"), "new_goods_id", "new_goods_name",
        epoch_text("sbmt_time").alias("submitted_at")).distinct()
    trail = top_n_per_group(rows, ["channel", "mall_id"],
                            [F.col("submitted_at").asc(), F.col("new_goods_id").asc_nulls_first(),
                             F.col("new_goods_name").asc_nulls_first()],
                            params.trail_length)

    matched = trail.select(F.col("mall_id").alias("a_mall_id")).distinct()
    unmatched = drawn.withColumnRenamed("mall_id", "a_mall_id") \
        .join(matched, ["a_mall_id"], "left_anti")
    if not keep_unmatched:
        unmatched = unmatched.where(F.col("a_mall_id").isNull())
    empty = unmatched.select(
        "channel", F.col("a_mall_id").alias("mall_id"),
        F.col("goods_id").alias("rejected_goods_id"),
        F.col("goods_name").alias("rejected_goods_name"),
        epoch_text("checked_time").alias("rejected_at"),
        F.lit(None).cast("bigint").alias("new_goods_id"),
        F.lit(None).cast("string").alias("new_goods_name"),
        F.lit(None).cast("string").alias("submitted_at"))
    return trail.select(*TRAIL_COLUMNS).unionByName(empty) \
        .orderBy("channel", F.col("mall_id").asc_nulls_first(),
                 F.col("submitted_at").asc_nulls_first(), "new_goods_id")
