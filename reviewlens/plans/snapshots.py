"""Reports over the daily snapshots: catalog breadth, duplicate and
conflicting keys, and shops whose exclusion state changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import SECONDS_PER_DAY, count_if
from reviewlens.params import APPROVED, REJECTED

ROWS_AT_ONCE = 1_000_000


def catalog_on_sale_by_shop(goods_catalog: DataFrame) -> DataFrame:
    """Products and categories, all and on sale, per shop and snapshot day."""
    on = F.col("is_avlb_buy") == 1
    return goods_catalog.groupBy("mall_id", "pt").agg(
        F.count_distinct("goods_id").alias("products"),
        F.count_distinct(F.when(on, F.col("goods_id"))).alias("on_sale_products"),
        F.count_distinct("cate_id").alias("categories"),
        F.count_distinct(F.when(on, F.col("cate_id"))).alias("on_sale_categories"))


def _duplicate_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """The report's rows for one table.

    Nearly all keys differ, so aggregating before the shuffle would hold whole
    files in memory and save nothing.  Rows go to parts of bounded size first.
    """
    others = F.struct(*[c for c in df.columns if c not in (key, "pt")])
    parts = df.count() // ROWS_AT_ONCE + 1
    # In the order of structs two nulls are equal and text is compared exactly.
    per_key = df.select("pt", F.col(key).cast("bigint").alias("key"), others.alias("value")) \
        .repartition(parts, "pt", "key").groupBy("pt", "key") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    return per_key.groupBy(F.lit(table).alias("table_name"), "pt").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("key").alias("keys"),
        count_if(F.col("n") >= 2).alias("repeated_keys"),
        count_if(F.col("least") != F.col("most")).alias("conflicting_keys"))


def snapshot_duplicate_report(mall_flags: DataFrame, mall_profile: DataFrame,
                              goods_sales: DataFrame, goods_catalog: DataFrame) -> DataFrame:
    """Rows, keys, repeated keys and conflicting keys per snapshot table and day."""
    return _duplicate_counts(mall_flags, "mall_flags", "mall_id") \
        .unionByName(_duplicate_counts(mall_profile, "mall_profile", "mall_id")) \
        .unionByName(_duplicate_counts(goods_sales, "goods_sales", "goods_id")) \
        .unionByName(_duplicate_counts(goods_catalog, "goods_catalog", "goods_id")).orderBy("table_name", "pt")


def shop_states(mall_flags: DataFrame) -> DataFrame:
    """EXCLUDED or KEPT per shop and snapshot day."""
    ex = (F.col("is_blk") == 0) & (F.col("is_prom") == 0)
    return mall_flags.groupBy("mall_id", "pt").agg(
        F.max(F.coalesce(ex, F.lit(False))).alias("_ex")).select(
        "mall_id", "pt", F.when(F.col("_ex"), "EXCLUDED").otherwise("KEPT").alias("state"))


def shop_flag_changes(mall_flags: DataFrame) -> DataFrame:
    """Shops whose state differs between consecutive snapshot days (ABSENT when missing)."""
    states = shop_states(mall_flags)
    # The snapshot days are few (one row per day), so ordering them globally is cheap.
    days = mall_flags.select("pt").distinct()
    pairs = days.withColumn("next_pt", F.lead("pt").over(Window.orderBy("pt"))) \
        .where(F.col("next_pt").isNotNull())
    before = states.join(pairs, "pt").select("mall_id", F.col("next_pt").alias("pt"),
                                             F.col("state").alias("state_before"))
    after = states.join(pairs.select(F.col("next_pt").alias("pt")), "pt") \
        .select("mall_id", "pt", F.col("state").alias("state_after"))
    both = before.join(after, ["mall_id", "pt"], "full")
    out = both.select("mall_id", "pt",
                      F.coalesce("state_before", F.lit("ABSENT")).alias("state_before"),
                      F.coalesce("state_after", F.lit("ABSENT")).alias("state_after"))
    return out.where(F.col("state_before") != F.col("state_after")).orderBy("pt", "mall_id")


def on_sale_despite_rejection(submissions: DataFrame, goods_catalog: DataFrame) -> DataFrame:
    """Products on sale on a day although their standing review decision is a rejection.

    A decision stands from the second after it until the next one on the
    product, under any shop; approved_before tells whether an earlier decision
    was an approval.  Decisions become such intervals in one window, so each
    catalog row meets at most one of them and nothing is ranked after the join.
    Repeated deliveries make empty intervals and need no step of their own.
    Catalog days that are not real dates are left out.
    """
    decisions = submissions.where(F.col("check_status").isin(APPROVED, REJECTED)
                                  & F.col("checked_time").isNotNull())
    in_order = Window.partitionBy("goods_id").orderBy("checked_time", "submission_id")
    approved = F.coalesce(F.col("check_status") == APPROVED, F.lit(False))
    standing = decisions.select(
        "goods_id", "submission_id", "check_status", F.col("checked_time").alias("rejected_at"),
        F.lead("checked_time").over(in_order).alias("_until"),
        F.max(approved).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("approved_before")).where(F.col("check_status") == REJECTED)

    day = F.when(F.col("pt").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("pt", "yyyy-MM-dd"))
    on_sale = goods_catalog.where(F.col("is_avlb_buy") == 1) \
        .select("pt", "goods_id", "mall_id", "cate_id",
                (F.unix_date(day).cast("bigint") * SECONDS_PER_DAY).alias("_start")) \
        .where(F.col("_start").isNotNull()).distinct()
    stands = (F.col("rejected_at") < F.col("_start")) \
        & (F.col("_until").isNull() | (F.col("_until") >= F.col("_start")))
    return on_sale.join(standing, "goods_id").where(stands).select(
        "pt", "goods_id", "mall_id", "cate_id", "submission_id", "rejected_at", "approved_before")
