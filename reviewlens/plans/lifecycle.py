"""The sequenced log, product lifecycles and abandonment anchors.

These three steps feed every report.  The sequenced log ranks each
product's attempts in the period; the lifecycle collapses a product's
history under one shop into a single row; anchors are each shop's earliest
abandoned first-time rejection of a cohort day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import channel_of, epoch_day
from reviewlens.operators.joins import exclude_keys
from reviewlens.operators.windows import earliest_per_group
from reviewlens.params import OTHER, RunParams
from reviewlens.sources.tables import scan_partition_range, scan_snapshot

SEQUENCED_COLUMNS = ["submission_id", "pt", "rn", "mall_id", "goods_id", "goods_name",
                     "cate_id", "channel", "check_status", "is_shop", "create_time",
                     "sbmt_time", "checked_time"]

LIFECYCLE_COLUMNS = ["mall_id", "goods_id", "fst_channel", "fst_is_shop", "fst_check_status",
                     "fst_sbmt_time", "fst_pt", "fst_checked_time", "fst_cate_id",
                     "fst_goods_name", "scnd_check_status", "lst_check_status",
                     "lst_checked_time", "cnt"]

ANCHOR_COLUMNS = ["mall_id", "channel", "goods_id", "goods_name", "cate_id", "checked_time"]


def excluded_shops(mall_flags: DataFrame, run_date: str) -> DataFrame:
    """Shops with a flag row on run_date where both is_blk and is_prom are 0.

    One row per shop.  NULL flags never match.
    """
    day = scan_snapshot(mall_flags, run_date)
    return day.where((F.col("is_blk") == 0) & (F.col("is_prom") == 0)).select("mall_id").distinct()


def attempt_order() -> list[Column]:
    """A product's attempts: by creation time (NULL first), ties by submission id."""
    return [F.col("create_time").asc_nulls_first(), F.col("submission_id").asc(),
            F.col("pt").asc()]


def rank_attempts(log: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Drop repeated deliveries and number each product's attempts from 1.

    Copies of a submission sort next to each other within the product, so a
    lag over the same window drops them; both windows share one shuffle by
    goods_id and one sort.  The earliest landed copy is kept.  extra_keys
    must be functions of goods_id (such as a storage bucket); they let the
    window reuse a partitioning by those keys.
    """
    w = Window.partitionBy(*extra_keys, "goods_id").orderBy(*attempt_order())
    fresh = (log.withColumn("_prev", F.lag("submission_id").over(w))
                .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("submission_id")))
                .drop("_prev"))
    return fresh.withColumn("rn", F.row_number().over(w))


def sequenced_submissions(submissions: DataFrame, mall_flags: DataFrame, params: RunParams,
                          exclude: bool = True) -> DataFrame:
    """The period's log, ranked per product, channel decoded, excluded shops removed.

    Ranking ignores shops and happens before the exclusion, so a product that
    moved shop keeps one sequence.  With exclude=False the exclusion is left
    to the caller (lifecycle reports apply it after collapsing, which gives
    the same rows and shuffles far fewer of them).
    """
    log = scan_partition_range(submissions, params.start_day, params.end_day)
    ranked = rank_attempts(log).withColumn("channel", channel_of("src"))
    seq = ranked.select(*SEQUENCED_COLUMNS)
    if exclude:
        seq = exclude_keys(seq, excluded_shops(mall_flags, params.run_date), ["mall_id"])
    return seq


def collapse_attempts(rows: DataFrame, channel: Column, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One aggregate per lifecycle column, so Catalyst drops the ones a report
    never reads, and with them the scanned columns they need."""
    rn = F.col("rn")
    first = {
        "fst_channel": channel,
        "fst_is_shop": F.col("is_shop"),
        "fst_check_status": F.col("check_status"),
        "fst_sbmt_time": F.col("sbmt_time"),
        "fst_pt": F.col("pt"),
        "fst_checked_time": F.col("checked_time"),
        "fst_cate_id": F.col("cate_id"),
        "fst_goods_name": F.col("goods_name"),
    }
    aggs = [F.min_by(c, rn).alias(name) for name, c in first.items()]
    aggs += [F.max(F.when(rn == 2, F.col("check_status"))).alias("scnd_check_status"),
             F.max_by("check_status", rn).alias("lst_check_status"),
             F.max_by("checked_time", rn).alias("lst_checked_time"),
             F.max(rn).alias("cnt")]
    return rows.groupBy(*extra_keys, "mall_id", "goods_id").agg(*aggs)


def product_lifecycle(sequenced: DataFrame) -> DataFrame:
    """One row per (mall_id, goods_id): first, second and last review state.

    First values come from the lowest rn and stay NULL when NULL there; cnt
    is the highest rn, which counts the product's attempts under every shop.
    On a freshly ranked log the aggregate runs on the goods_id partitioning
    of the ranking, so it adds no shuffle.
    """
    return collapse_attempts(sequenced, F.col("channel")).select(*LIFECYCLE_COLUMNS)


def lifecycle_from_inputs(submissions: DataFrame, mall_flags: DataFrame,
                          params: RunParams) -> DataFrame:
    """product_lifecycle of the sequenced log, with the shop exclusion applied
    to the collapsed rows.  mall_id is a grouping key, so the rows equal
    collapsing the excluded log, and far fewer rows meet the exclusion join.

    The first channel is taken as the first source code and decoded after
    the aggregate, which keeps the aggregate on numbers when a report needs
    no text column.
    """
    return exclude_keys(lifecycle_of_all_shops(submissions, params),
                        excluded_shops(mall_flags, params.run_date), ["mall_id"])


def lifecycle_of_all_shops(submissions: DataFrame, params: RunParams) -> DataFrame:
    """product_lifecycle of the period with excluded shops still in it."""
    log = scan_partition_range(submissions, params.start_day, params.end_day)
    collapsed = collapse_attempts(rank_attempts(log), F.col("src"))
    return collapsed.withColumn("fst_channel", channel_of("fst_channel")).select(*LIFECYCLE_COLUMNS)


# Predicates on lifecycle rows.

def is_eligible() -> Column:
    """First attempt through a known channel of a product that was not live."""
    return (F.col("fst_channel") != OTHER) & (F.col("fst_is_shop") == 0)


def is_rejected() -> Column:
    return is_eligible() & (F.col("fst_check_status") == 3)


def is_recovered() -> Column:
    return is_rejected() & (F.col("lst_check_status") == 2)


def is_failed() -> Column:
    return is_rejected() & F.col("lst_check_status").isin(1, 3)


def is_abandoned() -> Column:
    return is_rejected() & (F.col("cnt") == 1)


def abandonment_anchors(lifecycle: DataFrame, cohort_day: str) -> DataFrame:
    """Each shop's earliest abandoned rejection whose first attempt landed and
    was reviewed (UTC) on cohort_day; ties go to the lower goods_id.  NULL
    shops form one group."""
    cands = lifecycle.where(is_abandoned()
                            & (F.col("fst_pt") == F.lit(cohort_day))
                            & (epoch_day("fst_checked_time") == F.lit(cohort_day)))
    return _anchor_rows(cands, [])


def anchors_by_day(lifecycle: DataFrame, params: RunParams) -> DataFrame:
    """abandonment_anchors for every cohort day of the period at once, with a
    `day` column: one aggregate over (day, mall_id) instead of one job per day."""
    cands = (lifecycle.where(is_abandoned()
                             & F.col("fst_pt").between(params.start_day, params.end_day)
                             & (epoch_day("fst_checked_time") == F.col("fst_pt")))
                      .withColumn("day", F.col("fst_pt")))
    return _anchor_rows(cands, ["day"])


def _anchor_rows(cands: DataFrame, extra_keys: list[str]) -> DataFrame:
    rows = cands.select(*extra_keys, "mall_id",
                        F.col("fst_channel").alias("channel"), "goods_id",
                        F.col("fst_goods_name").alias("goods_name"),
                        F.col("fst_cate_id").alias("cate_id"),
                        F.col("fst_checked_time").alias("checked_time"))
    first = earliest_per_group(rows, [*extra_keys, "mall_id"], ["checked_time", "goods_id"])
    return first.select(*extra_keys, *ANCHOR_COLUMNS)
