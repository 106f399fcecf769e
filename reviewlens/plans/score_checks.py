"""Monitoring of the scoring jobs on products kept out of fitting.

Both checks compare what a model says with what happened: which categories
listings are misfiled between, and whether a risk score of x really means a
chance of x.  Calibration is kept run by run, so drift shows up over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import ensure_checkpoint_dir, write_partitioned

HISTORY_SCHEMA = ("score_name string, decile int, product_cnt bigint, mean_score double, "
                  "observed_rate double, run_date string")


def category_confusion(suggestions: DataFrame) -> DataFrame:
    """Number of submissions per (filed, suggested) category; equal pairs are the agreements."""
    return (suggestions
            .groupBy(F.col("cate_id").alias("filed_cate_id"),
                     F.col("predicted_cate_id").alias("suggested_cate_id"))
            .agg(F.count(F.lit(1)).alias("submission_cnt")))


def score_deciles(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Mean score and observed rate of `groups` even groups in order of score.

    scored has goods_id, score and event (0 or 1).  Rows are numbered inside
    ranges of the score and the ranges' counts are added up, so no task sorts
    all rows; goods_id splits the range of a score that many products share.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    ranges = (scored.select("goods_id", "score", "event")
              .repartitionByRange("score", "goods_id")
              .withColumn("part", F.spark_partition_id())
              .checkpoint(eager=True))
    total = ranges.count()
    before = (ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("score", "goods_id")) - 1
    decile = F.floor((F.col("before") + F.col("inside")) * groups / F.lit(max(total, 1))) + 1
    # Rounding keeps groups of one equal score from differing in the last bit of their means.
    return (ranges.withColumn("inside", inside).join(F.broadcast(before), "part")
            .groupBy(decile.cast("int").alias("decile"))
            .agg(F.count(F.lit(1)).alias("product_cnt"),
                 F.round(F.avg("score"), 12).alias("mean_score"),
                 F.avg("event").alias("observed_rate")))


def add_to_history(checks: DataFrame, path: str) -> DataFrame:
    """Store the checks of a run date, replacing that date's rows alone; return the whole history."""
    write_partitioned(checks, path, partition_col="run_date")
    return (checks.sparkSession.read.schema(HISTORY_SCHEMA).parquet(path)
            .select("run_date", "score_name", "decile", "product_cnt", "mean_score", "observed_rate"))
