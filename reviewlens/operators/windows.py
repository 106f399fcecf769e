"""Ranking, earliest-per-group, top-n and reproducible stratified samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import col_, sample_order


def earliest_per_group(df: DataFrame, by: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each group under `order`, every column kept.

    Written as an aggregate (min_by on a struct) rather than a window, so
    partial aggregation shrinks each group before the shuffle and one huge
    group never lands whole in a single task.  NULL keys form one group.
    """
    rest = [c for c in df.columns if c not in by]
    picked = F.min_by(F.struct(*rest), F.struct(*[col_(o) for o in order])).alias("_row")
    return df.groupBy(*by).agg(picked).select(*by, *[F.col(f"_row.{c}").alias(c) for c in rest])


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str | None = None) -> DataFrame:
    """First n rows per group.  A row_number filter lets Spark place a
    WindowGroupLimit before the shuffle, so each map task forwards at most n
    rows per group."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")


def stratified_sample(df: DataFrame, strata: Sequence[str], n: int, seed: int,
                      keys: Sequence[str]) -> DataFrame:
    """Exactly min(n, stratum size) rows per stratum, drawn without replacement.

    Rows are ranked by a hash of the seed and their keys, a uniform random
    order that is the same under any partitioning or input order.
    """
    order = [sample_order(seed, *keys).asc()] + [F.col(k).asc_nulls_first() for k in keys]
    return top_n_per_group(df, strata, order, n)
