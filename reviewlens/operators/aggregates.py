"""Labelled cubes and rollups, exact quantiles and skew-safe aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.params import TOTAL


def cube_labeled(df: DataFrame, dims: Sequence[str], metrics: Sequence[Column],
                 total_label: str = TOTAL) -> DataFrame:
    """Every cube cell over dims, subtotals labelled with total_label.

    Labels come from grouping(), so a genuine NULL key is never mistaken for
    a subtotal.  An empty input gives no rows.
    """
    flags = [F.grouping(d).alias(f"_g_{d}") for d in dims]
    out = df.cube(*dims).agg(*metrics, *flags)
    labelled = [F.when(F.col(f"_g_{d}") == 1, F.lit(total_label))
                 .otherwise(F.col(d).cast("string")).alias(d) for d in dims]
    rest = [c for c in out.columns if c not in dims and not c.startswith("_g_")]
    return out.select(*labelled, *rest)


def rollup_labeled(df: DataFrame, keys: Sequence[str], dim: str, metrics: Sequence[Column],
                   total_label: str = TOTAL) -> DataFrame:
    """Groups over keys + [dim], plus one total per keys with dim = total_label."""
    out = df.rollup(*keys, dim).agg(*metrics, F.grouping_id().alias("_gid"))
    # grouping_id is 0 for full groups, 1 for the per-keys total, more above.
    out = out.where(F.col("_gid") <= 1)
    rest = [c for c in out.columns if c not in (*keys, dim, "_gid")]
    label = F.when(F.col("_gid") == 1, F.lit(total_label)).otherwise(F.col(dim).cast("string"))
    return out.select(*keys, label.alias(dim), *rest)


def with_total(df: DataFrame, dim: str, metrics: Sequence[Column],
               total_label: str = TOTAL) -> DataFrame:
    """One row per value of dim, plus a total row, when df holds any rows."""
    return cube_labeled(df, [dim], metrics, total_label)


def exact_quantile(col: str, p: float) -> Column:
    """The smallest value v with at least a share p of the group at or below v.

    Spark's percentile_disc keeps a count per distinct value, so memory grows
    with distinct values rather than rows, and partial aggregation merges
    those counts before the shuffle.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)").cast("long")
