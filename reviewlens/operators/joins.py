"""Key-set joins: exclusion, membership flags and bounded broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_keys(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of df whose keys are not in excluded.  NULL keys never match, so they stay."""
    return df.join(excluded.select(*keys), list(keys), "left_anti").select(*df.columns)


def flag_membership(df: DataFrame, members: DataFrame, on: Sequence[tuple[str, str]],
                    flag: str) -> DataFrame:
    """Add boolean `flag`: does the deduplicated key set `members` hold the row's key?

    `on` pairs a column of df with a column of members.  Deduplicating first
    keeps repeated snapshot rows from multiplying df, and lets partial
    aggregation shrink the key set before the join shuffle.  NULL keys are
    never members.
    """
    right_cols = [r for _, r in on]
    keys = members.select(*right_cols).distinct()
    renamed = keys.select(*[F.col(r).alias(f"_m_{i}") for i, r in enumerate(right_cols)]) \
                  .withColumn("_member", F.lit(True))
    cond = None
    for i, (left, _) in enumerate(on):
        c = df[left] == renamed[f"_m_{i}"]
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_member"), F.lit(False))) \
                 .drop("_member", *[f"_m_{i}" for i in range(len(on))])


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint, only for a side whose size is bounded by construction,
    such as a stratified sample of at most n rows per one of a fixed set of
    strata.  Callers state the bound where they call it."""
    return F.broadcast(df)
