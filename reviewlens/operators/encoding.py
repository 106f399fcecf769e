"""Smoothed target encodings for scoring models.

A categorical key is replaced by the log-odds of its label rate, shrunk
towards the overall rate by `strength` pseudo-rows.  Rows that the model is
fitted on get out-of-fold encodings (their own fold's rows left out), so the
fitted weights see the noise that unseen rows will have; every other row is
encoded with all fitted rows.  Statistics are one pre-aggregated row per
key (per-fold sums side by side, combined map-side), so a hot key costs one
small group, never a large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BROADCAST_KEYS = 50_000


def logit(p: Column, eps: float = 1e-6) -> Column:
    p = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.log(p / (F.lit(1.0) - p))


def label_rate(df: DataFrame, label: str, fitted: str) -> float:
    """Mean label over the fitted rows; 0.5 when there are none."""
    row = df.where(F.col(fitted)).agg(F.avg(F.col(label).cast("double")).alias("m")).first()
    return 0.5 if row is None or row["m"] is None else float(row["m"])


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number in [0, folds) from a hash of key."""
    return F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")


def encode_key(df: DataFrame, keys: Sequence[str], label: str, fitted: str, fold: str,
               out: str, prior: float, folds: int, strength: float = 20.0) -> DataFrame:
    """Add column `out`: smoothed label log-odds of the row's key values.

    fitted is a boolean column (rows whose labels may be used), fold the
    row's fold number in [0, folds).  Rows with a null key get the prior's
    log-odds.  The per-fold sums are fixed-width columns of one hash
    aggregate, so each key costs one small row and one shuffle.  Up to
    BROADCAST_KEYS of them go to all tasks, so rows of a hot key stay spread.
    """
    keys = list(keys)
    lab = F.col(label).cast("double")
    in_fold = [F.col(fold) == f for f in range(folds)]
    per_key = (df.where(F.col(fitted)).groupBy(*keys).agg(
        F.sum(lab).alias("_A"), F.count(F.lit(1)).alias("_N"),
        *[F.sum(F.when(c, lab)).alias(f"_a{f}") for f, c in enumerate(in_fold)],
        *[F.count(F.when(c, F.lit(1))).alias(f"_n{f}") for f, c in enumerate(in_fold)]))
    own_a = F.get(F.array(*[F.coalesce(F.col(f"_a{f}"), F.lit(0.0)) for f in range(folds)]), F.col(fold))
    own_n = F.get(F.array(*[F.col(f"_n{f}") for f in range(folds)]), F.col(fold))
    leave_out = F.col(fitted) & F.col("_N").isNotNull()
    a = F.coalesce(F.when(leave_out, F.col("_A") - own_a).otherwise(F.col("_A")), F.lit(0.0))
    n = F.coalesce(F.when(leave_out, F.col("_N") - own_n).otherwise(F.col("_N")), F.lit(0))
    rate = (a + F.lit(strength * prior)) / (n + F.lit(strength))
    temp = ["_A", "_N", *[f"_a{f}" for f in range(folds)], *[f"_n{f}" for f in range(folds)]]
    if per_key.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        per_key = F.broadcast(per_key)
    return df.join(per_key, keys, "left").withColumn(out, logit(rate)).drop(*temp)
