"""On which days the rejection rate of a category changed level.

Products are counted per category and day of first submission.  The days of a
category are cut into periods of constant rate so that the likelihood of all
outcomes, less a penalty for each further period, is as high as possible.  The
search looks at every cut (dynamic programming from the last day back), so
its work depends on the number of days alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.expressions import count_if
from reviewlens.params import REJECTED
from reviewlens.plans.lifecycle import is_eligible

PENALTY = 5.0
EQUAL = 1e-9


def _log_likelihood(n: np.ndarray, r: np.ndarray) -> np.ndarray:
    """r ln(r / n) + (n - r) ln((n - r) / n), with 0 ln 0 = 0."""
    def part(x):
        return x * np.log(np.where(x > 0, x / n, 1.0))

    return part(r) + part(n - r)


def period_starts(goods: np.ndarray, rejected: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the best periods start.  Of equally good cuts the one with fewer periods
    counts, then that with the earlier first shift, then the earlier second, and so on."""
    days = len(goods)
    n, r = (np.concatenate(([0.0], np.cumsum(x))) for x in (goods, rejected))
    score, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for first in range(days - 1, -1, -1):
        after = np.arange(first + 1, days + 1)
        total = _log_likelihood(n[after] - n[first], r[after] - r[first]) + score[after] - penalty * (after < days)
        best = np.flatnonzero(total >= total.max() - EQUAL)
        chosen = after[best[np.argmin(periods[after[best]])]]
        score[first], periods[first], following[first] = total[chosen - first - 1], periods[chosen] + 1, chosen
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _period_starts(goods: pd.Series, rejected: pd.Series) -> pd.Series:
    return pd.Series([period_starts(np.asarray(n, float), np.asarray(r, float)) for n, r in zip(goods, rejected)])


def review_shift_days(lifecycle: DataFrame) -> DataFrame:
    """One row per category and period of constant first-time rejection rate.

    The first day of every period but the first is a day on which the rate changed.
    A null category is one of its own.
    """
    daily = lifecycle.where(is_eligible()).groupBy(F.col("fst_cate_id").alias("cate_id"), F.col("fst_pt").alias("day")).agg(
        F.count("*").alias("goods"), count_if(F.col("fst_check_status") == REJECTED).alias("rejected"))
    series = daily.groupBy("cate_id").agg(F.sort_array(F.collect_list(F.struct("day", "goods", "rejected"))).alias("days")) \
        .withColumn("starts", _period_starts("days.goods", "days.rejected"))
    periods = F.transform("starts", lambda s, i: F.slice("days", s + 1, F.coalesce(F.get("starts", i + 1), F.size("days")) - s))
    rows = series.select("cate_id", F.explode(periods).alias("p"))

    def total(name: str):
        return F.aggregate(f"p.{name}", F.lit(0).cast("long"), lambda x, y: x + y)

    return rows.select("cate_id", F.get("p", F.lit(0))["day"].alias("first_day"), F.element_at("p", -1)["day"].alias("last_day"),
                       total("goods").alias("goods_cnt"), total("rejected").alias("rejected_cnt")) \
        .withColumn("rejected_rate", F.col("rejected_cnt") / F.col("goods_cnt"))
