"""Which sequences of changes and outcomes are frequent after a first rejection.

Every attempt is a step with a set of labels: its outcome and what the shop
changed.  Spark's PrefixSpan finds the paths that enough products follow.  How
often they end in approval is then counted over the distinct histories, which
are far fewer than the products.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.expressions import count_if
from reviewlens.params import APPROVED, OTHER, PENDING, REJECTED
from reviewlens.sources.tables import ensure_checkpoint_dir

CHANGES = {"goods_name": "TITLE", "cate_id": "CATEGORY", "channel": "CHANNEL"}
ANY_LENGTH = 1_000_000


def histories(sequenced: DataFrame) -> DataFrame:
    """(steps, approved) of each product whose first attempt was rejected; approved tells how the last one ended."""
    previous = F.lag(F.struct(*CHANGES)).over(Window.partitionBy("goods_id").orderBy("rn"))
    status = F.col("check_status")
    outcome = F.when(status == PENDING, "PENDING").when(status == APPROVED, "APPROVED").when(status == REJECTED, "REJECTED").otherwise("OTHER")
    changed = [F.when(F.col("previous").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"previous.{c}")), label) for c, label in CHANGES.items()]
    steps = sequenced.withColumn("previous", previous).withColumn("labels", F.array_sort(F.array_compact(F.array(outcome, *changed))))
    rejected = (F.col("rn") == 1) & (F.col("channel") != OTHER) & (F.col("is_shop") == 0) & (status == REJECTED)
    return steps.groupBy("goods_id").agg(
        F.sort_array(F.collect_list(F.struct("rn", "labels")))["labels"].alias("steps"),
        F.coalesce(F.max_by("check_status", "rn") == APPROVED, F.lit(False)).alias("approved"), count_if(rejected).alias("rejected")) \
        .where("rejected > 0").select("steps", "approved")


def contains(steps: list[set], path: list[set]) -> bool:
    """True if some of the steps, in order, each include the corresponding set of the path."""
    at = iter(steps)
    return all(any(labels <= step for step in at) for labels in path)


def frequent_attempt_paths(sequenced: DataFrame, least_share: float = 0.01) -> DataFrame:
    """(path, products, approved, approved_rate) of every path that `least_share` of the rejected products follow.

    The number of paths depends on that share, not on the number of products, so
    they are sent to all tasks.
    """
    ensure_checkpoint_dir(sequenced.sparkSession)
    products = histories(sequenced).checkpoint()
    # The share is lowered by a hair, since PrefixSpan rounds the number of products up.
    span = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH, sequenceCol="steps")
    found = [[sorted(labels) for labels in r.sequence] for r in span.findFrequentSequentialPatterns(products).collect()]
    names = [" > ".join("+".join(labels) for labels in path) for path in found]
    paths = [[set(labels) for labels in path] for path in found]

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def followed(histories: pd.Series) -> pd.Series:
        return histories.map(lambda steps: [name for name, path in zip(names, paths) if contains([set(s) for s in steps], path)])

    distinct = products.groupBy("steps").agg(F.count("*").alias("products"), count_if(F.col("approved")).alias("approved"))
    return distinct.select("products", "approved", F.explode(followed("steps")).alias("path")).groupBy("path") \
        .agg(F.sum("products").alias("products"), F.sum("approved").alias("approved")) \
        .withColumn("approved_rate", F.col("approved") / F.col("products"))
