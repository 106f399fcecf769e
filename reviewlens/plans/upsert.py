"""A stored product lifecycle table kept current one landed day at a time.

Spark has no MERGE for plain Parquet, so the state is three append-only tables
under one folder:

- the log, one partition per landed day;
- the lifecycle, one partition per merge (`version=<n>`).  A product's
  lifecycle depends on all of its rows (a late row may become its first
  attempt), so a merge recomputes the products of its day from their log rows
  and appends them.  Reading takes each product's latest version;
- the merges, one row each, appended last.  A version that is not listed there
  does not count, and the next merge overwrites it, so a stop at any point
  loses one merge at most and never shows half of one.

A merge shuffles and writes the products of its day, whatever the size of the
log and of the lifecycle; of the log it reads the columns of merged days, and
a small bit filter drops the rows of nearly all other products as they are read.
Excluded shops are left out on reading, so the store needs no rewrite when the
flags change.  A store has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.functions.expressions import channel_of
from reviewlens.operators.joins import exclude_keys
from reviewlens.params import RunParams
from reviewlens.plans.lifecycle import (
    LIFECYCLE_COLUMNS,
    attempt_order,
    collapse_attempts,
    excluded_shops,
    rank_attempts,
)
from reviewlens.sources.tables import path_exists

MERGES_SCHEMA = "pt string, version int"
# Bits of the filter for one day's products: at most half a million words to broadcast.
FILTER_BITS = 1 << 25


class LifecycleStore:
    """The log by landed day and lifecycles by merge, under state_dir."""

    def __init__(self, spark: SparkSession, state_dir: str, mall_flags: DataFrame,
                 params: RunParams = RunParams()):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.mall_flags = mall_flags
        self.params = params
        self._finished: list[tuple[str, int]] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def lifecycle_path(self) -> str:
        return f"{self.root}/lifecycle"

    @property
    def merges_path(self) -> str:
        return f"{self.root}/merges"

    def _merges(self) -> list[tuple[str, int]]:
        """(day, version) of every finished merge: one small row a day, read once for each store object."""
        if self._finished is None:
            self._finished = []
            if path_exists(self.spark, self.merges_path):
                rows = self.spark.read.schema(MERGES_SCHEMA).parquet(self.merges_path).collect()
                self._finished = [tuple(r) for r in rows]
        return self._finished

    def merged_days(self) -> list[str]:
        return sorted({day for day, _ in self._merges()})

    def merge_day(self, day_rows: DataFrame, day: str) -> None:
        """Merge one landed day (the raw rows whose pt is day).

        A day may be merged again, also with rows added; rows once merged are
        not taken back.
        """
        merges = self._merges()
        version = max((v for _, v in merges), default=0) + 1
        cols = [f.name for f in schemas.SUBMISSIONS.fields]
        day_rows.select(*cols).write.mode("overwrite").parquet(f"{self.log_path}/landed={day}")
        log = (self.spark.read.schema(_with_field(schemas.SUBMISSIONS, "landed", T.StringType()))
               .parquet(self.log_path)
               .where(F.col("landed").isin(sorted({day, *(d for d, _ in merges)}))))
        life = collapse_attempts(_attempts_of_day(log, day), F.col("src")) \
            .withColumn("fst_channel", channel_of("fst_channel"))
        life.select(*LIFECYCLE_COLUMNS).write.mode("overwrite") \
            .parquet(f"{self.lifecycle_path}/version={version}")
        self.spark.range(1).coalesce(1).select(F.lit(day).alias("pt"), F.lit(version).alias("version")) \
            .write.mode("append").parquet(self.merges_path)
        merges.append((day, version))

    def merge_days(self, submissions: DataFrame, days: list[str]) -> None:
        """Merge the given days in ascending order, skipping days already merged."""
        done = set(self.merged_days())
        for day in sorted(days):
            if day not in done:
                self.merge_day(submissions.where(F.col("pt") == day), day)

    def lifecycle(self) -> DataFrame:
        """Each product's rows of the latest merge that held it, without excluded shops."""
        versions = [v for _, v in self._merges()]
        if not versions:
            return self.spark.createDataFrame([], schemas.LIFECYCLE)
        stored = (self.spark.read.schema(_with_field(schemas.LIFECYCLE, "version", T.IntegerType()))
                  .parquet(self.lifecycle_path).where(F.col("version") <= max(versions)))
        latest = F.max("version").over(Window.partitionBy("goods_id"))
        rows = stored.withColumn("_latest", latest).where(F.col("version") == F.col("_latest"))
        return exclude_keys(rows.select(*LIFECYCLE_COLUMNS),
                            excluded_shops(self.mall_flags, self.params.run_date), ["mall_id"])


def _attempts_of_day(log: DataFrame, day: str) -> DataFrame:
    """The ranked attempts, of all days in log, of the products that have a row landed on day.

    Ranking sorts each product's rows together, which also shows whether one of
    them landed on day.  So the filter before it may let other products through,
    and only rows that pass the filter are shuffled.
    """
    landed_on_day = F.col("landed") == day
    product = Window.partitionBy("goods_id").orderBy(*attempt_order()) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = _possible_rows(log, log.where(landed_on_day).select("goods_id")).where(F.col("goods_id").isNotNull())
    return rank_attempts(rows.withColumn("_touched", F.max(landed_on_day).over(product))) \
        .where("_touched").drop("_touched", "landed")


def _possible_rows(log: DataFrame, products: DataFrame) -> DataFrame:
    """log without most rows of products other than the given ones, found without a shuffle of the log.

    Each given product sets one of FILTER_BITS bits.  A row whose bit is not set
    belongs to none of them; the few others that share a bit are left to the caller.
    """
    place = F.pmod(F.xxhash64("goods_id"), F.lit(FILTER_BITS))
    marked = products.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS int)))").alias("_bits"))
    return log.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")) \
        .join(F.broadcast(marked), "_word").where(F.getbit("_bits", F.col("_place") % 64) == 1) \
        .drop("_place", "_word", "_bits")


def _with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, kind)])
