"""The catalog as periods in which a product did not change.

Daily snapshots repeat nearly everything.  The history holds one row for each
stretch of snapshot days on which a product stood in the catalog unchanged, so any
day can be looked up and the snapshots need not be kept.

Merging a day compares its snapshot with the periods still open.  Those are
written anew each day, in one of two places in turn, so the last state stays
whole until the new one is complete; periods that ended are only appended.  A
merge therefore reads and writes about one snapshot, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.merges import Merges

STATE = ["mall_id", "cate_id", "is_avlb_buy"]
PERIOD = "goods_id bigint, mall_id bigint, cate_id bigint, is_avlb_buy int, valid_from string"
CLOSED = PERIOD + ", valid_to string"


class CatalogHistory:
    """Validity periods under state_dir, merged one snapshot day at a time."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.merges = Merges(spark, f"{self.root}/merges")

    def _open(self) -> DataFrame:
        """The periods that reach to the last merged day."""
        version = len(self.merges.days)
        if not version:
            return self.spark.createDataFrame([], PERIOD)
        return self.spark.read.schema(PERIOD).parquet(f"{self.root}/open/slot={version % 2}")

    def merge_day(self, snapshot: DataFrame, day: str) -> None:
        """Merge the catalog of one day (the rows whose pt is day).

        A merged day is left as it is.  Days come in ascending order: one before the
        last merged day is refused, since later periods are already built on its absence.
        """
        days = self.merges.days
        if day in days:
            return
        if days and day < days[-1]:
            raise ValueError(f"{day} lies before the last merged day {days[-1]}")
        version = len(days) + 1
        today = snapshot.select("goods_id", *STATE).dropDuplicates(["goods_id"])
        before = self._open()
        lasting = before.select("goods_id", F.struct(*STATE).alias("state"), "valid_from")
        goes_on = F.struct(*STATE).eqNullSafe(F.col("state"))
        today.join(lasting, "goods_id", "left") \
            .select("goods_id", *STATE, F.when(goes_on, F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from")) \
            .write.mode("overwrite").parquet(f"{self.root}/open/slot={version % 2}")
        if days:
            now = today.select("goods_id", F.struct(*STATE).alias("state"))
            before.join(now, "goods_id", "left").where(~F.coalesce(goes_on, F.lit(False)) | F.col("state").isNull()) \
                .select("goods_id", *STATE, "valid_from", F.lit(days[-1]).alias("valid_to")) \
                .write.mode("overwrite").parquet(f"{self.root}/closed/version={version}")
        self.merges.add(day)

    def merge_days(self, goods_catalog: DataFrame, days: list[str] | None = None) -> None:
        """Merge the given snapshot days, by default all that goods_catalog holds."""
        if days is None:
            days = [r.pt for r in goods_catalog.select("pt").distinct().collect()]
        for day in sorted(days):
            self.merge_day(goods_catalog.where(F.col("pt") == day), day)

    def history(self) -> DataFrame:
        """One row per product and period: its state, first day and last day."""
        days = self.merges.days
        lasting = self._open().withColumn("valid_to", F.lit(days[-1] if days else None).cast("string"))
        if len(days) < 2:
            return lasting
        closed = self.spark.read.schema(CLOSED + ", version int").parquet(f"{self.root}/closed") \
            .where(F.col("version") <= len(days)).drop("version")
        return closed.unionByName(lasting)

    def catalog_on(self, day: str) -> DataFrame:
        """The catalog of a snapshot day, each product once."""
        return self.history().where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))).select("goods_id", *STATE)
