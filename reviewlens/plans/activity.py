"""Which shops were active when, from small daily summaries instead of the log.

A landed day of the log is read once and leaves two summaries for each day that
its rows were submitted on, late rows included: per channel a bitmap of its
shops, for exact counts, and a theta sketch of all shops, whose size does not grow
with their number and which can be intersected.  Summaries of different landed
days are united on reading, so no day is ever read again.

A bitmap takes 4 KB for every 32,768 ids in a row, however few of them occur.  Shop
ids have wide gaps, so shops are numbered as they appear and bitmaps hold the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import channel_of, epoch_unix_day
from reviewlens.params import TOTAL, unix_day
from reviewlens.sources.tables import path_exists, write_partitioned

# 2**14 hashes: a standard error of 0.8%, in at most 128 KB a day.
SKETCH_SIZE = 14
BITMAPS = "landed string, day int, channel string, bucket bigint, shops binary"
SKETCHES = "landed string, day int, shops binary"
NUMBERS = "mall_id bigint, number bigint"
# Shops are numbered in so many series side by side, each with this much room.
SERIES, ROOM = 16, 1 << 40


def day_text(day: Column) -> Column:
    return F.date_from_unix_date(day).cast("string")


class ShopActivity:
    """Daily summaries of active shops under state_dir."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def add_days(self, log: DataFrame) -> None:
        """Summarise the landed days that `log` holds.  A day added again replaces its own summaries."""
        rows = log.where(F.col("mall_id").isNotNull() & F.col("sbmt_time").isNotNull()).select(
            F.col("pt").alias("landed"), epoch_unix_day("sbmt_time").alias("day"), channel_of("src").alias("channel"), "mall_id")
        # Rows are dealt out by bitmap while they are narrow, so each bitmap is built once and in one place.
        group = ["landed", "day", "channel", "bucket"]
        bitmaps = rows.distinct().join(self._numbered(rows.select("mall_id").distinct()), "mall_id") \
            .withColumn("bucket", F.bitmap_bucket_number("number")).repartition(*group).groupBy(*group) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("shops"))
        write_partitioned(bitmaps, f"{self.root}/bitmaps", partition_col="landed")
        sketches = rows.groupBy("landed", "day").agg(F.theta_sketch_agg("mall_id", SKETCH_SIZE).alias("shops"))
        write_partitioned(sketches, f"{self.root}/sketches", partition_col="landed")

    def _numbered(self, shops: DataFrame) -> DataFrame:
        """(mall_id, number) of all shops so far; those of `shops` that have no number get the next ones, for good."""
        path = f"{self.root}/numbers"
        known = self.spark.read.schema(NUMBERS).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], NUMBERS)
        last = known.groupBy(F.expr(f"number div {ROOM}").alias("series")).agg(F.max("number").alias("last"))
        place = F.row_number().over(Window.partitionBy("series").orderBy("mall_id"))
        shops.join(known, "mall_id", "left_anti").withColumn("series", F.pmod(F.xxhash64("mall_id"), F.lit(SERIES))) \
            .join(F.broadcast(last), "series", "left") \
            .select("mall_id", (F.coalesce("last", F.col("series") * ROOM) + place).alias("number")).write.mode("append").parquet(path)
        return self.spark.read.schema(NUMBERS).parquet(path)

    def active_in_windows(self, first_day: str, last_day: str, length: int = 7) -> DataFrame:
        """(day, channel, active_shops): the exact number of shops active in the `length` days up to each day."""
        first, last = unix_day(first_day), unix_day(last_day)
        stored = self.spark.read.schema(BITMAPS).parquet(f"{self.root}/bitmaps").where(F.col("day").between(first - length + 1, last))
        # Uniting days and channels first leaves one bitmap for each before they enter their windows.
        daily = stored.select("day", F.explode(F.array("channel", F.lit(TOTAL))).alias("channel"), "bucket", "shops") \
            .groupBy("day", "channel", "bucket").agg(F.bitmap_or_agg("shops").alias("shops"))
        ends = F.sequence(F.greatest("day", F.lit(first)), F.least(F.col("day") + length - 1, F.lit(last)))
        windows = daily.withColumn("end", F.explode(ends)).groupBy("end", "channel", "bucket").agg(F.bitmap_or_agg("shops").alias("shops"))
        return windows.groupBy("end", "channel").agg(F.sum(F.bitmap_count("shops")).alias("active_shops")) \
            .select(day_text(F.col("end")).alias("day"), "channel", "active_shops")

    def period_sketches(self, period: Column) -> DataFrame:
        """(period, shops): one sketch for each value of `period`, an expression over `day` (days since 1970); null is left out."""
        return self.spark.read.schema(SKETCHES).parquet(f"{self.root}/sketches").withColumn("period", period) \
            .where("period IS NOT NULL").groupBy("period").agg(F.theta_union_agg("shops", SKETCH_SIZE).alias("shops"))

    def returning_by_week(self) -> DataFrame:
        """For every two weeks with active shops, how many were active in the first and how many of them in the later one."""
        day = F.col("day")
        weeks = self.period_sketches(day - F.pmod(day + 3, F.lit(7))).checkpoint()
        last = weeks.agg(F.max("period")).first()[0]
        later = weeks.select(F.col("period").alias("later"), F.col("shops").alias("later_shops"))
        pairs = weeks.where(F.col("period") < F.lit(last)).withColumn("later", F.explode(F.sequence(F.col("period") + 7, F.lit(last), F.lit(7)))).join(later, "later")
        return pairs.select(day_text(F.col("period")).alias("first_week"), day_text(F.col("later")).alias("later_week"),
                            F.theta_sketch_estimate("shops").alias("active_shops"),
                            F.theta_sketch_estimate(F.theta_intersection("shops", "later_shops")).alias("returning_shops"))
