"""A Parquet table kept current by key, for streaming aggregates in update mode.

Each micro-batch carries the new values of the keys it changed and is appended
as a version named by its batch id; reading takes each key's latest version.
A batch thus writes only what changed.  Replaying a batch after a failure
writes the same version again, so foreachBatch's at-least-once delivery still
gives each key exactly one row.

Every `fold_every` batches a version holds the whole table, and reading starts
from the latest of these, so the number of files read stays bounded however
long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import path_exists


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], fold_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fold_every = fold_every

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch; each key stands in it at most once."""
        if batch_id and batch_id % self.fold_every == 0 and self.exists():
            changes = self._latest(
                self._versions(batch_id).unionByName(changes.withColumn("version", F.lit(batch_id))))
        changes.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._latest(self._versions())

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _versions(self, before: int | None = None) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("version") < before)
        whole = rows.where(F.col("version") % self.fold_every == 0).agg(F.max("version")).first()[0]
        return rows if whole is None else rows.where(F.col("version") >= whole)

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.col("version").desc())
        return rows.withColumn("_age", F.row_number().over(newest_first)) \
            .where(F.col("_age") == 1).drop("_age", "version")
