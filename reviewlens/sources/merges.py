"""The list of finished merges of a store that grows day by day.

A store writes a merge's files first and adds its day here last.  What is not
listed does not count and is written again, so a stop loses one merge at most.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import path_exists


class Merges:
    """Days merged under `path`, in order of their versions 1, 2, ...; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.days: list[str] = []
        if path_exists(spark, path):
            rows = spark.read.schema("pt string, version int").parquet(path).collect()
            self.days = [r.pt for r in sorted(rows, key=lambda r: r.version)]

    def add(self, day: str) -> None:
        self.spark.range(1).coalesce(1).select(F.lit(day).alias("pt"), F.lit(len(self.days) + 1).alias("version")) \
            .write.mode("append").parquet(self.path)
        self.days.append(day)
