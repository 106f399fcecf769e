"""Loading raw day partitions of the review log.

Rows are validated, repeated deliveries dropped, invalid rows set aside with
the first rule they break, and the clean rows written partitioned by day.
Writes replace only the day partitions processed (dynamic partition
overwrite, committed atomically per job), so rerunning after a stop leaves
neither gaps nor copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions.expressions import real_day
from reviewlens.operators.windows import earliest_per_group
from reviewlens.sources.tables import path_exists, read_table, write_partitioned

SUBMISSION_COLUMNS = [f.name for f in schemas.SUBMISSIONS.fields]


def invalid_reason() -> Column:
    """The first validation rule a log row breaks, NULL for a valid row."""
    c, s, k = F.col("create_time"), F.col("sbmt_time"), F.col("checked_time")
    return (F.when(c.isNull(), "create_time_null")
             .when(s.isNull(), "sbmt_time_null")
             .when(s < c, "sbmt_before_create")
             .when(k.isNotNull() & (k < s), "checked_before_sbmt")
             .when(~real_day("pt"), "bad_pt"))


def one_per_submission(log: DataFrame) -> DataFrame:
    """One row per submission_id: the copy that landed first (copies are identical)."""
    return earliest_per_group(log, ["submission_id"], ["pt"]).select(*log.columns)


def clean_rows(log: DataFrame) -> DataFrame:
    """Valid rows, one per submission_id, every column unchanged."""
    return one_per_submission(log.where(invalid_reason().isNull()))


def quarantine_rows(log: DataFrame) -> DataFrame:
    """(submission_id, pt, reason) for each distinct invalid submission."""
    bad = log.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return one_per_submission(bad).select("submission_id", "pt", "reason")


def _replace_days(rows: DataFrame, path: str, days: list[str] | None) -> None:
    """Write the days' partitions; those left without rows are overwritten with none.

    Dynamic partition overwrite alone would keep the old rows of such days.
    """
    spark = rows.sparkSession
    emptied: list[str] = []
    if path_exists(spark, path):
        stored = spark.read.schema("pt string").parquet(path).select("pt").distinct()
        stored = stored.where(F.col("pt").isin(days)) if days else stored
        emptied = [r.pt for r in stored.join(rows.select("pt").distinct(), "pt", "left_anti").collect()]
    write_partitioned(rows, path)
    for day in emptied:
        rows.where(F.lit(False)).drop("pt").write.mode("overwrite").parquet(f"{path}/pt={day}")


def ingest_submission_log(spark: SparkSession, raw_path: str, clean_path: str,
                          quarantine_path: str, days: list[str] | None = None) -> DataFrame:
    """Load raw day partitions, write clean and quarantined rows, return the clean table.

    With `days`, only those partitions are read and replaced; a submission
    already present in any other clean partition is not written again.  A
    processed day that no longer has rows is emptied in the stored table.
    """
    raw = read_table(spark, raw_path, schemas.SUBMISSIONS)
    if days:
        raw = raw.where(F.col("pt").isin(days))
    clean = clean_rows(raw)
    if days and path_exists(spark, clean_path):
        elsewhere = read_table(spark, clean_path, schemas.SUBMISSIONS) \
            .where(~F.col("pt").isin(days)).select("submission_id")
        clean = clean.join(elsewhere, "submission_id", "left_anti").select(*SUBMISSION_COLUMNS)
    _replace_days(clean, clean_path, days)
    _replace_days(quarantine_rows(raw), quarantine_path, days)
    return read_table(spark, clean_path, schemas.SUBMISSIONS).select(*SUBMISSION_COLUMNS)
