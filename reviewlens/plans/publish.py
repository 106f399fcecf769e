"""Publishing the reports of a run date as day-partitioned ORC tables.

The inputs are tables of a catalog.  The sequenced log is staged once, all six
reports are built from it, and each goes to a table of its own, where it
replaces the partition of its run date and no other.  Labels are translated on
the way out, so the readers of the tables see the names they know.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.params import MERCHANT_APP, NEW, OLD, OPEN_PLATFORM, PC, TOTAL, RunParams
from reviewlens.plans.report_run import ReportRun
from reviewlens.sources.tables import Inputs, unique_name

# Reports made of figures, and those that list products.
FIGURE_REPORTS = ["review_funnel_report", "resubmission_report", "category_gap_report", "relisting_report"]
SAMPLE_REPORTS = ["abandoned_sample_report", "followup_trail_report"]
LABEL_COLUMNS = ["merchant_type", "channel"]


@dataclass(frozen=True)
class Labels:
    """How channels, merchant types and subtotals are called in published tables."""

    pc: str = "PC"
    open_platform: str = "开放平台"
    merchant_app: str = "商家APP"
    new: str = "新商家"
    old: str = "老商家"
    total: str = "TOTAL"

    def apply(self, report: DataFrame) -> DataFrame:
        names = dict(zip([PC, OPEN_PLATFORM, MERCHANT_APP, NEW, OLD, TOTAL], asdict(self).values()))
        return report.replace(names, subset=[c for c in LABEL_COLUMNS if c in report.columns])


def publish(report: DataFrame, table: str, run_date: str) -> None:
    """Store a report as the run date's partition of an ORC table, which is made if missing."""
    spark, view = report.sparkSession, unique_name("report")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in report.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, pt STRING) USING orc PARTITIONED BY (pt)")
    report.createOrReplaceTempView(view)
    try:
        # Naming the partition also empties it where a report has no rows left.
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (pt = '{run_date}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def publish_run(spark: SparkSession, inputs: Inputs, database: str, params: RunParams = RunParams(),
                labels: Labels = Labels()) -> None:
    """Stage the log, publish all six reports to tables of `database`, drop the staged table."""
    with ReportRun(spark, inputs, params) as run:
        reports = run.reports()
        for name in FIGURE_REPORTS + SAMPLE_REPORTS:
            publish(labels.apply(reports[name]), f"{database}.{name}", params.run_date)


def published_figures(spark: SparkSession, database: str, run_date: str, labels: Labels = Labels()) -> DataFrame:
    """(report, merchant_type, channel, measure, value): every figure published for a run date."""
    def figures(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}").where(F.col("pt") == run_date).drop("pt")
        if "merchant_type" not in table.columns:
            table = table.withColumn("merchant_type", F.lit(labels.total))
        measures = [c for c in table.columns if c not in LABEL_COLUMNS]
        values = table.select(*LABEL_COLUMNS, *[F.col(c).cast("double").alias(c) for c in measures])
        return values.unpivot(LABEL_COLUMNS, measures, "measure", "value").select(F.lit(name).alias("report"), "*")

    return reduce(DataFrame.unionByName, map(figures, FIGURE_REPORTS))
