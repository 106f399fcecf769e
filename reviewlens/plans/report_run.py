"""One run of the reports over a single staged copy of the sequenced log.

The sequenced log and the lifecycles built from it are the expensive steps the
reports share (each a shuffle of the period's log).  A run stages them once as
dated tables under the shared checkpoint folder, builds every report from those
tables, writes each report out, and drops the staged tables after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.params import RunParams
from reviewlens.plans import followup, funnels, lifecycle, logs, relisting, reports
from reviewlens.sources.tables import Inputs, StagedTable, load_inputs


class ReportRun:
    """Stage, report, drop.  Use as a context manager:

        with ReportRun(spark, inputs, params) as run:
            run.write_all(out_dir)
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, params: RunParams = RunParams()):
        self.spark = spark
        self.inputs = inputs
        self.params = params
        self.staged = StagedTable(spark, "sequenced_submissions", params.run_tag)
        self.staged_lifecycle = StagedTable(spark, "staged_lifecycle", params.run_tag)
        self._seq: DataFrame | None = None
        self._life: DataFrame | None = None

    def __enter__(self) -> "ReportRun":
        seq = lifecycle.sequenced_submissions(self.inputs.submissions, self.inputs.mall_flags,
                                              self.params)
        self._seq = self.staged.stage(seq)
        return self

    def __exit__(self, *exc) -> None:
        self.staged.drop()
        self.staged_lifecycle.drop()

    @property
    def sequenced(self) -> DataFrame:
        assert self._seq is not None, "use ReportRun as a context manager"
        return self._seq

    def lifecycle(self) -> DataFrame:
        """One row per shop and product, computed and staged by the first call."""
        if self._life is None:
            self._life = self.staged_lifecycle.stage(lifecycle.product_lifecycle(self.sequenced))
        return self._life

    def reports(self) -> dict[str, DataFrame]:
        """Every report of the run, each built from the staged tables."""
        p, inp, seq = self.params, self.inputs, self.sequenced
        life = self.lifecycle()
        anchors = lifecycle.abandonment_anchors(life, p.cohort_day)
        return {
            "review_funnel_report": reports.review_funnel_report(life, inp.mall_profile,
                                                                 inp.goods_sales, p),
            "resubmission_report": reports.resubmission_report(life),
            "abandoned_sample_report": reports.abandoned_sample_report(life, p),
            "category_gap_report": reports.category_gap_report(life, inp.goods_catalog, p),
            "relisting_report": relisting.relisting_report(anchors, seq, p, relisting.AS_WRITTEN),
            "relisting_report_strict": relisting.relisting_report(anchors, seq, p,
                                                                  relisting.STRICT),
            "followup_trail_report": followup.followup_trail(anchors, seq, p),
            "daily_funnel": funnels.daily_funnel(life),
            "status_transition_counts": logs.status_transition_counts(seq),
        }

    def write_all(self, out_dir: str, fmt: str = "parquet") -> list[str]:
        """Write every report to out_dir/<name>; returns the names written."""
        written = []
        for name, df in self.reports().items():
            df.write.mode("overwrite").format(fmt).save(f"{out_dir.rstrip('/')}/{name}")
            written.append(name)
        return written


def run_reports(spark: SparkSession, data_dir: str, out_dir: str,
                params: RunParams = RunParams()) -> list[str]:
    """Stage the sequenced log and lifecycles once, write every report, drop the staged tables."""
    with ReportRun(spark, load_inputs(spark, data_dir), params) as run:
        return run.write_all(out_dir)
