"""Physical plans: pruning, pushdown, shuffles and the absence of slow operators."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens import RunParams, jobs, schemas
from reviewlens.plans import lifecycle
from reviewlens.sources.tables import read_table
from tests import fixtures

P = RunParams()

REPORTS = ["review_funnel_report", "resubmission_report", "abandoned_sample_report",
           "category_gap_report", "relisting_report", "relisting_report_strict",
           "relisting_by_window_length", "relisting_by_cohort_day", "followup_trail_report",
           "followup_trail_all_anchors", "funnel_by_category", "shop_review_funnel",
           "shop_submission_totals", "pending_backlog_daily", "review_latency_by_channel",
           "shop_flag_changes", "snapshot_duplicate_report", "approx_top_titles"]


def plan(df, mode="simple"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_row_udf(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in text, (name, bad)


def test_title_normalisation_is_arrow_batched(spark, sf0001):
    text = plan(jobs.relisting_title_normalized(spark, sf0001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_period_filter_reaches_the_scan(spark, sf0001):
    text = plan(jobs.sequenced_submissions(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "submission_id" in line]
    assert scan and "GreaterThanOrEqual(pt,2021-11-01)" in scan[0] \
        and "LessThanOrEqual(pt,2021-12-01)" in scan[0]


def test_day_partitions_are_pruned(spark, sf0001):
    root = tempfile.mkdtemp(prefix="partitioned-")
    path = os.path.join(root, "submissions")
    read_table(spark, os.path.join(sf0001, "submissions.parquet"), schemas.SUBMISSIONS) \
        .write.partitionBy("pt").parquet(path)
    log = read_table(spark, path, schemas.SUBMISSIONS)
    assert dict(log.dtypes)["pt"] == "string"
    flags = read_table(spark, os.path.join(sf0001, "mall_flags.parquet"), schemas.MALL_FLAGS)
    text = plan(lifecycle.sequenced_submissions(log, flags, P))
    assert "PartitionFilters: [isnotnull(pt" in text and "2021-11-01" in text


def test_funnel_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.review_funnel_report(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "submission_id" in line]
    assert scan and "goods_name" not in scan[0] and "cate_id" not in scan[0]


def test_lifecycle_shuffles_the_log_once(spark, sf0001):
    text = plan(jobs.product_lifecycle(spark, sf0001))
    assert text.count("Exchange hashpartitioning(goods_id") == 1


@pytest.mark.parametrize("name", ["abandoned_sample_report", "followup_trail_report",
                                  "seeded_rejection_sample_by_category"])
def test_per_group_limit_before_shuffle(spark, sf0001, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, sf0001))


def test_sampled_anchors_are_broadcast(spark, sf0001):
    text = plan(jobs.followup_trail_report(spark, sf0001))
    assert "BroadcastHashJoin" in text and "BuildRight" in text


def test_relisting_pre_aggregates_candidates(spark, sf0001):
    text = plan(jobs.relisting_report_strict(spark, sf0001))
    # Candidates reach the joins as one row per (shop, key, day) with the latest time.
    assert "max(sbmt_time" in text
    assert text.count("SortMergeJoin") + text.count("BroadcastHashJoin") + \
        text.count("ShuffledHashJoin") >= 2


def test_sample_order_is_independent_of_partitioning(spark, sf0001):
    a = jobs.abandoned_sample_report(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.abandoned_sample_report(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_shop_totals_split_the_heavy_shop(spark, sf0001):
    import re
    text = plan(jobs.shop_submission_totals(spark, sf0001))
    # The log is shuffled by (shop, product); only per-product partial rows are shuffled by shop.
    assert re.search(r"Exchange hashpartitioning\(mall_id#\d+L, goods_id#\d+L, \d+\), REPARTITION", text)


def test_snapshot_rows_are_dealt_out_before_they_are_grouped(spark, sf0001):
    """Grouping whole files before the shuffle would hold nearly every key of a file in memory."""
    above_scans = plan(jobs.snapshot_duplicate_report(spark, sf0001)).split("FileScan")[:-1]
    assert len(above_scans) == 4
    assert all(text.rindex("Exchange") > text.rindex("Aggregate") for text in above_scans)


def test_a_merge_filters_the_log_without_shuffling_it(spark):
    from reviewlens.plans.upsert import _possible_rows
    log = spark.range(200_000).selectExpr("id % 50000 AS goods_id", "id AS submission_id")
    rows = _possible_rows(log, spark.range(100).withColumnRenamed("id", "goods_id"))
    text = plan(rows)
    assert "BroadcastHashJoin" in text and text.count("Exchange hashpartitioning") == 1  # that of the filter's words
    assert rows.where("goods_id < 100").count() == 400 and rows.count() < 440 and rows.columns == log.columns


def test_a_merge_shuffles_only_rows_that_pass_the_filter(spark):
    from reviewlens.plans.upsert import _attempts_of_day
    log = spark.createDataFrame(fixtures.submissions_rows(), schemas.SUBMISSIONS).withColumn("landed", F.col("pt"))
    text = plan(_attempts_of_day(log, "2021-11-02"))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning(goods_id" in line]
    assert len(shuffles) == 1 and text.index(shuffles[0]) < text.index("BroadcastHashJoin")


def test_a_report_run_builds_lifecycles_once(spark):
    from reviewlens.plans.report_run import ReportRun
    from reviewlens.sources.tables import path_exists
    with ReportRun(spark, fixtures.inputs(spark), P) as run:
        reports, stored = run.reports(), run.staged_lifecycle.path
        for name in ["review_funnel_report", "resubmission_report", "abandoned_sample_report", "category_gap_report"]:
            text = plan(reports[name])
            assert run.staged_lifecycle.table_name in text and run.staged.table_name not in text, name
        assert path_exists(spark, stored)
    assert not path_exists(spark, stored)


def test_listings_in_common_are_grouped_by_plain_columns(spark):
    from reviewlens.plans.aftermath import latest_two_products
    # id, mall, goods, name, cate, src, status, is_shop, created, submitted, checked, pt; made up for the test
    log = [(1, 1, 10, "cup", None, 0, 3, 0, 100, 100, 110, "1970-01-01"), (1, 1, 10, "cup", None, 0, 3, 0, 100, 100, 110, "1970-01-01"),
           (2, 1, 11, None, 5, 0, 2, 0, 200, 200, 210, "1970-01-01"), (3, 1, 12, "cup", 5, 0, 2, 0, 200, 200, 210, "1970-01-01"),
           (4, None, 13, "cup", 5, 0, 2, 0, 300, 300, 310, "1970-01-01"), (5, 1, 14, "cup", 5, 0, 2, 0, None, None, None, "1970-01-01")]
    two = latest_two_products(spark.createDataFrame(log, schemas.SUBMISSIONS))
    keys = ["mall_id", "day", "kind", "value"]
    assert not any("struct" in kind for name, kind in two.dtypes if name in keys) and two.columns[:4] == keys
    got = {(r.kind, r.value): (tuple(r.latest), r.other and tuple(r.other)) for r in two.collect()}
    assert got == {(0, "cup"): ((200, 12), (100, 10)), (1, "5"): ((200, 11), (200, 12)), (2, ""): ((200, 11), (200, 12))}
