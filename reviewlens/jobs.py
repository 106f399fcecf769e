"""Ready-to-run jobs over a folder of inputs.

Each job takes a SparkSession and the folder holding the five inputs
(`submissions`, `mall_flags`, `mall_profile`, `goods_sales`,
`goods_catalog`, as `<name>.parquet` files or day-partitioned folders) and
returns a lazy DataFrame computed with the default RunParams.  Pass your
own RunParams to run another period.  In place of the folder, every job over
batch inputs also takes an `Inputs` object, such as `catalog_inputs` of a
database or `load_inputs` of ORC folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.params import RunParams, shift_day
from reviewlens.plans import (aftermath, consistency, followup, funnels, lifecycle, logs, matches, relisting,
                              reports, score_checks, scoring, snapshots)
from reviewlens.sources.tables import (ensure_checkpoint_dir, load_inputs, scan_partition_range,
                                       scratch_root, unique_name)

DEFAULT = RunParams()


def _lifecycle(spark: SparkSession, data_dir: str, params: RunParams):
    inp = load_inputs(spark, data_dir)
    return inp, lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, params)


def _sequenced(inp, params: RunParams) -> DataFrame:
    return lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, params)


def sequenced_submissions(spark: SparkSession, data_dir: str,
                          params: RunParams = DEFAULT) -> DataFrame:
    """The period's log ranked per product, channel decoded, excluded shops removed."""
    return _sequenced(load_inputs(spark, data_dir), params)


def product_lifecycle(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return _lifecycle(spark, data_dir, params)[1]


def abandonment_anchors(spark: SparkSession, data_dir: str,
                        params: RunParams = DEFAULT) -> DataFrame:
    _, life = _lifecycle(spark, data_dir, params)
    return lifecycle.abandonment_anchors(life, params.cohort_day)


def review_funnel_report(spark: SparkSession, data_dir: str,
                         params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, params)


def funnel_run_reconciliation(spark: SparkSession, data_dir: str,
                              params: RunParams = DEFAULT) -> DataFrame:
    """Why the review funnel of the run date differs from that of the day before."""
    inp = load_inputs(spark, data_dir)
    before = params.with_(run_date=shift_day(params.run_date, -1))
    return consistency.funnel_run_reconciliation(
        lifecycle.lifecycle_of_all_shops(inp.submissions, params), inp.mall_flags, inp.mall_profile,
        inp.goods_sales, before, params)


def inconsistent_review_decisions(spark: SparkSession, data_dir: str,
                                  params: RunParams = DEFAULT) -> DataFrame:
    """Listings with one title and category that were approved here and rejected there."""
    return consistency.inconsistent_review_decisions(_lifecycle(spark, data_dir, params)[1])


def resubmission_report(spark: SparkSession, data_dir: str,
                        params: RunParams = DEFAULT) -> DataFrame:
    return reports.resubmission_report(_lifecycle(spark, data_dir, params)[1])


def abandoned_sample_report(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    return reports.abandoned_sample_report(_lifecycle(spark, data_dir, params)[1], params)


def category_gap_report(spark: SparkSession, data_dir: str,
                        params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return reports.category_gap_report(life, inp.goods_catalog, params)


def _anchors_and_raw_log(spark: SparkSession, data_dir: str, params: RunParams):
    """Anchors and the period's log as it landed.

    A later listing counts by its shop, time, category and title alone, so the
    log needs no ranks, and anchors already leave out excluded shops.
    """
    inp, life = _lifecycle(spark, data_dir, params)
    log = scan_partition_range(inp.submissions, params.start_day, params.end_day)
    return inp, lifecycle.abandonment_anchors(life, params.cohort_day), log


def relisting_report(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return relisting.relisting_report(anchors, log, params, relisting.AS_WRITTEN)


def relisting_report_strict(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return relisting.relisting_report(anchors, log, params, relisting.STRICT)


def relisting_title_normalized(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return relisting.relisting_report(anchors, log, params, relisting.NORMALIZED)


def relisting_by_window_length(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return relisting.relisting_by_window_length(anchors, log, params)


def relisting_by_cohort_day(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    log = scan_partition_range(inp.submissions, params.start_day, params.end_day)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, params)
    return relisting.relisting_by_cohort_day(lifecycle.anchors_by_day(life, params), log, params)


def relisting_by_category_familiarity(spark: SparkSession, data_dir: str,
                                      params: RunParams = DEFAULT) -> DataFrame:
    inp, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return relisting.relisting_by_category_familiarity(anchors, log, inp.goods_catalog, params)


def followup_trail_report(spark: SparkSession, data_dir: str,
                          params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return followup.followup_trail(anchors, log, params)


def followup_trail_keep_unmatched(spark: SparkSession, data_dir: str,
                                  params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return followup.followup_trail(anchors, log, params, keep_unmatched=True)


def followup_trail_all_anchors(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    _, anchors, log = _anchors_and_raw_log(spark, data_dir, params)
    return followup.followup_trail(anchors, log, params, sampled=False)


def rejection_aftermath(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """What shops did after every first-time rejection of the period, per channel."""
    inp, life = _lifecycle(spark, data_dir, params)
    log = scan_partition_range(inp.submissions, params.start_day, params.end_day)
    return aftermath.rejection_aftermath(life, log, params)


def relisted_product_matches(spark: SparkSession, data_dir: str,
                             params: RunParams = DEFAULT) -> DataFrame:
    """The new product under which each abandoned rejection was most likely listed again."""
    return matches.relisted_product_matches(_lifecycle(spark, data_dir, params)[1], params)


def funnel_by_category(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return funnels.funnel_by_category(_lifecycle(spark, data_dir, params)[1])


def daily_funnel(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return funnels.daily_funnel(_lifecycle(spark, data_dir, params)[1])


def attempts_histogram(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return funnels.attempts_histogram(_lifecycle(spark, data_dir, params)[1])


def recovery_days_distribution(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    return funnels.recovery_days_distribution(_lifecycle(spark, data_dir, params)[1])


def resubmission_by_merchant_type(spark: SparkSession, data_dir: str,
                                  params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return funnels.resubmission_by_merchant_type(life, inp.mall_profile, params)


def shop_rejection_leaderboard(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    return funnels.shop_rejection_leaderboard(_lifecycle(spark, data_dir, params)[1])


def sales_by_review_path(spark: SparkSession, data_dir: str,
                         params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return funnels.sales_by_review_path(life, inp.goods_sales, params)


def shop_review_funnel(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return funnels.shop_review_funnel(life, inp.mall_profile, inp.goods_sales, params)


def category_familiarity_funnel(spark: SparkSession, data_dir: str,
                                params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return funnels.category_familiarity_funnel(life, inp.goods_catalog, params)


def category_gap_by_day(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    inp, life = _lifecycle(spark, data_dir, params)
    return funnels.category_gap_by_day(life, inp.goods_catalog, params)


def lifecycle_quality_report(spark: SparkSession, data_dir: str,
                             params: RunParams = DEFAULT) -> DataFrame:
    return funnels.lifecycle_quality_report(_lifecycle(spark, data_dir, params)[1])


def seeded_rejection_sample_by_category(spark: SparkSession, data_dir: str,
                                        params: RunParams = DEFAULT) -> DataFrame:
    return funnels.seeded_rejection_sample_by_category(_lifecycle(spark, data_dir, params)[1],
                                                       params)


def merchant_segments(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return funnels.merchant_segments(inp.submissions, inp.mall_profile, params)


def review_latency_by_channel(spark: SparkSession, data_dir: str,
                              params: RunParams = DEFAULT) -> DataFrame:
    return logs.review_latency_by_channel(load_inputs(spark, data_dir).submissions, params)


def pending_backlog_daily(spark: SparkSession, data_dir: str,
                          params: RunParams = DEFAULT) -> DataFrame:
    return logs.pending_backlog_daily(load_inputs(spark, data_dir).submissions, params)


def product_shop_transfers(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    return logs.product_shop_transfers(load_inputs(spark, data_dir).submissions)


def time_to_resubmit(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return logs.time_to_resubmit(_sequenced(load_inputs(spark, data_dir), params))


def status_transition_counts(spark: SparkSession, data_dir: str,
                             params: RunParams = DEFAULT) -> DataFrame:
    return logs.status_transition_counts(_sequenced(load_inputs(spark, data_dir), params))


def exclusion_impact(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return logs.exclusion_impact(inp.submissions, inp.mall_flags, params)


def shop_submission_totals(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    return logs.shop_submission_totals(load_inputs(spark, data_dir).submissions)


def late_arrival_report(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return logs.late_arrival_report(load_inputs(spark, data_dir).submissions)


def duplicate_delivery_report(spark: SparkSession, data_dir: str,
                              params: RunParams = DEFAULT) -> DataFrame:
    return logs.duplicate_delivery_report(load_inputs(spark, data_dir).submissions)


def shop_daily_submissions(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    return logs.shop_daily_submissions(load_inputs(spark, data_dir).submissions)


def hourly_submission_profile(spark: SparkSession, data_dir: str,
                              params: RunParams = DEFAULT) -> DataFrame:
    return logs.hourly_submission_profile(load_inputs(spark, data_dir).submissions, params)


def duplicate_listings_by_shop(spark: SparkSession, data_dir: str,
                               params: RunParams = DEFAULT) -> DataFrame:
    return logs.duplicate_listings_by_shop(_sequenced(load_inputs(spark, data_dir), params))


def resubmission_changes(spark: SparkSession, data_dir: str,
                         params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, params)
    return logs.resubmission_changes(_sequenced(inp, params), life)


def rejected_after_approval(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, params)
    return logs.rejected_after_approval(_sequenced(inp, params), life)


def catalog_on_sale_by_shop(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    return snapshots.catalog_on_sale_by_shop(load_inputs(spark, data_dir).goods_catalog)


def on_sale_despite_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on sale on a snapshot day although the last decision before it was a rejection."""
    inp = load_inputs(spark, data_dir)
    return snapshots.on_sale_despite_rejection(inp.submissions, inp.goods_catalog)


def snapshot_duplicate_report(spark: SparkSession, data_dir: str,
                              params: RunParams = DEFAULT) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return snapshots.snapshot_duplicate_report(inp.mall_flags, inp.mall_profile,
                                               inp.goods_sales, inp.goods_catalog)


def shop_flag_changes(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return snapshots.shop_flag_changes(load_inputs(spark, data_dir).mall_flags)


def stage_sequenced_submissions(spark: SparkSession, data_dir: str,
                                params: RunParams = DEFAULT) -> DataFrame:
    """Store the run's sequenced log under a name carrying the run date and read it back.

    Any leftover table of the same run date is replaced, so a rerun after a
    stop gives the same table.  The table lives under spark.checkpoint.dir;
    use plans.report_run.ReportRun to stage, report and drop in one go.
    """
    from reviewlens.sources.tables import StagedTable
    staged = StagedTable(spark, "sequenced_submissions", params.run_tag)
    return staged.stage(_sequenced(load_inputs(spark, data_dir), params))


def _job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one call's stored output under the shared checkpoint folder.

    The stores themselves resume from whatever folder they are given; a job
    run from here always starts from nothing, so its result never depends on
    an earlier call.
    """
    return f"{scratch_root(spark)}/reviewlens/{job}/{unique_name('run')}"


def ingest_submission_log(spark: SparkSession, data_dir: str,
                          params: RunParams = DEFAULT) -> DataFrame:
    """Load the raw log, write the clean day-partitioned table and the quarantine;
    return the clean table as written."""
    from reviewlens.sources import ingest
    from reviewlens.sources.tables import table_path
    base = _job_dir(spark, "ingest")
    return ingest.ingest_submission_log(spark, table_path(spark, data_dir, "submissions"),
                                        f"{base}/clean", f"{base}/quarantine")


def quarantine_submissions(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    """Rows the ingest sets aside, with the first rule each breaks."""
    from reviewlens.sources import ingest
    return ingest.quarantine_rows(load_inputs(spark, data_dir).submissions)


def lifecycle_daily_upsert(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    """Merge every period day, in order, into the stored lifecycle table and return it.

    Each day is merged into a fresh store; LifecycleStore resumes a stopped
    run when given the same folder again."""
    from reviewlens.plans.upsert import LifecycleStore
    inp = load_inputs(spark, data_dir)
    store = LifecycleStore(spark, _job_dir(spark, "lifecycle_upsert"), inp.mall_flags, params)
    store.merge_days(inp.submissions, params.period_days())
    return store.lifecycle()


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every snapshot day, in order, into a history of validity periods and return it.

    The history starts from nothing here; CatalogHistory goes on with a stored
    one when given the same folder again."""
    from reviewlens.plans.catalog_history import CatalogHistory
    store = CatalogHistory(spark, _job_dir(spark, "catalog_history"))
    store.merge_days(load_inputs(spark, data_dir).goods_catalog)
    return store.history()


def publish_report_run(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Publish the six reports of the run date as tables and return the figures read back from them.

    The inputs under data_dir are registered as tables of a new database, which
    also takes the reports.  Where they are tables already, call
    plans.publish.publish_run with catalog_inputs.
    """
    from reviewlens.plans import publish
    from reviewlens.sources.tables import catalog_inputs, register_tables
    database = unique_name("review_run")
    spark.sql(f"CREATE DATABASE {database}")
    register_tables(spark, data_dir, database)
    publish.publish_run(spark, catalog_inputs(spark, database), database, params)
    return publish.published_figures(spark, database, params.run_date)


def _shop_activity(spark: SparkSession, data_dir: str):
    from reviewlens.plans.activity import ShopActivity
    ensure_checkpoint_dir(spark)
    activity = ShopActivity(spark, _job_dir(spark, "shop_activity"))
    activity.add_days(load_inputs(spark, data_dir).submissions)
    return activity


def rolling_active_shops(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Exact number of shops active in the seven days up to each day of the period, per channel."""
    return _shop_activity(spark, data_dir).active_in_windows(params.start_day, params.end_day)


def returning_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of shops active in one week that came back in each later week."""
    return _shop_activity(spark, data_dir).returning_by_week()


def resubmission_survival(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """How the share of rejected products not yet submitted again falls with waiting time."""
    from reviewlens.plans import significance
    inp = load_inputs(spark, data_dir)
    return significance.resubmission_survival(_sequenced(inp, params), inp.mall_profile, params)


def rejection_rate_tests(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Leaf categories whose rejection rate differs significantly from comparable products."""
    from reviewlens.plans import significance
    inp, life = _lifecycle(spark, data_dir, params)
    return significance.rejection_rate_tests(life, inp.mall_profile, params)


def review_shift_days(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Days on which a leaf category's first-time rejection rate changed level."""
    from reviewlens.plans import shifts
    return shifts.review_shift_days(_lifecycle(spark, data_dir, params)[1])


def frequent_attempt_paths(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Frequent sequences of changes and outcomes after a first rejection, and how many end in approval."""
    from reviewlens.plans import paths
    return paths.frequent_attempt_paths(_sequenced(load_inputs(spark, data_dir), params))


def approx_distinct_shops_by_day(spark: SparkSession, data_dir: str,
                                 params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import approx
    return approx.approx_distinct_shops_by_day(load_inputs(spark, data_dir).submissions)


def approx_review_latency_quantiles(spark: SparkSession, data_dir: str,
                                    params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import approx
    return approx.approx_review_latency_quantiles(load_inputs(spark, data_dir).submissions)


def approx_top_titles(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import approx
    return approx.approx_top_titles(load_inputs(spark, data_dir).submissions, params)


def approx_distinct_titles_by_category(spark: SparkSession, data_dir: str,
                                       params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import approx
    return approx.approx_distinct_titles_by_category(load_inputs(spark, data_dir).submissions)


def shop_groups_by_product_transfer(spark: SparkSession, data_dir: str,
                                    params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import groups
    return groups.shop_groups_by_product_transfer(load_inputs(spark, data_dir).submissions)


def title_shop_clusters(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.plans import groups
    return groups.title_shop_clusters(_lifecycle(spark, data_dir, params)[1])


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run of a streaming job."""
    base = f"{scratch_root(spark)}/reviewlens/{job}/{unique_name('run')}"
    return f"{base}/out", f"{base}/checkpoint"


def _stream_to_end(spark: SparkSession, data_dir: str, job: str, start, schema: str,
                   keys: list[str] | None = None) -> DataFrame:
    """Run a stream over everything landed; the table it wrote, empty if it had nothing to write.

    `keys` are those of a table kept current by key; without them it is append-only.
    """
    from reviewlens.sources.tables import path_exists, table_path
    from reviewlens.streaming import jobs as sj
    from reviewlens.streaming.sinks import KeyedTable
    out, ckpt = _stream_dirs(spark, job)
    stream = sj.landed_log(spark, table_path(spark, data_dir, "submissions"))
    sj.run_available(start(stream, out, ckpt))
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, out):
        return empty
    rows = KeyedTable(spark, out, keys).read() if keys else spark.read.parquet(out)
    return rows.select(*empty.columns)


def stream_dedup_submissions(spark: SparkSession, data_dir: str,
                             params: RunParams = DEFAULT) -> DataFrame:
    """Run the dedup stream over everything landed; return the output table."""
    from reviewlens import schemas
    from reviewlens.streaming import jobs as sj
    return _stream_to_end(spark, data_dir, "stream_dedup", sj.start_dedup, schemas.SUBMISSIONS)


def stream_product_lifecycle(spark: SparkSession, data_dir: str,
                             params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.streaming import jobs as sj
    return _stream_to_end(spark, data_dir, "stream_lifecycle", sj.start_product_lifecycle,
                          "goods_id bigint, attempts bigint, fst_mall_id bigint, fst_check_status int, "
                          "fst_sbmt_time bigint, lst_mall_id bigint, lst_check_status int, "
                          "lst_checked_time bigint", sj.PRODUCT_KEY)


def stream_hourly_review_counts(spark: SparkSession, data_dir: str,
                                params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.streaming import jobs as sj
    return _stream_to_end(spark, data_dir, "stream_hourly", sj.start_hourly_review_counts,
                          "window_start string, channel string, status int, reviews bigint",
                          sj.HOURLY_KEY)


def stream_shop_rejection_alerts(spark: SparkSession, data_dir: str,
                                 params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.streaming import jobs as sj
    return _stream_to_end(spark, data_dir, "stream_alerts", sj.start_shop_rejection_alerts,
                          "mall_id bigint, day string, rejected bigint", sj.ALERT_KEY)


def stream_pending_backlog(spark: SparkSession, data_dir: str,
                           params: RunParams = DEFAULT) -> DataFrame:
    from reviewlens.streaming import jobs as sj
    return _stream_to_end(spark, data_dir, "stream_backlog", sj.start_pending_backlog,
                          "channel string, open_cnt bigint, oldest_sbmt_time bigint", sj.BACKLOG_KEY)


def stream_unanswered_rejections(spark: SparkSession, data_dir: str,
                                 params: RunParams = DEFAULT) -> DataFrame:
    """Rejections whose product was not submitted again within three days."""
    from reviewlens.streaming import jobs as sj
    rejections = _stream_to_end(
        spark, data_dir, "stream_unanswered", sj.start_unanswered_rejections,
        "submission_id bigint, mall_id bigint, goods_id bigint, rejected_at bigint, last_day string, "
        "answered boolean", sj.REJECTION_KEY)
    return sj.unanswered_rejections(rejections)


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested leaf category of each held-out submission, from its title alone."""
    inp = load_inputs(spark, data_dir)
    return scoring.category_from_title(inp.submissions, scoring.held_out_products())


def first_rejection_risk(spark: SparkSession, data_dir: str,
                         params: RunParams = DEFAULT) -> DataFrame:
    """Chance each eligible reviewed product is rejected at its first review."""
    _, life = _lifecycle(spark, data_dir, params)
    return scoring.first_rejection_risk(life, scoring.held_out_products())


def resubmission_propensity(spark: SparkSession, data_dir: str,
                            params: RunParams = DEFAULT) -> DataFrame:
    """Chance each first-time rejected product is submitted again."""
    _, life = _lifecycle(spark, data_dir, params)
    return scoring.resubmission_propensity(life, scoring.held_out_products())


def category_suggestion_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out submissions per filed and suggested category, to find categories that get mixed up."""
    inp = load_inputs(spark, data_dir)
    return score_checks.category_confusion(
        scoring.filed_and_suggested(inp.submissions, scoring.held_out_products()))


def risk_score_calibration(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT,
                           history: str | None = None) -> DataFrame:
    """Mean score against observed rate per decile of both risk scores, on held-out products.

    The run's rows join those of earlier run dates in the folder `history`;
    without one the run starts a history of its own.
    """
    _, life = _lifecycle(spark, data_dir, params)
    held_out = scoring.held_out_products()
    checks = [score_checks.score_deciles(outcomes(life, held_out).where(held_out))
              .withColumn("score_name", F.lit(name)).withColumn("run_date", F.lit(params.run_date))
              for name, outcomes in (("first_rejection_risk", scoring.first_rejection_outcomes),
                                     ("resubmission_propensity", scoring.resubmission_outcomes))]
    return score_checks.add_to_history(checks[0].unionByName(checks[1]),
                                       history or f"{scratch_root(spark)}/{unique_name('score_history')}")
