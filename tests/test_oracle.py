"""Each job against an independent DuckDB statement of the same report."""

import pytest

from reviewlens import jobs
from reviewlens.plans import duckdb_sql

from tests.compare import same_rows

CASES = {
    "sequenced_submissions": duckdb_sql.STAGE_SEQUENCED_SUBMISSIONS,
    "product_lifecycle": duckdb_sql.PRODUCT_LIFECYCLE,
    "abandonment_anchors": duckdb_sql.ABANDONMENT_ANCHORS,
    "review_funnel_report": duckdb_sql.REVIEW_FUNNEL_REPORT,
    "resubmission_report": duckdb_sql.RESUBMISSION_REPORT,
    "abandoned_sample_report": duckdb_sql.ABANDONED_SAMPLE_REPORT,
    "category_gap_report": duckdb_sql.CATEGORY_GAP_REPORT,
    "relisting_report": duckdb_sql.RELISTING_REPORT,
    "relisting_report_strict": duckdb_sql.RELISTING_REPORT_STRICT,
    "relisting_by_window_length": duckdb_sql.RELISTING_BY_WINDOW_LENGTH,
    "relisting_by_cohort_day": duckdb_sql.RELISTING_BY_COHORT_DAY,
    "relisting_by_category_familiarity": duckdb_sql.RELISTING_BY_CATEGORY_FAMILIARITY,
    "followup_trail_report": duckdb_sql.FOLLOWUP_TRAIL_REPORT,
    "followup_trail_keep_unmatched": duckdb_sql.FOLLOWUP_TRAIL_KEEP_UNMATCHED,
    "followup_trail_all_anchors": duckdb_sql.FOLLOWUP_TRAIL_ALL_ANCHORS,
    "funnel_by_category": duckdb_sql.FUNNEL_BY_CATEGORY,
    "daily_funnel": duckdb_sql.DAILY_FUNNEL,
    "attempts_histogram": duckdb_sql.ATTEMPTS_HISTOGRAM,
    "recovery_days_distribution": duckdb_sql.RECOVERY_DAYS_DISTRIBUTION,
    "resubmission_by_merchant_type": duckdb_sql.RESUBMISSION_BY_MERCHANT_TYPE,
    "shop_rejection_leaderboard": duckdb_sql.SHOP_REJECTION_LEADERBOARD,
    "sales_by_review_path": duckdb_sql.SALES_BY_REVIEW_PATH,
    "shop_review_funnel": duckdb_sql.SHOP_REVIEW_FUNNEL,
    "category_familiarity_funnel": duckdb_sql.CATEGORY_FAMILIARITY_FUNNEL,
    "category_gap_by_day": duckdb_sql.CATEGORY_GAP_BY_DAY,
    "lifecycle_quality_report": duckdb_sql.LIFECYCLE_QUALITY_REPORT,
    "seeded_rejection_sample_by_category": duckdb_sql.SEEDED_REJECTION_SAMPLE_BY_CATEGORY,
    "merchant_segments": duckdb_sql.MERCHANT_SEGMENTS,
    "review_latency_by_channel": duckdb_sql.REVIEW_LATENCY_BY_CHANNEL,
    "pending_backlog_daily": duckdb_sql.PENDING_BACKLOG_DAILY,
    "product_shop_transfers": duckdb_sql.PRODUCT_SHOP_TRANSFERS,
    "time_to_resubmit": duckdb_sql.TIME_TO_RESUBMIT,
    "status_transition_counts": duckdb_sql.STATUS_TRANSITION_COUNTS,
    "exclusion_impact": duckdb_sql.EXCLUSION_IMPACT,
    "shop_submission_totals": duckdb_sql.SHOP_SUBMISSION_TOTALS,
    "late_arrival_report": duckdb_sql.LATE_ARRIVAL_REPORT,
    "duplicate_delivery_report": duckdb_sql.DUPLICATE_DELIVERY_REPORT,
    "shop_daily_submissions": duckdb_sql.SHOP_DAILY_SUBMISSIONS,
    "hourly_submission_profile": duckdb_sql.HOURLY_SUBMISSION_PROFILE,
    "duplicate_listings_by_shop": duckdb_sql.DUPLICATE_LISTINGS_BY_SHOP,
    "resubmission_changes": duckdb_sql.RESUBMISSION_CHANGES,
    "rejected_after_approval": duckdb_sql.REJECTED_AFTER_APPROVAL,
    "catalog_on_sale_by_shop": duckdb_sql.CATALOG_ON_SALE_BY_SHOP,
    "on_sale_despite_rejection": duckdb_sql.ON_SALE_DESPITE_REJECTION,
    "snapshot_duplicate_report": duckdb_sql.SNAPSHOT_DUPLICATE_REPORT,
    "shop_flag_changes": duckdb_sql.SHOP_FLAG_CHANGES,
    "quarantine_submissions": duckdb_sql.QUARANTINE_SUBMISSIONS,
    "ingest_submission_log": duckdb_sql.INGEST_SUBMISSION_LOG,
    "lifecycle_daily_upsert": duckdb_sql.LIFECYCLE_DAILY_UPSERT,
    "rejection_aftermath": duckdb_sql.REJECTION_AFTERMATH,
    "catalog_history": duckdb_sql.CATALOG_HISTORY,
    "stream_dedup_submissions": duckdb_sql.STREAM_DEDUP_SUBMISSIONS,
    "stream_product_lifecycle": duckdb_sql.STREAM_PRODUCT_LIFECYCLE,
    "stream_hourly_review_counts": duckdb_sql.STREAM_HOURLY_REVIEW_COUNTS,
    "stream_shop_rejection_alerts": duckdb_sql.STREAM_SHOP_REJECTION_ALERTS,
    "stream_pending_backlog": duckdb_sql.STREAM_PENDING_BACKLOG,
    "stream_unanswered_rejections": duckdb_sql.STREAM_UNANSWERED_REJECTIONS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    import os
    data_dir = os.path.join(data_root, folder)
    same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])
