"""Edge cases the generated tables do not reliably cover."""

import pytest
from pyspark.sql import functions as F

from reviewlens import RunParams, schemas
from reviewlens.functions.expressions import epoch_day, epoch_text
from reviewlens.functions.text import normalize_text
from reviewlens.operators.windows import stratified_sample
from reviewlens.plans import followup, lifecycle, reports

from tests.fixtures import inputs, ts

P = RunParams()


def lifecycle_of(spark, log):
    inp = inputs(spark, log)
    return lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)


def attempt(i, mall, goods, name, status, when, cate=70, src=0, is_shop=0, checked=None):
    return (i, mall, goods, name, cate, src, status, is_shop, when, checked)


def test_long_history_keeps_last_title_and_count(spark):
    # Twelve attempts with different titles: rank 12 is the last, not rank 9.
    log = [attempt(i, 7, 701, f"t{i}", 3, f"11-{i + 1:02d} 08:00", checked=f"11-{i + 1:02d} 09:00")
           for i in range(1, 13)]
    life = lifecycle_of(spark, log).collect()
    assert len(life) == 1 and life[0].cnt == 12
    assert life[0].fst_goods_name == "t1"
    assert life[0].lst_checked_time == ts("11-13 09:00")


def test_null_first_title_and_text_titles_stay(spark):
    log = [attempt(1, 7, 701, None, 3, "11-02 08:00", checked="11-02 09:00"),
           attempt(2, 7, 701, "later", 2, "11-03 08:00", checked="11-03 09:00"),
           attempt(3, 7, 702, "007", 2, "11-02 08:00", checked="11-02 09:00")]
    life = {r.goods_id: r for r in lifecycle_of(spark, log).collect()}
    assert life[701].fst_goods_name is None
    assert life[702].fst_goods_name == "007"


def test_group_without_rejections_gives_null_rates(spark):
    log = [attempt(1, 7, 701, "a", 2, "11-02 08:00", checked="11-02 09:00")]
    inp = inputs(spark, log)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    out = reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P).collect()
    for r in out:
        assert r.second_approved_rate is None and r.recovered_rate is None
        assert r.failed_rate is None and r.avg_recovery_seconds is None


def test_equal_create_time_breaks_ties_by_submission_id(spark):
    log = [attempt(2, 7, 701, "second", 2, "11-02 08:00", checked="11-02 09:00"),
           attempt(1, 7, 701, "first", 3, "11-02 08:00", checked="11-02 09:00")]
    life = lifecycle_of(spark, log).collect()[0]
    assert life.fst_goods_name == "first" and life.lst_check_status == 2


def test_moved_product_counts_attempts_across_shops(spark):
    log = [attempt(1, 7, 701, "a", 3, "11-02 08:00", checked="11-02 09:00"),
           attempt(2, 8, 701, "a", 3, "11-03 08:00", checked="11-03 09:00")]
    life = {r.mall_id: r for r in lifecycle_of(spark, log).collect()}
    assert life[7].cnt == 1 and life[8].cnt == 2


def test_rejected_approved_rejected(spark):
    log = [attempt(1, 7, 701, "a", 3, "11-02 08:00", checked="11-02 09:00"),
           attempt(2, 7, 701, "a", 2, "11-03 08:00", checked="11-03 09:00"),
           attempt(3, 7, 701, "a", 3, "11-04 08:00", checked="11-04 09:00")]
    inp = inputs(spark, log)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    tot = [r for r in reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P)
           .collect() if r.merchant_type == "TOTAL" and r.channel == "TOTAL"][0]
    assert tot.second_approved_cnt == 1 and tot.failed_cnt == 1 and tot.recovered_cnt == 0


@pytest.mark.parametrize("last", [None, 4])
def test_last_status_null_or_undefined_is_neither(spark, last):
    log = [attempt(1, 7, 701, "a", 3, "11-02 08:00", checked="11-02 09:00"),
           attempt(2, 7, 701, "a", last, "11-03 08:00")]
    inp = inputs(spark, log)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    tot = [r for r in reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P)
           .collect() if r.merchant_type == "TOTAL" and r.channel == "TOTAL"][0]
    assert tot.failed_cnt == 0 and tot.recovered_cnt == 0 and tot.first_rejected_cnt == 1


def test_null_src_or_is_shop_not_eligible(spark):
    log = [attempt(1, 7, 701, "a", 3, "11-02 08:00", src=None),
           attempt(2, 7, 702, "a", 3, "11-02 08:00", is_shop=None)]
    assert reports.resubmission_report(lifecycle_of(spark, log)).count() == 0


def test_null_shop_survives_exclusion_and_gets_one_trail_row(spark):
    log = [attempt(1, None, 701, "a", 3, "11-01 08:00", checked="11-01 09:00")]
    inp = inputs(spark, log)
    seq = lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, P)
    assert seq.count() == 1
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    anchors = lifecycle.abandonment_anchors(life, P.cohort_day)
    trail = followup.followup_trail(anchors, seq, P).collect()
    assert len(trail) == 1 and trail[0].mall_id is None and trail[0].new_goods_id is None


def test_follow_up_in_the_review_second_is_not_counted(spark):
    log = [attempt(1, 7, 701, "a", 3, "11-01 08:00", checked="11-01 09:00"),
           attempt(2, 7, 702, "b", 2, "11-01 09:00", checked="11-01 10:00")]
    inp = inputs(spark, log)
    seq = lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, P)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    anchors = lifecycle.abandonment_anchors(life, P.cohort_day)
    assert followup.followup_trail(anchors, seq, P).count() == 0


def test_trail_deduplicates_before_keeping_ten(spark):
    log = [attempt(1, 7, 701, "a", 3, "11-01 08:00", checked="11-01 08:10")]
    # Twelve follow-ups, two of them identical in every output column.
    for i in range(12):
        log.append(attempt(100 + i, 7, 800 + i, "n", 2, f"11-02 {8 + i:02d}:00"))
    log.append(attempt(200, 7, 800, "n", 2, "11-02 08:00"))
    inp = inputs(spark, log)
    seq = lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, P)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    anchors = lifecycle.abandonment_anchors(life, P.cohort_day)
    trail = followup.followup_trail(anchors, seq, P).collect()
    assert [r.new_goods_id for r in trail] == list(range(800, 810))


@pytest.mark.parametrize("parts", [1, 7])
def test_stratified_sample_sizes_and_stability(spark, parts):
    rows = [("a", i) for i in range(249)] + [("b", i) for i in range(250)] + \
        [("c", i) for i in range(251)]
    df = spark.createDataFrame(rows, "s string, k long").repartition(parts)
    got = stratified_sample(df, ["s"], 250, 42, ["k"])
    counts = {r.s: r["count"] for r in got.groupBy("s").count().collect()}
    assert counts == {"a": 249, "b": 250, "c": 250}
    again = stratified_sample(df.repartition(3).orderBy(F.rand(1)), ["s"], 250, 42, ["k"])
    assert sorted(got.collect()) == sorted(again.collect())


def test_epoch_day_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        r = spark.range(1).select(epoch_day(F.lit(1635782400)).alias("d"),
                                  epoch_text(F.lit(1635782399)).alias("t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == "2021-11-01" and r.t == "2021-11-01 15:59:59"


def test_repeated_profile_and_sales_rows_change_nothing(spark):
    from tests.fixtures import LOG
    inp = inputs(spark, LOG)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    base = reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P).collect()
    doubled = reports.review_funnel_report(life, inp.mall_profile.unionAll(inp.mall_profile),
                                           inp.goods_sales.unionAll(inp.goods_sales), P).collect()
    assert sorted(base) == sorted(doubled)


def test_empty_log_gives_no_rows_with_schema(spark):
    inp = inputs(spark, [])
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    out = reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P)
    assert out.count() == 0 and "goods_cnt" in out.columns
    assert reports.resubmission_report(life).count() == 0


def test_title_normalisation():
    assert normalize_text("  Ｐｅｎ　  BLUE ") == "pen blue"
    assert normalize_text(None) is None


def test_sequenced_schema(spark):
    inp = inputs(spark)
    seq = lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, P)
    assert [(f.name, f.dataType) for f in seq.schema.fields] == \
        [(f.name, f.dataType) for f in schemas.SEQUENCED.fields]
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    assert [(f.name, f.dataType) for f in life.schema.fields] == \
        [(f.name, f.dataType) for f in schemas.LIFECYCLE.fields]
