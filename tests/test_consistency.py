"""Reconciled funnel runs, uneven review decisions and unanswered rejections."""

import os
from collections import defaultdict

import pytest

from reviewlens import jobs, schemas
from reviewlens.functions.text import normalize_text
from reviewlens.params import RunParams
from reviewlens.streaming import jobs as streams
from reviewlens.streaming.sinks import KeyedTable

from tests.fixtures import inputs, submissions_rows, ts

COUNTS = ["goods_cnt", "first_rejected_cnt", "recovered_cnt", "failed_cnt"]


@pytest.mark.parametrize("run,date", [("before", "2022-01-19"), ("after", "2022-01-20")])
def test_reconciled_cells_add_up_to_each_run(spark, sf0001, run, date):
    cells = defaultdict(lambda: [0] * 5)
    for r in jobs.funnel_run_reconciliation(spark, sf0001).collect():
        if r[f"merchant_type_{run}"] != "ABSENT":
            cell = cells[r[f"merchant_type_{run}"], r.channel]
            for i, n in enumerate([*(r[c] for c in COUNTS), r.goods_cnt if r[f"sold_{run}"] else 0]):
                cell[i] += n
        else:
            assert not r[f"sold_{run}"]
    report = jobs.review_funnel_report(spark, sf0001, RunParams(run_date=date)).collect()
    assert dict(cells) == {(r.merchant_type, r.channel): [*(r[c] for c in COUNTS), r.sold_cnt]
                           for r in report if "TOTAL" not in (r.merchant_type, r.channel)}


def test_reconciliation_of_shops_that_a_run_excludes(spark):
    rows = {tuple(r[:5]): tuple(r[5:]) for r in jobs.funnel_run_reconciliation(spark, inputs(spark)).collect()}
    # Shop 1 comes back and is new by then, shop 3 leaves.
    assert rows["PC", "ABSENT", False, "NEW", True] == (2, 1, 1, 0)
    assert rows["PC", "ABSENT", False, "NEW", False] == (2, 1, 0, 1)
    assert rows["PC", "OLD", False, "ABSENT", False] == (1, 1, 0, 1)


def test_uneven_decisions_equal_plain_counting(spark, sf0001):
    groups = defaultdict(lambda: (set(), [0, 0]))
    for r in jobs.product_lifecycle(spark, sf0001).collect():
        title = normalize_text(r.fst_goods_name)
        if r.fst_channel != "OTHER" and r.fst_is_shop == 0 and r.fst_check_status in (2, 3) and r.fst_cate_id is not None and title:
            shops, counts = groups[r.fst_cate_id, title]
            shops.update({r.mall_id} - {None})
            counts[r.fst_check_status - 2] += 1
    want = {(*key, len(shops), *counts) for key, (shops, counts) in groups.items() if all(counts)}
    got = [tuple(r) for r in jobs.inconsistent_review_decisions(spark, sf0001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_case_width_and_spaces_do_not_make_another_listing(spark):
    log = [(1, 1, 1, "Blue  Cup", 10, 0, 2, 0, "11-01 08:00", "11-01 08:10"),
           (2, 2, 2, " \uff22lue cup", 10, 1, 3, 0, "11-01 08:00", "11-01 08:10"),
           (3, 2, 3, "blue cup", 11, 1, 3, 0, "11-01 08:00", "11-01 08:10"),
           (4, 2, 4, " ", 10, 1, 3, 0, "11-01 08:00", "11-01 08:10"),
           (5, 2, 5, "", 10, 1, 2, 0, "11-01 08:00", "11-01 08:10")]
    assert [tuple(r) for r in jobs.inconsistent_review_decisions(spark, inputs(spark, log)).collect()] == [(10, "blue cup", 2, 1, 1)]


def test_unanswered_rejections_are_due_withdrawn_and_resumed(spark, scratch):
    landed, out, checkpoint = (os.path.join(scratch, n) for n in ("log", "out", "checkpoint"))

    def land(*attempts):
        """(id, product, status, submitted, checked)"""
        log = [(i, 1, g, "cup", 10, 0, status, 0, sub, chk) for i, g, status, sub, chk in attempts]
        spark.createDataFrame(submissions_rows(log), schemas.SUBMISSIONS).coalesce(1).write.mode("append").parquet(landed)
        streams.run_available(streams.start_unanswered_rejections(streams.landed_log(spark, landed), out, checkpoint))

    def report(today=None):
        table = KeyedTable(spark, out, streams.REJECTION_KEY).read()
        return sorted(r.submission_id for r in streams.unanswered_rejections(table, today).collect())

    land((1, 1, 3, "11-01 08:00", "11-01 09:00"), (2, 2, 3, "11-01 08:00", "11-01 09:00"), (8, 3, 2, "11-03 23:59", "11-04 01:00"))
    assert report("2021-11-03") == [] and report("2021-11-04") == [1, 2]
    # An answer in the last minute lands late; another comes a minute too late; product 3 was answered before.
    land((3, 1, 2, "11-03 23:59", "11-04 01:00"), (4, 2, 2, "11-04 00:00", "11-04 01:00"), (7, 3, 3, "11-01 08:00", "11-01 09:00"))
    assert report("2021-11-04") == [2]
    # A copy changes nothing, and a submission in the second of the review is no answer.
    land((2, 2, 3, "11-01 08:00", "11-01 09:00"), (5, 4, 3, "11-05 08:00", "11-05 09:00"), (6, 4, 1, "11-05 09:00", None))
    assert report() == [2, 5] and report("2021-11-07") == [2]
    row = KeyedTable(spark, out, streams.REJECTION_KEY).read().where("submission_id = 5").first()
    assert (row.rejected_at, row.last_day) == (ts("11-05 09:00"), "2021-11-07")
