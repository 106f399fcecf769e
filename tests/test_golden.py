"""The reports on a hand-made log whose answers were worked out by hand."""

import pytest

from reviewlens import RunParams
from reviewlens.plans import followup, lifecycle, relisting, reports

from tests.fixtures import inputs

P = RunParams()


@pytest.fixture(scope="module")
def golden(spark):
    inp = inputs(spark)
    seq = lifecycle.sequenced_submissions(inp.submissions, inp.mall_flags, P)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    anchors = lifecycle.abandonment_anchors(life, P.cohort_day)
    return inp, seq, life, anchors


def rows(df, cols=None):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_review_funnel(golden):
    inp, _, life, _ = golden
    out = reports.review_funnel_report(life, inp.mall_profile, inp.goods_sales, P)
    cols = ["merchant_type", "channel", "goods_cnt", "sold_cnt", "first_rejected_cnt",
            "first_approved_cnt", "second_approved_cnt", "recovered_cnt", "failed_cnt",
            "avg_recovery_seconds", "avg_recovery_attempts"]
    assert rows(out, cols) == sorted([
        ("NEW", "PC", 6, 2, 3, 3, 1, 1, 2, 7200.0, 2.0),
        ("NEW", "TOTAL", 6, 2, 3, 3, 1, 1, 2, 7200.0, 2.0),
        ("OLD", "TOTAL", 7, 1, 4, 2, 0, 0, 4, None, None),
        ("OLD", "MERCHANT_APP", 3, 1, 1, 2, 0, 0, 1, None, None),
        ("OLD", "OPEN_PLATFORM", 3, 0, 2, 0, 0, 0, 2, None, None),
        ("OLD", "PC", 1, 0, 1, 0, 0, 0, 1, None, None),
        ("TOTAL", "TOTAL", 13, 3, 7, 5, 1, 1, 6, 7200.0, 2.0),
        ("TOTAL", "PC", 7, 2, 4, 3, 1, 1, 3, 7200.0, 2.0),
        ("TOTAL", "MERCHANT_APP", 3, 1, 1, 2, 0, 0, 1, None, None),
        ("TOTAL", "OPEN_PLATFORM", 3, 0, 2, 0, 0, 0, 2, None, None),
    ], key=lambda r: tuple(str(x) for x in r))
    rates = {(r.merchant_type, r.channel): r for r in out.collect()}
    assert rates[("OLD", "MERCHANT_APP")].second_approved_rate == 0.0
    assert rates[("TOTAL", "TOTAL")].first_rejected_rate == pytest.approx(7 / 13)


def test_resubmission(golden):
    _, _, life, _ = golden
    assert rows(reports.resubmission_report(life)) == [
        ("MERCHANT_APP", 1, 0), ("OPEN_PLATFORM", 2, 1), ("PC", 4, 1), ("TOTAL", 7, 2)]


def test_category_gap(golden):
    inp, _, life, _ = golden
    assert rows(reports.category_gap_report(life, inp.goods_catalog, P)) == [
        ("MERCHANT_APP", 1, 1), ("OPEN_PLATFORM", 2, 1), ("PC", 3, 2), ("TOTAL", 6, 4)]


@pytest.mark.parametrize("rule,expected", [
    (relisting.AS_WRITTEN, [("MERCHANT_APP", 1, 0, 0), ("OPEN_PLATFORM", 1, 1, 1),
                            ("PC", 2, 1, 1), ("TOTAL", 4, 2, 2)]),
    (relisting.STRICT, [("MERCHANT_APP", 1, 0, 1), ("OPEN_PLATFORM", 1, 1, 0),
                        ("PC", 2, 1, 1), ("TOTAL", 4, 2, 2)]),
])
def test_relisting(golden, rule, expected):
    _, seq, _, anchors = golden
    assert rows(relisting.relisting_report(anchors, seq, P, rule)) == expected


def test_abandoned_sample(golden):
    _, _, life, _ = golden
    assert rows(reports.abandoned_sample_report(life, P)) == [
        ("MERCHANT_APP", 4, 401, "pen"), ("OPEN_PLATFORM", 2, 201, "hat"),
        ("PC", 1, 103, "lid"), ("PC", 5, 501, "mug"), ("PC", 6, 603, "tin")]


TRAIL = [
    ("MERCHANT_APP", 4, 401, "pen", "2021-11-01 08:10:00", 402, "pen", "2021-11-02 08:00:00"),
    ("MERCHANT_APP", 4, 401, "pen", "2021-11-01 08:10:00", 403, "ink", "2021-11-04 00:00:00"),
    ("OPEN_PLATFORM", 2, 201, "hat", "2021-11-01 08:30:00", 202, "cap", "2021-11-03 23:59:00"),
    ("PC", 1, 103, "lid", "2021-11-01 12:10:00", 104, "lid", "2021-11-02 09:00:00"),
]


def test_followup_trail(golden):
    _, seq, _, anchors = golden
    assert rows(followup.followup_trail(anchors, seq, P)) == sorted(TRAIL)


def test_followup_trail_keep_unmatched(golden):
    _, seq, _, anchors = golden
    got = rows(followup.followup_trail(anchors, seq, P, keep_unmatched=True),
               None)
    extra = ("PC", 5, 501, "mug", "2021-11-01 08:10:00", None, None, None)
    assert sorted(got, key=str) == sorted(TRAIL + [extra], key=str)


def test_anchors(golden):
    _, _, _, anchors = golden
    assert rows(anchors, ["mall_id", "goods_id"]) == [(1, 103), (2, 201), (4, 401), (5, 501)]
