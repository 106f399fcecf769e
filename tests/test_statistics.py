"""Shop activity, waiting times and rejection rates against plain Python over the same rows."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.params import day_range, unix_day
from reviewlens.plans.activity import ShopActivity
from reviewlens.sources.tables import load_inputs

CHANNELS = {0: "PC", 1: "OPEN_PLATFORM", 2: "MERCHANT_APP"}
DAY = 86400


def p_of(surplus, variance):
    return math.erfc(math.sqrt(surplus * surplus / variance / 2)) if variance > 0 else None


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def active(log):
    shops = defaultdict(set)
    for r in log.select("mall_id", "sbmt_time", "src").distinct().collect():
        if r.mall_id is not None and r.sbmt_time is not None:
            for channel in (CHANNELS.get(r.src, "OTHER"), "TOTAL"):
                shops[r.sbmt_time // DAY, channel].add(r.mall_id)
    return shops


def test_windows_are_exact(spark, data):
    shops = active(load_inputs(spark, data).submissions)
    want = {}
    for day in day_range("2021-11-01", "2021-12-01"):
        for channel in [*CHANNELS.values(), "OTHER", "TOTAL"]:
            seen = set().union(*(shops[unix_day(day) - back, channel] for back in range(7)))
            if seen:
                want[day, channel] = len(seen)
    assert {(r.day, r.channel): r.active_shops for r in jobs.rolling_active_shops(spark, data).collect()} == want


def test_returning_shops_are_within_the_error(spark, data):
    weeks = defaultdict(set)
    for (day, channel), shops in active(load_inputs(spark, data).submissions).items():
        if channel == "TOTAL":
            date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
            weeks[(date - dt.timedelta(days=date.weekday())).isoformat()] |= shops
    got = {(r.first_week, r.later_week): (r.active_shops, r.returning_shops) for r in jobs.returning_shops(spark, data).collect()}
    assert set(got) == {(a, b) for a in weeks for b in weeks if a < b and weeks[a] and weeks[b]}
    for (a, b), (one, back) in got.items():
        assert abs(one - len(weeks[a])) <= max(2, 0.05 * len(weeks[a]))
        assert abs(back - len(weeks[a] & weeks[b])) <= max(2, 0.05 * len(weeks[a] | weeks[b]))


def test_landed_days_are_added_one_by_one(spark, sf0001, scratch):
    log = load_inputs(spark, sf0001).submissions
    days = sorted(r.pt for r in log.select("pt").distinct().collect())[5:12]
    for day in [*days, days[2]]:
        ShopActivity(spark, f"{scratch}/daily").add_days(log.where(F.col("pt") == day))
    ShopActivity(spark, f"{scratch}/once").add_days(log.where(F.col("pt").isin(days)))
    rows = [sorted(map(tuple, ShopActivity(spark, f"{scratch}/{name}").active_in_windows("2021-11-01", "2021-11-09").collect()))
            for name in ("daily", "once")]
    assert rows[0] == rows[1] != []


def new_shops(spark, data):
    return {r.mall_id for r in load_inputs(spark, data).mall_profile.where("pt = '2022-01-20' AND fst_aprvd_time >= '2021-10-01'").collect()}


def test_waiting_shares_and_the_test_between_merchants(spark, data):
    new, end = new_shops(spark, data), unix_day("2021-12-02") * DAY
    attempts = defaultdict(dict)
    for r in jobs.sequenced_submissions(spark, data).where("rn <= 2").collect():
        attempts[r.goods_id][r.rn] = r
    waits = {"NEW": [], "OLD": []}
    for a in attempts.values():
        one, two = a.get(1), a.get(2)
        if one is None or one.channel == "OTHER" or one.is_shop != 0 or one.check_status != 3 or one.checked_time is None or one.checked_time >= end:
            continue
        if two is not None and two.sbmt_time is None:
            continue
        done = two is not None and two.sbmt_time < end
        waits["NEW" if one.mall_id in new else "OLD"].append((max((two.sbmt_time if done else end) - one.checked_time, 0) // 3600, done))
    want, surplus, variance = {}, 0.0, 0.0
    for kind, cases in waits.items():
        share = 1.0
        for hours in sorted({h for h, _ in cases}):
            risk, events = sum(h >= hours for h, _ in cases), Counter(d for h, d in cases if h == hours)
            share *= 1 - events[True] / risk
            want[kind, hours] = (risk, events[True], events[False], share)
    for hours in {h for cases in waits.values() for h, d in cases if d}:
        risk = {k: sum(h >= hours for h, _ in c) for k, c in waits.items()}
        n, d = sum(risk.values()), sum(h == hours and e for c in waits.values() for h, e in c)
        surplus += sum(h == hours and e for h, e in waits["NEW"]) - d * risk["NEW"] / n
        variance += d * risk["NEW"] * risk["OLD"] * (n - d) / (n * n * (n - 1)) if n > 1 else 0
    rows = jobs.resubmission_survival(spark, data).collect()
    got = {(r.merchant_type, r.hours): (r.at_risk, r.resubmitted, r.open, r.waiting_share) for r in rows}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)
    assert [*{r.logrank_p_value for r in rows}] == [pytest.approx(p_of(surplus, variance))]


def test_rejection_rates_by_category(spark, data):
    new, strata = new_shops(spark, data), defaultdict(list)
    for r in jobs.product_lifecycle(spark, data).collect():
        if r.fst_channel != "OTHER" and r.fst_is_shop == 0:
            strata[r.mall_id in new, r.fst_channel].append((r.fst_cate_id, r.fst_check_status == 3))
    want = {}
    for cate in {c for rows in strata.values() for c, _ in rows}:
        surplus = variance = up = down = goods = rejected = 0
        for rows in strata.values():
            total, m, n = len(rows), sum(x for _, x in rows), sum(c == cate for c, _ in rows)
            a = sum(x for c, x in rows if c == cate)
            goods, rejected = goods + n, rejected + a
            if total > 1:
                surplus += a - n * m / total
                variance += n * (total - n) * m * (total - m) / (total * total * (total - 1))
                up += a * (total - n - m + a) / total
                down += (n - a) * (m - a) / total
        if variance > 0:
            want[cate] = [goods, rejected, up / down if down else None, p_of(surplus, variance)]
    least = 1.0
    for rank, cate in sorted(enumerate(sorted(want, key=lambda c: want[c][3]), 1), reverse=True):
        least = min(least, want[cate][3] * len(want) / rank)
        want[cate] += [least, least <= 0.05]
    got = {r.cate_id: list(r)[1:] for r in jobs.rejection_rate_tests(spark, data).collect()}
    assert set(got) == set(want) and all(got[c] == pytest.approx(want[c]) for c in want)
    assert all(r[4] >= r[3] for r in got.values())


def test_shop_bitmaps_do_not_grow_with_gaps_between_ids(spark, scratch):
    """300 shops made up for this test, a million ids apart; half of them appear on the second day only."""
    store = ShopActivity(spark, scratch)
    shops = spark.range(300).selectExpr("id * 1000003 AS mall_id", "0 AS src", "1635768000L AS sbmt_time", "IF(id < 150, '2021-11-01', '2021-11-02') AS pt")
    for day in ("2021-11-01", "2021-11-02", "2021-11-02"):
        store.add_days(shops.where(F.col("pt") == day))
    assert spark.read.parquet(f"{scratch}/bitmaps").count() <= 32
    assert {r.active_shops for r in store.active_in_windows("2021-11-01", "2021-11-03").collect()} == {300}
