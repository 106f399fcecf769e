"""Periods of constant rejection rate against trying every cut, on series made up for these tests."""

import math
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from reviewlens import jobs
from reviewlens.plans.shifts import PENALTY, period_starts


def all_cuts(goods, rejected):
    def score(begin, end):
        n, r = sum(goods[begin:end]), sum(rejected[begin:end])
        return sum(x * math.log(x / n) for x in (r, n - r) if x)

    found = []
    for count in range(len(goods)):
        for cut in combinations(range(1, len(goods)), count):
            edges = [0, *cut, len(goods)]
            found.append((sum(score(a, b) for a, b in zip(edges, edges[1:])) - PENALTY * count, count, [0, *cut]))
    top = max(f[0] for f in found)
    return min((count, starts) for value, count, starts in found if value >= top - 1e-9)[1]


def test_periods_equal_the_best_of_all_cuts():
    rng = random.Random(6)
    shifted = 0
    for _ in range(150):
        goods = [rng.choice([1, 5, 30, 60]) for _ in range(rng.randint(1, 9))]
        rate = rng.choice([0.1, 0.5])
        rejected = []
        for n in goods:
            rate = rng.choice([rate] * 4 + [0.0, 0.9])
            rejected.append(round(n * rate))
        got = period_starts(np.array(goods, float), np.array(rejected, float))
        assert got == all_cuts(goods, rejected)
        shifted += len(got) > 1
    assert shifted > 40
    assert period_starts(np.array([50.0] * 12), np.array([5.0] * 4 + [30.0] * 5 + [0.0] * 3)) == [0, 4, 9]


def test_periods_hold_each_product_once(spark, data_root):
    data = os.path.join(data_root, "odd")
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in jobs.product_lifecycle(spark, data).collect():
        if r.fst_channel != "OTHER" and r.fst_is_shop == 0:
            cell = days[r.fst_cate_id][r.fst_pt]
            cell[0] += 1
            cell[1] += r.fst_check_status == 3
    want = set()
    for cate, by_day in days.items():
        order = sorted(by_day)
        goods, rejected = (np.array([by_day[d][k] for d in order], float) for k in (0, 1))
        starts = period_starts(goods, rejected)
        for a, b in zip(starts, [*starts[1:], len(order)]):
            n, r = int(goods[a:b].sum()), int(rejected[a:b].sum())
            want.add((cate, order[a], order[b - 1], n, r, r / n))
    assert {tuple(r) for r in jobs.review_shift_days(spark, data).collect()} == want
