"""Frequent attempt paths against counting them directly, growing them label by label."""

import os
from collections import defaultdict

import pytest

from reviewlens import jobs
from reviewlens.plans.paths import contains

LABELS = ["APPROVED", "CATEGORY", "CHANNEL", "OTHER", "PENDING", "REJECTED", "TITLE"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_paths_equal_direct_counting(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    attempts = defaultdict(list)
    for r in jobs.sequenced_submissions(spark, data).collect():
        attempts[r.goods_id].append(r)
    products = []
    for rows in attempts.values():
        rows.sort(key=lambda r: r.rn)
        first = rows[0]
        if first.rn != 1 or first.channel == "OTHER" or first.is_shop != 0 or first.check_status != 3:
            continue
        steps = []
        for before, r in zip([None, *rows], rows):
            step = {{1: "PENDING", 2: "APPROVED", 3: "REJECTED"}.get(r.check_status, "OTHER")}
            if before is not None:
                step |= {label for c, label in (("goods_name", "TITLE"), ("cate_id", "CATEGORY"), ("channel", "CHANNEL")) if before[c] != r[c]}
            steps.append(step)
        products.append((steps, rows[-1].check_status == 2))
    want, grown = {}, [[]]
    while grown:
        path = grown.pop()
        longer = [[*path, {x}] for x in LABELS] + ([[*path[:-1], path[-1] | {x}] for x in LABELS if x > max(path[-1])] if path else [])
        for p in longer:
            ends = [approved for steps, approved in products if contains(steps, p)]
            if ends and len(ends) * 100 >= len(products):
                want[" > ".join("+".join(sorted(s)) for s in p)] = (len(ends), sum(ends), sum(ends) / len(ends))
                grown.append(p)
    got = {r.path: (r.products, r.approved, r.approved_rate) for r in jobs.frequent_attempt_paths(spark, data).collect()}
    assert got == want and len(want) > 10


def test_gaps_are_allowed_and_order_counts():
    steps = [{"REJECTED"}, {"PENDING", "TITLE"}, {"APPROVED"}]
    assert contains(steps, [{"REJECTED"}, {"APPROVED"}]) and contains(steps, [{"TITLE"}])
    assert not contains(steps, [{"APPROVED"}, {"TITLE"}]) and not contains(steps, [{"TITLE"}, {"TITLE"}])
