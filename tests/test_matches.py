"""Relisted products by similar titles, against comparing every pair of products."""

import os
import random
from collections import defaultdict

import pytest

from reviewlens import jobs
from reviewlens.functions.text import normalize_text

DAY = 86400


def pairs_of(title):
    t = normalize_text(title) or ""
    return {t[i:i + 2] for i in range(len(t) - 1)}


def all_pairs(life):
    by_shop = defaultdict(list)
    for r in life:
        if r.mall_id is not None and pairs_of(r.fst_goods_name):
            by_shop[r.mall_id].append((r, pairs_of(r.fst_goods_name)))
    out = {}
    for mall, rows in by_shop.items():
        for a, pa in rows:
            if not (a.fst_channel != "OTHER" and a.fst_is_shop == 0 and a.fst_check_status == 3 and a.cnt == 1 and a.fst_checked_time is not None):
                continue
            near = [(-len(pa & pb) / len(pa | pb), b.fst_sbmt_time, b.goods_id, b.fst_goods_name, b.lst_check_status) for b, pb in rows
                    if b.goods_id != a.goods_id and b.fst_is_shop == 0 and b.fst_sbmt_time is not None and b.fst_sbmt_time > a.fst_checked_time
                    and b.fst_sbmt_time // DAY <= a.fst_checked_time // DAY + 2 and len(pa & pb) >= 0.8 * len(pa | pb)]
            if near:
                like, at, goods, name, status = min(near)
                out[(mall, a.goods_id)] = (a.fst_goods_name, goods, name, at, status, round(-like, 12))
    return out


def found(df):
    rows = df.collect()
    out = {(r.mall_id, r.goods_id): (r.goods_name, r.relisted_goods_id, r.relisted_goods_name, r.relisted_at, r.relisted_status,
                                     round(r.likeness, 12)) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equal_a_comparison_of_all_products(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    want = all_pairs(jobs.product_lifecycle(spark, data).collect())
    assert want and found(jobs.relisted_product_matches(spark, data)) == want
