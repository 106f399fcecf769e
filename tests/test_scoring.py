"""Scoring jobs: the naive Bayes argmax against a brute force over every
category, the risk models' quality on held-out products, and a check that
held-out labels never reach the fitted models."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs, schemas
from reviewlens.functions.text import title_tokens
from reviewlens.plans import lifecycle, scoring
from reviewlens.sources.tables import load_inputs
from reviewlens import RunParams

from tests.compare import duck_rows


def tokens_of(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    return [r.k for r in df.select(title_tokens(F.col("t")).alias("k")).collect()]


def test_title_tokens_words_positions_and_han_bigrams(spark):
    got = tokens_of(spark, ["Red Cup  red", "花美丰新 Mug", "123 !!", "Café crème", "花", "a b c d"])
    assert got == [
        ["w1:red", "w2:cup", "w3:red"],
        ["w1:mug", "c:花美", "c:美丰", "c:丰新"],
        [],
        ["w1:café", "w2:crème"],
        [],
        ["w1:a", "w2:b", "w3:c", "w3:d"],
    ]


# Made-up listings: (submission_id, goods_id, title, cate_id).  goods_id % 5 == 0
# marks the held-out rows.  Category 7 is common but shares no word with the
# held-out titles, so the argmax has to weigh categories no token points to.
LISTINGS = [
    (1, 1, "red cup", 1), (2, 2, "blue cup", 1), (3, 3, "tea cup", 1),
    (4, 4, "frying pan", 2), (5, 6, "steel pan", 2), (6, 7, "pan lid", 2),
    (7, 8, "wool hat", 3), (8, 9, "sun hat", 3),
    (9, 11, "花美丰新", 4), (10, 12, "花美丰", 4),
    *[(100 + i, 100 + 5 * i + 1, f"gadget {w}", 7)
      for i, w in enumerate(["one", "two", "three", "four", "five", "six", "seven",
                             "eight", "nine", "ten", "eleven", "twelve"])],
    (20, 5, "red cup", 1), (21, 10, "iron pan", 2), (22, 15, "straw hat", 3),
    (23, 20, "花美丰新款", 4), (24, 25, "zzz qqq", 1), (25, 30, "cup hat", 1),
    (26, 35, "tea", 9), (27, 40, "pan", 9),
    # odd rows: a repeated submission, a null category, empty and null titles
    (20, 5, "red cup", 1), (28, 45, None, 1), (29, 50, "", 2), (30, 55, "red cup", None),
]


def listings_frame(spark):
    rows = [(sid, 1, g, name, cate, 0, 2, 0, 0, 0, 0, "2021-11-01")
            for sid, g, name, cate in LISTINGS]
    return spark.createDataFrame(rows, schemas.SUBMISSIONS)


def brute_force_categories(spark, alpha=0.1):
    kept = {}
    for sid, g, name, cate in LISTINGS:
        if cate is not None and name:
            kept.setdefault(sid, (g, name, cate))
    ids = sorted(kept)
    toks = dict(zip(ids, tokens_of(spark, [kept[i][1] for i in ids])))
    fit = [i for i in ids if kept[i][0] % 5 != 0]
    docs = Counter(kept[i][2] for i in fit)
    counts = defaultdict(Counter)
    for i in fit:
        counts[kept[i][2]].update(toks[i])
    vocab = {t for c in counts.values() for t in c}
    out = {}
    for i in ids:
        if kept[i][0] % 5 != 0:
            continue
        words = [t for t in set(toks[i]) if t in vocab]

        def score(c):
            total = sum(counts[c].values()) + alpha * len(vocab)
            return math.log(docs[c]) + sum(math.log((counts[c][t] + alpha) / total) for t in words)
        scores = {c: score(c) for c in docs}
        top = max(scores.values())
        out[i] = min(c for c, s in scores.items() if math.isclose(s, top, rel_tol=1e-12, abs_tol=1e-12)
                     or s == top)
    return out


def test_category_from_title_matches_brute_force(spark):
    got = {r.submission_id: r.predicted_cate_id for r in scoring.category_from_title(
        listings_frame(spark), scoring.held_out_products()).collect()}
    want = brute_force_categories(spark)
    assert got == want
    assert got[24] == 7  # no known token: the most common category
    assert got[23] == 4


def test_titles_and_categories_meet_in_parts(spark, monkeypatch):
    """Parts of titles and categories give the same suggestions, and no row is made for each pair of them."""
    monkeypatch.setattr(scoring, "TITLES_AT_ONCE", 3)
    monkeypatch.setattr(scoring, "COUNTS_AT_ONCE", 10)
    suggested = scoring.category_from_title(listings_frame(spark), scoring.held_out_products())
    assert {r.submission_id: r.predicted_cate_id for r in suggested.collect()} == brute_force_categories(spark)
    assert "CartesianProduct" in suggested._jdf.queryExecution().executedPlan().toString()


def test_titles_and_categories_are_not_copied_to_meet(spark, monkeypatch):
    """Both sides are read where they are stored: no shuffle carries the categories to each batch of titles."""
    monkeypatch.setattr(scoring, "TITLES_AT_ONCE", 3)
    monkeypatch.setattr(scoring, "COUNTS_AT_ONCE", 10)
    suggested = scoring.category_from_title(listings_frame(spark), scoring.held_out_products())
    plan = suggested._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    top = next(i for i, line in enumerate(plan) if "CartesianProduct" in line)
    below = next((i for i in range(top + 1, len(plan)) if depth[i] <= depth[top]), len(plan))
    sides = "\n".join(plan[top + 1:below])
    assert sides.count("Scan ExistingRDD") == 2
    assert "Exchange" not in sides and "Generate" not in sides


def test_long_vocabularies_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(scoring, "WORDS_TO_BROADCAST", 0)
    suggested = scoring.category_from_title(listings_frame(spark), scoring.held_out_products())
    assert {r.submission_id: r.predicted_cate_id for r in suggested.collect()} == brute_force_categories(spark)


def test_no_known_word_and_nothing_to_learn_from(spark):
    listings = listings_frame(spark)
    unknown = listings.where((F.col("submission_id") == 24) | (F.col("submission_id") < 20))
    assert [r.predicted_cate_id for r in scoring.category_from_title(
        unknown, scoring.held_out_products()).collect()] == [1]
    alone = listings.where(F.col("submission_id") == 24)
    assert [r.predicted_cate_id for r in scoring.category_from_title(
        alone, scoring.held_out_products()).collect()] == [None]


def test_category_from_title_accuracy_on_held_out(spark, sf001):
    got = {r.submission_id: r.predicted_cate_id for r in jobs.category_from_title(spark, sf001).collect()}
    _, want = duck_rows(sf001, """
        SELECT submission_id, min(cate_id) FROM submissions
        WHERE cate_id IS NOT NULL AND goods_name IS NOT NULL AND goods_name <> ''
          AND goods_id % 5 = 0
        GROUP BY 1""")
    assert set(got) == {s for s, _ in want}
    hits = sum(got[s] == c for s, c in want)
    assert len(want) >= 1000 and hits / len(want) >= 0.70


def auc(pairs):
    pairs = sorted(pairs)
    pos = sum(y for _, y in pairs)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2.0
        rank_sum += avg_rank * sum(y for _, y in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


def log_loss(pairs):
    eps = 1e-12
    return sum(-(y * math.log(max(s, eps)) + (1 - y) * math.log(max(1 - s, eps)))
               for s, y in pairs) / len(pairs)


@pytest.mark.parametrize("name,label,rows", [
    ("first_rejection_risk", "(fst_check_status = 3)::int", "fst_check_status IN (2, 3)"),
    ("resubmission_propensity", "(cnt >= 2)::int", "fst_check_status = 3"),
])
def test_risk_scores_beat_the_label_rate(spark, sf001, name, label, rows):
    life = jobs.product_lifecycle(spark, sf001)
    labels = {(r.mall_id, r.goods_id): r.y for r in life.where(
        f"fst_channel <> 'OTHER' AND fst_is_shop = 0 AND {rows}").selectExpr(
        "mall_id", "goods_id", f"CAST({label.replace('::int', '')} AS INT) AS y").collect()}
    got = {(r.mall_id, r.goods_id): r.score for r in getattr(jobs, name)(spark, sf001).collect()}
    assert set(got) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in got.values())
    held = [(got[k], y) for k, y in labels.items() if k[1] % 5 == 0]
    other = [y for k, y in labels.items() if k[1] % 5 != 0]
    rate = sum(other) / len(other)
    assert len(held) >= 1000
    assert auc(held) >= 0.55
    assert log_loss(held) < log_loss([(rate, y) for _, y in held])


def test_held_out_labels_do_not_reach_the_models(spark, sf0001):
    inp = load_inputs(spark, sf0001)
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, RunParams()).cache()
    held = F.pmod(F.col("goods_id"), F.lit(5)) == 0
    status_flipped = life.withColumn(
        "fst_check_status", F.when(held & F.col("fst_check_status").isin(2, 3),
                                   5 - F.col("fst_check_status")).otherwise(F.col("fst_check_status")))
    count_flipped = life.withColumn(
        "cnt", F.when(held & (F.col("cnt") >= 2), F.lit(1)).when(held, F.lit(2)).otherwise(F.col("cnt")))
    for fn, flipped in ((scoring.first_rejection_risk, status_flipped),
                        (scoring.resubmission_propensity, count_flipped)):
        a = {(r.mall_id, r.goods_id): r.score for r in fn(life, scoring.held_out_products()).collect()}
        b = {(r.mall_id, r.goods_id): r.score for r in fn(flipped, scoring.held_out_products()).collect()}
        assert set(a) == set(b) and a
        assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
    life.unpersist()


def test_products_without_a_shop_keep_their_title_evidence(spark, data_root):
    inp = load_inputs(spark, f"{data_root}/odd")
    life = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, RunParams()).cache()
    placeholder = life.withColumn("mall_id", F.coalesce(F.col("mall_id"), F.lit(-1)))
    a = {r.goods_id: r.score for r in scoring.first_rejection_risk(
        life, scoring.held_out_products()).where(F.col("mall_id").isNull()).collect()}
    b = {r.goods_id: r.score for r in scoring.first_rejection_risk(
        placeholder, scoring.held_out_products()).where(F.col("mall_id") == -1).collect()}
    assert a and set(a) == set(b)
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)
    life.unpersist()
