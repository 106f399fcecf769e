"""Approximations against exact answers, graph groups against a brute-force
union-find, and stored or streamed state against fresh batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens import RunParams, jobs, schemas
from reviewlens.plans import lifecycle
from reviewlens.plans.upsert import LifecycleStore
from reviewlens.sources.tables import load_inputs
from reviewlens.streaming import jobs as sj
from reviewlens.streaming.sinks import KeyedTable

from tests.compare import duck_rows

P = RunParams()


def bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_shops_by_day(spark, sf001):
    got = {(r.pt, r.channel): r for r in jobs.approx_distinct_shops_by_day(spark, sf001).collect()}
    _, want = duck_rows(sf001, """
        SELECT pt, CASE src WHEN 0 THEN 'PC' WHEN 1 THEN 'OPEN_PLATFORM'
                   WHEN 2 THEN 'MERCHANT_APP' ELSE 'OTHER' END AS channel,
               count(DISTINCT mall_id), count(DISTINCT goods_id)
        FROM submissions GROUP BY 1, 2""")
    assert set(got) == {(p, c) for p, c, _, _ in want}
    for p, c, shops, products in want:
        assert within(got[(p, c)].shops, shops) and within(got[(p, c)].products, products)


def test_approx_distinct_titles_by_category(spark, sf001):
    got = {r.cate_id: r for r in jobs.approx_distinct_titles_by_category(spark, sf001).collect()}
    _, want = duck_rows(sf001, """
        SELECT cate_id, count(DISTINCT goods_name), count(DISTINCT submission_id)
        FROM submissions WHERE goods_name IS NOT NULL AND cate_id IS NOT NULL GROUP BY 1""")
    assert len(got) == len(want)
    for c, titles, subs in want:
        assert within(got[c].titles, titles) and got[c].submissions == subs


def test_approx_latency_quantiles(spark, sf001):
    got = jobs.approx_review_latency_quantiles(spark, sf001).collect()
    _, lat = duck_rows(sf001, """
        SELECT CASE src WHEN 0 THEN 'PC' WHEN 1 THEN 'OPEN_PLATFORM'
               WHEN 2 THEN 'MERCHANT_APP' ELSE 'OTHER' END, checked_time - sbmt_time
        FROM (SELECT * FROM submissions
              QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1)
        WHERE check_status IN (2, 3) AND sbmt_time IS NOT NULL AND checked_time IS NOT NULL""")
    by = {}
    for c, v in lat:
        by.setdefault(c, []).append(v)
    for r in got:
        vals = by[r.channel]
        assert r.reviews == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert v in vals
            assert abs(sum(x <= v for x in vals) / len(vals) - q) <= 0.01


def test_approx_top_titles(spark, sf001):
    got = {r.goods_name: r.submissions for r in jobs.approx_top_titles(spark, sf001).collect()}
    _, counts = duck_rows(sf001, """
        SELECT goods_name, count(*) FROM (SELECT * FROM submissions
          WHERE pt BETWEEN '2021-11-01' AND '2021-12-01'
          QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1)
        WHERE goods_name IS NOT NULL GROUP BY 1""")
    true = dict(counts)
    n = sum(true.values())
    kth = sorted(true.values(), reverse=True)[99]
    assert len(got) == 100
    for t, est in got.items():
        assert abs(est - true[t]) <= 0.001 * n and true[t] >= kth - 0.002 * n
    for t, c in true.items():
        if c > kth + 0.002 * n:
            assert t in got


def union_find_groups(pairs):
    """Brute-force components of shops linked by a shared item."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for item, shop in pairs:
        find(shop)
        if item in first:
            a, b = find(first[item]), find(shop)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[item] = shop
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    return {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}


def test_shop_groups_match_union_find(spark, sf001):
    _, pairs = duck_rows(sf001, "SELECT DISTINCT goods_id, mall_id FROM submissions "
                                "WHERE mall_id IS NOT NULL")
    want = union_find_groups(pairs)
    got = {r.mall_id: (r.group_id, r.group_size)
           for r in jobs.shop_groups_by_product_transfer(spark, sf001).collect()}
    assert got == want


def test_title_clusters_match_union_find(spark, sf001):
    life = jobs.product_lifecycle(spark, sf001)
    pairs = [(r.fst_goods_name, r.mall_id) for r in life.where(
        (F.col("fst_channel") != "OTHER") & (F.col("fst_is_shop") == 0)
        & (F.col("fst_check_status") == 3) & F.col("mall_id").isNotNull()
        & F.col("fst_goods_name").isNotNull() & (F.col("fst_goods_name") != "")).collect()]
    want = union_find_groups(pairs)
    got = {r.mall_id: (r.cluster_id, r.cluster_size)
           for r in jobs.title_shop_clusters(spark, sf001).collect()}
    assert got == want


def test_chain_graph_components(spark):
    from reviewlens.operators.graph import connected_components
    # A long chain and a separate pair: the chain must collapse onto node 0.
    edges = [(i, i + 1) for i in range(40)] + [(100, 101)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_upsert_equals_fresh_lifecycle_and_resumes(spark, sf0001):
    inp = load_inputs(spark, sf0001)
    fresh = lifecycle.lifecycle_from_inputs(inp.submissions, inp.mall_flags, P)
    state = tempfile.mkdtemp(prefix="upsert-")
    days = P.period_days()
    # A first run that stops after ten days, then a new store object resumes.
    LifecycleStore(spark, state, inp.mall_flags, P).merge_days(inp.submissions, days[:10])
    store = LifecycleStore(spark, state, inp.mall_flags, P)
    assert store.merged_days() == days[:10]
    store.merge_days(inp.submissions, days)
    assert bag(store.lifecycle().collect()) == bag(fresh.collect())
    # Merging a day again changes nothing.
    store.merge_day(inp.submissions.where(F.col("pt") == days[3]), days[3])
    assert bag(store.lifecycle().collect()) == bag(fresh.collect())


def test_upsert_never_rewrites_earlier_days(spark, sf0001):
    inp = load_inputs(spark, sf0001)
    state = tempfile.mkdtemp(prefix="upsert-")
    days = P.period_days()
    store = LifecycleStore(spark, state, inp.mall_flags, P)
    store.merge_days(inp.submissions, days[:3])

    def files_of(day):
        folder = os.path.join(store.log_path, f"landed={day}")
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns
                for f in os.listdir(folder) if f.endswith(".parquet")}

    before = {d: files_of(d) for d in days[:2]}
    store.merge_day(inp.submissions.where(F.col("pt") == days[2]), days[2])
    store.merge_days(inp.submissions, days[:4])
    assert {d: files_of(d) for d in days[:2]} == before
    assert all(before.values())


def test_ingest_is_idempotent_and_partitions_rows(spark, sf001):
    a = bag(jobs.ingest_submission_log(spark, sf001).collect())
    b = bag(jobs.ingest_submission_log(spark, sf001).collect())
    assert a == b
    bad = {r.submission_id for r in jobs.quarantine_submissions(spark, sf001).collect()}
    good = {r[0] for r in a}
    _, ids = duck_rows(sf001, "SELECT DISTINCT submission_id FROM submissions")
    assert not (bad & good) and (bad | good) == {i for (i,) in ids}
    assert len(good) == len(a)


@pytest.fixture()
def landing(spark, sf0001):
    """The small log re-landed as one folder per day, in a fresh scratch folder."""
    root = tempfile.mkdtemp(prefix="landing-")
    log = spark.read.schema(schemas.SUBMISSIONS).parquet(os.path.join(sf0001, "submissions.parquet"))
    days = sorted(r.pt for r in log.select("pt").distinct().collect())
    return root, log, days


def _land(log, root, days):
    for d in days:
        log.where(F.col("pt") == d).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(root, "in", f"pt={d}"))


def test_streams_survive_restart_and_equal_batch(spark, landing, sf0001):
    root, log, days = landing
    half = len(days) // 2
    ck = os.path.join(root, "ck")
    out = os.path.join(root, "out")
    src = os.path.join(root, "in")
    starts = {
        "dedup": lambda s: sj.start_dedup(s, out + "/dedup", ck + "/dedup"),
        "life": lambda s: sj.start_product_lifecycle(s, out + "/life", ck + "/life"),
        "alerts": lambda s: sj.start_shop_rejection_alerts(s, out + "/alerts", ck + "/alerts",
                                                           threshold=3),
        "backlog": lambda s: sj.start_pending_backlog(s, out + "/backlog", ck + "/backlog"),
        "hourly": lambda s: sj.start_hourly_review_counts(s, out + "/hourly", ck + "/hourly"),
    }
    for part in (days[:half], days[half:]):
        _land(log, root, part)
        for start in starts.values():
            stream = spark.readStream.schema(schemas.SUBMISSIONS).option("maxFilesPerTrigger", 4) \
                .parquet(src)
            sj.run_available(start(stream))
    dedup = spark.read.parquet(out + "/dedup")
    assert dedup.count() == log.select("submission_id").distinct().count()
    _, want = duck_rows(sf0001, """
        SELECT goods_id, count(DISTINCT submission_id) FROM submissions GROUP BY 1""")
    got = {r.goods_id: r.attempts for r in KeyedTable(spark, out + "/life", sj.PRODUCT_KEY).read().collect()}
    assert got == dict(want)
    _, want = duck_rows(sf0001, """
        WITH d AS (SELECT DISTINCT * FROM submissions)
        SELECT mall_id, CAST(CAST(make_timestamp(checked_time * 1000000) AS DATE) AS VARCHAR),
               count(*) FROM d WHERE mall_id IS NOT NULL AND check_status = 3
               AND checked_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3""")
    got = {(r.mall_id, r.day): r.rejected for r in KeyedTable(spark, out + "/alerts", sj.ALERT_KEY).read().collect()}
    assert got == {(m, d): n for m, d, n in want}
    hourly = KeyedTable(spark, out + "/hourly", sj.HOURLY_KEY).read().agg(F.sum("reviews")).collect()[0][0]
    assert hourly == log.where(F.col("checked_time").isNotNull()) \
        .select("submission_id").distinct().count()


def test_report_run_stages_once_and_drops(spark, sf0001):
    from reviewlens.plans.report_run import ReportRun
    from reviewlens.sources.tables import path_exists
    out = tempfile.mkdtemp(prefix="reports-")
    inp = load_inputs(spark, sf0001)
    with ReportRun(spark, inp, P) as run:
        staged_path = run.staged.path
        assert path_exists(spark, staged_path)
        names = run.write_all(out)
    assert not path_exists(spark, staged_path)
    got = bag(spark.read.parquet(os.path.join(out, "resubmission_report")).collect())
    assert got == bag(jobs.resubmission_report(spark, sf0001).collect())
    assert "review_funnel_report" in names


def test_laws_between_reports(spark, sf001):
    funnel = {(r.merchant_type, r.channel): r for r in
              jobs.review_funnel_report(spark, sf001).collect()}
    resub = {r.channel: r for r in jobs.resubmission_report(spark, sf001).collect()}
    for ch, r in resub.items():
        assert r.rejected_cnt == funnel[("TOTAL", ch)].first_rejected_cnt
    assert resub["TOTAL"].rejected_cnt == sum(r.rejected_cnt for c, r in resub.items()
                                              if c != "TOTAL")
    sample = jobs.abandoned_sample_report(spark, sf001).groupBy("channel").count().collect()
    for r in sample:
        assert r["count"] == min(250, resub[r.channel].rejected_cnt - resub[r.channel].resubmitted_cnt)
    strict = {r.channel: r for r in jobs.relisting_report_strict(spark, sf001).collect()}
    by_len = {(r.window_days, r.channel): r for r in
              jobs.relisting_by_window_length(spark, sf001).collect()}
    for ch, r in strict.items():
        assert tuple(by_len[(3, ch)])[2:] == tuple(r)[1:]
    norm = {r.channel: r for r in jobs.relisting_title_normalized(spark, sf001).collect()}
    for ch, r in strict.items():
        assert norm[ch].same_title_shop_cnt >= r.same_title_shop_cnt
