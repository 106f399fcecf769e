"""Stored tables that grow day by day: the catalog history and published reports."""

import pytest

from reviewlens import jobs, schemas
from reviewlens.params import RunParams
from reviewlens.plans import publish
from reviewlens.plans.catalog_history import STATE, CatalogHistory
from reviewlens.sources.tables import catalog_inputs, load_inputs, path_exists, register_tables, scratch_root, unique_name

from tests.fixtures import inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# Made-up snapshots: goods_id -> (shop, category, on sale).
SNAPSHOTS = {
    "2021-10-01": {1: (7, 5, 1), 2: (7, 5, 1), 3: (7, None, None)},
    "2021-10-02": {1: (7, 5, 1), 2: (7, 6, 1), 3: (7, None, None), 4: (8, 1, 0)},
    "2021-10-05": {1: (7, 5, 1), 3: (7, 1, None), 4: (8, 1, 0)},
    "2021-10-06": {1: (7, 5, 0), 2: (7, 6, 1), 3: (7, None, None)},
}


def _snapshot(spark, day):
    rows = [(g, *state, day) for g, state in SNAPSHOTS[day].items()]
    return spark.createDataFrame(rows + rows[:1], schemas.GOODS_CATALOG)


def test_history_gives_back_every_day(spark, scratch):
    for n, day in enumerate(sorted(SNAPSHOTS), 1):
        store = CatalogHistory(spark, scratch)  # each day is merged by a store opened anew
        store.merge_day(_snapshot(spark, day), day)
        before = _rows(store.history())
        store.merge_day(_snapshot(spark, "2021-10-06"), day)
        assert _rows(store.history()) == before
        for seen in sorted(SNAPSHOTS)[:n]:
            assert _rows(store.catalog_on(seen)) == _rows(_snapshot(spark, seen).distinct().select("goods_id", *STATE))
    assert (2, 7, 6, 1, "2021-10-02", "2021-10-02") in before and (2, 7, 6, 1, "2021-10-06", "2021-10-06") in before
    assert (1, 7, 5, 1, "2021-10-01", "2021-10-05") in before and len(before) == 9
    with pytest.raises(ValueError):
        store.merge_day(_snapshot(spark, "2021-10-05"), "2021-10-04")


def test_history_goes_on_after_a_stopped_merge(spark, scratch, monkeypatch):
    store = CatalogHistory(spark, scratch)
    store.merge_day(_snapshot(spark, "2021-10-01"), "2021-10-01")
    before = _rows(store.history())
    monkeypatch.setattr(store.merges, "add", lambda day: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge_day(_snapshot(spark, "2021-10-05"), "2021-10-05")
    again = CatalogHistory(spark, scratch)
    assert _rows(again.history()) == before
    again.merge_day(_snapshot(spark, "2021-10-02"), "2021-10-02")
    assert _rows(again.catalog_on("2021-10-02")) == _rows(_snapshot(spark, "2021-10-02").distinct().select("goods_id", *STATE))
    assert CatalogHistory(spark, f"{scratch}/none").history().count() == 0


def _database(spark):
    name = unique_name("published")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_root(spark)}/{name}'")
    return name


def test_publishing_a_date_leaves_the_others(spark):
    database, inp = _database(spark), inputs(spark)
    first, second = RunParams(), RunParams(run_date="2022-01-21")
    publish.publish_run(spark, inp, database, first)
    tables = publish.FIGURE_REPORTS + publish.SAMPLE_REPORTS
    stored = {t: _rows(spark.table(f"{database}.{t}")) for t in tables}
    assert all(stored.values())
    publish.publish_run(spark, inp, database, second)
    publish.publish_run(spark, inp, database, second)
    for t in tables:
        table = spark.table(f"{database}.{t}")
        assert _rows(table.where("pt = '2022-01-20'")) == stored[t]
        own = publish.Labels().apply(getattr(jobs, t)(spark, inp, second))
        assert _rows(table.where("pt = '2022-01-21'").drop("pt")) == _rows(own) != []
        assert "orc" in spark.sql(f"SHOW CREATE TABLE {database}.{t}").first()[0]
    # A rerun without any product in the period empties its own date only.
    publish.publish_run(spark, inp, database, second.with_(start_day="2020-01-01", end_day="2020-01-02"))
    assert spark.table(f"{database}.resubmission_report").where("pt = '2022-01-21'").count() == 0
    assert _rows(spark.table(f"{database}.resubmission_report")) == stored["resubmission_report"]
    assert not path_exists(spark, f"{scratch_root(spark)}/staged/sequenced_submissions_20220121")


def test_published_figures_are_those_of_the_reports(spark, sf0001):
    database = _database(spark)
    register_tables(spark, sf0001, database)
    labels = publish.Labels(pc="Web", old="Old shop", total="All")
    publish.publish_run(spark, catalog_inputs(spark, database), database, labels=labels)
    got = {tuple(r)[:4]: r.value for r in publish.published_figures(spark, database, "2022-01-20", labels).collect()}
    want = {}
    for name in publish.FIGURE_REPORTS:
        for row in getattr(jobs, name)(spark, load_inputs(spark, sf0001)).collect():
            r = row.asDict()
            names = {"PC": "Web", "OPEN_PLATFORM": "开放平台", "MERCHANT_APP": "商家APP", "NEW": "新商家", "OLD": "Old shop", "TOTAL": "All"}
            key = names[r.pop("merchant_type", "TOTAL")], names[r.pop("channel")]
            want |= {(name, *key, m): v for m, v in r.items()}
    assert got == pytest.approx(want) and len(got) > 100
    sample = spark.table(f"{database}.abandoned_sample_report")
    assert sample.count() == jobs.abandoned_sample_report(spark, sf0001).count()


def test_a_merge_stores_the_products_of_its_day_only(spark, scratch, monkeypatch):
    from reviewlens.plans import upsert
    monkeypatch.setattr(upsert, "FILTER_BITS", 1)  # the filter lets all products through
    first, second = "2021-11-01", "2021-11-02"
    # id, mall, goods, name, cate, src, status, is_shop, created, submitted, checked, pt; made up for the test
    log = [(1, 1, 10, "cup", 5, 0, 3, 0, 100, 100, 110, first), (2, 1, 11, None, None, 0, 2, 0, None, None, None, first),
           (3, 1, None, "no id", 5, 0, 2, 0, 100, 100, 110, first), (4, 1, None, "no id", 5, 0, 2, 0, 300, 300, 310, second),
           (5, 2, 10, "cup", 5, 1, 2, 0, 50, 50, 60, second), (5, 2, 10, "cup", 5, 1, 2, 0, 50, 50, 60, second)]
    flags = spark.createDataFrame([], schemas.MALL_FLAGS)
    store = upsert.LifecycleStore(spark, f"{scratch}/state", flags)
    store.merge_days(spark.createDataFrame(log, schemas.SUBMISSIONS), [first, second])
    versions = spark.read.parquet(store.lifecycle_path).select("version", "mall_id", "goods_id", "cnt").collect()
    assert sorted(map(tuple, versions)) == [(1, 1, 10, 1), (1, 1, 11, 1), (2, 1, 10, 2), (2, 2, 10, 1)]
