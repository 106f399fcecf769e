"""Reruns over stored tables, malformed days and streams with nothing to write."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs, schemas
from reviewlens.operators.graph import connected_components
from reviewlens.plans import funnels
from reviewlens.params import RunParams
from reviewlens.sources import ingest
from reviewlens.sources.tables import catalog_inputs, load_inputs
from reviewlens.streaming.sinks import KeyedTable


def _log(spark, rows):
    """Rows made up for the test: (submission_id, landing day, create_time)."""
    full = [(i, 1, i, "title", 5, 0, 2, 1, c, 20, 30, d) for i, d, c in rows]
    return spark.createDataFrame(full, schemas.SUBMISSIONS)


def test_ingest_reruns_days_that_are_not_neighbours(spark, scratch):
    raw, clean, bad = (os.path.join(scratch, n) for n in ("raw", "clean", "bad"))

    def run(rows, days):
        _log(spark, rows).write.mode("overwrite").parquet(raw)
        return sorted((r.submission_id, r.pt) for r in ingest.ingest_submission_log(spark, raw, clean, bad, days).collect())

    rows = [(1, "2021-11-01", 10), (2, "2021-11-03", 10), (2, "2021-11-05", 10), (3, "2021-11-05", 10)]
    want = [(1, "2021-11-01"), (2, "2021-11-03"), (3, "2021-11-05")]
    assert run(rows, ["2021-11-01", "2021-11-03", "2021-11-05"]) == want
    assert run(rows, ["2021-11-01", "2021-11-05"]) == want
    # The only row of the third day became invalid: it moves to the quarantine.
    rows[1] = (2, "2021-11-03", None)
    assert run(rows[:2], ["2021-11-03"]) == [want[0], want[2]]
    assert [r.submission_id for r in spark.read.parquet(bad).collect()] == [2]


def test_a_malformed_landing_day_does_not_stop_the_gap_report(spark, sf0001):
    inp, life = jobs._lifecycle(spark, sf0001, RunParams())
    odd = life.withColumn("fst_pt", F.when(F.col("goods_id") % 7 == 0, "2021-11-31").otherwise(F.col("fst_pt")))
    assert funnels.category_gap_by_day(odd, inp.goods_catalog, RunParams()).count() > 0


@pytest.mark.parametrize("job", [jobs.stream_pending_backlog, jobs.stream_product_lifecycle, jobs.stream_hourly_review_counts])
def test_streams_without_results_give_empty_tables(spark, scratch, job):
    _log(spark, []).write.parquet(os.path.join(scratch, "submissions"))
    assert job(spark, scratch).count() == 0 and len(job(spark, scratch).columns) > 2


def test_orc_folders_give_the_same_rows(spark, sf0001, scratch):
    inp = load_inputs(spark, sf0001)
    for name in schemas.BY_TABLE:
        getattr(inp, name).write.partitionBy("pt").orc(os.path.join(scratch, name))
    again = load_inputs(spark, scratch, "orc")
    for name in schemas.BY_TABLE:
        a, b = getattr(inp, name), getattr(again, name)
        assert a.exceptAll(b.select(*a.columns)).isEmpty() and a.count() == b.count()
    assert jobs.review_funnel_report(spark, again).collect() == jobs.review_funnel_report(spark, sf0001).collect()


def test_catalog_tables_give_the_same_report(spark, sf0001, scratch):
    database = f"reviews_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/tables'")
    inp = load_inputs(spark, sf0001)
    for name in schemas.BY_TABLE:
        getattr(inp, name).write.format("orc").partitionBy("pt").saveAsTable(
            f"{database}.{'review_log' if name == 'submissions' else name}")
    tables = catalog_inputs(spark, database, {"submissions": "review_log"})
    assert jobs.review_funnel_report(spark, tables).collect() == jobs.review_funnel_report(spark, sf0001).collect()


def test_a_stream_table_folds_its_versions(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed"), ["k"], fold_every=2)
    for batch in range(6):
        table.upsert(spark.createDataFrame([(batch % 4, batch), (None, batch)], "k int, v int"), batch)
    table.upsert(spark.createDataFrame([(1, 5), (None, 5)], "k int, v int"), 5)
    assert {r.k: r.v for r in table.read().collect()} == {0: 4, 1: 5, 2: 2, 3: 3, None: 5}
    whole = spark.read.parquet(os.path.join(table.path, "version=4"))
    assert {r.k: r.v for r in whole.collect()} == {0: 4, 1: 1, 2: 2, 3: 3, None: 4}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.component for r in connected_components(edges).collect()} == {0}
