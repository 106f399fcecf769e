"""Monitoring of the scoring jobs: confusion counts, even deciles and the stored history."""

from collections import Counter

from pyspark.sql import functions as F

from reviewlens.plans import score_checks, scoring

from tests.test_scoring import listings_frame


def test_confusion_counts_every_held_out_submission(spark):
    held_out = scoring.held_out_products()
    rows = scoring.filed_and_suggested(listings_frame(spark), held_out).collect()
    got = score_checks.category_confusion(spark.createDataFrame(rows)).collect()
    assert len(rows) == 8
    assert {(r.filed_cate_id, r.suggested_cate_id): r.submission_cnt for r in got} \
        == Counter((r.cate_id, r.predicted_cate_id) for r in rows)


def test_confusion_makes_no_row_for_each_title_and_category(spark):
    counts = score_checks.category_confusion(scoring.filed_and_suggested(listings_frame(spark), scoring.held_out_products()))
    assert "CartesianProduct" in counts._jdf.queryExecution().executedPlan().toString()


def test_deciles_are_even_and_rise_also_when_most_scores_are_equal(spark):
    scores = [(i, 0.5 if i % 3 else i / 1003, i % 2) for i in range(1003)]
    df = spark.createDataFrame(scores, "goods_id bigint, score double, event int").repartition(7)
    got = score_checks.score_deciles(df).orderBy("decile").collect()
    assert [r.decile for r in got] == list(range(1, 11))
    assert {r.product_cnt for r in got} == {100, 101} and sum(r.product_cnt for r in got) == 1003
    ordered = sorted(scores, key=lambda r: (r[1], r[0]))
    begin = 0
    for r in got:
        group = ordered[begin:begin + r.product_cnt]
        begin += r.product_cnt
        assert abs(r.mean_score - sum(s for _, s, _ in group) / len(group)) < 1e-9
        assert abs(r.observed_rate - sum(e for _, _, e in group) / len(group)) < 1e-9
    assert all(a.mean_score <= b.mean_score for a, b in zip(got, got[1:]))


def test_fewer_rows_than_deciles_and_none(spark):
    schema = "goods_id bigint, score double, event int"
    three = score_checks.score_deciles(spark.createDataFrame([(1, .1, 0), (2, .2, 1), (3, .3, 1)], schema))
    assert [r.product_cnt for r in three.collect()] == [1, 1, 1]
    assert score_checks.score_deciles(spark.createDataFrame([], schema)).count() == 0


def test_history_replaces_only_the_same_run_date(spark, scratch):
    def run(day, rate):
        checks = spark.createDataFrame([("risk", 1, 5, 0.5, rate)],
                                       "score_name string, decile int, product_cnt bigint, mean_score double, observed_rate double")
        return score_checks.add_to_history(checks.withColumn("run_date", F.lit(day)), f"{scratch}/history")

    run("2022-01-19", 0.1)
    run("2022-01-20", 0.2)
    got = run("2022-01-20", 0.3)
    assert sorted((r.run_date, r.observed_rate) for r in got.collect()) == [("2022-01-19", 0.1), ("2022-01-20", 0.3)]
