"""The nightly chain, named tables and learners on other feature lists."""

import pytest

from retainlift import jobs
from retainlift.columns import FREE_TEXT_FEATURE
from retainlift.operators.learner import UpliftLearner
from retainlift.plans import nightly
from retainlift.sources.catalog import publish_table


def test_a_published_table_replaces_the_last_one(spark):
    first = publish_table(spark.range(5), "numbers_for_test")
    assert publish_table(spark.range(3), "numbers_for_test").count() == 3
    assert spark.table("numbers_for_test").count() == 3 and first.count() == 5
    spark.range(1).createOrReplaceTempView("view_for_test")
    with pytest.raises(ValueError, match="view_for_test"):
        publish_table(spark.range(3), "view_for_test")


def test_nightly_run_keeps_a_model_that_scores_alike(spark, tiny_dir):
    report = {r.cohort: r for r in jobs.nightly_retention_run(spark, tiny_dir).collect()}
    again = nightly.last_model(spark).transform(spark.table(nightly.MART)).where("cate is not null")
    means = {r.is_pilot: r[1] for r in again.groupBy("is_pilot").avg("cate").collect()}
    assert set(report) == {"bulk", "pilot"}
    assert report["bulk"].mean_cate == pytest.approx(means[0]) and report["pilot"].mean_cate == pytest.approx(means[1])
    assert spark.table(nightly.PERSUADABLE_LIST).where("quadrant <> 'Persuadable'").isEmpty()
    assert spark.table(nightly.OUTREACH_LIST).where("not should_intervene").isEmpty()


def test_catalog_counts_every_relation(spark, tiny_dir):
    rows = {r.relation: r for r in jobs.warehouse_catalog(spark, tiny_dir).collect()}
    assert len(rows) == 5 and rows["account_mart"].kind == "table"
    assert rows["account_mart"].n_accounts == rows["stage_subscriptions"].n_accounts
    assert rows["stage_usage"].n_rows == spark.read.parquet(f"{tiny_dir}/usage_stats.parquet").count()


def test_other_feature_lists(spark, tiny_dir):
    scores = jobs.chosen_feature_learner(spark, tiny_dir)
    turned = jobs.chosen_feature_learner(spark, tiny_dir, ("ticket_volume", "login_frequency"))
    assert scores.count() > 0 and scores.where("cate is null").isEmpty()
    total = [df.selectExpr("sum(cate)", "sum(p0)").first() for df in (scores, turned)]
    assert total[0][0] == pytest.approx(total[1][0], abs=1e-6) and total[0][1] == pytest.approx(total[1][1], abs=1e-6)
    with pytest.raises(ValueError, match="shoe_size"):
        UpliftLearner(["shoe_size"], []).fit(spark.table(nightly.MART))


def test_shared_statistics_need_equal_levels(spark, tiny_dir):
    odd = jobs.arm_level_mismatches(spark, tiny_dir).collect()
    assert odd
    with pytest.raises(ValueError, match="share statistics"):
        UpliftLearner(shared_preprocessor=True).fit(jobs.account_mart(spark, tiny_dir))


def test_holdout_and_reference(spark, tiny_dir):
    for r in jobs.holdout_validation(spark, tiny_dir).collect():
        assert 0 < r.brier < 0.5 and r.base_brier == pytest.approx(r.churn_rate * (1 - r.churn_rate))
    rows = jobs.propensity_scores_reference(spark, tiny_dir)
    assert rows.where("reference <= 0 or reference >= 1 or abs(fitted - reference - difference) > 1e-12").isEmpty()


def test_holdout_keeps_free_text_in_a_table(spark, tiny_dir, monkeypatch):
    asked = {}
    monkeypatch.setattr(jobs, "_holdout_validation", lambda mart, **params: asked.update(params))
    jobs.holdout_validation(spark, tiny_dir)
    assert asked["tabled"] == FREE_TEXT_FEATURE
