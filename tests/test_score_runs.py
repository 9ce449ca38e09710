"""Reports on stored scoring runs, against reference SQL and by their laws."""

import pytest

from retainlift import jobs
from retainlift.operators import score_runs
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (jobs.target_list_changes, score_runs.TARGET_LIST_CHANGES_SQL),
    (jobs.score_drift, score_runs.SCORE_DRIFT_SQL),
    (jobs.contact_policy_value, score_runs.CONTACT_POLICY_VALUE_SQL),
    (jobs.pilot_uplift_curve, score_runs.PILOT_UPLIFT_CURVE_SQL)])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    con = duck(base)
    for run in ("scores_previous", "scores_latest"):
        con.execute(f"create view {run} as select * from '{base}/{run}.parquet'")
    assert_same_rows(job(spark, base), con.execute(sql).fetchall())


def test_a_run_compared_with_itself_has_no_changes(spark, tiny_dir):
    run = spark.read.parquet(f"{tiny_dir}/scores_latest.parquet")
    assert score_runs.target_list_changes(run, run.union(run)).count() == 0
    assert all(not r.p0_change for r in score_runs.score_drift(run, run).collect())


def test_exchanged_arms_flip_what_a_policy_saves(spark, tiny_dir):
    subs, touches = jobs.stage_subscriptions(spark, tiny_dir), jobs.stage_touches(spark, tiny_dir)
    scores = spark.read.parquet(f"{tiny_dir}/scores_previous.parquet")
    exchanged = touches.withColumn("is_treated", 1 - touches["is_treated"])
    one, other = ({r.policy: r for r in score_runs.contact_policy_value(subs, t, scores).collect()} for t in (touches, exchanged))
    assert all(other[p].saved == pytest.approx(-r.saved) and other[p].n_control == r.n_treated for p, r in one.items())
    nobody = score_runs.contact_policy_value(subs, touches.limit(0), scores).collect()
    assert [(r.n_control, r.saved, r.cost, r.net) for r in nobody] == [(0, None, 0.0, None)] * 4


def test_equal_scores_enter_the_curve_together(spark):
    subs = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1), ("d", None)], "account_id string, is_churned int")
    touches = spark.createDataFrame([("a", 1, 0), ("b", 1, 1), ("c", 1, 0), ("d", 1, 1)],
                                    "account_id string, is_pilot int, is_treated int")
    scores = spark.createDataFrame([("a", 0.0), ("b", -0.0), ("c", 0.5), ("d", 0.9)], "account_id string, cate double")
    rows = score_runs.pilot_uplift_curve(subs, touches, scores).orderBy("cate").collect()
    assert [tuple(r) for r in rows] == [(0.0, 2, 1, 2, 0, 1.0, 1.0), (0.5, 1, 0, 1, 0, None, None)]
