"""Scaling, encoding and the logistic fits against an independent NumPy solve."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlift import jobs
from retainlift.operators.features import (SPARSE_ONE_HOT_SQL, design_matrix, feature_levels, fit_feature_stats, model_frame,
                                           one_hot, sparse_one_hot, standardize)
from retainlift.operators.logistic import fit_logistic, platt_calibrate
from retainlift.operators.mart import build_account_mart
from retainlift.operators.staging import stage_all
from retainlift.sources.tables import read_raw_tables
from tests.support import assert_same_rows, duck


def test_population_scaling_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, "b", 0), (2.0, 5.0, "a", 1), (3.0, 5.0, "c", 0)],
                               "x double, k double, cat string, w int")
    stats = fit_feature_stats(df, ["x", "k"], ["cat"], by_arm=False)["bulk"]
    z = [r[0] for r in df.select(stats.z("x")).collect()]
    assert np.allclose(z, [-1.224744871391589, 0.0, 1.224744871391589])
    assert [r[0] for r in df.select(stats.z("k")).collect()] == [0.0, 0.0, 0.0]
    assert stats.levels["cat"] == ["a", "b", "c"]


def test_unseen_level_encodes_like_baseline(spark):
    fit = spark.createDataFrame([("Enterprise",), ("Professional",), ("Starter",)], "plan_tier string")
    fit = fit.withColumn("w", F.lit(0)).withColumn("account_id", F.col("plan_tier"))
    stats = fit_feature_stats(fit, [], ["plan_tier"], by_arm=False)["bulk"]
    score = spark.createDataFrame([("Free",), ("Enterprise",), ("Starter",)], "plan_tier string") \
        .withColumn("account_id", F.col("plan_tier"))
    rows = {(r.account_id, r.level): r.indicator for r in one_hot(score, stats).collect()}
    assert rows[("Free", "Professional")] == 0.0 and rows[("Free", "Starter")] == 0.0
    assert rows[("Enterprise", "Starter")] == 0.0 and rows[("Starter", "Starter")] == 1.0


def test_sparse_indicators_match_reference_sql(spark, odd_dir):
    got = jobs.one_hot_features_sparse(spark, odd_dir).collect()
    assert_same_rows(got, duck(odd_dir, jobs.account_mart(spark, odd_dir)).execute(SPARSE_ONE_HOT_SQL).fetchall())


def test_sparse_indicators_name_set_ones_whatever_the_number_of_levels(spark):
    rows = spark.range(3_000).selectExpr("cast(id as string) as account_id", "concat('t', id % 1000) as plan_tier",
                                         "if(id % 2 = 0, 'annual', 'monthly') as billing_interval")
    levels = feature_levels(rows)
    unseen = rows.limit(1).selectExpr("'x' as account_id", "'T1' as plan_tier", "'monthly' as billing_interval")
    found = {r.account_id: (r.size, r.positions) for r in sparse_one_hot(rows.union(unseen), levels).collect()}
    assert len(found) == 3_001 and found["0"] == (1000, []) and found["x"] == (1000, [999])
    assert found["1001"] == (1000, [0, 999])  # t1 follows t0
    none = sparse_one_hot(rows.limit(1), levels.limit(0)).first()
    assert (none.size, none.positions) == (0, [])


def _numpy_logistic(X, y, w, lam):
    """Newton's method on sum w*logloss + lam/2 |beta|^2 (intercept unpenalized)."""
    X1 = np.hstack([np.ones((len(X), 1)), X])
    th = np.zeros(X1.shape[1])
    pen = np.full(X1.shape[1], lam)
    pen[0] = 0
    for _ in range(100):
        s = 1 / (1 + np.exp(-X1 @ th))
        g = X1.T @ (w * (s - y)) + pen * th
        H = (X1 * (w * s * (1 - s))[:, None]).T @ X1 + np.diag(pen)
        step = np.linalg.solve(H, g)
        th -= step
        if np.abs(step).max() < 1e-13:
            break
    return th


@pytest.fixture(scope="module")
def bulk(spark, tiny_dir):
    mart = build_account_mart(stage_all(read_raw_tables(spark, tiny_dir)))
    frame = model_frame(mart, 0).cache()
    stats = fit_feature_stats(frame)["bulk"]
    return frame, stats


def test_newton_matches_numpy(spark, bulk):
    frame, stats = bulk
    weight = F.when(F.col("w") == 1, F.lit(1.7)).otherwise(F.lit(0.6))
    fit = fit_logistic(frame, stats.numeric_columns(), stats.numeric, F.col("w"), weight, C=1.0,
                       categorical=stats.encoded_levels())
    design = frame.select(F.array(*stats.design_columns()).alias("x"), "w",
                          weight.alias("c")).collect()
    X = np.array([r.x for r in design])
    th = _numpy_logistic(X, np.array([r.w for r in design], float), np.array([r.c for r in design]), 1.0)
    assert abs(fit.intercept - th[0]) < 1e-7
    assert np.abs(np.array(fit.coefficients) - th[1:]).max() < 1e-7


def test_platt_matches_numpy_soft_targets(spark, bulk):
    frame, _ = bulk
    margin = (F.col("ticket_volume") - F.col("login_frequency") / 3) / 5
    a, c, n, n1 = platt_calibrate(frame, margin, F.col("y"))
    rows = frame.select(margin.alias("m"), "y").collect()
    m = np.array([r.m for r in rows])
    y = np.array([r.y for r in rows], float)
    t = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n - n1 + 2))
    th = _numpy_logistic(m[:, None], t, np.ones(len(m)), 0.0)
    assert n == len(rows) and n1 == int(y.sum())
    assert math.isclose(a, th[1], abs_tol=1e-7) and math.isclose(c, th[0], abs_tol=1e-7)


def test_lbfgs_agrees_with_newton(spark, bulk):
    frame, stats = bulk
    args = (frame, stats.numeric_columns(), stats.numeric, F.col("y"), None, 1.0)
    newton = fit_logistic(*args, categorical=stats.encoded_levels())
    lbfgs = fit_logistic(*args, categorical=stats.encoded_levels(), solver="lbfgs")
    assert np.abs(np.array(newton.coefficients) - np.array(lbfgs.coefficients)).max() < 5e-2


def test_unfinished_fit_is_an_error(spark, bulk):
    frame, stats = bulk
    with pytest.raises(ValueError, match="not converged"):
        fit_logistic(frame, stats.numeric_columns(), stats.numeric, F.col("y"), None, 1.0, max_iter=1)


def test_levels_of_one_feature_are_numbered_by_several_tasks(spark):
    many = spark.range(5_000).select(F.format_string("tier %05d", "id").alias("plan_tier"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = feature_levels(many, ["plan_tier"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert [r.position for r in sorted(rows, key=lambda r: r.level)] == list(range(5_000))
    assert len({r.task for r in rows}) > 1


def test_many_levels_and_no_rows(spark, bulk):
    frame, _ = bulk
    many = frame.limit(1).drop("plan_tier").crossJoin(
        spark.range(12_000).select(F.format_string("tier %05d", "id").alias("plan_tier")))
    levels = feature_levels(many, ["plan_tier"])
    assert levels.count() == 12_000 and levels.where("is_baseline").first().level == "tier 00000"
    assert len(fit_feature_stats(many, by_arm=False)["bulk"].levels["plan_tier"]) == 12_000
    empty = fit_feature_stats(frame.limit(0))
    assert standardize(frame.limit(0), empty["bulk"]).count() == 0
    assert design_matrix(frame.limit(0), empty["bulk"]).count() == 0


def test_plans_of_indicators_do_not_grow_with_the_levels(spark):
    rows = spark.range(2_000).selectExpr("cast(id as string) as account_id", "format_string('t%04d', id) as plan_tier", "id as x")
    sizes = []
    for n in (10, 2_000):
        stats = fit_feature_stats(rows.limit(n).withColumn("w", F.lit(0)), ["x"], ["plan_tier"], by_arm=False)["bulk"]
        dense, long = design_matrix(rows.limit(3), stats), one_hot(rows.limit(3), stats)
        assert {r.account_id: r.features[1:] for r in dense.collect()} == {
            str(i): [float(j == i) for j in range(1, n)] for i in range(3)}
        assert long.count() == 3 * (n - 1) and long.agg(F.sum("indicator")).first()[0] == 2
        sizes.append([len(df._jdf.queryExecution().analyzed().toString()) for df in (dense, long)])
    assert all(large < small + 200 for small, large in zip(*sizes))
