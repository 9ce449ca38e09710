"""Pilot assignment and the summary reports."""

import pytest
from pyspark.sql import functions as F

from retainlift.columns import NUMERIC_FEATURES
from retainlift.operators import experiment, features, reports
from retainlift.operators.mart import build_account_mart
from retainlift.operators.profiling import (HOT_ACCOUNTS_SQL, RAW_TABLE_PROFILE_SQL, approx_distinct_keys,
                                            hot_accounts, raw_table_profile)
from retainlift.operators.staging import stage_all
from retainlift.sources.tables import read_raw, read_raw_tables
from tests.support import assert_same_rows, duck


def test_select_pilot_is_exact_and_layout_free(spark, tiny_dir):
    subs = read_raw(spark, tiny_dir, "subscriptions")
    n_accounts = subs.where("account_id is not null").select("account_id").distinct().count()
    a = experiment.select_pilot(subs, seed=7)
    b = experiment.select_pilot(subs.repartition(13).orderBy(F.rand(3)), seed=7)
    chosen_a = {r.account_id for r in a.where("is_pilot = 1").collect()}
    chosen_b = {r.account_id for r in b.where("is_pilot = 1").collect()}
    assert a.count() == n_accounts and len(chosen_a) == n_accounts // 10 and chosen_a == chosen_b
    other = {r.account_id for r in experiment.select_pilot(subs, seed=8).where("is_pilot = 1").collect()}
    assert other != chosen_a
    assert experiment.select_pilot(subs, seed=7, n=25).where("is_pilot = 1").count() == 25


def test_randomize_arms_keeps_bulk_and_agrees_per_account(spark):
    rows = [("a", 1, 0), ("a", 1, 0), ("b", 0, 1), ("c", None, 1)] + [(f"p{i}", 1, 0) for i in range(400)]
    df = spark.createDataFrame(rows, "account_id string, is_pilot int, is_treated int")
    out = experiment.randomize_arms(df, seed=1).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r.account_id, set()).add(r.is_treated)
    assert by["b"] == {1} and by["c"] == {1} and len(by["a"]) == 1
    share = sum(r.is_treated for r in out if r.account_id.startswith("p")) / 400
    assert 0.4 < share < 0.6


def test_reports_match_sql(spark, odd_dir):
    mart = build_account_mart(stage_all(read_raw_tables(spark, odd_dir)))
    con = duck(odd_dir, mart)
    pairs = [(reports.cohort_split(mart), reports.COHORT_SPLIT_SQL),
             (reports.cohort_summary(mart), reports.COHORT_SUMMARY_SQL),
             (reports.effect_estimates(mart), reports.EFFECT_ESTIMATES_SQL),
             (reports.pilot_uplift_by_segment(mart), reports.PILOT_UPLIFT_BY_SEGMENT_SQL),
             (reports.covariate_balance(mart), reports.COVARIATE_BALANCE_SQL),
             (reports.cohort_arm_outcomes(mart), reports.COHORT_ARM_OUTCOMES_SQL),
             (reports.training_data_validation(mart), reports.TRAINING_DATA_VALIDATION_SQL)]
    frame = features.model_frame(mart, 0)
    stats = features.fit_feature_stats(frame)
    pairs += [(frame, features.MODEL_FRAME_SQL),
              (features.feature_statistics(stats, spark), features.FEATURE_STATISTICS_SQL),
              (features.standardize(frame, stats["bulk"]), features.STANDARDIZE_FEATURES_SQL),
              (features.feature_levels(frame), features.FEATURE_LEVELS_SQL),
              (features.design_matrix(frame, stats["bulk"]), features.DESIGN_MATRIX_SQL),
              (features.class_weights(frame), features.CLASS_WEIGHTS_SQL)]
    for df, sql in pairs:
        assert_same_rows(df, con.execute(sql).fetchall())


def test_profiles_match_sql(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    con = duck(odd_dir)
    assert_same_rows(raw_table_profile(raw), con.execute(RAW_TABLE_PROFILE_SQL).fetchall())
    assert_same_rows(hot_accounts(raw), con.execute(HOT_ACCOUNTS_SQL).fetchall())
    exact = {t: con.execute(f"select count(distinct account_id) from {t}").fetchone()[0] for t in raw}
    for r in approx_distinct_keys(raw).collect():
        assert abs(r.approx_keys - exact[r.table_name]) <= 0.05 * exact[r.table_name]


def test_quantiles_are_within_rank_tolerance(spark, odd_dir):
    mart = build_account_mart(stage_all(read_raw_tables(spark, odd_dir)))
    got = reports.approx_feature_quantiles(mart).collect()
    values = {}
    for r in mart.select(reports.cohort_label().alias("c"), "ticket_volume").collect():
        if r.c and r.ticket_volume is not None:
            values.setdefault(r.c, []).append(float(r.ticket_volume))
    for r in got:
        if r.feature != "ticket_volume":
            continue
        v = sorted(values[r.cohort])
        n = len(v)
        assert r.n == n
        lo = sum(x < r.value for x in v) + 1
        hi = sum(x <= r.value for x in v)
        target = n * r.q
        assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1


def test_covariate_balance_reads_its_rows_once(spark):
    numbers = [F.col("id").alias(c) for c in NUMERIC_FEATURES]
    rows = spark.range(40).select(*numbers, F.lit("a").alias("plan_tier"), F.lit("b").alias("billing_interval"),
                                  F.lit(0).alias("is_pilot"), (F.col("id") % 2).alias("is_treated"), F.lit(1).alias("is_churned"))
    balance = reports.covariate_balance(rows)
    assert balance._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert {(r.feature, r.mean_treated - r.mean_control) for r in balance.collect()} == {(c, 1.0) for c in NUMERIC_FEATURES}
