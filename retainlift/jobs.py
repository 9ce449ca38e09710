"""Ready-to-run jobs, one per report or table, each ``job(spark, base_dir)``.

``base_dir`` holds the raw extracts as ``<table>.parquet``.  Jobs that store
a table write it under the session's shared checkpoint folder
(``spark.checkpoint.dir``) in a fresh location per run, and return the
stored table read back.  Every job reads the whole of its input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import FREE_TEXT_FEATURE, KEY, MART_COLUMNS, SYNCED_AT
from .operators import experiment, features, quality, quarantine, reports, score_runs
from .operators.decisions import value_gate
from .operators.joins import hot_key_counts
from .operators.load_checks import check_new_loads
from .operators.mart import account_mart_from_dir, build_account_mart
from .operators.outreach_features import features_at_outreach as _features_at_outreach
from .operators.profiling import approx_distinct_keys as _approx_distinct_keys
from .operators.profiling import hot_accounts as _hot_accounts
from .operators.profiling import raw_table_profile as _raw_table_profile
from .operators.staging import stage_all, stage_subscriptions as _stage_subs
from .operators.staging import stage_tickets as _stage_tickets, stage_touches as _stage_touches
from .operators.staging import stage_usage as _stage_usage
from .operators.learner import UpliftLearner, holdout_validation as _holdout_validation, propensity_against_reference
from .plans import nightly, training
from .plans.warehouse import clean_warehouse_build as _clean_warehouse_build, warehouse_build as _warehouse_build
from .session import scratch_path
from .sources.catalog import changed_rows, publish_table, relation_sizes, table_versions
from .sources.tables import read_raw, read_raw_tables, read_table, write_table
from .sources.text_files import read_raw_text, read_text_table, write_text_table


def _raw(spark, base_dir):
    return read_raw_tables(spark, base_dir)


def _staged(spark, base_dir):
    return stage_all(_raw(spark, base_dir))


def _mart(spark, base_dir):
    return account_mart_from_dir(spark, base_dir)


# --- staging and the mart ----------------------------------------------------------

def stage_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_subs(read_raw(spark, base_dir, "subscriptions"))


def stage_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_usage(read_raw(spark, base_dir, "usage_stats"))


def stage_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_touches(read_raw(spark, base_dir, "cs_touches"))


def stage_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_tickets(read_raw(spark, base_dir, "support_tickets"))


def account_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the mart and store it as the table ``account_mart``, in place of the last one."""
    return publish_table(_mart(spark, base_dir), nightly.MART)


def warehouse_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staged relations as views and the mart as a table; count each by its name."""
    views = {"stage_subscriptions": stage_subscriptions, "stage_usage": stage_usage,
             "stage_touches": stage_touches, "stage_tickets": stage_tickets}
    for name, job in views.items():
        job(spark, base_dir).createOrReplaceTempView(name)
    account_mart(spark, base_dir)
    return relation_sizes(spark, dict.fromkeys(views, "view") | {nightly.MART: "table"})


def nightly_retention_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly.nightly_run(_mart(spark, base_dir))


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return _warehouse_build(spark, base_dir, scratch_path(spark, "warehouse_mart"))


def clean_account_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account from cleaned tables that pass every check."""
    return _clean_warehouse_build(spark, base_dir)


def mart_version_changes(spark: SparkSession, base_dir: str, before: str = "2026-07-01 00:00:00") -> DataFrame:
    """Publish the mart as it was ``before`` and as it is now; list the rows that changed."""
    name, raw = "versioned_account_mart", _raw(spark, base_dir)
    past = {t: df.where(F.col(SYNCED_AT) < F.lit(before).cast("timestamp")) for t, df in raw.items()}
    hot_keys = hot_key_counts(stage_all(raw), KEY)  # no key has more rows in the past
    for tables in (past, raw):
        publish_table(build_account_mart(stage_all(tables), hot_keys=hot_keys), name)
    return changed_rows(*[read_table(spark, path) for path in table_versions(spark, name)[-2:]])


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the mart as headered text and return the export read back as text."""
    path = scratch_path(spark, "mart_csv")
    write_text_table(_mart(spark, base_dir), path)
    return read_text_table(spark, path, MART_COLUMNS)


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land raw tables as text, read them back by header name, build and store the mart."""
    root = scratch_path(spark, "raw_csv")
    raw = _raw(spark, base_dir)
    texts = {}
    for name, df in raw.items():
        write_text_table(df, f"{root}/{name}")
        texts[name] = read_raw_text(spark, f"{root}/{name}", name)
    mart_path = scratch_path(spark, "mart_from_csv")
    write_table(build_account_mart(stage_all(texts)), mart_path)
    return read_table(spark, mart_path)


# --- data quality ------------------------------------------------------------------

def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = _staged(spark, base_dir)
    return quality.quality_report(staged, build_account_mart(staged))


def quality_by_load(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """All checks at the end of each day's load.

    With the folder of an earlier run as ``store``, only loads that it doesn't know are read and checked.
    """
    return check_new_loads(spark, _raw(spark, base_dir), store or scratch_path(spark, "load_checks"))


def not_null_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.not_null_failures(_staged(spark, base_dir))


def duplicate_account_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_account_ids(_staged(spark, base_dir))


def unexpected_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unexpected_values(_staged(spark, base_dir))


def orphan_child_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_child_rows(_staged(spark, base_dir))


def mart_fanout_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.mart_fanout_accounts(_staged(spark, base_dir))


def missing_feature_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_feature_accounts(_mart(spark, base_dir))


def invalid_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine failing raw rows (and store clean staged rows); return the quarantine."""
    q = scratch_path(spark, "quarantine")
    quarantine.quarantine_raw_rows(_raw(spark, base_dir), q, scratch_path(spark, "clean_staged"))
    return read_table(spark, q)


def raw_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _raw_table_profile(_raw(spark, base_dir))


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _approx_distinct_keys(_raw(spark, base_dir))


def hot_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hot_accounts(_raw(spark, base_dir))


def merge_subscription_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    from .streaming.upsert import upsert_subscription_loads
    target = scratch_path(spark, "subscriptions_current")
    upsert_subscription_loads(spark, f"{base_dir.rstrip('/')}/subscriptions.parquet", target,
                              scratch_path(spark, "subscriptions_current_ckpt"))
    return read_table(spark, target).select(
        "account_id", "arr", "plan_tier", "seats", "billing_interval", "churned", "synced_at")


# --- cohorts, features and experiment checks --------------------------------------

def cohort_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_split(_mart(spark, base_dir))


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.model_frame(_mart(spark, base_dir), 0)


def _bulk_stats(spark, base_dir):
    frame = features.model_frame(_mart(spark, base_dir), 0)
    return frame, features.fit_feature_stats(frame, by_arm=False)


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = features.model_frame(_mart(spark, base_dir), 0)
    return features.feature_statistics(features.fit_feature_stats(frame, categorical=()), spark)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = features.model_frame(_mart(spark, base_dir), 0)
    stats = features.fit_feature_stats(frame, categorical=(), by_arm=False)
    return features.standardize(frame, stats["bulk"])


def feature_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_levels(features.model_frame(_mart(spark, base_dir), 0))


def arm_level_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text levels of the features that only one bulk arm has seen."""
    return features.arm_level_mismatches(features.model_frame(_mart(spark, base_dir), 0))


def one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = _mart(spark, base_dir)
    stats = features.fit_feature_stats(features.model_frame(mart, 0), by_arm=False)
    return features.one_hot(features.model_frame(mart, None), stats["bulk"])


def one_hot_features_sparse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set indicators of each usable row, numbered over the levels of the bulk rows."""
    mart = account_mart(spark, base_dir)
    levels = features.feature_levels(features.model_frame(mart, 0))
    return features.sparse_one_hot(features.model_frame(mart, None), levels)


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, stats = _bulk_stats(spark, base_dir)
    return features.design_matrix(frame, stats["bulk"])


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.class_weights(features.model_frame(_mart(spark, base_dir), 0))


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_summary(_mart(spark, base_dir))


def effect_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.effect_estimates(_mart(spark, base_dir))


def pilot_uplift_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pilot_uplift_by_segment(_mart(spark, base_dir))


def covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.covariate_balance(_mart(spark, base_dir))


def cohort_arm_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_arm_outcomes(_mart(spark, base_dir))


def training_data_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.training_data_validation(_mart(spark, base_dir))


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_feature_quantiles(_mart(spark, base_dir))


def features_at_outreach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with the features as they were known when outreach was logged."""
    return _features_at_outreach(_raw(spark, base_dir))


def select_pilot(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return experiment.select_pilot(read_raw(spark, base_dir, "subscriptions"), seed=seed)


def randomize_arms(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return experiment.randomize_arms(stage_touches(spark, base_dir), seed=seed)


# --- stored scoring runs -----------------------------------------------------------

def _runs(spark, base_dir) -> list[DataFrame]:
    return [spark.read.parquet(f"{base_dir.rstrip('/')}/{t}.parquet") for t in ("scores_previous", "scores_latest")]


def target_list_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_runs.target_list_changes(*_runs(spark, base_dir))


def score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_runs.score_drift(*_runs(spark, base_dir))


def pilot_uplift_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_runs.pilot_uplift_curve(stage_subscriptions(spark, base_dir), stage_touches(spark, base_dir),
                                         _runs(spark, base_dir)[0])


def contact_policy_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_runs.contact_policy_value(stage_subscriptions(spark, base_dir), stage_touches(spark, base_dir),
                                           _runs(spark, base_dir)[0])


# --- the fitted learner ------------------------------------------------------------

def train_uplift_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.training_report(spark, base_dir)


def t_learner_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fitted number: coefficients, calibrators and feature statistics."""
    model = training.fitted_model(spark, base_dir)
    coefs = model.coefficient_table(spark).withColumn("fit_set", F.lit(None).cast("string"))
    stats = features.feature_statistics(model.stats, spark)
    long = stats.selectExpr("'feature_statistics' as model", "feature as term", "mean as value",
                            "fit_set")
    return coefs.unionByName(long)


def propensity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir, calibrate=False)
    bulk = _mart(spark, base_dir).where(quality.usable_row() & (F.col("is_pilot") == 0))
    return model.propensity_scores(bulk).select(KEY, "is_treated", "propensity", "clipped", "ipw")


def propensity_scores_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted propensities beside those of a published model with fixed coefficients."""
    mart = account_mart(spark, base_dir)
    model = training.fitted_model(spark, base_dir, calibrate=False)
    return propensity_against_reference(mart.where(quality.usable_row() & (F.col("is_pilot") == 0)), model)


def holdout_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _holdout_validation(account_mart(spark, base_dir), tabled=FREE_TEXT_FEATURE)


def chosen_feature_learner(spark: SparkSession, base_dir: str, numeric=("login_frequency", "ticket_volume"),
                           categorical=("plan_tier",)) -> DataFrame:
    """Uplift of every usable row from a learner that knows the chosen features only."""
    chosen = [*numeric, *categorical]
    mart = account_mart(spark, base_dir).select(KEY, *chosen, "is_treated", "is_pilot", "is_churned")
    tabled = FREE_TEXT_FEATURE if FREE_TEXT_FEATURE in categorical else None
    model = UpliftLearner(numeric, categorical, tabled=tabled).fit(mart)
    return model.transform(mart.where(quality.usable_row(chosen))).select(KEY, "p0", "p1", "cate")


def _arm_model(spark, base_dir, name: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir)
    fit = getattr(model, name)
    return model.coefficient_table(spark).where(F.col("model") == name).select(
        "term", F.col("value").alias("coefficient"), F.lit(fit.weight_sum).alias("weight_sum"),
        F.lit(fit.iterations).alias("iterations"))


def control_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _arm_model(spark, base_dir, "control")


def treated_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _arm_model(spark, base_dir, "treated")


def cate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.score_accounts(spark, base_dir).select(KEY, "p0", "p1", "cate")


def uncalibrated_cate(spark: SparkSession, base_dir: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir, calibrate=False)
    return model.transform(_mart(spark, base_dir), calibrate=False).select(KEY, "p0", "p1", "cate", "quadrant")


def score_new_accounts(spark: SparkSession, base_dir: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Scores of accounts that arrived ``since``, by the learner kept from before."""
    return training.score_new_accounts(_raw(spark, base_dir), since)


def score_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the mart joined with scores and quadrants for reporting tools."""
    path = scratch_path(spark, "scored_accounts")
    write_table(training.score_accounts(spark, base_dir), path, partition_by=["is_pilot"])
    return read_table(spark, path)


def score_writeback(spark: SparkSession, base_dir: str, cost: float = 50.0,
                    roi_multiple: float = 3.0) -> DataFrame:
    """Store per-account scores, quadrants and gate decisions, replaced on each run."""
    gated = value_gate(training.score_accounts(spark, base_dir), cost, roi_multiple)
    out = gated.select(KEY, "arr", "is_pilot", "p0", "p1", "cate", "quadrant",
                       "expected_retention_value", "roi_threshold", "should_intervene")
    return publish_table(out, "score_writeback")


def daily_outreach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both published lists in one table, tagged by ``list_name``."""
    outreach, persuadable = training.daily_outreach(spark, base_dir)
    cols = [KEY, "arr", "p0", "p1", "cate", "quadrant", "expected_retention_value", "should_intervene"]
    return (outreach.select(F.lit("outreach").alias("list_name"), *cols)
            .unionByName(persuadable.select(F.lit("persuadable").alias("list_name"), *cols)))


def shared_preprocessor_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quadrants under per-model statistics against shared last-fitted statistics."""
    own = training.fitted_model(spark, base_dir)
    shared = training.fitted_model(spark, base_dir, shared_preprocessor=True,
                                   allow_level_mismatches=True)
    a = own.transform(_mart(spark, base_dir)).select(F.col("quadrant").alias("own_quadrant"), *MART_COLUMNS)
    b = shared.transform(a).withColumnRenamed("quadrant", "shared_quadrant")
    return (b.groupBy("own_quadrant", "shared_quadrant").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("changed", ~F.col("own_quadrant").eqNullSafe(F.col("shared_quadrant"))))


def ipw_effect_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk average effect of outreach on churn with clipped inverse weights.

    Horvitz-Thompson and normalized (Hajek) estimates of
    E[churn | control] - E[churn | treated], beside the naive difference.
    """
    model = training.fitted_model(spark, base_dir)
    bulk = model.propensity_scores(_mart(spark, base_dir).where(
        quality.usable_row() & (F.col("is_pilot") == 0)))
    return reports.ipw_effect(bulk)


def weighted_covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir)
    bulk = model.propensity_scores(_mart(spark, base_dir).where(
        quality.usable_row() & (F.col("is_pilot") == 0)))
    raw = reports.covariate_balance(bulk).withColumn("weighting", F.lit("none"))
    weighted = reports.covariate_balance(bulk, weight_col="ipw").withColumn("weighting", F.lit("ipw"))
    return raw.unionByName(weighted)


def propensity_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir)
    bulk = model.propensity_scores(_mart(spark, base_dir).where(
        quality.usable_row() & (F.col("is_pilot") == 0)))
    return reports.propensity_overlap(bulk, *model.clip_bounds)


def churn_model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    model = training.fitted_model(spark, base_dir)
    scored = model.transform(_mart(spark, base_dir).where(quality.usable_row() & (F.col("is_pilot") == 1)))
    return reports.arm_auc(scored)


# --- streaming ---------------------------------------------------------------------

def stream_row_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check raw rows as a stream into a quarantine table; summarize per check."""
    from .streaming.row_checks import check_stream, check_summary
    q = scratch_path(spark, "stream_quarantine")
    check_stream(spark, base_dir, q, scratch_path(spark, "stream_quarantine_ckpt"))
    return check_summary(read_table(spark, q))


def stream_account_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the stored mart from raw streams and return it once input is read."""
    from .streaming.mart_stream import maintain_mart, read_mart
    mart = scratch_path(spark, "stream_mart")
    maintain_mart(spark, base_dir, scratch_path(spark, "stream_staged"), mart,
                  scratch_path(spark, "stream_mart_ckpt"))
    return read_mart(spark, mart)
