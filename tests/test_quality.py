"""Data-quality checks: reference SQL on odd rows and the hand-made edge cases."""

from pyspark.sql import functions as F

from retainlift.operators import quality
from retainlift.operators.mart import build_account_mart
from retainlift.operators.quarantine import INVALID_RAW_ROWS_SQL, invalid_raw_rows
from retainlift.operators.staging import stage_all
from retainlift.plans.warehouse import WAREHOUSE_BUILD_SQL, warehouse_build
from retainlift.sources.tables import read_raw_tables
from tests.support import assert_same_rows, duck


def _staged(spark, d):
    return stage_all(read_raw_tables(spark, d))


def test_reports_match_sql(spark, odd_dir):
    staged = _staged(spark, odd_dir)
    mart = build_account_mart(staged)
    con = duck(odd_dir, mart)
    pairs = [
        (quality.not_null_failures(staged), quality.NOT_NULL_FAILURES_SQL),
        (quality.duplicate_account_ids(staged), quality.DUPLICATE_ACCOUNT_IDS_SQL),
        (quality.unexpected_values(staged), quality.UNEXPECTED_VALUES_SQL),
        (quality.orphan_child_rows(staged), quality.ORPHAN_CHILD_ROWS_SQL),
        (quality.mart_fanout_accounts(staged), quality.MART_FANOUT_ACCOUNTS_SQL),
        (quality.quality_report(staged, mart), quality.QUALITY_REPORT_SQL),
        (quality.missing_feature_accounts(mart), quality.MISSING_FEATURE_ACCOUNTS_SQL),
    ]
    for df, sql in pairs:
        assert_same_rows(df, con.execute(sql).fetchall())


def test_invalid_rows_and_warehouse_match_sql(spark, odd_dir, tmp_path):
    con = duck(odd_dir, build_account_mart(_staged(spark, odd_dir)))
    assert_same_rows(invalid_raw_rows(read_raw_tables(spark, odd_dir)),
                     con.execute(INVALID_RAW_ROWS_SQL).fetchall())
    report = warehouse_build(spark, odd_dir, str(tmp_path / "mart"))
    assert_same_rows(report, con.execute(WAREHOUSE_BUILD_SQL).fetchall())
    assert report.count() == 28 and not (tmp_path / "mart").exists()


def _model(spark, model, rows, schema):
    base = {"subscriptions": "account_id string, arr decimal(10,2), plan_tier string, seats int, "
                             "billing_interval string, is_churned int",
            "usage": "account_id string, login_frequency int, feature_adoption int, session_depth decimal(10,2)",
            "touches": "account_id string, is_treated int, is_pilot int",
            "tickets": "account_id string, ticket_volume int, severe_tickets int"}
    frames = {m: spark.createDataFrame([], s) for m, s in base.items()}
    frames[model] = spark.createDataFrame(rows, schema or base[model])
    return frames


def _check(report, model, column, check):
    return report.where((F.col("model") == model) & (F.col("column") == column)
                        & (F.col("check") == check)).first()["failures"]


def test_not_null_and_unique_edge_cases(spark):
    rows = [(k, 1.0, "Starter", 1, "monthly", 0) for k in ["a", "a", "a", None, None]]
    staged = _model(spark, "subscriptions", rows, "account_id string, arr double, plan_tier string, "
                                                  "seats int, billing_interval string, is_churned int")
    report = quality.staging_checks(staged)
    assert _check(report, "subscriptions", "account_id", "not_null") == 2
    assert _check(report, "subscriptions", "account_id", "unique") == 1


def test_accepted_values_counts_distinct_offenders(spark):
    rows = [(str(i), 1.0, t, 1, "monthly", 0) for i, t in
            enumerate(["Starter", "starter", "Free", "Free", None])]
    staged = _model(spark, "subscriptions", rows, "account_id string, arr double, plan_tier string, "
                                                  "seats int, billing_interval string, is_churned int")
    report = quality.staging_checks(staged)
    assert _check(report, "subscriptions", "plan_tier", "accepted_values") == 2
    values = {r["value"] for r in quality.unexpected_values(staged).collect()}
    assert values == {"starter", "Free"}


def test_relationships_count_orphan_rows(spark):
    staged = _model(spark, "usage", [(k, 1, 1, None) for k in ["a", "z", "z", None]], None)
    staged["subscriptions"] = spark.createDataFrame(
        [("a", None, None, None, None, None)],
        "account_id string, arr decimal(10,2), plan_tier string, seats int, billing_interval string, is_churned int")
    report = quality.staging_checks(staged)
    assert _check(report, "usage", "account_id", "relationships") == 2
    orphans = {(r["account_id"], r["n_rows"]) for r in quality.orphan_child_rows(staged).collect()}
    assert orphans == {("z", 2)}
