"""Features as known when outreach was logged, against look-ups row by row."""

import pytest
from pyspark.sql import functions as F

from retainlift.operators.outreach_features import FEATURES_AT_OUTREACH_SQL, features_at_outreach
from retainlift.sources.tables import read_raw_tables
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = features_at_outreach(read_raw_tables(spark, base))
    assert_same_rows(got, duck(base).execute(FEATURES_AT_OUTREACH_SQL).fetchall())


@pytest.mark.parametrize("hot_min_rows", [1, 10_000])
def test_accounts_with_many_rows_get_the_same(spark, odd_dir, hot_min_rows):
    got = features_at_outreach(read_raw_tables(spark, odd_dir), hot_min_rows=hot_min_rows)
    assert_same_rows(got, duck(odd_dir).execute(FEATURES_AT_OUTREACH_SQL).fetchall())


def test_rows_of_usual_accounts_are_shuffled_twice_at_most(spark, tiny_dir):
    plan = features_at_outreach(read_raw_tables(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    # each table once by time, and all together by account
    assert plan.count("Exchange hashpartitioning") <= 5


@pytest.mark.parametrize("hot_min_rows", [1, 10_000])
def test_ties_instants_and_later_rows(spark, hot_min_rows):
    # made-up rows of one account; times are in minutes
    def table(rows, schema):
        return spark.createDataFrame(rows, schema + ", minute int").select(
            "*", F.timestamp_seconds(F.col("minute") * 60).alias("synced_at")).drop("minute")

    raw = {
        "subscriptions": table([("a", 1.0, "Free", 1.0, "monthly", 0, 5), ("a", 1.0, "Free", 1.0, "monthly", 1, 5),
                                ("a", 9.0, "Free", 1.0, "monthly", 1, 700)],
                               "account_id string, arr double, plan_tier string, seats double, billing_interval string, churned bigint"),
        "usage_stats": table([("a", 1, None, 1.0, 5), ("a", 2, None, 1.0, 5), ("a", 3, None, 1.0, 61)],
                             "account_id string, login_frequency bigint, feature_adoption bigint, session_depth double"),
        "support_tickets": table([("a", 4, None, 1), ("a", 4, None, 1)], "account_id string, ticket_volume bigint, severe_tickets bigint"),
        "cs_touches": table([("a", 1, 0, 5), ("a", 1, 0, 6), ("a", 1, 0, 6), ("a", 0, 0, 61), ("a", 0, 0, 200), ("b", 7, None, 9), (None, 1, 1, 9),
                             ("a", 1, 1, None)], "account_id string, received_cs_touch bigint, is_pilot bigint"),
    }
    rows = features_at_outreach(raw, hot_min_rows).select(
        "account_id", F.unix_timestamp("logged_at") / 60, "arr", "login_frequency", "ticket_volume", "is_churned").collect()
    assert sorted((tuple(None if v is None else v if isinstance(v, str) else int(v) for v in r) for r in rows), key=str) == sorted([
        ("a", 5, None, None, 4, 1), ("a", 6, 1, None, 4, 1), ("a", 6, 1, None, 4, 1), ("a", 61, 1, None, 4, 1),
        ("a", 200, 1, 3, 4, 1), ("b", 9, None, None, None, None), ("a", None, None, None, None, 1)], key=str)
