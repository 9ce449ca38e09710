"""Staging and the account mart against reference SQL and hand-made edge cases."""

import itertools

import pytest
from pyspark.sql import functions as F

from retainlift.columns import MART_COLUMNS
from retainlift.operators import joins
from retainlift.operators.joins import hot_key_counts, salted_left_join
from retainlift.operators.mart import build_account_mart
from retainlift.operators.staging import (STAGE_SUBSCRIPTIONS_SQL, STAGE_TICKETS_SQL, STAGE_TOUCHES_SQL,
                                          STAGE_USAGE_SQL, stage_all, stage_subscriptions)
from retainlift.sources.tables import read_raw, read_raw_tables
from retainlift.operators import staging
from tests.support import assert_same_rows, duck

CASES = [("subscriptions", staging.stage_subscriptions, STAGE_SUBSCRIPTIONS_SQL),
         ("usage_stats", staging.stage_usage, STAGE_USAGE_SQL),
         ("cs_touches", staging.stage_touches, STAGE_TOUCHES_SQL),
         ("support_tickets", staging.stage_tickets, STAGE_TICKETS_SQL)]


@pytest.mark.parametrize("table,stage,sql", CASES)
def test_staging_matches_sql(spark, odd_dir, table, stage, sql):
    assert_same_rows(stage(read_raw(spark, odd_dir, table)), duck(odd_dir).execute(sql).fetchall())


def test_mart_has_a_row_for_each_match(spark, odd_dir):
    staged = stage_all(read_raw_tables(spark, odd_dir))
    mart = build_account_mart(staged)
    assert mart.columns == MART_COLUMNS
    children = {}
    for name in ("usage", "touches", "tickets"):
        found = children[name] = {}
        for row in staged[name].collect():
            found.setdefault(row.account_id, []).append(row.asDict())
    expected = []
    for row in staged["subscriptions"].collect():
        matches = [children[name].get(row.account_id) if row.account_id is not None else None for name in children]
        for parts in itertools.product(*[m or [{}] for m in matches]):
            joined = {k: v for part in parts for k, v in part.items()} | row.asDict()
            expected.append([joined.get(c) for c in MART_COLUMNS])
    assert_same_rows(mart, expected)


def test_salted_mart_equals_plain_mart(spark, odd_dir):
    staged = stage_all(read_raw_tables(spark, odd_dir))
    plain = build_account_mart(staged, skew="off")
    salted = build_account_mart(staged, hot_min_rows=2, max_hot_keys=50, salt_rows=1)
    assert_same_rows(salted, plain.collect())


def test_casts_round_as_declared(spark):
    raw = spark.createDataFrame(
        [("a", 1.005, "Starter", 2.5, "monthly", 1), ("b", -2.345, "starter", 3.5, "annual", 2),
         ("c", None, None, 2.7, None, None), ("d", 10.0, " Enterprise ", 0.25, "Monthly", -1)],
        "account_id string, arr double, plan_tier string, seats double, billing_interval string, churned bigint")
    rows = {r.account_id: r for r in stage_subscriptions(raw).collect()}
    assert [rows[k].seats for k in "abcd"] == [2, 4, 3, 0]
    assert str(rows["a"].arr) == "1.01" and str(rows["b"].arr) == "-2.35"
    assert rows["b"].plan_tier == "starter" and rows["d"].plan_tier == " Enterprise "
    assert rows["b"].is_churned == 2 and rows["d"].is_churned == -1 and rows["c"].arr is None


def test_mart_join_laws(spark):
    subs = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 4.0)],
                                 "account_id string, arr double")
    subs = subs.selectExpr("account_id", "cast(arr as decimal(10,2)) arr", "'Starter' plan_tier",
                           "1 seats", "'monthly' billing_interval", "0 is_churned")
    usage = spark.createDataFrame([("b", 1, 2, 1.0), ("c", 3, 4, 2.0), ("c", 5, 6, 3.0),
                                   ("z", 7, 8, 4.0), (None, 9, 9, 9.0)],
                                  "account_id string, login_frequency int, feature_adoption int, session_depth double")
    usage = usage.withColumn("session_depth", F.col("session_depth").cast("decimal(10,2)"))
    touches = spark.createDataFrame([("a", 1, 0)], "account_id string, is_treated int, is_pilot int")
    tickets = spark.createDataFrame([("c", 1, 1)], "account_id string, ticket_volume int, severe_tickets int")
    mart = build_account_mart({"subscriptions": subs, "usage": usage, "touches": touches,
                               "tickets": tickets}, skew="off")
    counts = {r["account_id"]: r["n"] for r in mart.groupBy("account_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 1, "b": 1, "c": 2, None: 1}
    a = mart.where("account_id = 'a'").first()
    assert a.login_frequency is None and a.is_treated == 1


def test_salted_join_handles_hot_keys_on_both_sides(spark):
    left = spark.createDataFrame([("h", i) for i in range(20)] + [("x", 0), (None, 1), ("m", 2)],
                                 "k string, lv int")
    right = spark.createDataFrame([("h", i) for i in range(3)] + [("m", j) for j in range(30)] + [(None, 5)],
                                  "k string, rv int")
    expected = left.join(right, "k", "left").collect()
    got = salted_left_join(left, right, "k", split_right={"m": 5}, split_left={"h": 5}, salt_rows=1)
    assert_same_rows(got, expected)


def test_salted_join_salts_from_row_values(spark, capsys):
    # Salts must not depend on the order rows reach a task, so that a retried
    # task puts every row in the same bucket as before.
    left = spark.createDataFrame([("h", i) for i in range(40)] + [("h", 1), ("x", 0)], "k string, lv int")
    right = spark.createDataFrame([("h", 7), ("x", 8)], "k string, rv int")
    got = salted_left_join(left.repartition(3), right, "k", split_left={"h": 4}, salt_rows=1)
    got.explain(extended=True)
    assert "rand(" not in capsys.readouterr().out
    assert_same_rows(got, left.join(right, "k", "left").collect())


def test_salted_join_keeps_rows_without_matches_and_copies(spark):
    """Keys listed as hot without right rows keep their left rows; copies come back as often as they were."""
    left = spark.createDataFrame([("gone", 1), ("storm", 2), ("storm", 2), (None, 3), ("cold", 4)], "k string, a int")
    right = spark.createDataFrame([("storm", 7)] * 40 + [("storm", None)] * 3 + [("cold", 9), (None, 1)], "k string, b int")
    got = salted_left_join(left, right, "k", split_right={"gone": 9, "storm": 43}, salt_rows=5)
    plain = left.join(right, "k", "left")
    assert got.columns == plain.columns and got.count() == plain.count()
    assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()


def test_hot_keys_are_found_without_counting_every_key(spark, monkeypatch):
    many = spark.range(20_000).selectExpr("if(id < 900, 'hot', if(id < 1500, null, concat('k', id))) k")
    few = spark.createDataFrame([("b",)] * 3 + [("a",)] * 2 + [(None,)] * 4, "k string")
    counted, group = [], type(many).groupBy
    monkeypatch.setattr(type(many), "groupBy", lambda self, *by: counted.append((self, by)) or group(self, *by))
    found = hot_key_counts({"many": many, "few": few}, "k", max_keys=100, min_rows=3)
    assert found == {"many": {"hot": 900}, "few": {"b": 3}}
    by_key = [df for df, by in counted if "_key" in by]
    assert len(by_key) == 1 and by_key[0].select("_key").distinct().count() < 100
    # keys that share a hash are told apart
    monkeypatch.setattr(joins, "SHORT_HASHES", 1)
    assert hot_key_counts({"many": many, "few": few}, "k", max_keys=100, min_rows=3) == found
    assert hot_key_counts({"few": few}, "k", min_rows=5) == {"few": {}}
