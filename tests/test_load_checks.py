"""Checks kept current by load, against a full check of all rows up to a day."""

import pytest
from pyspark.sql import functions as F

from retainlift.columns import RAW_SCHEMAS
from retainlift.operators.load_checks import all_checks, check_new_loads
from retainlift.operators.mart import build_account_mart
from retainlift.operators.quality import quality_report
from retainlift.operators.staging import stage_all
from retainlift.sources.tables import read_raw_tables


def up_to(raw, day):
    return {t: df.where(F.to_date("synced_at") <= F.lit(day).cast("date")) for t, df in raw.items()}


def full_check(raw):
    staged = stage_all(raw)
    return {tuple(r)[:3]: r.failures for r in quality_report(staged, build_account_mart(staged)).collect()}


def results(history):
    found = {}
    for r in history.collect():
        assert r.passed == (r.failures == 0)
        found.setdefault(str(r.load_day), {})[r.model, r.column, r.check] = r.failures
    return found


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return {t: df.cache() for t, df in read_raw_tables(spark, odd_dir).items()}


def test_every_batching_gives_what_full_checks_give(spark, raw, tmp_path):
    at_once = results(check_new_loads(spark, raw, str(tmp_path / "once")))
    days = sorted(at_once)
    assert all(set(checks) == set(all_checks()) and len(checks) == 34 for checks in at_once.values())
    for day in (days[0], days[len(days) // 2], days[-1]):
        assert at_once[day] == full_check(up_to(raw, day))
    store = str(tmp_path / "parts")
    for day in (days[3], days[40], days[-1]):
        in_parts = check_new_loads(spark, up_to(raw, day), store)
    assert results(in_parts) == at_once
    assert results(check_new_loads(spark, raw, store)) == at_once  # nothing new


def test_earlier_rows_are_not_read_again(spark, raw, tmp_path):
    day = "2026-06-01"
    store = str(tmp_path / "store")
    check_new_loads(spark, up_to(raw, day), store)
    later = {t: df.where(F.to_date("synced_at") > F.lit(day).cast("date")) for t, df in raw.items()}
    assert results(check_new_loads(spark, later, store)) == results(check_new_loads(spark, raw, str(tmp_path / "once")))


def test_failures_fall_when_the_subscription_arrives_and_a_cut_run_is_repeated(spark, tmp_path):
    def tables(**rows):  # made-up rows
        return {t: spark.createDataFrame(rows.get(t, []), ", ".join(f"{c} {k}" for c, k in schema))
                .withColumn("synced_at", F.col("synced_at")) for t, schema in RAW_SCHEMAS.items()}

    def at(text):
        return spark.sql(f"select timestamp'{text}'").first()[0]

    usage = [("a", 1, 1, 1.0, at("2026-01-01 10:00:00")), (None, 1, 1, 1.0, at("2026-01-01 11:00:00"))]
    subscriptions = [("a", 1.0, "Free", 1.0, "monthly", 0, at("2026-01-03 00:00:00")),
                     (None, None, "Free", 1.0, "monthly", 0, at("2026-01-03 00:00:00"))]
    store = str(tmp_path / "store")
    first = results(check_new_loads(spark, tables(usage_stats=usage), store))
    assert first["2026-01-01"]["usage", "account_id", "relationships"] == 1
    # a run that stopped before its history was written leaves these
    (tmp_path / "store" / "keys" / "batch=1").mkdir()
    (tmp_path / "store" / "history" / "batch=1" / "_temporary").mkdir(parents=True)
    now = results(check_new_loads(spark, tables(usage_stats=usage, subscriptions=subscriptions), store))
    assert sorted(now) == ["2026-01-01", "2026-01-03"]
    last = now["2026-01-03"]
    assert last["usage", "account_id", "relationships"] == 0
    assert last["subscriptions", "plan_tier", "accepted_values"] == 1
    assert last["mart", "account_id", "not_null"] == 1 and last["mart", "is_pilot", "not_null"] == 2


def test_tables_without_rows(spark, raw, tmp_path):
    nothing = {t: df.limit(0) for t, df in raw.items()}
    assert check_new_loads(spark, nothing, str(tmp_path / "none")).isEmpty()
