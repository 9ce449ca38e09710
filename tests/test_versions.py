"""Versions of published tables, and the rows that changed between two."""

from collections import Counter
from datetime import datetime

import pytest

from retainlift import jobs
from retainlift.columns import MART_COLUMNS, RAW_SCHEMAS
from retainlift.operators import mart
from retainlift.sources.catalog import changed_rows, publish_table, relation_sizes, restore_version, table_versions


def test_changes_lead_from_one_version_to_the_next_and_back(spark, odd_dir):
    changes = jobs.mart_version_changes(spark, odd_dir).collect()
    old, new = table_versions(spark, "versioned_account_mart")[-2:]
    before, after = (Counter(map(tuple, spark.read.parquet(p).collect())) for p in (old, new))
    expected = {row: (before[row], after[row]) for row in before.keys() | after.keys() if before[row] != after[row]}
    assert {tuple(r)[:13]: (r.n_before, r.n_after) for r in changes} == expected and len(changes) == len(expected) > 0
    assert changed_rows(spark.read.parquet(new), spark.table("versioned_account_mart")).isEmpty()
    restored = restore_version(spark, "versioned_account_mart", old)
    assert restored.columns == MART_COLUMNS and Counter(map(tuple, restored.collect())) == before
    assert Counter(map(tuple, spark.table("versioned_account_mart").collect())) == before


def test_a_failed_write_leaves_the_last_version(spark):
    publish_table(spark.range(3).selectExpr("id"), "numbers_of_test")
    with pytest.raises(Exception):
        publish_table(spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id"), "numbers_of_test")
    assert spark.table("numbers_of_test").count() == 3 and len(table_versions(spark, "numbers_of_test")) == 1
    with pytest.raises(ValueError, match="no version"):
        restore_version(spark, "numbers_of_test", "/elsewhere")


def test_both_versions_share_the_search_for_hot_accounts(spark, tmp_path, monkeypatch):
    early, late = datetime(2026, 1, 1), datetime(2026, 8, 1)
    rows = {"subscriptions": [(k, 9.0, "Starter", 2.0, "monthly", 0, early) for k in ("storm", "calm", None)],
            "usage_stats": [("storm", 1, 1, 1.0, late)] * 10_500 + [("calm", 1, 1, 1.0, early)],
            "cs_touches": [], "support_tickets": []}
    for table, columns in RAW_SCHEMAS.items():
        spark.createDataFrame(rows[table], ", ".join(map(" ".join, columns))).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(mart, "hot_key_counts", lambda *args, **kwargs: pytest.fail("searched again for one version"))
    changes = jobs.mart_version_changes(spark, str(tmp_path)).collect()
    assert sorted((r.account_id, r.login_frequency or 0, r.n_before, r.n_after) for r in changes) == [
        ("storm", 0, 1, 0), ("storm", 1, 0, 10_500)]


def test_relations_are_counted_with_one_group_per_account(spark):
    for name, keys in {"some_rows": ["a", "a", "A", "", None, None], "other_rows": ["a", "b"], "null_rows": [None], "no_rows": []}.items():
        spark.createDataFrame([(k,) for k in keys], "account_id string").createOrReplaceTempView(name)
    sizes = relation_sizes(spark, {"some_rows": "view", "other_rows": "table", "null_rows": "view", "no_rows": "view"})
    assert sorted(map(tuple, sizes.collect())) == [
        ("null_rows", "view", 1, 0), ("other_rows", "table", 2, 2), ("some_rows", "view", 6, 3)]
    assert "Aggregate [account_id#" in sizes._jdf.queryExecution().optimizedPlan().toString()
