"""The cleaned mart against plain loops over the staged rows."""

from datetime import datetime

from retainlift.columns import ACCEPTED_VALUES, KEY, MART_COLUMNS, MODEL_OF_TABLE, RAW_SCHEMAS, SYNCED_AT
from retainlift.operators.cleaning import clean_mart, clean_tables
from retainlift.operators.staging import STAGERS
from retainlift.plans import warehouse
from retainlift.sources.tables import read_raw_tables


def plain_mart(raw):
    kept = {}
    for table, df in raw.items():
        model, last = MODEL_OF_TABLE[table], {}
        accepted = {c: v for m, c, v in ACCEPTED_VALUES if m == model}
        for r in STAGERS[table](df, keep=(SYNCED_AT,)).collect():
            row = r.asDict()
            at = row.pop(SYNCED_AT)
            if None in row.values() or any(row[c] not in v for c, v in accepted.items()):
                continue
            last.setdefault(row[KEY], {}).setdefault(at, set()).add(tuple(row.items()))
        newest = {k: times[max(times)] for k, times in last.items()}
        kept[model] = {k: dict(next(iter(rows))) for k, rows in newest.items() if len(rows) == 1}
    mart = {}
    for k in kept["subscriptions"].keys() & kept["touches"].keys():
        row = {c: v for model in kept.values() for c, v in model.get(k, {}).items()}
        mart[k] = tuple(row.get(c) for c in MART_COLUMNS)
    return mart


def test_clean_mart_matches_plain_loops(spark, odd_dir):
    mart = warehouse.clean_warehouse_build(spark, odd_dir)  # raises if a check fails
    rows = mart.collect()
    assert {r[KEY]: tuple(r) for r in rows} == plain_mart(read_raw_tables(spark, odd_dir)) and len(rows) > 100
    reasons = {x for r in spark.table(warehouse.QUARANTINE).select("reasons").distinct().collect() for x in r.reasons}
    assert {"orphaned", "arr:not_null", "plan_tier:accepted_values"} <= reasons


def test_rows_sent_again_change_nothing_and_ties_go(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    twice = {name: df.union(df) for name, df in raw.items()}
    assert clean_mart(clean_tables(twice)[0]).exceptAll(clean_mart(clean_tables(raw)[0])).isEmpty()
    one = clean_mart(clean_tables(raw)[0]).first()[KEY]
    table = raw["subscriptions"]
    other = table.where((table[KEY] == one)).withColumn("arr", table["arr"] + 1)
    tied, quarantined = clean_tables(raw | {"subscriptions": table.union(other)})
    assert tied["subscriptions"].where(f"{KEY} = '{one}'").isEmpty()
    assert not quarantined.where(f"{KEY} = '{one}' and array_contains(reasons, 'tied')").isEmpty()


def test_last_rows_are_found_once(spark):
    at = datetime(2026, 1, 1)
    rows = {"subscriptions": [("a", 9.0, "Starter", 2.0, "monthly", 0, at), ("b", 9.0, "Starter", 2.0, "monthly", 0, at)],
            "usage_stats": [("a", 1, 1, 1.0, at)], "cs_touches": [("a", 1, 0, at), ("b", 1, 0, at), ("b", 0, 0, at)],
            "support_tickets": [("c", 1, 0, at)]}
    raw = {t: spark.createDataFrame(rows[t], ", ".join(map(" ".join, columns))) for t, columns in RAW_SCHEMAS.items()}
    kept = {}
    tables, quarantined = clean_tables(raw, lambda df, model: kept.setdefault(model, df.localCheckpoint()))
    assert {model: df.count() for model, df in kept.items()} == {"subscriptions": 2, "usage": 1, "touches": 2, "tickets": 0}
    assert [r[KEY] for r in clean_mart(tables).collect()] == ["a"]
    assert sorted((r.model, r[KEY], *r.reasons) for r in quarantined.collect()) == [
        ("tickets", "c", "orphaned"), ("touches", "b", "tied"), ("touches", "b", "tied")]


def raw_rows(spark, rows):
    return {t: spark.createDataFrame(rows.get(t, []), ", ".join(map(" ".join, columns))) for t, columns in RAW_SCHEMAS.items()}


def test_odd_rows_keep_their_reasons(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    raw = raw_rows(spark, {
        "subscriptions": [("a", 1.0, "Starter", 2.0, "monthly", 0, None), ("a", 2.0, "Starter", 2.0, "monthly", 0, early),
                          ("b", 3.0, "Starter", 2.0, "monthly", 0, None), ("b", 3.0, "Starter", 2.0, "monthly", 0, None),
                          ("c", 4.0, "Starter", 2.0, "monthly", 0, None), ("c", 5.0, "Starter", 2.0, "monthly", 0, None),
                          ("d", 6.0, "starter", None, "monthly", 7, late), (None, 6.0, "Starter", 2.0, "monthly", 0, late)],
        "usage_stats": [("a", 1, 1, 1.0, early), ("a", 2, 1, 1.0, early), ("a", 3, 1, 1.0, late), ("a", None, 1, 1.0, None),
                        ("b", 1, 1, 1.0, early), ("b", 2, 1, 1.0, early), ("b", 2, 1, 1.0, early),
                        ("c", 1, 1, 1.0, early), ("c", 1, 1, 1.0, late), ("", 1, 1, 1.0, None)]})
    cleaned, quarantined = clean_tables(raw)
    assert {(r[KEY], float(r.arr)) for r in cleaned["subscriptions"].collect()} == {("a", 2.0), ("b", 3.0)}
    assert [tuple(r)[:2] for r in cleaned["usage"].collect()] == [("a", 3)]
    assert cleaned["touches"].isEmpty() and cleaned["tickets"].isEmpty()
    assert sorted((r.model, str(r[KEY]), str(r[SYNCED_AT])[:10], *r.reasons) for r in quarantined.collect()) == [
        ("subscriptions", "None", "2026-01-02", "account_id:not_null"),
        ("subscriptions", "d", "2026-01-02", "is_churned:accepted_values", "plan_tier:accepted_values", "seats:not_null"),
        ("usage", "", "None", "orphaned"), ("usage", "a", "None", "login_frequency:not_null"),
        *[("usage", "b", "2026-01-01", "tied")] * 3,
        ("usage", "c", "2026-01-01", "orphaned"), ("usage", "c", "2026-01-02", "orphaned")]


def test_quarantine_reads_each_raw_table_once(spark, tmp_path):
    for table, rows in raw_rows(spark, {}).items():
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    _, quarantined = clean_tables(read_raw_tables(spark, str(tmp_path)), lambda df, model: df.localCheckpoint())
    assert quarantined._jdf.queryExecution().analyzed().toString().count("Relation [") == len(RAW_SCHEMAS)
