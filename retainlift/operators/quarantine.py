"""Row-level quarantine: name every staging check each raw row fails.

Each raw row is staged (keeping ``synced_at``) and tested on its own:
``column:not_null`` for each null staged column, ``column:accepted_values``
for a value outside its set, and ``account_id:relationships`` for a child row
whose non-null key has no subscription.  Failing rows go to a quarantine
table and passing rows to a clean staged table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import KEY, MODEL_OF_TABLE, STAGED_COLUMNS, SYNCED_AT
from ..sources.tables import write_table
from .quality import row_check_names
from .staging import STAGERS

REL_CHECK = f"{KEY}:relationships"


def parent_keys(subscriptions_raw: DataFrame) -> DataFrame:
    """Distinct non-null subscription keys (pre-aggregated before the shuffle)."""
    return (subscriptions_raw.select(F.col(KEY).cast("string").alias(KEY))
            .where(F.col(KEY).isNotNull()).distinct()
            .withColumn("_has_parent", F.lit(True)))


def checked_rows(raw_tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Staged rows of one raw table with ``failed``: sorted failed check names."""
    model = MODEL_OF_TABLE[table]
    staged = STAGERS[table](raw_tables[table], keep=(SYNCED_AT,))
    checks = row_check_names(model)
    if model != "subscriptions":
        # A left join keeps every child row; a heavy child key sits on the
        # streamed side, which adaptive execution can split.
        staged = staged.join(parent_keys(raw_tables["subscriptions"]), KEY, "left")
        checks = checks + [(REL_CHECK, F.col(KEY).isNotNull() & F.col("_has_parent").isNull())]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    failed = F.array_sort(F.array_compact(names))
    return staged.select(*STAGED_COLUMNS[model], SYNCED_AT, failed.alias("failed"))


def invalid_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw row failing at least one check: ``(model, account_id, synced_at, failed)``."""
    parts = []
    for table in raw_tables:
        rows = checked_rows(raw_tables, table)
        parts.append(rows.where(F.size("failed") > 0)
                     .select(F.lit(MODEL_OF_TABLE[table]).alias("model"), KEY, SYNCED_AT, "failed"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_raw_rows(raw_tables: dict[str, DataFrame], quarantine_path: str,
                        clean_path: str) -> dict[str, str]:
    """Write failing rows to ``quarantine_path`` and passing staged rows per
    model under ``clean_path``; both are replaced on each run."""
    write_table(invalid_raw_rows(raw_tables), quarantine_path)
    written = {"quarantine": quarantine_path}
    for table in raw_tables:
        model = MODEL_OF_TABLE[table]
        clean = checked_rows(raw_tables, table).where(F.size("failed") == 0).drop("failed")
        path = f"{clean_path.rstrip('/')}/{model}"
        write_table(clean, path)
        written[model] = path
    return written


# Reference SQL (DuckDB dialect): the failed check names of every raw row.
INVALID_RAW_ROWS_SQL = """
with parents as (select distinct account_id from subscriptions where account_id is not null),
checked as (
    select 'subscriptions' as model, account_id, synced_at, list_sort(list_filter([
        case when account_id is null then 'account_id:not_null' end,
        case when arr is null then 'arr:not_null' end,
        case when plan_tier is null then 'plan_tier:not_null' end,
        case when plan_tier not in ('Starter', 'Professional', 'Enterprise') then 'plan_tier:accepted_values' end,
        case when seats is null then 'seats:not_null' end,
        case when billing_interval is null then 'billing_interval:not_null' end,
        case when billing_interval not in ('monthly', 'annual') then 'billing_interval:accepted_values' end,
        case when churned is null then 'is_churned:not_null' end,
        case when churned not in (0, 1) then 'is_churned:accepted_values' end], lambda x: x is not null)) as failed
    from subscriptions
    union all
    select 'usage', account_id, synced_at, list_sort(list_filter([
        case when account_id is null then 'account_id:not_null' end,
        case when login_frequency is null then 'login_frequency:not_null' end,
        case when feature_adoption is null then 'feature_adoption:not_null' end,
        case when session_depth is null then 'session_depth:not_null' end,
        case when account_id is not null and account_id not in (select account_id from parents)
             then 'account_id:relationships' end], lambda x: x is not null))
    from usage_stats
    union all
    select 'touches', account_id, synced_at, list_sort(list_filter([
        case when account_id is null then 'account_id:not_null' end,
        case when received_cs_touch is null then 'is_treated:not_null' end,
        case when received_cs_touch not in (0, 1) then 'is_treated:accepted_values' end,
        case when is_pilot is null then 'is_pilot:not_null' end,
        case when is_pilot not in (0, 1) then 'is_pilot:accepted_values' end,
        case when account_id is not null and account_id not in (select account_id from parents)
             then 'account_id:relationships' end], lambda x: x is not null))
    from cs_touches
    union all
    select 'tickets', account_id, synced_at, list_sort(list_filter([
        case when account_id is null then 'account_id:not_null' end,
        case when ticket_volume is null then 'ticket_volume:not_null' end,
        case when severe_tickets is null then 'severe_tickets:not_null' end,
        case when account_id is not null and account_id not in (select account_id from parents)
             then 'account_id:relationships' end], lambda x: x is not null))
    from support_tickets
)
select model, account_id, synced_at, failed from checked where len(failed) > 0
"""
