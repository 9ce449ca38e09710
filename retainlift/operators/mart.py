"""The account mart: staged subscriptions with usage, touches and tickets.

Every staged subscription row is kept.  Each child table is attached by exact
equality of ``account_id``: no match gives nulls, a child row matching no
subscription is dropped, null keys never match, and repeated child rows
multiply the subscription's rows.  Nothing is filtered, deduplicated or
defaulted.

The three joins share one key.  Children are attached smallest fan-out first
and ``usage`` (the largest table, where one sandbox account re-sends its
usage all the time) last, so the heavy key is multiplied only once.  Keys that
hold many rows are salted (see ``joins``); everything else is an ordinary
shuffle join that adaptive execution may turn into a broadcast at runtime
when a side proves small.  No broadcast is hard-coded: every input grows with
the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import KEY, MART_COLUMNS
from .joins import SALT_ROWS, hot_key_counts, salted_left_join
from .staging import stage_all

# Order in which children are attached to subscriptions.
CHILD_ORDER = ["touches", "tickets", "usage"]


def build_account_mart(staged: dict[str, DataFrame], *, skew: str = "auto",
                       hot_min_rows: int = 10_000, max_hot_keys: int = 1000,
                       salt_rows: int = SALT_ROWS, hot_keys: dict[str, dict] | None = None) -> DataFrame:
    """Left-join the staged children onto staged subscriptions.

    ``skew="auto"`` first finds keys holding at least ``hot_min_rows`` rows
    (and at least a ``1/max_hot_keys`` share) of any input and salts them;
    ``skew="off"`` joins plainly.  ``hot_keys`` may pass a precomputed
    ``{model: {key: rows}}`` map instead.
    """
    subs = staged["subscriptions"]
    if skew == "auto" and hot_keys is None:
        hot_keys = hot_key_counts(staged, KEY, max_keys=max_hot_keys, min_rows=hot_min_rows)
    hot_keys = hot_keys or {}
    heavy_left = dict(hot_keys.get("subscriptions", {}))
    mart = subs
    for model in CHILD_ORDER:
        child = staged[model]
        heavy_right = hot_keys.get(model, {})
        mart = salted_left_join(mart, child, KEY, split_right=heavy_right, split_left=heavy_left, salt_rows=salt_rows)
        # every left row of a key meets each of its right rows
        heavy_left |= {k: n * heavy_left.get(k, 1) for k, n in heavy_right.items()}
    return mart.select(*MART_COLUMNS)


def account_mart(raw_tables: dict[str, DataFrame], **kwargs) -> DataFrame:
    """Stage the four raw extracts and build the mart from them."""
    return build_account_mart(stage_all(raw_tables), **kwargs)


def account_mart_from_dir(spark, base_dir: str, **kwargs) -> DataFrame:
    from ..sources.tables import read_raw_tables
    return account_mart(read_raw_tables(spark, base_dir), **kwargs)


# Reference SQL (DuckDB dialect) over the raw tables registered under their
# names.  STAGED_CTE is the staging step as common table expressions, reused by
# the reference SQL of other reports.
STAGED_CTE = """
subs as (
    select account_id, cast(arr as decimal(10,2)) as arr, plan_tier,
           cast(round_even(seats, 0) as integer) as seats, billing_interval,
           cast(churned as integer) as is_churned
    from subscriptions
), usage as (
    select account_id, cast(login_frequency as integer) as login_frequency,
           cast(feature_adoption as integer) as feature_adoption,
           cast(session_depth as decimal(10,2)) as session_depth
    from usage_stats
), touches as (
    select account_id, cast(received_cs_touch as integer) as is_treated,
           cast(is_pilot as integer) as is_pilot
    from cs_touches
), tickets as (
    select account_id, cast(ticket_volume as integer) as ticket_volume,
           cast(severe_tickets as integer) as severe_tickets
    from support_tickets
)"""

# Reports read the mart as it is stored, under the name account_mart.
MART_CTE = STAGED_CTE + ", mart as (select * from account_mart)"

# Usable rows: the nine features present and every flag 0 or 1.
USABLE_SQL_CONDITION = """
    arr is not null and seats is not null and login_frequency is not null
    and feature_adoption is not null and session_depth is not null
    and ticket_volume is not null and severe_tickets is not null
    and plan_tier is not null and billing_interval is not null
    and coalesce(is_treated in (0, 1), false) and coalesce(is_pilot in (0, 1), false)
    and coalesce(is_churned in (0, 1), false)"""
