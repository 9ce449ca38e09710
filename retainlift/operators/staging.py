"""Staging: type and rename raw extracts, one output row per input row.

``keep`` passes extra raw columns (such as ``synced_at``) through unchanged.

Nothing is filtered, deduplicated or defaulted here; bad values flow through
so the quality checks can see them.  ``synced_at`` is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.casts import to_cents, to_int, to_text


def stage_subscriptions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        to_text(raw, "account_id").alias("account_id"),
        to_cents(raw, "arr").alias("arr"),
        to_text(raw, "plan_tier").alias("plan_tier"),
        to_int(raw, "seats").alias("seats"),
        to_text(raw, "billing_interval").alias("billing_interval"),
        to_int(raw, "churned").alias("is_churned"),
        *keep,
    )


def stage_usage(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        to_text(raw, "account_id").alias("account_id"),
        to_int(raw, "login_frequency").alias("login_frequency"),
        to_int(raw, "feature_adoption").alias("feature_adoption"),
        to_cents(raw, "session_depth").alias("session_depth"),
        *keep,
    )


def stage_touches(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        to_text(raw, "account_id").alias("account_id"),
        to_int(raw, "received_cs_touch").alias("is_treated"),
        to_int(raw, "is_pilot").alias("is_pilot"),
        *keep,
    )


def stage_tickets(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        to_text(raw, "account_id").alias("account_id"),
        to_int(raw, "ticket_volume").alias("ticket_volume"),
        to_int(raw, "severe_tickets").alias("severe_tickets"),
        *keep,
    )


STAGERS = {
    "subscriptions": stage_subscriptions,
    "usage_stats": stage_usage,
    "cs_touches": stage_touches,
    "support_tickets": stage_tickets,
}


def stage_all(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage every raw table; keys are the staged model names."""
    from ..columns import MODEL_OF_TABLE
    return {MODEL_OF_TABLE[t]: STAGERS[t](df) for t, df in raw_tables.items()}


# Reference SQL for each staging query over the raw tables (DuckDB dialect):
# decimals to the cent, doubles to int rounding half to even, text as is.
STAGE_SUBSCRIPTIONS_SQL = """
select account_id,
       cast(arr as decimal(10,2)) as arr,
       plan_tier,
       cast(round_even(seats, 0) as integer) as seats,
       billing_interval,
       cast(churned as integer) as is_churned
from subscriptions
"""

STAGE_USAGE_SQL = """
select account_id,
       cast(login_frequency as integer) as login_frequency,
       cast(feature_adoption as integer) as feature_adoption,
       cast(session_depth as decimal(10,2)) as session_depth
from usage_stats
"""

STAGE_TOUCHES_SQL = """
select account_id,
       cast(received_cs_touch as integer) as is_treated,
       cast(is_pilot as integer) as is_pilot
from cs_touches
"""

STAGE_TICKETS_SQL = """
select account_id,
       cast(ticket_volume as integer) as ticket_volume,
       cast(severe_tickets as integer) as severe_tickets
from support_tickets
"""
