"""Data-quality checks on staged tables and the mart.

A check passes when it finds nothing.  ``failures`` counts offending rows for
``not_null`` and ``relationships`` and offending distinct values for
``unique`` and ``accepted_values``.

Scans are shared: the row-level checks of a table run as one fused
aggregation, and every key-level check (unique keys, orphans, mart fan-out)
reads one pre-aggregated per-key count table, so a key that holds a large
share of a table costs one row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import ACCEPTED_VALUES, FEATURES, KEY, STAGED_COLUMNS
from .mart import MART_CTE, STAGED_CTE

MODELS = ["subscriptions", "usage", "touches", "tickets"]
CHILD_MODELS = ["usage", "touches", "tickets"]
MART_NOT_NULL = ["account_id", "arr", "is_treated", "is_pilot", "is_churned"]


def _accepted(model: str, column: str):
    for m, c, values in ACCEPTED_VALUES:
        if m == model and c == column:
            return values
    return None


def _offending(column: str, values) -> F.Column:
    """True for a non-null value outside the accepted set (exact comparison)."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def _fails(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Whether a row fails any of the ``(name, failing condition)`` pairs.

    Counting only such rows lets stored tables skip blocks without them.
    """
    return reduce(lambda a, b: a | b, [cond for _, cond in checks])


def key_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows per exact non-null ``account_id`` in each staged table.

    One shuffle: the four key columns are tagged, unioned and counted with a
    partial aggregation.  Columns ``n_subscriptions``, ``n_usage``,
    ``n_touches``, ``n_tickets`` (0 when absent).
    """
    parts = [staged[m].select(F.col(KEY), F.lit(m).alias("_model")) for m in MODELS]
    tagged = reduce(DataFrame.unionByName, parts).where(F.col(KEY).isNotNull())
    return tagged.groupBy(KEY).agg(*[
        F.count(F.when(F.col("_model") == m, 1)).alias(f"n_{m}") for m in MODELS])


def with_mart_rows(counts: DataFrame) -> DataFrame:
    """Add ``mart_rows``: how many mart rows the account's subscriptions give."""
    fan = reduce(lambda a, b: a * b, [F.greatest(F.col(f"n_{m}"), F.lit(1)) for m in CHILD_MODELS])
    return counts.withColumn("mart_rows", (F.col("n_subscriptions") * fan).cast("bigint"))


def not_null_failures(staged: dict[str, DataFrame]) -> DataFrame:
    """Null count of every staged column: ``(model, column, failures)``, 16 rows."""
    parts = []
    for model in MODELS:
        cols = STAGED_COLUMNS[model]
        agg = staged[model].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"'{model}' as model",
                                    f"stack({len(cols)}, {stack}) as (column, failures)"))
    return reduce(DataFrame.unionByName, parts).select(
        "model", "column", F.col("failures").cast("bigint").alias("failures"))


def unexpected_values(staged: dict[str, DataFrame]) -> DataFrame:
    """Each distinct value outside its accepted set: ``(model, column, value, n_rows)``.

    Values are shown as text (integers in plain decimal form); nulls pass.
    """
    parts = []
    for model, column, values in ACCEPTED_VALUES:
        df = staged[model]
        parts.append(df.where(_offending(column, values))
                     .groupBy(F.col(column).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                             "value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_child_rows(staged: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Child rows whose non-null key matches no subscription: ``(model, account_id, n_rows)``."""
    counts = key_counts(staged) if counts is None else counts
    orphans = counts.where(F.col("n_subscriptions") == 0)
    stack = ", ".join(f"'{m}', n_{m}" for m in CHILD_MODELS)
    return (orphans.selectExpr(KEY, f"stack({len(CHILD_MODELS)}, {stack}) as (model, n_rows)")
            .where(F.col("n_rows") > 0)
            .select("model", KEY, F.col("n_rows").cast("bigint").alias("n_rows")))


def duplicate_account_ids(staged: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Keys occurring in two or more rows of a staged table or of the mart.

    Mart counts come from the per-key counts (subscriptions times each
    child's rows, at least one), so the mart need not be built to find them.
    """
    counts = with_mart_rows(key_counts(staged) if counts is None else counts)
    stack = ", ".join(f"'{m}', n_{m}" for m in MODELS) + ", 'mart', mart_rows"
    return (counts.selectExpr(KEY, f"stack({len(MODELS) + 1}, {stack}) as (model, n_rows)")
            .where(F.col("n_rows") >= 2)
            .select("model", KEY, F.col("n_rows").cast("bigint").alias("n_rows")))


def mart_fanout_accounts(staged: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Accounts whose mart rows are multiplied by repeated child rows."""
    counts = with_mart_rows(key_counts(staged) if counts is None else counts)
    return (counts.where((F.col("n_subscriptions") >= 1) & (F.col("mart_rows") >= 2))
            .select(KEY, *[F.col(f"n_{m}").cast("bigint").alias(f"n_{m}") for m in MODELS],
                    "mart_rows"))


def staging_checks(staged: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """The 28 staging checks: ``(model, column, check, failures, passed)``."""
    counts = key_counts(staged) if counts is None else counts
    rows = []
    for model in MODELS:
        df = staged[model]
        cols = STAGED_COLUMNS[model]
        aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"nn__{c}") for c in cols]
        accepted = [(c, _accepted(model, c)) for c in cols if _accepted(model, c) is not None]
        aggs += [F.count_distinct(F.when(_offending(c, v), F.col(c))).alias(f"av__{c}")
                 for c, v in accepted]
        agg = df.where(_fails(row_check_names(model))).agg(*aggs)
        entries = [f"'{c}', 'not_null', `nn__{c}`" for c in cols]
        entries += [f"'{c}', 'accepted_values', `av__{c}`" for c, _ in accepted]
        rows.append(agg.selectExpr(
            f"'{model}' as model",
            f"stack({len(entries)}, {', '.join(entries)}) as (column, check, failures)"))
    key_aggs = [F.count(F.when(F.col(f"n_{m}") >= 2, 1)).alias(f"uq__{m}") for m in MODELS]
    key_aggs += [F.coalesce(F.sum(F.when(F.col("n_subscriptions") == 0, F.col(f"n_{m}"))), F.lit(0))
                 .alias(f"rel__{m}") for m in CHILD_MODELS]
    k = counts.agg(*key_aggs)
    entries = [f"'{m}', 'account_id', 'unique', uq__{m}" for m in MODELS]
    entries += [f"'{m}', 'account_id', 'relationships', rel__{m}" for m in CHILD_MODELS]
    rows.append(k.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (model, column, check, failures)"))
    out = reduce(DataFrame.unionByName, [r.select("model", "column", "check", "failures") for r in rows])
    return _finish(out)


def mart_checks(mart: DataFrame) -> DataFrame:
    """The six mart checks: unique ``account_id`` and five not-null columns."""
    dup = (mart.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= 2).agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("mart").alias("model"), F.lit(KEY).alias("column"),
                   F.lit("unique").alias("check"), "failures"))
    agg = mart.where(_fails([(c, F.col(c).isNull()) for c in MART_NOT_NULL])).agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in MART_NOT_NULL])
    stack = ", ".join(f"'{c}', `{c}`" for c in MART_NOT_NULL)
    nn = agg.selectExpr("'mart' as model",
                        f"stack({len(MART_NOT_NULL)}, {stack}) as (column, failures)",
                        ).selectExpr("model", "column", "'not_null' as check", "failures")
    return _finish(dup.unionByName(nn))


def _finish(df: DataFrame) -> DataFrame:
    return df.select("model", "column", "check",
                     F.col("failures").cast("bigint").alias("failures"),
                     (F.col("failures") == 0).alias("passed"))


def quality_report(staged: dict[str, DataFrame], mart: DataFrame) -> DataFrame:
    """All 34 checks, whatever the staging outcome."""
    return staging_checks(staged).unionByName(mart_checks(mart))


# Row-level checks of one raw row, as ``column:check`` names.
def row_check_names(model: str) -> list[tuple[str, F.Column]]:
    """(name, failing condition) for each row-level check of a staged model."""
    out = []
    for c in STAGED_COLUMNS[model]:
        out.append((f"{c}:not_null", F.col(c).isNull()))
        values = _accepted(model, c)
        if values is not None:
            out.append((f"{c}:accepted_values", _offending(c, values)))
    return out


def usable_row(features=FEATURES) -> F.Column:
    """Rows that can enter model fitting: all ``features`` present, flags 0 or 1."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in features])
    for flag in ["is_treated", "is_pilot", "is_churned"]:
        cond = cond & F.coalesce(F.col(flag).isin(0, 1), F.lit(False))
    return cond


def missing_feature_accounts(mart: DataFrame) -> DataFrame:
    """Mart rows that cannot enter fitting, with the first failing column."""
    order = ["arr", "seats", "login_frequency", "feature_adoption", "session_depth",
             "ticket_volume", "severe_tickets", "plan_tier", "billing_interval"]
    reason = None
    for c in order:
        reason = (F.when(F.col(c).isNull(), F.lit(c)) if reason is None
                  else reason.when(F.col(c).isNull(), F.lit(c)))
    for flag in ["is_treated", "is_pilot", "is_churned"]:
        reason = reason.when(~F.coalesce(F.col(flag).isin(0, 1), F.lit(False)), F.lit(flag))
    return (mart.select(KEY, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB dialect) for the reports above.
NOT_NULL_SELECT = """
select 'subscriptions' as model, c.column_name as "column", c.failures from (
  select unnest(['account_id', 'arr', 'plan_tier', 'seats', 'billing_interval', 'is_churned']) as column_name,
         unnest([count(*) filter (where account_id is null), count(*) filter (where arr is null),
                 count(*) filter (where plan_tier is null), count(*) filter (where seats is null),
                 count(*) filter (where billing_interval is null),
                 count(*) filter (where is_churned is null)]) as failures from subs) c
union all
select 'usage', c.column_name, c.failures from (
  select unnest(['account_id', 'login_frequency', 'feature_adoption', 'session_depth']) as column_name,
         unnest([count(*) filter (where account_id is null), count(*) filter (where login_frequency is null),
                 count(*) filter (where feature_adoption is null),
                 count(*) filter (where session_depth is null)]) as failures from usage) c
union all
select 'touches', c.column_name, c.failures from (
  select unnest(['account_id', 'is_treated', 'is_pilot']) as column_name,
         unnest([count(*) filter (where account_id is null), count(*) filter (where is_treated is null),
                 count(*) filter (where is_pilot is null)]) as failures from touches) c
union all
select 'tickets', c.column_name, c.failures from (
  select unnest(['account_id', 'ticket_volume', 'severe_tickets']) as column_name,
         unnest([count(*) filter (where account_id is null), count(*) filter (where ticket_volume is null),
                 count(*) filter (where severe_tickets is null)]) as failures from tickets) c
"""

NOT_NULL_FAILURES_SQL = "with " + STAGED_CTE + NOT_NULL_SELECT

KEY_COUNTS_CTE = STAGED_CTE + """, keys as (
    select account_id, 'subscriptions' as model from subs
    union all select account_id, 'usage' from usage
    union all select account_id, 'touches' from touches
    union all select account_id, 'tickets' from tickets
), key_counts as (
    select account_id,
           count(*) filter (where model = 'subscriptions') as n_subscriptions,
           count(*) filter (where model = 'usage') as n_usage,
           count(*) filter (where model = 'touches') as n_touches,
           count(*) filter (where model = 'tickets') as n_tickets
    from keys where account_id is not null group by account_id
)"""

DUPLICATE_ACCOUNT_IDS_SQL = "with " + MART_CTE + """
select 'subscriptions' as model, account_id, count(*) as n_rows from subs where account_id is not null group by 2 having count(*) >= 2
union all select 'usage', account_id, count(*) from usage where account_id is not null group by 2 having count(*) >= 2
union all select 'touches', account_id, count(*) from touches where account_id is not null group by 2 having count(*) >= 2
union all select 'tickets', account_id, count(*) from tickets where account_id is not null group by 2 having count(*) >= 2
union all select 'mart', account_id, count(*) from mart where account_id is not null group by 2 having count(*) >= 2
"""

UNEXPECTED_VALUES_SQL = "with " + STAGED_CTE + """
select 'subscriptions' as model, 'plan_tier' as "column", plan_tier as value, count(*) as n_rows
from subs where plan_tier not in ('Starter', 'Professional', 'Enterprise') group by plan_tier
union all select 'subscriptions', 'billing_interval', billing_interval, count(*)
from subs where billing_interval not in ('monthly', 'annual') group by billing_interval
union all select 'subscriptions', 'is_churned', cast(is_churned as varchar), count(*)
from subs where is_churned not in (0, 1) group by is_churned
union all select 'touches', 'is_treated', cast(is_treated as varchar), count(*)
from touches where is_treated not in (0, 1) group by is_treated
union all select 'touches', 'is_pilot', cast(is_pilot as varchar), count(*)
from touches where is_pilot not in (0, 1) group by is_pilot
"""

ORPHAN_CHILD_ROWS_SQL = "with " + STAGED_CTE + """, parents as (
    select distinct account_id from subs where account_id is not null
)
select 'usage' as model, account_id, count(*) as n_rows from usage
where account_id is not null and account_id not in (select account_id from parents) group by account_id
union all select 'touches', account_id, count(*) from touches
where account_id is not null and account_id not in (select account_id from parents) group by account_id
union all select 'tickets', account_id, count(*) from tickets
where account_id is not null and account_id not in (select account_id from parents) group by account_id
"""

MART_FANOUT_ACCOUNTS_SQL = "with " + KEY_COUNTS_CTE + """
select account_id, n_subscriptions, n_usage, n_touches, n_tickets,
       n_subscriptions * greatest(n_usage, 1) * greatest(n_touches, 1) * greatest(n_tickets, 1) as mart_rows
from key_counts
where n_subscriptions >= 1
  and n_subscriptions * greatest(n_usage, 1) * greatest(n_touches, 1) * greatest(n_tickets, 1) >= 2
"""

QUALITY_CHECKS_CTE = MART_CTE + """, parents as (
    select distinct account_id from subs where account_id is not null
), nn as (""" + NOT_NULL_SELECT + """), checks as (
    select model, "column", 'not_null' as "check", failures from nn
    union all select 'subscriptions', 'account_id', 'unique', (select count(*) from (select account_id from subs where account_id is not null group by 1 having count(*) > 1))
    union all select 'usage', 'account_id', 'unique', (select count(*) from (select account_id from usage where account_id is not null group by 1 having count(*) > 1))
    union all select 'touches', 'account_id', 'unique', (select count(*) from (select account_id from touches where account_id is not null group by 1 having count(*) > 1))
    union all select 'tickets', 'account_id', 'unique', (select count(*) from (select account_id from tickets where account_id is not null group by 1 having count(*) > 1))
    union all select 'subscriptions', 'plan_tier', 'accepted_values', (select count(distinct plan_tier) from subs where plan_tier not in ('Starter', 'Professional', 'Enterprise'))
    union all select 'subscriptions', 'billing_interval', 'accepted_values', (select count(distinct billing_interval) from subs where billing_interval not in ('monthly', 'annual'))
    union all select 'subscriptions', 'is_churned', 'accepted_values', (select count(distinct is_churned) from subs where is_churned not in (0, 1))
    union all select 'touches', 'is_treated', 'accepted_values', (select count(distinct is_treated) from touches where is_treated not in (0, 1))
    union all select 'touches', 'is_pilot', 'accepted_values', (select count(distinct is_pilot) from touches where is_pilot not in (0, 1))
    union all select 'usage', 'account_id', 'relationships', (select count(*) from usage where account_id is not null and account_id not in (select account_id from parents))
    union all select 'touches', 'account_id', 'relationships', (select count(*) from touches where account_id is not null and account_id not in (select account_id from parents))
    union all select 'tickets', 'account_id', 'relationships', (select count(*) from tickets where account_id is not null and account_id not in (select account_id from parents))
), mart_checks as (
    select 'mart' as model, 'account_id' as "column", 'unique' as "check", (select count(*) from (select account_id from mart where account_id is not null group by 1 having count(*) > 1)) as failures
    union all select 'mart', 'account_id', 'not_null', (select count(*) from mart where account_id is null)
    union all select 'mart', 'arr', 'not_null', (select count(*) from mart where arr is null)
    union all select 'mart', 'is_treated', 'not_null', (select count(*) from mart where is_treated is null)
    union all select 'mart', 'is_pilot', 'not_null', (select count(*) from mart where is_pilot is null)
    union all select 'mart', 'is_churned', 'not_null', (select count(*) from mart where is_churned is null)
)"""

QUALITY_REPORT_SQL = "with " + QUALITY_CHECKS_CTE + """
select model, "column", "check", cast(failures as bigint) as failures, failures = 0 as passed
from (select * from checks union all select * from mart_checks)
"""

MISSING_FEATURE_ACCOUNTS_SQL = "with " + MART_CTE + """
select account_id, case
    when arr is null then 'arr' when seats is null then 'seats'
    when login_frequency is null then 'login_frequency'
    when feature_adoption is null then 'feature_adoption'
    when session_depth is null then 'session_depth'
    when ticket_volume is null then 'ticket_volume'
    when severe_tickets is null then 'severe_tickets'
    when plan_tier is null then 'plan_tier'
    when billing_interval is null then 'billing_interval'
    when not coalesce(is_treated in (0, 1), false) then 'is_treated'
    when not coalesce(is_pilot in (0, 1), false) then 'is_pilot'
    when not coalesce(is_churned in (0, 1), false) then 'is_churned'
  end as reason
from mart where reason is not null
"""
