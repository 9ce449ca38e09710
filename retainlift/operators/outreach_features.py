"""What was known of an account when outreach was logged, for training without hindsight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..columns import KEY, MART_COLUMNS, MODEL_OF_TABLE, STAGED_COLUMNS, SYNCED_AT
from .joins import hot_key_counts
from .staging import STAGERS

# What each table tells of an account before outreach; the outcome is judged on its own.
KNOWN = {model: [c for c in STAGED_COLUMNS[model] if c not in (KEY, "is_churned")]
         for model in ("subscriptions", "usage", "tickets")}
STATES = {"subscriptions": {"subscriptions": KNOWN["subscriptions"], "outcome": ["is_churned"]},
          "usage": {"usage": KNOWN["usage"]}, "tickets": {"tickets": KNOWN["tickets"]}}


def _by_time(rows: DataFrame, states: dict[str, list[str]]) -> DataFrame:
    """``account_id, synced_at`` and ``states``: a struct of columns each, for each load time of an account.

    Rows that share a time must agree on a state; otherwise all its columns are null.
    """
    ends = [f(F.struct(*columns)).alias(f"{end}_{name}") for name, columns in states.items()
            for end, f in (("low", F.min), ("high", F.max))]

    def agreed(name: str, columns: list[str]) -> Column:
        nothing = F.struct(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns])
        return F.when(F.col(f"low_{name}").eqNullSafe(F.col(f"high_{name}")), F.col(f"low_{name}")).otherwise(nothing)

    return (rows.where(F.col(KEY).isNotNull() & F.col(SYNCED_AT).isNotNull()).groupBy(KEY, SYNCED_AT).agg(*ends)
            .select(KEY, SYNCED_AT, *[agreed(name, columns).alias(name) for name, columns in states.items()]))


def features_at_outreach(raw_tables: dict[str, DataFrame], hot_min_rows: int = 10_000) -> DataFrame:
    """One row per outreach log row with an account: its flags, and the features synced before it.

    Each table gives its last row synced earlier than ``logged_at``; a row of the
    same instant is too late.  ``is_churned`` is the outcome and comes from the
    account's last subscription of all.  What isn't known is null.

    An account's rows are put in order in one task.  Only accounts with at least
    ``hot_min_rows`` rows in a table (and a notable share of it) are ordered hour by hour, and each
    hour then takes over what was last known before it: an account that is synced all the time is
    spread over as many tasks as it has hours.  Repeated log rows travel as one with a count.
    """
    staged = {MODEL_OF_TABLE[t]: STAGERS[t](df, keep=(SYNCED_AT,)) for t, df in raw_tables.items()}
    hot = sorted(set().union(*hot_key_counts(staged, KEY, min_rows=hot_min_rows).values()))
    log = (staged["touches"].where(F.col(KEY).isNotNull())
           .groupBy(KEY, SYNCED_AT, "is_treated", "is_pilot").agg(F.count("*").alias("copies")))
    parts = [log.withColumn("is_log", F.lit(True))]
    parts += [_by_time(staged[model], states).withColumn("is_log", F.lit(False)) for model, states in STATES.items()]
    # log rows without a time come before all others
    hour = F.coalesce(F.floor(F.unix_seconds(SYNCED_AT) / 3600), F.lit(-2 ** 63))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn(
        "hour", F.when(F.col(KEY).isin(hot), hour) if hot else F.lit(None).cast("long"))

    # log rows come first within an instant, so that they see earlier ones only
    in_order = Window.partitionBy(KEY, "hour").orderBy(SYNCED_AT, F.desc("is_log"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = events.withColumns({m: F.last(m, ignorenulls=True).over(so_far) for m in KNOWN}
                              | {"outcome": F.last("outcome", ignorenulls=True).over(whole)}).where("is_log")
    if hot:
        by_hour = events.where(F.col("hour").isNotNull()).groupBy(KEY, "hour").agg(*[
            F.max_by(m, F.when(F.col(m).isNotNull(), F.col(SYNCED_AT))).alias(m) for m in [*KNOWN, "outcome"]])
        hours = Window.partitionBy(KEY).orderBy("hour")  # a row per hour
        earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
        before = by_hour.select(KEY, "hour", *[F.last(m, ignorenulls=True).over(earlier).alias(f"{m}_before") for m in KNOWN],
                                F.last("outcome", ignorenulls=True).over(
                                    hours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_outcome"))
        rows = rows.join(before, [KEY, "hour"], "left").withColumns(
            {m: F.coalesce(m, f"{m}_before") for m in KNOWN}
            | {"outcome": F.when(F.col("hour").isNull(), F.col("outcome")).otherwise(F.col("last_outcome"))})

    known = {c: F.col(m)[c].alias(c) for m, columns in (KNOWN | {"outcome": ["is_churned"]}).items() for c in columns}
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(KEY, F.col(SYNCED_AT).alias("logged_at"), *[known.get(c, F.col(c)) for c in MART_COLUMNS if c != KEY]))


def _last_row_sql(name: str, table: str, columns: dict[str, str], condition: str) -> str:
    """A common table expression: the agreed ``columns`` of the last row per log row or account."""
    agreed = ", ".join(f"case when count(distinct row({', '.join(columns.values())})) = 1 then any_value(row({e}))[1] end as {c}"
                       for c, e in columns.items())
    return f"""{name} as (
    select l.n, {agreed} from log l join {table} r on r.account_id = l.account_id and {condition}
      and r.synced_at = (select max(x.synced_at) from {table} x where x.account_id = l.account_id and {condition.replace('r.', 'x.')})
    group by l.n
)"""


# Reference SQL (DuckDB dialect): a correlated look-up of the last earlier row for each log row.
FEATURES_AT_OUTREACH_SQL = """
with log as (
    select row_number() over () as n, account_id, synced_at as logged_at, received_cs_touch as is_treated, is_pilot
    from cs_touches where account_id is not null
), """ + ", ".join([
    _last_row_sql("s", "subscriptions", {
        "arr": "cast(r.arr as decimal(10,2))", "plan_tier": "r.plan_tier", "seats": "cast(round_even(r.seats, 0) as integer)",
        "billing_interval": "r.billing_interval"}, "r.synced_at < l.logged_at"),
    _last_row_sql("u", "usage_stats", {
        "login_frequency": "r.login_frequency", "feature_adoption": "r.feature_adoption",
        "session_depth": "cast(r.session_depth as decimal(10,2))"}, "r.synced_at < l.logged_at"),
    _last_row_sql("t", "support_tickets", {
        "ticket_volume": "r.ticket_volume", "severe_tickets": "r.severe_tickets"}, "r.synced_at < l.logged_at"),
    _last_row_sql("o", "subscriptions", {"is_churned": "r.churned"}, "true")]) + """
select account_id, logged_at, arr, plan_tier, seats, billing_interval, login_frequency, feature_adoption, session_depth,
       ticket_volume, severe_tickets, is_treated, is_pilot, is_churned
from log left join s using (n) left join u using (n) left join t using (n) left join o using (n)
"""
