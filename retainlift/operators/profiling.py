"""Profiles of raw extracts: keys, repeats, load window, skew.

These run before staging, on all raw rows, to size the joins and spot hot
keys.  Each is a partial aggregation, so a key holding a large share of rows
(or a large group of identical rows) collapses on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import KEY, SYNCED_AT


def raw_table_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, null and repeated keys, exact repeats and load window per table."""
    parts = []
    for name, df in raw_tables.items():
        per_key = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"),
                                      F.min(SYNCED_AT).alias("lo"), F.max(SYNCED_AT).alias("hi"))
        keyed = F.col(KEY).isNotNull()
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count(F.when(keyed, 1)).alias("distinct_keys"),
            F.count(F.when(keyed & (F.col("n") > 1), 1)).alias("repeated_keys"),
            F.coalesce(F.max(F.when(keyed, F.col("n"))), F.lit(0)).alias("max_rows_per_key"),
            F.min("lo").alias("first_synced"), F.max("hi").alias("last_synced"),
        ).withColumn("table_name", F.lit(name))
        distinct_rows = (df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
                         .withColumn("table_name", F.lit(name)))
        parts.append(stats.join(distinct_rows, "table_name").select(
            "table_name", F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"),
            F.col("distinct_keys").cast("bigint"), F.col("repeated_keys").cast("bigint"),
            F.col("max_rows_per_key").cast("bigint"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
            "first_synced", "last_synced"))
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_keys(raw_tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and a one-pass HyperLogLog++ estimate of distinct keys."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct(KEY, rsd).alias("approx_keys"))
             .select(F.lit(name).alias("table_name"), "rows", F.col("approx_keys").cast("bigint"))
             for name, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, parts)


def hot_accounts(raw_tables: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The ids holding the most raw rows across all tables (a top-k report)."""
    parts = [df.select(F.col(KEY), F.lit(name == "subscriptions").alias("_subs"))
             for name, df in raw_tables.items()]
    keyed = reduce(DataFrame.unionByName, parts).where(F.col(KEY).isNotNull())
    counts = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"),
                                    F.max(F.col("_subs")).alias("in_subscriptions"))
    total = keyed.agg(F.count(F.lit(1)).alias("total"))
    ranked = counts.orderBy(F.desc("rows"), F.asc(KEY)).limit(top)
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("rows"), F.asc(KEY))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), KEY, F.col("rows").cast("bigint"),
        (F.col("rows") / total.scalar()).alias("share"), "in_subscriptions")


# Reference SQL (DuckDB dialect).
_PROFILE_ONE = """
select '{t}' as table_name, count(*) as rows,
       count(*) filter (where account_id is null) as null_keys,
       count(distinct account_id) as distinct_keys,
       (select count(*) from (select account_id from {t} where account_id is not null
                              group by 1 having count(*) > 1)) as repeated_keys,
       coalesce((select max(n) from (select count(*) as n from {t} where account_id is not null
                                     group by account_id)), 0) as max_rows_per_key,
       count(*) - (select count(*) from (select distinct * from {t})) as exact_repeats,
       min(synced_at) as first_synced, max(synced_at) as last_synced
from {t}"""

RAW_TABLE_PROFILE_SQL = " union all ".join(
    _PROFILE_ONE.format(t=t) for t in ["subscriptions", "usage_stats", "cs_touches", "support_tickets"])

HOT_ACCOUNTS_SQL = """
with keys as (
    select account_id, true as s from subscriptions where account_id is not null
    union all select account_id, false from usage_stats where account_id is not null
    union all select account_id, false from cs_touches where account_id is not null
    union all select account_id, false from support_tickets where account_id is not null
), c as (
    select account_id, count(*) as rows, bool_or(s) as in_subscriptions from keys group by account_id
)
select cast(row_number() over (order by rows desc, account_id) as integer) as rank, account_id, rows,
       rows / (select count(*) from keys) as share, in_subscriptions
from c order by rows desc, account_id limit 10
"""
