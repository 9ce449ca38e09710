"""Row-level staging checks on raw rows as they arrive.

Each raw table is read as a stream and staged; every failed check of a row
becomes one quarantine row ``(model, account_id, synced_at, column, check)``
written by a file sink, whose commit log makes the output exactly-once across
restarts.  The summary counts quarantine rows per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import KEY, MODEL_OF_TABLE, RAW_TABLES, SYNCED_AT
from ..operators.quality import row_check_names
from ..operators.staging import STAGERS
from .sources import raw_stream


def failed_checks(raw: DataFrame, table: str) -> DataFrame:
    """One row per failed row-level check of each input row (streaming or batch)."""
    model = MODEL_OF_TABLE[table]
    staged = STAGERS[table](raw, keep=(SYNCED_AT,))
    checks = [F.when(cond, F.struct(F.lit(name.split(":")[0]).alias("column"),
                                    F.lit(name.split(":")[1]).alias("check")))
              for name, cond in row_check_names(model)]
    failed = F.array_compact(F.array(*checks))
    return (staged.select(KEY, SYNCED_AT, F.explode(failed).alias("f"))
            .select(F.lit(model).alias("model"), KEY, SYNCED_AT, "f.column", "f.check"))


def check_stream(spark: SparkSession, raw_dir: str, quarantine: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the checks over the raw tables in ``raw_dir`` as one streaming query."""
    parts = [failed_checks(raw_stream(spark, f"{raw_dir.rstrip('/')}/{t}.parquet", t,
                                      max_files_per_trigger), t) for t in RAW_TABLES]
    stream = reduce(DataFrame.unionByName, parts)
    writer = (stream.writeStream.format("parquet").option("path", quarantine)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def check_summary(quarantine_rows: DataFrame) -> DataFrame:
    """Failing input rows per ``(model, column, check)`` that fired at least once."""
    return quarantine_rows.groupBy("model", "column", "check").agg(
        F.count(F.lit(1)).alias("failing_rows"))


# Reference SQL (DuckDB dialect): failing input rows per check.
STREAM_ROW_CHECKS_SQL = """
with checks as (
    select 'subscriptions' as model, unnest([
        case when account_id is null then 'account_id:not_null' end,
        case when arr is null then 'arr:not_null' end,
        case when plan_tier is null then 'plan_tier:not_null' end,
        case when plan_tier not in ('Starter', 'Professional', 'Enterprise') then 'plan_tier:accepted_values' end,
        case when seats is null then 'seats:not_null' end,
        case when billing_interval is null then 'billing_interval:not_null' end,
        case when billing_interval not in ('monthly', 'annual') then 'billing_interval:accepted_values' end,
        case when churned is null then 'is_churned:not_null' end,
        case when churned not in (0, 1) then 'is_churned:accepted_values' end]) as name
    from subscriptions
    union all select 'usage', unnest([
        case when account_id is null then 'account_id:not_null' end,
        case when login_frequency is null then 'login_frequency:not_null' end,
        case when feature_adoption is null then 'feature_adoption:not_null' end,
        case when session_depth is null then 'session_depth:not_null' end])
    from usage_stats
    union all select 'touches', unnest([
        case when account_id is null then 'account_id:not_null' end,
        case when received_cs_touch is null then 'is_treated:not_null' end,
        case when received_cs_touch not in (0, 1) then 'is_treated:accepted_values' end,
        case when is_pilot is null then 'is_pilot:not_null' end,
        case when is_pilot not in (0, 1) then 'is_pilot:accepted_values' end])
    from cs_touches
    union all select 'tickets', unnest([
        case when account_id is null then 'account_id:not_null' end,
        case when ticket_volume is null then 'ticket_volume:not_null' end,
        case when severe_tickets is null then 'severe_tickets:not_null' end])
    from support_tickets
)
select model, split_part(name, ':', 1) as "column", split_part(name, ':', 2) as "check",
       count(*) as failing_rows
from checks where name is not null group by all
"""
