"""Upsert subscription loads into a current-state table keyed by account id.

Each micro-batch is merged into the stored state: for every non-null key the
row(s) with the greatest ``synced_at`` win, exact repeats collapse, and rows
tied on the greatest time are all kept.  The state is partitioned by a hash
bucket of the key and a batch rewrites only the buckets it touches, so
merging is proportional to the batch rather than to the table.  Replaying a
batch after a stop changes nothing (the merge is idempotent) and the result
does not depend on arrival order (the latest time wins wherever it arrives).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import KEY, RAW_SCHEMAS, SYNCED_AT
from .sources import BUCKET, key_bucket, raw_stream, table_exists

COLUMNS = [c for c, _ in RAW_SCHEMAS["subscriptions"]]


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per key, the distinct rows holding its greatest ``synced_at``.

    The maximum is a partial aggregation, so a key with many loads costs one
    row per task before the shuffle; the join back keeps ties.
    """
    keyed = rows.where(F.col(KEY).isNotNull())
    latest = keyed.groupBy(KEY).agg(F.max(SYNCED_AT).alias("_latest"))
    return (keyed.join(latest, KEY).where(F.col(SYNCED_AT) == F.col("_latest"))
            .drop("_latest").distinct())


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, buckets: int) -> None:
    batch = batch.where(F.col(KEY).isNotNull()).withColumn(BUCKET, key_bucket(buckets))
    touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
    if not touched:
        return
    combined = batch
    if table_exists(spark, target):
        current = spark.read.parquet(target).where(F.col(BUCKET).isin(touched))
        combined = current.select(*COLUMNS, BUCKET).unionByName(batch.select(*COLUMNS, BUCKET))
    merged = latest_rows(combined)
    # The merged buckets are read from the target; cut the lineage before
    # replacing them.
    merged = merged.checkpoint(eager=True)
    (merged.select(*COLUMNS, BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target))


def upsert_subscription_loads(spark: SparkSession, source: str, target: str, checkpoint: str,
                              buckets: int = 16, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Stream ``source`` into ``target`` until the available input is merged.

    Returns the finished (or, with ``available_now=False``, running) query.
    """
    from ..session import checkpoint_root
    checkpoint_root(spark)
    stream = raw_stream(spark, source, "subscriptions", max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: merge_batch(spark, df, target, buckets)))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Reference SQL (DuckDB dialect): the final current-state table.
MERGE_SUBSCRIPTION_LOADS_SQL = """
select distinct s.account_id, s.arr, s.plan_tier, s.seats, s.billing_interval, s.churned, s.synced_at
from subscriptions s
join (select account_id, max(synced_at) as latest from subscriptions
      where account_id is not null group by account_id) l
  on s.account_id = l.account_id and s.synced_at = l.latest
"""
