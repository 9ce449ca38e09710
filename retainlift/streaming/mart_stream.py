"""Keep the account mart current as raw rows arrive.

A stream-stream outer join would need watermarks and would drop late rows;
here lateness must not change the answer.  Instead every micro-batch

1. appends its staged rows to a staged store, in a partition named by the
   batch id (a replayed batch replaces its own partition, never duplicates);
2. finds the hash buckets of the keys it touched (at most ``buckets``);
3. rebuilds the mart rows of exactly those buckets from the staged store and
   replaces those bucket partitions of the stored mart.

The stored mart therefore always equals the batch mart over everything read
so far: child rows without a subscription stay out until one arrives, and
arrival order, late ``synced_at`` values and restarts do not change the final
rows.  Optional ``publishers`` derive further tables (such as an outreach
list) from each rebuilt slice of the mart and replace the same buckets there.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import KEY, MART_COLUMNS, MODEL_OF_TABLE, RAW_TABLES, STAGED_COLUMNS
from ..operators.mart import build_account_mart
from ..operators.staging import STAGERS
from .sources import BUCKET, key_bucket, raw_stream, table_exists

MODEL = "_model"
BATCH = "_batch"
_ALL_STAGED = []
for _m, _cols in STAGED_COLUMNS.items():
    for _c in _cols:
        if _c not in _ALL_STAGED:
            _ALL_STAGED.append(_c)
_TYPES = dict([("account_id", "string"), ("arr", "decimal(10,2)"), ("plan_tier", "string"),
               ("seats", "int"), ("billing_interval", "string"), ("is_churned", "int"),
               ("login_frequency", "int"), ("feature_adoption", "int"),
               ("session_depth", "decimal(10,2)"), ("is_treated", "int"), ("is_pilot", "int"),
               ("ticket_volume", "int"), ("severe_tickets", "int")])

Publisher = Callable[[DataFrame], DataFrame]


def _wide(staged: DataFrame, model: str) -> DataFrame:
    cols = STAGED_COLUMNS[model]
    return staged.select(F.lit(model).alias(MODEL), *[
        (F.col(c) if c in cols else F.lit(None)).cast(_TYPES[c]).alias(c) for c in _ALL_STAGED])


def staged_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four raw tables as one stream of staged rows tagged with their model."""
    parts = []
    for t in RAW_TABLES:
        raw = raw_stream(spark, f"{raw_dir.rstrip('/')}/{t}.parquet", t, max_files_per_trigger)
        parts.append(_wide(STAGERS[t](raw), MODEL_OF_TABLE[t]))
    return reduce(DataFrame.unionByName, parts)


class MartMaintainer:
    """foreachBatch writer that keeps a stored mart (and derived tables) current."""

    def __init__(self, spark: SparkSession, store: str, mart: str, buckets: int = 16,
                 publishers: dict[str, Publisher] | None = None):
        self.spark, self.store, self.mart, self.buckets = spark, store, mart, buckets
        self.publishers = publishers or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BUCKET, key_bucket(self.buckets)).withColumn(BATCH, F.lit(batch_id))
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        (rows.sortWithinPartitions(BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MODEL, BATCH).parquet(self.store))
        self.rebuild(touched)

    def rebuild(self, touched: list[int]) -> None:
        store = self.spark.read.parquet(self.store).where(F.col(BUCKET).isin(touched))
        staged = {m: store.where(F.col(MODEL) == m).select(*cols) for m, cols in STAGED_COLUMNS.items()}
        part = build_account_mart(staged).withColumn(BUCKET, key_bucket(self.buckets))
        _replace_buckets(part.select(*MART_COLUMNS, BUCKET), self.mart)
        for path, publish in self.publishers.items():
            derived = publish(self.spark.read.parquet(self.mart).where(F.col(BUCKET).isin(touched))
                              .select(*MART_COLUMNS))
            _replace_buckets(derived.withColumn(BUCKET, key_bucket(self.buckets)), path)


def _replace_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def maintain_mart(spark: SparkSession, raw_dir: str, store: str, mart: str, checkpoint: str,
                  buckets: int = 16, publishers: dict[str, Publisher] | None = None,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and with ``available_now`` finish) the streaming mart maintenance."""
    writer = (staged_stream(spark, raw_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(MartMaintainer(spark, store, mart, buckets, publishers)))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The stored mart without its bucket column (empty when nothing arrived)."""
    if not table_exists(spark, mart):
        schema = ", ".join(f"{c} {_TYPES[c]}" for c in MART_COLUMNS)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(mart).select(*MART_COLUMNS)
