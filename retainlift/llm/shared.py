"""Helpers that several corpus operators need."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import scratch_path


# Most bytes that a Python worker gets at once.  Spark's own limit is 64 MB, which
# takes several times as much memory once it has become text on both sides.
BATCH_BYTES = 8 * 2 ** 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.  From
    here on the session sends whole texts to Python workers in small batches.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``stored``, in hash buckets of ``key``: a later grouping by it moves none of these rows.

    Spark knows the buckets of catalog tables only.  The table's entry goes at once;
    what is returned reads the files.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    path = scratch_path(spark, name)
    table = "stored_" + path.rsplit("-", 1)[1]
    (df.write.format("parquet").option("compression", "zstd").option("path", path)
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def read_file(path: str) -> bytes:
    """A small model file, read once by the driver to be sent to the workers."""
    with open(path, "rb") as f:
        return f.read()


# Rows of one group are dealt to this many tasks, so that a group with a large
# share of all rows never meets one task whole.
GROUP_SPLITS = 32


def with_group_value(df: DataFrame, key: str, value: Column, name: str,
                     merge: Callable[[Column | str], Column], spread: str) -> DataFrame:
    """``df`` with ``name``: ``merge`` (min, max or sum) of ``value`` over its ``key``.

    ``spread`` is a column that varies within a group; rows with a null key go.
    """
    split = df.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(GROUP_SPLITS)))
    # at most GROUP_SPLITS rows of a key are left for the window
    by_part = split.groupBy(key, "_part").agg(merge(value).alias(name)).withColumn(
        name, merge(name).over(Window.partitionBy(key)))
    return split.join(by_part, [key, "_part"]).drop("_part")


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it is small.

    Larger ones are returned as they are, for a shuffled join.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u > v``; self-links go."""
    return (edges.where("u is not null and v is not null and u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
