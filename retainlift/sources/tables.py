"""Parquet tables: raw extracts in, warehouse tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw extract, binding its columns by name.

    Columns are selected by name, so a file whose columns arrive in another
    order reads the same; Catalyst prunes this projection into the scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*[F.col(c) for c, _ in RAW_SCHEMAS[name]])


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All four raw extracts keyed by table name."""
    return {name: read_raw(spark, base_dir, name) for name in RAW_SCHEMAS}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a table as Parquet, fully replacing any earlier version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back (lazily; nothing is collected)."""
    return spark.read.parquet(path)
