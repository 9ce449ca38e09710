"""Streaming readers for raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..columns import RAW_SCHEMAS

BUCKET = "_bucket"


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[table]))


def raw_stream(spark: SparkSession, path: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw extract as a stream.

    ``path`` is a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, which is streamed from its folder with a
    file-name filter.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path).select(*[c for c, _ in RAW_SCHEMAS[table]])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def key_bucket(buckets: int, key: str = "account_id") -> F.Column:
    """Stable hash bucket of the key (null keys share one bucket)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (any file system Spark knows)."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and len(fs.listStatus(p)) > 0
