"""Tables and views under names of the session's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import KEY, MART_COLUMNS
from ..session import scratch_path
from .tables import write_table

_VERSION = "retainlift.version."


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the table ``name``, in place of an earlier one, and return it as stored.

    Every version has a folder of its own below the shared checkpoint folder,
    and the name moves to the new one once it is written: a failed write leaves
    the last version, and whoever still reads that one can go on.  A view, or a
    table whose files would go with its name, is not replaced.  Versions are listed
    in the table's properties (see ``table_versions``).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    write_table(df, path)
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is already the name of something else ({kind})")
        if spark.table(name).schema == spark.read.parquet(path).schema:
            _list_version(spark, name, path)
            return _lead_to(spark, name, path)
        spark.sql(f"DROP TABLE `{name}`")  # other columns need a new entry
    spark.catalog.createTable(name, path=path, source="parquet")
    _list_version(spark, name, path)
    return spark.table(name)


def _lead_to(spark: SparkSession, name: str, path: str) -> DataFrame:
    # one step in the catalog: the name always leads to a whole version
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _list_version(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE `{name}` SET TBLPROPERTIES ('{_VERSION}{len(table_versions(spark, name)):06d}' = '{path}')")


def table_versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of the versions of a published table since its columns last changed, oldest first."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{name}`").collect()}
    return [found[k] for k in sorted(found) if k.startswith(_VERSION)]


def restore_version(spark: SparkSession, name: str, version: str) -> DataFrame:
    """Let ``name`` lead to an earlier ``version`` again; later ones stay listed and readable."""
    if version not in table_versions(spark, name):
        raise ValueError(f"{name} has no version {version}")
    return _lead_to(spark, name, version)


def changed_rows(before: DataFrame, after: DataFrame, columns: list[str] = MART_COLUMNS) -> DataFrame:
    """Distinct rows that two versions hold in different numbers, with ``n_before`` and ``n_after``.

    Nulls equal each other.  Copies are counted before they are shuffled.
    """
    tagged = before.select(*columns, F.lit(False).alias("_after")).union(after.select(*columns, F.lit(True).alias("_after")))
    return tagged.groupBy(*columns).agg(F.count_if(~F.col("_after")).alias("n_before"), F.count_if("_after").alias("n_after")) \
        .where("n_before <> n_after")


def relation_sizes(spark: SparkSession, kinds: dict[str, str]) -> DataFrame:
    """``relation, kind, n_rows, n_accounts`` of relations ``{name: kind}``, each read by its name.

    Accounts are grouped once for all relations, with a count for each, so that a task holds
    an account's key once.  Relations without rows are left out.
    """
    rows = {name: f"rows_{i}" for i, name in enumerate(kinds)}
    keys = reduce(DataFrame.unionByName, [spark.table(name).select(KEY, F.lit(name).alias("relation")) for name in kinds])
    accounts = keys.groupBy(KEY).agg(*[F.count_if(F.col("relation") == name).alias(n) for name, n in rows.items()])
    sizes = accounts.agg(*[
        F.struct(F.lit(name).alias("relation"), F.lit(kinds[name]).alias("kind"), F.sum(n).alias("n_rows"),
                 F.count_if(F.col(KEY).isNotNull() & (F.col(n) > 0)).alias("n_accounts")).alias(n)
        for name, n in rows.items()])
    return sizes.select(F.inline(F.array(*rows.values()))).where("n_rows > 0")
