"""Warehouse build: load, stage and test; build and test the mart only if
staging passes; report every check that ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_mart, clean_tables
from ..operators.mart import build_account_mart
from ..operators.quality import QUALITY_CHECKS_CTE, key_counts, mart_checks, staging_checks
from ..operators.staging import stage_all
from ..session import scratch_path
from ..sources.catalog import publish_table
from ..sources.tables import read_raw_tables, read_table, write_table

CLEAN_MART, QUARANTINE = "clean_account_mart", "quarantined_rows"


def warehouse_build(spark: SparkSession, raw_dir: str, mart_path: str) -> DataFrame:
    """Run the build and return the check report.

    The 28 staging checks always run.  When any fails, the mart is not
    written and the report holds those 28 rows.  Otherwise the mart is
    written to ``mart_path`` (fully replaced) and its six checks run on the
    stored table, giving 34 rows.
    """
    staged = stage_all(read_raw_tables(spark, raw_dir))
    checks = staging_checks(staged, key_counts(staged)).cache()
    try:
        failed = checks.where(~F.col("passed")).limit(1).count() > 0
        report = spark.createDataFrame(checks.collect(), checks.schema)
    finally:
        checks.unpersist()
    if failed:
        return report
    write_table(build_account_mart(staged), mart_path)
    return report.unionByName(mart_checks(read_table(spark, mart_path)))


def _require(checks: DataFrame) -> None:
    failed = [f"{r.model}.{r.column} {r.check}" for r in checks.where("not passed").collect()]
    if failed:
        raise ValueError(f"checks failed: {', '.join(failed)}")


def clean_warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw tables, check them, and publish a mart with one row per account.

    The table ``quarantined_rows`` says which raw rows were left out and why.  All staging checks run
    before the mart is built and its own checks run on the stored table; a failed one is an error.
    """
    def keep(rows: DataFrame, model: str) -> DataFrame:
        path = scratch_path(spark, f"clean-{model}")
        write_table(rows, path)
        return read_table(spark, path)

    cleaned, quarantined = clean_tables(read_raw_tables(spark, raw_dir), keep)
    publish_table(quarantined, QUARANTINE)
    _require(staging_checks(cleaned))
    mart = publish_table(clean_mart(cleaned), CLEAN_MART)
    _require(mart_checks(mart))
    return mart


# Reference SQL (DuckDB dialect): staging checks, plus the mart checks only
# when every staging check passes.
WAREHOUSE_BUILD_SQL = "with " + QUALITY_CHECKS_CTE + """
select model, "column", "check", cast(failures as bigint) as failures, failures = 0 as passed
from (select * from checks
      union all select * from mart_checks where not exists (select 1 from checks where failures > 0))
"""
