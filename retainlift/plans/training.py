"""Training and scoring jobs around the uplift learner."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import COHORT, FREE_TEXT_FEATURE, KEY, OUTCOME, RAW_TABLES, SYNCED_AT, TREATMENT
from ..operators.decisions import label_quadrants, outreach_list, persuadable_list, value_gate
from ..operators.learner import UpliftLearner, UpliftModel
from ..operators.mart import account_mart, account_mart_from_dir
from ..operators.reports import mean_pilot_uplift, quadrant_shares
from ..session import checkpoint_root, scratch_path
from ..sources.catalog import publish_table
from ..sources.tables import read_table, write_table

# Part of a stored model's name; raise it when a change makes the learner fit differently.
LEARNER_VERSION = 1


def input_fingerprint(spark: SparkSession, base_dir: str) -> str:
    """Changes when any file of the raw tables does: its path, size or time of change.

    Only the list of files is read, and Spark adds it up.
    """
    paths = [f"{base_dir.rstrip('/')}/{table}.parquet" for table in RAW_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    own = F.xxhash64("path", "length", "modificationTime")
    return str(tuple(files.agg(F.count("*"), F.sum(own.cast("decimal(38,0)")), F.bit_xor(own)).first()))


def stored_model(spark: SparkSession, path: str) -> UpliftModel | None:
    """The model saved at ``path``, or None if there is none or its writing was cut short."""
    try:
        whole = not spark.read.text(f"{path}/numbers").isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return UpliftModel.load(spark, path) if whole else None


def fitted_model(spark: SparkSession, base_dir: str, **params) -> UpliftModel:
    """The learner fitted on the mart of ``base_dir`` as it is now.

    Models are kept below the shared checkpoint folder under a fingerprint of the
    input files and ``params``.  Jobs on the same input load the model; changed
    input or other parameters cause a new fit.
    """
    return _kept_model(spark, input_fingerprint(spark, base_dir), lambda: account_mart_from_dir(spark, base_dir), params)


def _kept_model(spark: SparkSession, fingerprint: str, mart: Callable[[], DataFrame], params: dict) -> UpliftModel:
    params = {"tabled": FREE_TEXT_FEATURE} | params
    key = json.dumps([LEARNER_VERSION, params, fingerprint], sort_keys=True)
    path = f"{checkpoint_root(spark).rstrip('/')}/uplift-models/{hashlib.sha256(key.encode()).hexdigest()[:24]}"
    model = stored_model(spark, path)
    if model is None:
        learner = UpliftLearner(**params)
        if learner.shared_preprocessor:
            usual = {k: v for k, v in params.items() if k not in ("shared_preprocessor", "allow_level_mismatches")}
            model = learner.recalibrate(mart(), _kept_model(spark, fingerprint, mart, usual))
        else:
            model = learner.fit(mart())
        model.save(spark, path)
    return model


def rows_fingerprint(tables: dict[str, DataFrame]) -> str:
    """Changes when any row of ``tables`` does; files and the order of rows don't matter."""
    each = [df.select(F.lit(name).alias("name"), F.xxhash64(F.lit(name), *[F.struct(F.col(c).isNull(), c) for c in df.columns]).alias("own"))
            for name, df in tables.items()]
    rows = reduce(DataFrame.union, each)
    return str(tuple(rows.agg(F.count("*"), F.sum(F.col("own").cast("decimal(38,0)")), F.bit_xor("own")).first()))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def score_new_accounts(raw_tables: dict[str, DataFrame], since: str) -> DataFrame:
    """Score accounts whose first subscription was synced at ``since`` or later, by a learner kept from before.

    The learner is fitted on rows synced before ``since`` and kept under their
    fingerprint: a later run on the same past loads it, whatever has arrived since, and
    a changed past causes a new fit.  Returns ``account_id, p0, p1, cate, quadrant``
    for each mart row of a new account.  Its flags and outcome don't matter; if a feature
    is missing, the scores are null.
    """
    moment = F.lit(since).cast("timestamp")
    past = {name: df.where(F.col(SYNCED_AT) < moment) for name, df in raw_tables.items()}
    subscriptions = raw_tables["subscriptions"]

    def past_mart() -> DataFrame:
        return publish_table(account_mart(past), "account_mart_of_learner")

    model = _kept_model(subscriptions.sparkSession, rows_fingerprint(past), past_mart, {})
    # stored, since finding these rows takes joins of whole tables and the mart reads them several times
    new = _stored(subscriptions.where(F.col(KEY).isNotNull()).join(past["subscriptions"].select(KEY).distinct(), KEY, "left_anti")
                  .select(subscriptions.columns), "new_subscriptions")
    children = {name: _stored(df.join(new.select(KEY).distinct(), KEY, "left_semi"), f"new_{name}")
                for name, df in raw_tables.items() if name != "subscriptions"}
    mart = account_mart(children | {"subscriptions": new})
    # scoring skips rows whose flags are invalid, but needs none of them
    flags = dict.fromkeys([TREATMENT, COHORT, OUTCOME], F.lit(0))
    return model.transform(mart.withColumns(flags)).select(KEY, "p0", "p1", "cate", "quadrant")


def train_uplift_model(spark: SparkSession, base_dir: str, **params) -> tuple[UpliftModel, DataFrame, DataFrame]:
    """Fit on bulk, calibrate on pilot; report mean pilot uplift and quadrant shares.

    As in any in-sample report, the pilot rows that calibrated the model are
    the rows it is summarized on, so this is a description, not a validation.
    """
    model = fitted_model(spark, base_dir, **params)
    scored = model.transform(account_mart_from_dir(spark, base_dir))
    return model, mean_pilot_uplift(scored), quadrant_shares(scored)


def training_report(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The report as one table: ``metric, quadrant, value``."""
    _, mean, shares = train_uplift_model(spark, base_dir, **params)
    m = mean.select(F.lit("mean_pilot_uplift").alias("metric"), F.lit(None).cast("string").alias("quadrant"),
                    F.col("mean_cate").alias("value"), F.col("n_rows").alias("n_rows"))
    s = shares.select(F.lit("quadrant_percent").alias("metric"), "quadrant", F.col("percent").alias("value"),
                      "n_rows")
    return m.unionByName(s)


def score_accounts(spark: SparkSession, base_dir: str, model: UpliftModel | None = None) -> DataFrame:
    """The mart with ``p0``, ``p1``, ``cate`` and ``quadrant`` on every row."""
    model = model or fitted_model(spark, base_dir)
    return model.transform(account_mart_from_dir(spark, base_dir))


def daily_outreach(spark: SparkSession, base_dir: str, cost: float = 50.0, roi_multiple: float = 3.0,
                   model: UpliftModel | None = None) -> tuple[DataFrame, DataFrame]:
    """Score all accounts, gate them on value, and return the outreach and
    persuadable lists (different sets: the gate does not look at the quadrant)."""
    gated = value_gate(score_accounts(spark, base_dir, model), cost, roi_multiple)
    return outreach_list(gated), persuadable_list(label_quadrants(gated) if "quadrant" not in gated.columns else gated)
