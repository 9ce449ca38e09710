"""Data checks kept current as loads arrive, without a second look at earlier loads.

A load is what one UTC day synced.  All checks of ``quality`` follow from a few
counts per account and from the set of unexpected values, and both can be added
to.  So a store keeps, below one folder,

* ``keys``: for each load and account, its rows by table and those with nulls,
* ``values``: each unexpected value with the day it first appeared,
* ``history``: the result of every check at the end of every load.

Each run appends one numbered batch to the three; the history goes last, as one
file, and only batches that it knows count.  A run that was cut short is thus
repeated under its own number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..columns import ACCEPTED_VALUES, KEY, MODEL_OF_TABLE, STAGED_COLUMNS, SYNCED_AT
from ..streaming.sources import table_exists
from .quality import CHILD_MODELS, MART_NOT_NULL, MODELS, _offending
from .staging import STAGERS

DAY, CHECK = "load_day", ["model", "column", "check"]
# Rows with a null in a column that the mart's checks look at.
NULLS = {"arr": "subscriptions", "is_churned": "subscriptions", "is_treated": "touches", "is_pilot": "touches"}
HISTORY = "load_day date, model string, column string, check string, failures bigint, passed boolean"
COUNTERS = [f"n_{m}" for m in MODELS] + [f"null_{c}" for c in NULLS]


def _staged(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {MODEL_OF_TABLE[t]: STAGERS[t](df.where(F.col(SYNCED_AT).isNotNull()), keep=(SYNCED_AT,))
            .withColumn(DAY, F.to_date(SYNCED_AT)) for t, df in raw_tables.items()}


def _key_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """``load_day, account_id`` and ``COUNTERS``: what a load adds to each account."""
    def row(model: str) -> DataFrame:
        own = {f"n_{model}": F.lit(1)} | {f"null_{c}": F.col(c).isNull().cast("int") for c, m in NULLS.items() if m == model}
        return staged[model].select(DAY, KEY, *[own.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTERS])
    return reduce(DataFrame.unionByName, map(row, MODELS)).groupBy(DAY, KEY).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def _key_failures(n: dict[str, Column]) -> dict[tuple, Column]:
    """What one account with the counts ``n`` adds to each check that looks at whole accounts."""
    known = F.col(KEY).isNotNull()  # rows without an account match nothing
    fan = {m: F.when(known, F.greatest(n[f"n_{m}"], F.lit(1))).otherwise(1) for m in CHILD_MODELS}
    rows = n["n_subscriptions"] * fan["usage"] * fan["tickets"]  # mart rows for each row of touches
    out = {(m, KEY, "unique"): (known & (n[f"n_{m}"] >= 2)).cast("long") for m in MODELS}
    out |= {(m, KEY, "relationships"): F.when(known & (n["n_subscriptions"] == 0), n[f"n_{m}"]).otherwise(0) for m in CHILD_MODELS}
    out["mart", KEY, "unique"] = (known & (rows * fan["touches"] >= 2)).cast("long")
    for c in MART_NOT_NULL:
        if c == KEY:
            failures = F.when(known, 0).otherwise(n["n_subscriptions"])
        elif NULLS[c] == "subscriptions":
            failures = n[f"null_{c}"] * fan["usage"] * fan["tickets"] * fan["touches"]
        else:  # null in the row of touches, or no such row
            failures = rows * F.when(known & (n["n_touches"] > 0), n[f"null_{c}"]).otherwise(1)
        out["mart", c, "not_null"] = failures
    return out


def _long(by_day: DataFrame, checks: list[tuple]) -> DataFrame:
    """Columns ``c0, c1, ...`` of ``by_day`` as rows ``load_day, model, column, check, change``."""
    entries = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(CHECK, check)], F.col(f"c{i}").cast("long").alias("change"))
                        for i, check in enumerate(checks)])
    return by_day.select(DAY, F.explode(entries).alias("e")).select(DAY, "e.*")


def _key_changes(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """How each load changes the checks on whole accounts.

    An account has one row per load here, and one for all earlier batches.
    """
    if earlier is not None:
        past = earlier.join(new.select(F.col(KEY).alias("k")).distinct(), F.col(KEY).eqNullSafe(F.col("k")), "left_semi")
        new = new.unionByName(past.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in COUNTERS])
                              .withColumn(DAY, F.lit(None).cast("date")))
    so_far = Window.partitionBy(KEY).orderBy(F.asc_nulls_first(DAY)).rowsBetween(Window.unboundedPreceding, 0)
    rows = new.withColumns({f"all_{c}": F.sum(c).over(so_far) for c in COUNTERS}).where(F.col(DAY).isNotNull())
    after = _key_failures({c: F.col(f"all_{c}") for c in COUNTERS})
    before = _key_failures({c: F.col(f"all_{c}") - F.col(c) for c in COUNTERS})
    return _long(rows.groupBy(DAY).agg(*[F.sum(after[k] - before[k]).alias(f"c{i}") for i, k in enumerate(after)]), list(after))


def _null_changes(staged: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        _long(staged[m].groupBy(DAY).agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(STAGED_COLUMNS[m])]),
              [(m, c, "not_null") for c in STAGED_COLUMNS[m]]) for m in MODELS])


def _new_values(staged: dict[str, DataFrame], earlier: DataFrame | None) -> DataFrame:
    """``model, column, value, load_day`` of unexpected values that no earlier batch had."""
    found = reduce(DataFrame.unionByName, [
        staged[m].where(_offending(c, values)).select(F.lit(m).alias("model"), F.lit(c).alias("column"),
                                                      F.col(c).cast("string").alias("value"), DAY)
        for m, c, values in ACCEPTED_VALUES]).groupBy("model", "column", "value").agg(F.min(DAY).alias(DAY))
    return found if earlier is None else found.join(earlier, ["model", "column", "value"], "left_anti")


def all_checks() -> list[tuple[str, str, str]]:
    """``(model, column, check)`` of the 34 checks."""
    none = dict.fromkeys(COUNTERS, F.lit(0))
    return ([(m, c, "not_null") for m in MODELS for c in STAGED_COLUMNS[m]] + [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES]
            + list(_key_failures(none)))


def check_new_loads(spark: SparkSession, raw_tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Check the loads that the store at ``store`` doesn't know yet, and return its whole history.

    The history has ``load_day, model, column, check, failures, passed``: 34
    rows for each day that synced anything, as a full check of all rows up to
    the end of that day gives them.  Run it once a day's load is complete:
    rows that arrive for a day already checked are not looked at.  Rows without a
    ``synced_at`` belong to no load.  Days follow the session's time zone, which
    should be UTC.
    """
    batch, keys, values, last = 0, None, None, None
    if table_exists(spark, f"{store}/history"):
        history = spark.read.schema(f"{HISTORY}, batch int").parquet(f"{store}/history")
        batch, day = history.agg(F.coalesce(F.max("batch") + 1, F.lit(0)), F.max(DAY)).first()
    if batch > 0:
        keys, values = (spark.read.parquet(f"{store}/{name}").where(F.col("batch") < batch) for name in ("keys", "values"))
        last = history.where(F.col(DAY) == F.lit(day)).select(*CHECK, F.col("failures").alias("start"))
        # reaches the scan, so that earlier loads' rows aren't read
        raw_tables = {t: df.where(F.col(SYNCED_AT) >= F.date_add(F.lit(day), 1).cast("timestamp")) for t, df in raw_tables.items()}
    staged = _staged(raw_tables)

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = f"{store}/{name}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    new_keys = kept(_key_counts(staged), "keys")
    new_values = kept(_new_values(staged, values), "values")
    changes = (_key_changes(new_keys, keys).unionByName(_null_changes(staged)).unionByName(
        new_values.groupBy(DAY, "model", "column").agg(F.count("*").alias("change")).withColumn("check", F.lit("accepted_values"))))
    checks = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(CHECK, check)]) for check in all_checks()])
    grid = new_keys.select(DAY).distinct().select(DAY, F.explode(checks).alias("e")).select(DAY, "e.*")
    so_far = Window.partitionBy(*CHECK).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    results = grid.join(changes, [DAY, *CHECK], "left").withColumn(
        "failures", F.sum(F.coalesce("change", F.lit(0))).over(so_far))
    if last is not None:
        results = results.join(F.broadcast(last), CHECK).withColumn("failures", F.col("failures") + F.col("start"))
    results = results.select(DAY, *CHECK, "failures", (F.col("failures") == 0).alias("passed"))
    if batch == 0 or not new_keys.isEmpty():
        kept(results.coalesce(1), "history")
    return spark.read.schema(f"{HISTORY}, batch int").parquet(f"{store}/history").drop("batch")
