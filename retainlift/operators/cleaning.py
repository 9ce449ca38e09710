"""One clean row per account from raw extracts that repeat, contradict and miss values."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..columns import KEY, MART_COLUMNS, MODEL_OF_TABLE, STAGED_COLUMNS, SYNCED_AT
from .quality import row_check_names
from .staging import STAGERS


def _latest(valid: DataFrame, columns: list[str]) -> DataFrame:
    """Per account its last ``synced_at``, the ``row`` of that time, and whether several differ (``tied``).

    Rows combine before they are shuffled, so that an account with very many rows is no load.
    """
    row = F.struct(*[c for c in columns if c != KEY])
    # the least row of the last time: times count backwards, a missing one comes last
    backwards = F.coalesce(-F.unix_micros(SYNCED_AT), F.lit(2 ** 63 - 1))
    return (valid.groupBy(KEY).agg(F.max(F.struct(SYNCED_AT, row.alias("row"))).alias("last"),
                                   F.min(F.struct(backwards, row.alias("row"))).alias("least"))
            .select(KEY, "last.*", (F.col("last.row") != F.col("least.row")).alias("tied")))


def _left_out(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The ``rows`` with ``reasons``: their failed checks, or else what ``latest`` says of their account."""
    last = latest.select(KEY, F.col(SYNCED_AT).alias("_last"), "tied")
    reasons = (F.when(F.col("failed").isNotNull(), F.col("failed"))
               .when(F.col("tied").isNull(), F.array(F.lit("orphaned")))
               .when(F.col("tied") & (F.col(SYNCED_AT) == F.col("_last")), F.array(F.lit("tied"))))
    return rows.join(last, KEY, "left").select(KEY, SYNCED_AT, reasons.alias("reasons")).where("reasons is not null")


def clean_tables(raw_tables: dict[str, DataFrame], keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
                 ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Staged tables with at most one row per account, and the quarantined rows.

    A row counts if it passes all checks on its own values.  Of an account's rows the last synced one
    stays, unless different rows share that time; child rows need a subscription that
    stayed.  The quarantine has ``model, account_id, synced_at, reasons``: the failed
    checks, ``tied`` or ``orphaned``.  Rows that a later one replaces are not listed.

    Each raw table is read twice: for its last rows and for the quarantine.  The last rows
    serve several results: ``keep(rows, model)`` may store them and return them as stored,
    so that they are found once.
    """
    cleaned, quarantined = {}, []
    for table in sorted(raw_tables, key=lambda t: MODEL_OF_TABLE[t] != "subscriptions"):  # the parents first
        model = MODEL_OF_TABLE[table]
        checks = sorted(row_check_names(model), key=lambda check: check[0])
        fails = reduce(Column.__or__, [cond for _, cond in checks])
        rows = STAGERS[table](raw_tables[table], keep=(SYNCED_AT,))
        latest = _latest(rows.where(~fails), STAGED_COLUMNS[model])
        if model != "subscriptions":
            latest = latest.join(cleaned["subscriptions"].select(KEY), KEY, "left_semi")
        latest = keep(latest, model)
        cleaned[model] = latest.where("not tied").select(KEY, "row.*")
        failed = F.when(fails, F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
        quarantined.append(_left_out(rows.select(KEY, SYNCED_AT, failed.alias("failed")), latest)
                           .select(F.lit(model).alias("model"), KEY, SYNCED_AT, "reasons"))
    return cleaned, reduce(DataFrame.unionByName, quarantined)


def clean_mart(cleaned: dict[str, DataFrame]) -> DataFrame:
    """One row per account that has a subscription and outreach flags; usage and tickets can be missing."""
    return (cleaned["subscriptions"].join(cleaned["touches"], KEY).join(cleaned["usage"], KEY, "left")
            .join(cleaned["tickets"], KEY, "left").select(*MART_COLUMNS))
