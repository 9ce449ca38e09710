"""Headered comma-separated text files.

Raw extracts can arrive as text.  Text is always read as strings and bound to
columns by header name, never by position, and typed afterwards by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import RAW_SCHEMAS

# Options that make the text round trip lossless: quoted fields may hold
# commas, quotes and line breaks; null is an empty unquoted field and empty
# text a quoted one (""), so the two stay distinct; leading and trailing
# spaces are kept.
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    # An unquoted empty field is null and a quoted one ("") is empty text:
    # the parser reports the former as this marker, which then reads as null.
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_text_table(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV text, overwriting; no index column.

    Numbers are written in plain decimal form (decimals keep their scale) and
    timestamps as ISO-8601 instants with offset.
    """
    out = df.select(*[_as_text(df, c).alias(c) for c in df.columns])
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def _as_text(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return c.cast("string")


def read_text_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read headered CSV text with every column as a string, bound by header name.

    The header decides which text column is which; when ``columns`` is given
    they are selected by name in that order, so a reordered file reads the same.
    """
    df = (spark.read.options(**_READ_OPTIONS)
          .option("inferSchema", "false")
          .option("enforceSchema", "false")
          .csv(path))
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"text file at {path} lacks columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def type_raw_text(df: DataFrame, table: str) -> DataFrame:
    """Give text columns of a raw extract their raw types, by column name."""
    out = []
    for name, dtype in RAW_SCHEMAS[table]:
        c = F.col(name)
        if dtype == "timestamp":
            out.append(F.to_timestamp(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(name))
        elif dtype == "bigint":
            # Integral text may carry a fraction ("2.7"); keep its value and
            # let staging round it, as it rounds any fractional number.
            out.append(c.cast("double").alias(name))
        else:
            out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def read_raw_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw extract landed as text and type it by header name."""
    return type_raw_text(read_text_table(spark, path, [c for c, _ in RAW_SCHEMAS[table]]), table)


def _csv_export_sql() -> str:
    from ..operators.mart import MART_CTE
    cols = ", ".join(f"cast({c} as varchar) as {c}" for c in [
        "account_id", "arr", "plan_tier", "seats", "billing_interval", "login_frequency",
        "feature_adoption", "session_depth", "ticket_volume", "severe_tickets", "is_treated",
        "is_pilot", "is_churned"])
    return "with " + MART_CTE + f" select {cols} from mart"


# Reference SQL (DuckDB dialect): the mart as the text it is exported as.
CSV_EXPORT_SQL = _csv_export_sql()
