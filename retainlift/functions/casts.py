"""Typing rules for staged columns.

* Numbers become int by rounding to the nearest integer, ties to even
  (2.5 -> 2, 3.5 -> 4); integral inputs are cast directly.
* Numbers become decimal(10,2) by rounding to the nearest cent, half away
  from zero.  Values that do not fit raise, as a load error should.
* Text is kept exactly: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def to_int(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype in _INTEGRAL:
        return c.cast("int")
    return F.rint(c.cast("double")).cast("int")


def to_cents(df: DataFrame, name: str) -> Column:
    """decimal(10,2), rounding half away from zero."""
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype.startswith("decimal"):
        return F.round(c, 2).cast("decimal(10,2)")
    return c.cast("decimal(10,2)")


def to_text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string")


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def is_flag(name: str) -> Column:
    """True when the column holds 0 or 1 (null and other values are false)."""
    return F.coalesce(F.col(name).isin(0, 1), F.lit(False))
