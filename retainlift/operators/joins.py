"""Skew-aware equi-joins.

A single account can hold a large share of a table (an internal sandbox that
re-sends usage all the time, a bulk import, a group of repeated rows).  A plain
shuffle join sends all of that key's rows to one task.  Here hot keys are found
first by a pre-aggregated count whose result is provably small, and then

* a key that is heavy on the right side is split on the right into as many
  salts as its rows need, and its left rows are replicated once per salt.
  Equal right rows are collapsed to one with a count first, and written out
  again after the join, so that a storm of copies is no load either;
* a key that is heavy on the left side is split on the left, and its right
  rows are replicated once per salt.

The answer is exactly that of the plain join: every left row meets each of
its right matches once, and a left row without matches appears once with
nulls.  Keys that are not hot take the ordinary path with salt 0.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALT = "_salt"
_COPIES = "_right_copies"
# Rows of one key that a task should get, about.
SALT_ROWS = 50_000
# Numbers that keys are hashed to; many more than there can be hot keys.
SHORT_HASHES = 2 ** 16


def hot_key_counts(frames: dict[str, DataFrame], key: str, *, max_keys: int = 1000,
                   min_rows: int = 10_000) -> dict[str, dict]:
    """Keys holding many rows in each frame: ``{name: {key: rows}}``.

    A key is hot when it holds at least ``max(min_rows, total / max_keys)``
    rows of its frame, so no frame can report more than ``max_keys`` keys and
    the collected result is bounded whatever the data size.  Rows are counted by
    a short hash of their key first: only keys whose hash is as frequent as a hot
    key are counted themselves, so that neither count shuffles all keys.
    """
    tagged = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("_frame"), F.col(key).alias("_key"), _short_hash(key).alias("_hash"))
        for name, df in frames.items()])
    counts = tagged.groupBy("_frame", "_hash").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("_frame"))  # over a row per hash
    hashes = counts.withColumn("least", F.greatest(F.lit(min_rows), F.ceil(total / max_keys))) \
        .where("_hash is not null and n >= least").collect()
    result: dict[str, dict] = {name: {} for name in frames}
    if hashes:
        least = {r["_frame"]: r["least"] for r in hashes}
        frequent = reduce(Column.__or__, [(F.col("_frame") == name) & F.col("_hash").isin(
            [r["_hash"] for r in hashes if r["_frame"] == name]) for name in least])
        for r in (tagged.where(frequent).groupBy("_frame", "_key").agg(F.count("*").alias("n"))
                  .where(reduce(Column.__or__, [(F.col("_frame") == name) & (F.col("n") >= n) for name, n in least.items()]))
                  .collect()):
            result[r["_frame"]][r["_key"]] = r["n"]
    return result


def _short_hash(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(SHORT_HASHES)).cast("int"))


def _salts(column: Column, rows: dict, salt_rows: int) -> Column:
    """How many salts each key of ``rows`` needs; 1 for all others."""
    counts = [F.lit(x) for k, n in sorted(rows.items()) for x in (k, max(2, math.ceil(n / salt_rows)))]
    return F.coalesce(F.create_map(*counts)[column], F.lit(1)) if counts else F.lit(1)


def salted_left_join(left: DataFrame, right: DataFrame, key: str, *, split_right: dict | None = None,
                     split_left: dict | None = None, salt_rows: int = SALT_ROWS, seed: int = 17) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with hot keys spread over salts.

    ``split_right`` gives the number of right rows of keys with many, and
    ``split_left`` that of left rows.  A key in both is split on the right.  The
    numbers only set how finely a key is split, never the result.  The salt of a split
    row is a hash of the row's own values, so a task retried after a lost
    executor salts every row exactly as the first attempt did, whatever order
    its shuffled input arrives in; a random salt could send a row to one
    bucket in a map output already fetched and to another in its re-run.
    Copies of one left row share a salt; adaptive execution splits such
    a group further, as it may on that side.
    """
    heavy_right = dict(split_right or {})
    heavy_left = {k: n for k, n in (split_left or {}).items() if k not in heavy_right}
    if not heavy_right and not heavy_left:
        return left.join(right, key, "left")
    k = F.col(key)

    def own_salt(df: DataFrame, salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *[df[c] for c in df.columns]), salts).cast("int")

    def all_salts(salts: Column) -> Column:
        return F.sequence(F.lit(0), salts - 1)

    # Null keys never match and are never hot: they keep salt 0.
    right_hot = F.coalesce(k.isin(list(heavy_right)), F.lit(False))
    split = _salts(k, heavy_right, salt_rows)
    ls = left.withColumn(SALT, F.explode(F.when(right_hot, all_salts(split)).otherwise(
        F.array(own_salt(left, _salts(k, heavy_left, salt_rows))))))
    rs = right.where(~right_hot).withColumns({
        _COPIES: F.lit(1).cast("long"), SALT: F.explode(all_salts(_salts(k, heavy_left, salt_rows)))})
    if not heavy_right:
        return ls.join(rs, [key, SALT], "left").drop(SALT, _COPIES)
    distinct = right.where(right_hot).groupBy(*right.columns).agg(F.count("*").alias(_COPIES))
    rs = rs.unionByName(distinct.withColumn(SALT, own_salt(right, split)))
    # at most as many rows as there are hot keys
    present = distinct.select(key).distinct().withColumn("_present", F.lit(True))
    joined = ls.join(F.broadcast(present), key, "left").join(rs, [key, SALT], "left")
    # Copies of a left row whose salt has no right rows are artefacts; one stays if the key has none at all.
    artefact = right_hot & F.col(_COPIES).isNull() & (F.col("_present").isNotNull() | (F.col(SALT) > 0))
    return (joined.where(~artefact)
            .withColumn(SALT, F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce(_COPIES, F.lit(1)))))
            .drop(SALT, _COPIES, "_present"))
