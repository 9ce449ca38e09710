"""Randomized pilot assignment that is reproducible at any scale.

Randomness comes from a 64-bit hash of the seed and the account id, never
from ``rand``: the outcome depends only on seed and key, not on file layout,
partitioning or row order.  Pilot selection and arm assignment use different
salts so they are independent draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import KEY

_BUCKET_BITS = 16


def key_hash(seed, salt: str, key: F.Column) -> F.Column:
    """A 64-bit hash of (salt, seed, key), treated as a random total order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform(seed, salt: str, key: F.Column) -> F.Column:
    """A uniform draw in [0, 1) from the key hash (53 bits of it)."""
    h = key_hash(seed, salt, key)
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))


def select_pilot(subscriptions: DataFrame, seed: int = 42, n: int | None = None,
                 fraction: float = 0.1) -> DataFrame:
    """Flag exactly ``n`` distinct accounts as pilot (default a tenth, rounded down).

    The n accounts with the smallest (hash, id) are chosen.  The cutoff is
    found without a global sort: hash values are counted in 65,536 buckets,
    the bucket holding the n-th account is located on the driver from those
    counts, and only that bucket is ordered to find the exact cutoff.
    """
    accounts = subscriptions.select(F.col(KEY)).where(F.col(KEY).isNotNull()).distinct()
    h = key_hash(seed, "pilot", F.col(KEY))
    hashed = accounts.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS))
    if n is None:
        n = int(accounts.count() * fraction)
    if n <= 0:
        return accounts.select(KEY, F.lit(0).alias("is_pilot"))
    buckets = sorted((r["_b"], r["n"]) for r in
                     hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    seen = 0
    cut_bucket, rank_in_bucket = None, None
    for b, cnt in buckets:
        if seen + cnt >= n:
            cut_bucket, rank_in_bucket = b, n - seen
            break
        seen += cnt
    if cut_bucket is None:
        return accounts.select(KEY, F.lit(1).alias("is_pilot"))
    cutoff = (hashed.where(F.col("_b") == cut_bucket).orderBy("_h", KEY)
              .offset(rank_in_bucket - 1).limit(1).collect()[0])
    ch, ck = cutoff["_h"], cutoff[KEY]
    chosen = (F.col("_h") < F.lit(ch)) | ((F.col("_h") == F.lit(ch)) & (F.col(KEY) <= F.lit(ck)))
    return hashed.select(KEY, chosen.cast("int").alias("is_pilot"))


def randomize_arms(touches: DataFrame, seed: int = 42, p: float = 0.5) -> DataFrame:
    """Pilot rows get an independent coin with probability ``p`` per account;
    other rows keep their recorded treatment.  Repeated rows of one account agree."""
    coin = (uniform(seed, "arm", F.col(KEY)) < F.lit(float(p))).cast("int")
    treated = F.when(F.col("is_pilot") == 1, coin).otherwise(F.col("is_treated"))
    return touches.select(KEY, "is_pilot", treated.alias("is_treated"))
