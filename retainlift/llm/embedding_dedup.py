"""Near-duplicate embeddings, found by random-hyperplane sign hashes in several tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import smallest_member, spanning_links
from .shared import stored, with_group_value
from .vectors import sign_hashes, unit_rows, usable_vectors

# Vectors that one task compares with each other, about.
BLOCK_ROWS = 1024


def _hashed(reps: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            # vectors of several lengths can share a table; they never link
            for _, part in batch.groupby(batch["embedding"].map(len)):
                yield part.assign(codes=list(sign_hashes(unit_rows(part["embedding"]), tables, bits, seed)
                                             .astype(np.int64)))

    return reps.mapInPandas(rows, reps.schema.simpleString()[7:-1] + ",codes:array<bigint>")


def _linked_rows(block: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """``(u, v, n)``: a spanning set of the links in a block, and each row's number of links.

    A pair that meets in several tables is counted in the first one only.
    """
    found = []
    for _, rows in block.groupby(block["embedding"].map(len)):
        units, codes = unit_rows(rows["embedding"]), np.stack(rows["codes"])
        bucket, side = rows["bucket"].to_numpy(), rows["own"].to_numpy()
        near = (units @ units.T >= least_cosine) & (bucket[:, None] == bucket)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            near &= side[:, None] != side
        np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        new = np.ones(len(a), bool)
        for earlier in range(int(rows["table"].iloc[0])):
            new &= codes[a, earlier] != codes[b, earlier]
        ids, copies = rows["set_id"].to_numpy(), rows["copies"].to_numpy()
        counts = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
        found += [spanning_links(ids[a], ids[b]).assign(n=0),
                  pd.DataFrame({"u": ids, "v": ids, "n": counts})[counts > 0]]
    return pd.concat(found)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, tables: int = 40, bits: int = 10,
                           seed: int = 11) -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more, and group them.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array of numbers)
    and ``label``.  Two vectors are compared, exactly and in double precision,
    if they lie on the same side of all hyperplanes of some table; with the
    defaults that misses about 2 in a million pairs right at a cosine of 0.93
    and far fewer above.  Returns one row per input row:

    * ``vec_id``
    * ``n_links``: other vectors linked directly
    * ``component_id``: the smallest ``vec_id`` reachable over links, its own included
    * ``kept``: whether the row stays when one of each component stays

    Rows with a null label, or a vector that is null, zero or has null or
    non-finite components, link with nothing and stay.  Exact repeats of a row
    count as one vector.  Equal vectors are collapsed before any comparison,
    and crowded buckets are compared in blocks, each of which returns a count
    per vector and a spanning set of links instead of all pairs.
    """
    rows = stored(usable_vectors(vectors).where("label is not null").select("vec_id", "label", "embedding").distinct()
                  .withColumn("set_id", F.xxhash64("label", "embedding")), "vectors")
    reps = stored(_hashed(rows.groupBy("set_id").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies")), tables, bits, seed), "distinct-vectors")
    bins = max(1, reps.count() // (BLOCK_ROWS // 2))
    met = reps.select("set_id", F.posexplode("codes").alias("table", "code"), "label") \
        .select("set_id", "table", F.xxhash64("label", "table", "code").alias("bucket"))
    met = with_group_value(met, "bucket", F.lit(1), "size", F.sum, spread="set_id").where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = met.select(
        "set_id", "table", "bucket", own.alias("own"),
        F.when(blocks > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(bins))).alias("bin"),
        F.inline(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
            F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))))
    found = stored(dealt.join(reps.select("set_id", "embedding", "codes", "copies"), "set_id")
                   .groupBy("table", "bin", "i", "j")
                   .applyInPandas(lambda block: _linked_rows(block, least_cosine), "u long, v long, n long"), "links")
    counts = found.where("n > 0").groupBy(F.col("u").alias("set_id")).agg(F.sum("n").alias("n"))
    linked = reps.select("set_id", "copies").join(counts, "set_id", "left").select(
        "set_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    links_of = rows.select("vec_id", "set_id").join(linked, "set_id").groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"))
    first_ids = smallest_member(rows.select("vec_id", "set_id"), "vec_id", found.select("u", "v"))
    return (vectors.select("vec_id").join(links_of.join(first_ids, "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
