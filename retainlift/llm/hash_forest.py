"""Nearest neighbours from a forest of sorted hash strings.

Each tree holds one long hash string per vector, in sorted order.  A query
descends every tree to the entries that share the longest prefix with its own
string, then climbs all trees together, one bit at a time, taking in all
entries below, until it has enough candidates to measure exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .vectors import sign_hashes, unit_rows, usable_vectors

STRING_BITS = 64
# Vectors in one forest, and queries that search it in one task.
FOREST_ROWS = 16_384
QUERY_ROWS = 4_096


class HashForest:
    """The trees over one share of the vectors."""

    def __init__(self, units: np.ndarray, trees: int, seed: int):
        self.trees, self.seed = trees, seed
        strings = sign_hashes(units, trees, STRING_BITS, seed)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=0)

    def candidates(self, units: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query the positions of ``enough`` vectors or more, if there are as many."""
        strings = sign_hashes(units, self.trees, STRING_BITS, self.seed)
        low = np.zeros(strings.shape, np.int64)
        high = np.zeros(strings.shape, np.int64)
        climbing = np.arange(len(units))
        for dropped in range(STRING_BITS + 1):
            rest = np.uint64((1 << dropped) - 1)
            for t in range(self.trees):
                own = strings[climbing, t]
                low[climbing, t] = np.searchsorted(self.strings[:, t], own & ~rest, "left")
                high[climbing, t] = np.searchsorted(self.strings[:, t], own | rest, "right")
            climbing = climbing[(high - low)[climbing].sum(axis=1) < enough * self.trees]
            if not len(climbing):
                break
        return [np.unique(np.concatenate([self.order[a:b, t] for t, (a, b) in enumerate(zip(low[q], high[q]))]))
                for q in range(len(units))]


def _search(block: pd.DataFrame, neighbours: int, trees: int, enough: int, seed: int) -> pd.DataFrame:
    found = []
    for _, rows in block.groupby(block["embedding"].map(len)):
        asked, held = rows[rows["is_query"]], rows[~rows["is_query"]]
        if not len(asked) or not len(held):
            continue
        queries, units, ids = unit_rows(asked["embedding"]), unit_rows(held["embedding"]), held["vec_id"].to_numpy()
        near = HashForest(units, trees, seed).candidates(queries, enough)
        for query_id, query, at in zip(asked["vec_id"], queries, near):
            at = at[ids[at] != query_id]
            scores = units[at] @ query
            if len(at) > 4 * neighbours:  # all that can be among the nearest, ties included
                least = np.partition(scores, -4 * neighbours)[-4 * neighbours]
                at = at[scores >= least - 1e-9]
            # row by row, so that equal vectors get equal scores; a matrix product may differ in the last bit
            scores = np.einsum("ij,j->i", units[at], query)
            best = pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": scores})
            found.append(best.sort_values(["score", "vec_id"], ascending=[False, True])
                         .drop_duplicates("vec_id").head(neighbours))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, trees: int = 24,
                       enough: int = 1_000, seed: int = 7) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` nearest to each row of ``queries`` by cosine.

    Both need ``vec_id`` (integer) and ``embedding`` (array of numbers).
    Vectors are dealt to forests of about ``FOREST_ROWS`` rows and queries, in
    blocks, search every forest; ``enough`` is the average number of entries
    per tree at which a query stops climbing.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the cosine of the two vectors in double
    precision; equal scores rank by ``vec_id``.

    A vector is never its own neighbour.  Null or zero vectors and those with
    null or non-finite components take no part, nor do vectors of another
    length than the query's.  Rows that repeat a ``vec_id`` count once, with
    their best score.
    """
    held = usable_vectors(vectors).select("vec_id", "embedding").distinct()
    asked = usable_vectors(queries).select("vec_id", "embedding").distinct()
    forests = max(1, -(-vectors.count() // FOREST_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    own = F.xxhash64("vec_id", "embedding")
    dealt = held.select("vec_id", "embedding", F.lit(False).alias("is_query"),
                        F.pmod(own, F.lit(forests)).cast("int").alias("forest"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).union(
        asked.select("vec_id", "embedding", F.lit(True),
                     F.explode(F.sequence(F.lit(0), F.lit(forests - 1))).alias("forest"),
                     F.pmod(own, F.lit(blocks)).cast("int")))
    found = dealt.groupBy("forest", "block").applyInPandas(
        lambda block: _search(block, neighbours, trees, enough, seed), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
