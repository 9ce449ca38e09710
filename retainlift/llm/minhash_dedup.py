"""Near-duplicate documents, found by bottom-k sketches of one hash function.

A document is the set of its word shingles.  Of each set only the ``k``
smallest hash values are kept, its sketch.  Documents that share a retained
value meet in that value's inverted list; the sketch of their union estimates
their similarity, and pairs that may reach the threshold are compared on their
full sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, smallest_member, spanning_links
from .shared import small_side, stored, with_group_value

SKETCH_SIZE = 32
# One task compares at most so many sets with as many others, of at most so many shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 2 ** 21
# Sets that it compares with as many others at once.
TILE_ROWS = 1024


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(words_per_shingle, len(words))
    mixed = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ hashes[i:len(hashes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _sketches(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``(doc_id, n, set_id, sketch)``; equal sets have equal ``set_id``, an empty one null."""

    def rows(batches):
        for batch in batches:
            sets = [shingle_hashes(t, words_per_shingle) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n": [len(s) for s in sets],
                "set_id": pd.array([_set_id(s) for s in sets], dtype="Int64"),
                "sketch": [s[:SKETCH_SIZE] for s in sets],
            })

    return docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, n long, set_id long, sketch array<long>")


def _set_id(hashes: np.ndarray) -> int | None:
    if not len(hashes):
        return None
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _full_sets(docs: DataFrame, wanted: DataFrame, words_per_shingle: int) -> DataFrame:
    """``(set_id, shingles)`` of the sets in ``wanted(doc_id, set_id)``."""

    def rows(batches):
        for batch in batches:
            sets = [shingle_hashes(t, words_per_shingle) for t in batch["text"]]
            # a repeated doc_id may come with other texts
            own = [_set_id(s) == i for s, i in zip(sets, batch["set_id"])]
            yield pd.DataFrame({"set_id": batch["set_id"], "shingles": sets})[own]

    return (docs.select("doc_id", "text").join(small_side(wanted), "doc_id")
            .mapInPandas(rows, "set_id long, shingles array<long>").dropDuplicates(["set_id"]))


def fewest_shared(similarity: float) -> int:
    """Values of a union's sketch that two sets share all but surely.

    Sets of Jaccard similarity ``s`` share each value of their union's sketch
    with probability ``s``; fewer than the returned number of them has a
    probability below one in a million.
    """
    s, k, total = similarity, SKETCH_SIZE, 0.0
    for shared in range(k + 1):
        total += math.comb(k, shared) * s ** shared * (1 - s) ** (k - shared)
        if total >= 1e-6:
            return shared
    return k


def _inverted_lists(sketches: DataFrame, similarity: float) -> DataFrame:
    """``(value, set_id, weight)``: who meets in which retained value's list.

    Two sketches of similar sets share at least ``need`` values.  So with all
    values in one common order, here the rarest first, their first
    ``size - need + 1`` values have one in common, and only those are listed.
    Passages that many documents share are thus looked up last.  ``weight`` is
    high for sets whose values many others have.
    """
    size = F.size("sketch")
    need = F.least(F.lit(fewest_shared(similarity)), F.ceil(size * F.lit(similarity - 1e-9)))
    values = sketches.select("set_id", size.alias("size"), (size - need + 1).alias("listed"),
                             F.explode("sketch").alias("value"))
    counted = with_group_value(values, "value", F.lit(1), "holders", F.sum, spread="set_id")
    return (counted.where("holders > 1").groupBy("set_id")
            .agg(F.sum("holders").alias("weight"), F.first("size").alias("size"),
                 F.first("listed").alias("listed"),
                 F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
            # values that nobody else has come first in the order and meet no one
            .withColumn("listed", F.col("listed") - (F.col("size") - F.size("shared")))
            .where("listed > 0")
            .select("set_id", "weight", F.explode(F.slice("shared", F.lit(1), F.col("listed"))).alias("s"))
            .select("set_id", "weight", "s.value"))


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether the estimate from the sketch of the union allows a link."""
    union = f"slice(array_sort(array_union({a}, {b})), 1, {SKETCH_SIZE})"
    shared = f"size(array_intersect(array_intersect({a}, {b}), {union}))"
    return F.expr(f"{shared} >= if(size({union}) < {SKETCH_SIZE}, "
                  f"{similarity - 1e-9} * size({union}), {fewest_shared(similarity)})")


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """``(a, b)``: the heaviest set of each list with every other one in it."""
    best = F.struct("weight", "set_id")
    return (with_group_value(lists, "value", best, "hub", F.max, spread="set_id")
            .select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b"))
            .where("a <> b").distinct())


def _confirmed(pairs: DataFrame, reps: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the sketch of their union admits and their full sets confirm."""
    sketches = reps.select("set_id", "sketch")
    likely = stored(pairs.join(sketches.toDF("a", "sketch_a"), "a")
                    .join(sketches.toDF("b", "sketch_b"), "b")
                    .where(_may_be_similar("sketch_a", "sketch_b", percent / 100))
                    .select("a", "b"), "likely-pairs")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * both >= percent * F.size(F.array_union("set_a", "set_b")))
            .select(F.col("a").alias("u"), F.col("b").alias("v")))


def similar_rows(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of the sets in ``left`` and ``right`` that are similar."""
    sizes = np.array([len(s) for s in left + right])
    _, columns, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    met = times[columns] > 1
    rows, columns = rows[met], np.unique(columns[met], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        has = np.zeros((len(sizes), width), np.float32)
        has[rows[part], columns[part] - first] = 1
        both += has[:len(left)] @ has[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - both
    return np.nonzero(100 * both.astype(np.int64) >= percent * union.astype(np.int64))


def _with_a_chance(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` that may be similar to another one, with their ``size``.

    Shingles that no other member has are missing from every intersection but count
    in every union, so a set with too many of them is similar to none.
    """
    own = sets.join(small_side(members), "set_id")
    alone = (own.select("set_id", F.explode("shingles").alias("value")).groupBy("value")
             .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id")).where("holders = 1")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    return (own.select(*members.columns, F.size("shingles").alias("size")).join(alone, "set_id", "left")
            .where(100 * (F.col("size") - F.coalesce("alone", F.lit(0))) >= percent * F.col("size")).drop("alone"))


def _links_of_the_rest(pairs: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that pairs with a hub leave out, between different components.

    Sets that meet in lists, directly or through others, form a cluster.
    All that a cluster's largest component does not hold yet are compared with
    the cluster's sets of similar size, on full sets and in blocks; each task returns a
    spanning set of the links that it finds, never all pairs.
    """
    clusters = connected_components(pairs.toDF("u", "v")).toDF("set_id", "cluster")
    members = stored(clusters.join(connected_components(links).toDF("set_id", "part"), "set_id", "left")
                     .select("set_id", "cluster", F.coalesce("part", "set_id").alias("part")), "clusters")
    sizes = members.groupBy("cluster", "part").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.sum("n").alias("n_all"), F.max(F.struct("n", "part")).alias("largest"))
    # a cluster of two has been compared already
    still_open = stored(sizes.where("n_all > 2 and n_all > largest.n").select(
        "cluster", F.col("largest.part").alias("largest")), "open-clusters")
    open_ones = stored(members.join(small_side(still_open), "cluster").select(
        "set_id", "cluster", (F.col("part") != F.col("largest")).alias("is_rest")), "open-sets")
    # similar sets are at most one level of size apart; the levels are a little wider, for rounding
    width = math.log(100 / min(percent, 99)) * 1.001
    level = F.floor(F.log("size") / width).cast("int")
    levelled = stored(_with_a_chance(open_ones, sets, percent).withColumn("own", level).select(
        "*", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)).alias("level")), "levels").select(
        "set_id", "cluster", "level", "size", (F.col("is_rest") & (F.col("own") == F.col("level"))).alias("is_rest"))
    rows = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(BLOCK_SHINGLES / F.max("size"))))
    blocks = stored(levelled.groupBy("cluster", "level").agg(
        F.ceil(F.count("*") / rows).cast("int").alias("all_blocks"),
        F.ceil(F.count_if("is_rest") / rows).cast("int").alias("rest_blocks")).where("rest_blocks > 0"), "blocks")
    own = [F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int") for n in ("rest_blocks", "all_blocks")]
    others = [F.sequence(F.lit(0), F.col(n) - 1) for n in ("rest_blocks", "all_blocks")]
    placed = levelled.join(small_side(blocks), ["cluster", "level"]).select(
        "set_id", "cluster", "level",
        F.transform(others[0], lambda i: F.struct(i.alias("i"), own[1].alias("j"))).alias("as_any"),
        F.when(F.col("is_rest"), F.transform(
            others[1], lambda j: F.struct(own[0].alias("i"), j.alias("j")))).alias("as_rest"))
    dealt = placed.select("set_id", "cluster", "level", F.lit(False).alias("is_rest"), F.inline("as_any")).union(
        placed.select("set_id", "cluster", "level", F.lit(True), F.inline("as_rest")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        rest, every = block[block["is_rest"]], block[~block["is_rest"]]
        found = pd.DataFrame({"u": [], "v": []}, dtype="int64")
        for a in range(0, len(rest), TILE_ROWS):
            for b in range(0, len(every), TILE_ROWS):
                left, right = rest.iloc[a:a + TILE_ROWS], every.iloc[b:b + TILE_ROWS]
                i, j = similar_rows(list(left["shingles"]), list(right["shingles"]), percent)
                found = spanning_links(np.r_[found["u"], left["set_id"].to_numpy()[i]],
                                       np.r_[found["v"], right["set_id"].to_numpy()[j]])
        return found

    return (dealt.join(sets, "set_id")
            .groupBy("cluster", "level", "i", "j").applyInPandas(compare, "u long, v long"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Returns one row per input row:

    * ``doc_id``
    * ``n_shingles``: size of the set; 0 for a null text or one without words,
      which is linked with nothing
    * ``component_id``: the smallest ``doc_id`` reachable over links, its own
      included; null for a null ``doc_id``, which is linked with nothing
    * ``kept``: whether the row stays when one of each component stays; rows
      with a null ``doc_id`` stay

    Rows that repeat a ``doc_id`` count as one document with several texts.
    Equal sets are collapsed first, so copies cost one row each.
    """
    sketches = stored(_sketches(docs, words_per_shingle), "sketches")
    with_words = sketches.where("set_id is not null and doc_id is not null").select("doc_id", "set_id")
    reps = stored(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "distinct-sets")
    pairs = stored(_hub_pairs(stored(_inverted_lists(reps, percent / 100), "lists")), "hub-pairs")
    met = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    wanted = stored(reps.select("doc_id", "set_id").join(met, "set_id", "left_semi"), "met")
    sets = stored(_full_sets(docs, wanted, words_per_shingle), "sets")
    links = stored(_confirmed(pairs, reps, sets, percent), "links")
    rest = stored(_links_of_the_rest(pairs, links, sets, percent), "links")
    first_ids = smallest_member(with_words, "doc_id", links.union(rest))
    return (sketches.select("doc_id", F.col("n").alias("n_shingles")).join(first_ids, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row, all columns, of each group that ``near_duplicates`` finds.

    The document with the smallest ``doc_id`` stays; of rows that repeat its id
    one stays, always the same.  Rows with a null ``doc_id`` all stay.
    """
    kept = stored(near_duplicates(docs, words_per_shingle, percent).where("kept and doc_id is not null")
                  .groupBy("doc_id").agg(F.count("*").alias("_rows")), "kept-ids")
    rows = docs.join(small_side(kept), "doc_id")
    repeated = rows.where("_rows > 1").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("_row"))
    return (rows.where("_rows = 1").select(docs.columns).union(repeated.select("_row.*"))
            .union(docs.where("doc_id is null")))
