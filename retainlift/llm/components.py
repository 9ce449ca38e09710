"""Connected components of a graph that only Spark can hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import canonical_edges, stored, with_group_value


# Up to so many links, each node's smallest neighbour is sent to all tasks.
FEW_LINKS = 2 ** 20
# Links that a task reduces at once; more links take more tasks.
LINKS_AT_ONCE = 2 ** 18


def _with_smallest(edges: DataFrame, few: bool) -> DataFrame:
    """``edges(u, v)`` with ``low``, the smallest ``v`` of each ``u``."""
    if few:
        return edges.join(F.broadcast(edges.groupBy("u").agg(F.min("v").alias("low"))), "u")
    return with_group_value(edges, "u", F.col("v"), "low", F.min, spread="v")


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # one link for each one before, so the repeats can wait for the small star
    return (_with_smallest(both, few).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")))


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    linked = _with_smallest(edges, few)
    return canonical_edges(linked.select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
        F.struct(F.col("u"), F.col("low").alias("v")))).alias("e")).select("e.*"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one smaller node at most, and on none that hangs itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("low")) \
        .where("times > 1 or times = 1 and low = 0").isEmpty()


def spanning_links(u: np.ndarray, v: np.ndarray) -> pd.DataFrame:
    """The links ``(u, v)`` that one task found, reduced to one star per component."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        smaller = np.minimum(low[a], low[b])
        np.minimum.at(low, a, smaller)
        np.minimum.at(low, b, smaller)
        low = low[low]
        if (low == before).all():
            break
    own = low != np.arange(len(nodes))
    return pd.DataFrame({"u": nodes[own], "v": nodes[low[own]]})


def _reduced(links: DataFrame, tasks: int) -> DataFrame:
    """The same components with fewer links: each task makes stars of those it reads."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n > LINKS_AT_ONCE:
                yield spanning_links(*pd.concat(held).to_numpy().T)
                held, n = [], 0
        if n:
            yield spanning_links(*pd.concat(held).to_numpy().T)

    return links.coalesce(tasks).mapInPandas(rows, "u long, v long")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two integer columns ``u`` and ``v``, in any direction and
    with repeats; links to null or to itself count for nothing.  Returns
    ``(node, component_id)`` for every node with a link to another one.

    Tasks first make stars of the links that they read, ``LINKS_AT_ONCE`` each.  What
    several tasks have found is joined in passes: each hangs every node on the
    smallest node among its neighbours (first on the larger side, then on the
    smaller), which ends in one star per component.  Passes are written to the
    shared checkpoint folder.
    """
    edges = stored(links.select(F.col("u").cast("long"), F.col("v").cast("long")).where("u <> v"), "links")
    while True:
        n = edges.count()
        tasks = n // LINKS_AT_ONCE + 1
        edges = stored(_reduced(edges, tasks), "links")
        if tasks == 1 or _only_stars(edges):
            break
        few = n <= FEW_LINKS
        edges = stored(_small_star(_large_star(edges, few), few), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())


def smallest_member(members: DataFrame, member: str, links: DataFrame) -> DataFrame:
    """``(member, component_id)``: the smallest member that each one reaches.

    ``members`` says which sets (``set_id``) a member has; ``links`` connects
    sets.  Members with a common set, and sets with a common member, belong
    together.
    """
    members = members.select(member, "set_id")
    several = members.groupBy(member).agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    of_one = members.join(several, member).select("set_id", "low")
    parts = connected_components(links.union(of_one)).toDF("set_id", "part")
    grouped = members.join(parts, "set_id", "left").select(member, F.coalesce("part", "set_id").alias("part"))
    return with_group_value(grouped, "part", F.col(member), "component_id", F.min, spread=member) \
        .select(member, "component_id").distinct()
