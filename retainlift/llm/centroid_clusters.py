"""Centroid clustering (Lloyd's rounds) through a vector-approximation file.

Every vector is stored twice: as whole numbers, and as cells of a few bits per
dimension.  For given centroids, lookup tables turn the cells into an interval
per centroid that holds its distance.  Where one interval lies below all
others, the cells alone settle the nearest centroid; only where intervals
overlap is the full vector fetched and measured.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

# Components up to this size keep all squared distances exact in 64 bits.
LARGEST = 2 ** 26


def _fitting(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors of the right length whose components are finite and at most ``LARGEST`` once scaled."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    return vectors.where((F.size("embedding") == dimensions) & fits).select("vec_id", "embedding")


def _on_grid(scale: int) -> Column:
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width).astype(np.int64)


class Cells:
    """How each dimension is cut into ``2 ** bits`` cells of about as many vectors each."""

    def __init__(self, ends: np.ndarray, bits: int):
        """``ends`` holds ``2 ** bits + 1`` quantiles per dimension, least and greatest value included."""
        self.bits, self.high = bits, ends[:, 1:]
        # an empty cell, where quantiles repeat, has its ends the wrong way round and is never used
        self.low = np.hstack([ends[:, :1], ends[:, 1:-1] + 1])

    def pack(self, points: np.ndarray) -> list[bytes]:
        cells = np.stack([np.searchsorted(high, x) for high, x in zip(self.high, points.T)], axis=1).astype(np.uint8)
        bits = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return [row.tobytes() for row in np.packbits(bits.reshape(len(points), -1), axis=1)]

    def unpack(self, packed: pd.Series) -> np.ndarray:
        rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        bits = np.unpackbits(rows, axis=1, count=len(self.low) * self.bits).reshape(len(packed), -1, self.bits)
        return bits @ (1 << np.arange(self.bits)[::-1])

    def settled(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row of cells, or -1 where intervals overlap.

        Distances are taken relative to the centroids' middle, which shifts
        all of a vector's distances alike and makes the intervals much narrower.
        """
        middle = centroids.sum(axis=0) // len(centroids)
        least = np.zeros((len(cells), len(centroids)), np.int64)
        most = np.zeros_like(least)
        for i, (low, high) in enumerate(zip(self.low, self.high)):
            # linear in the component, so that a cell's ends give the bounds
            ends = [(x[:, None] - centroids[:, i]) ** 2 - (x[:, None] - middle[i]) ** 2 for x in (low, high)]
            least += np.minimum(*ends)[cells[:, i]]
            most += np.maximum(*ends)[cells[:, i]]
        best = most.argmin(axis=1)
        others = (least <= most.min(axis=1)[:, None]).sum(axis=1) - 1
        return np.where(others == 0, best, -1)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids ** 2).sum(axis=1)


def _approximation_file(vectors: DataFrame, dimensions: int, scale: int, bits: int) -> tuple[DataFrame, Cells]:
    """A stored table of ``vec_id``, ``point`` and ``cells``, and how its cells are cut."""
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    marks = vectors.select(F.posexplode("embedding").alias("dimension", "x")).groupBy("dimension").agg(
        F.concat(F.array(F.min("x")), F.percentile_approx("x", shares, 1_000), F.array(F.max("x"))).alias("ends"))
    ends = np.array([row.ends for row in marks.orderBy("dimension").collect()], np.float64)
    cells = Cells(np.floor(ends * scale).astype(np.int64), bits)
    points = vectors.select("vec_id", _on_grid(scale))

    def packed(batches):
        for batch in batches:
            own = cells.pack(_matrix(batch.column("point"), dimensions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.binary())], ["vec_id", "point", "cells"])

    schema = points.schema.simpleString()[7:-1]
    return stored(points.mapInArrow(packed, f"{schema},cells:binary"), "approximation-file"), cells


def _moved_sums(table: DataFrame, cells: Cells, before: np.ndarray | None, now: np.ndarray) -> np.ndarray:
    """What each cluster gains: its vectors' component sums and, last, their number.

    Vectors that the cells settle in the same cluster as ``before`` add
    nothing and are not fetched.
    """
    clusters, dimensions = now.shape

    def fetched(packed: pd.Series) -> pd.Series:
        rows = cells.unpack(packed)
        new = cells.settled(rows, now)
        return pd.Series((new < 0) | (new != cells.settled(rows, before)))

    def gains(batches):
        gained, numbers = np.zeros((clusters, dimensions + 1), np.int64), np.arange(clusters)[:, None]
        for batch in batches:
            points = _matrix(batch.column("point"), dimensions)
            joined = (numbers == distances(points, now).argmin(axis=1)).astype(np.int64)
            if before is not None:
                joined -= numbers == distances(points, before).argmin(axis=1)
            gained += joined @ np.hstack([points, np.ones((len(points), 1), np.int64)])
        cluster, part = np.nonzero(gained)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(gained[cluster, part])],
                                         ["cluster", "part", "gain"])

    if before is not None:
        table = table.where(F.pandas_udf(fetched, "boolean")("cells"))
    total = np.zeros((clusters, dimensions + 1), np.int64)
    for row in table.select("point").mapInArrow(gains, "cluster long, part long, gain long") \
            .groupBy("cluster", "part").agg(F.sum("gain").alias("gain")).collect():
        total[row.cluster, row.part] = row.gain
    return total


def _assigned(table: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    def rows(batches):
        for batch in batches:
            points = _matrix(batch.column("point"), centroids.shape[1])
            cluster = cells.settled(cells.unpack(batch.column("cells").to_pylist()), centroids)
            unclear = cluster < 0
            cluster[unclear] = distances(points[unclear], centroids).argmin(axis=1)
            away = ((points - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(away)],
                                             ["vec_id", "cluster", "distance"])

    id_type = table.schema["vec_id"].dataType.simpleString()
    return table.select("vec_id", "cells", "point").mapInArrow(rows, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    cell_bits: int = 6, seed: int = 1) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``) around ``clusters`` centroids.

    Works on whole numbers, ``floor(scale * component)``, so that results are
    exact and don't depend on the order of rows.  The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256; each of ``rounds``
    rounds assigns every vector to its nearest centroid (ties: the smaller
    number) and moves the centroids to their vectors' mean, rounded down.  A
    centroid without vectors stays.  Then all vectors are assigned once more.
    Returns one row per vector:

    * ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid)
    * ``cluster_inertia``, ``inertia``: distances summed over the cluster and over
      all vectors; null if the sum exceeds a long
    * ``centroid_sha256``: of the centroid's components, joined by commas

    Null vectors, those of another length and those with null, non-finite or
    huge components (``LARGEST``) are left out.  Repeated rows count as often as
    they occur; with fewer vectors than clusters, each is a centroid.  Rows with a
    null ``vec_id`` are grouped too but start no cluster while others can.  Other
    columns are ignored.

    ``cell_bits`` (1 to 8) sets how fine the approximation is, and with it how many
    full vectors have to be fetched, never the result.
    """
    held = _fitting(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = held.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).select(_on_grid(scale)).collect()
    if not first:
        return held.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    table, cells = _approximation_file(held, dimensions, scale, cell_bits)
    before, now = None, np.array([row.point for row in first], np.int64)
    totals = np.zeros((len(now), dimensions + 1), np.int64)
    for _ in range(rounds):
        totals += _moved_sums(table, cells, before, now)
        sums, counts = totals[:, :-1], totals[:, -1:]
        before, now = now, np.where(counts > 0, sums // np.maximum(counts, 1), now)
    assigned = stored(_assigned(table, cells, now), "clusters")
    sums = {row.cluster: int(row.away) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("away")).collect()}
    of_cluster = table.sparkSession.createDataFrame([
        (i, *[x if x < 2 ** 63 else None for x in (away, sum(sums.values()))],
         hashlib.sha256(",".join(map(str, now[i].tolist())).encode()).hexdigest())
        for i, away in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(  # a row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
