"""Clustering through cells of a few bits gives the same result as plain loops over all vectors."""

import hashlib

import numpy as np
import pytest

from retainlift.llm.centroid_clusters import Cells, cluster_vectors, distances


def plain_clusters(rows, clusters, rounds, scale=64):
    points = [(i, [int(np.floor(x * scale)) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        for k, group in groups.items():
            centroids[k] = [sum(x) // len(group) for x in zip(*group)]
    found = {i: nearest(p) for i, p in points}
    inertia = {}
    for away, k in found.values():
        inertia[k] = inertia.get(k, 0) + away
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, away, inertia[k], sum(inertia.values()), digest[k]) for i, (away, k) in found.items()}


def made_up_rows(n, dimensions, seed=3):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(7, dimensions))
    rows = [(i, (middles[i % 7] + rng.normal(size=dimensions) * 0.4).tolist()) for i in range(n)]
    return rows + [(n + i, rows[0][1]) for i in range(20)]  # a group of copies


@pytest.mark.parametrize("cell_bits", [2, 6])
def test_clusters_match_plain_loops(spark, cell_bits):
    rows = made_up_rows(400, 8)
    odd = [(9001, None), (9002, [1.0]), (9003, [None] * 8), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8),
           (9006, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = cluster_vectors(table, clusters=6, dimensions=8, cell_bits=cell_bits).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(rows, 6, 3)
    assert len(found) == len(rows)


def test_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.1, 0.1])], schema)
    found = cluster_vectors(same, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    empty = cluster_vectors(same.limit(0), dimensions=2)
    assert empty.count() == 0 and empty.columns == cluster_vectors(same, dimensions=2).columns


def test_cells_settle_only_what_is_certain():
    rng = np.random.default_rng(5)
    points = rng.integers(-40, 40, (3000, 16))
    centroids = np.vstack([points[:5], points[:1], points[:3] + 30])  # the first one twice
    marks = np.quantile(points, np.linspace(0, 1, 17), axis=0, method="lower").T
    cells = Cells(marks, 4)
    settled = cells.settled(cells.unpack(cells.pack(points)), centroids)
    nearest = distances(points, centroids).argmin(axis=1)
    assert (settled >= 0).mean() > 0.1
    assert (settled[settled >= 0] == nearest[settled >= 0]).all()
