"""Clusters of small made-up vectors against measuring every centroid."""

import hashlib
import math

import numpy as np

from tillfeed.llm.clusters import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds):
    """Every vector against every centroid, with Python's own whole numbers."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    kept_first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in kept_first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c
                     for k, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept}
    inertia = {k: sum(d for d, c in found.values() if c == k) for _, k in found.values()}
    return {i: (k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, (d, k) in found.items()}


def test_clusters_equal_plain_ones(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(300, 6)) + pick.integers(0, 4, size=(300, 1))
    vectors[200:240] = np.round(vectors[200:240])
    vectors[240:] = vectors[0]
    rows = [(3 * k, v.tolist()) for k, v in enumerate(vectors.astype(np.float32))]
    odd = [(1, None), (2, [1.0] * 5), (4, [None] * 6), (5, [float("nan")] * 6), (7, [float("inf")] * 6), (8, [1e30] * 6), (10, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    got = cluster(table, clusters=12, rounds=3, length=6).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got} == plain(rows, 12, 3)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], ""), (1, [0.5, 0.5], ""), (None, [2.0, 2.0], "")], SCHEMA)
    got = cluster(table, clusters=5, length=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert cluster(table.limit(0), length=2).isEmpty()
