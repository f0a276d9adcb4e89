"""Clusters of vectors against a comparison with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from shopmetrics.llm.clustering import cluster_vectors, nearest_centroids


def compared(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def test_nearest_centroid_is_found_whatever_the_sums():
    rng = np.random.default_rng(1)
    for scale, shift in ((3, 0), (200, 50), (10**7, -(10**7))):
        vectors, centroids = (np.floor(rng.normal(shift, scale, (n, 7))).astype(int) for n in (500, 23))
        vectors[:23], centroids[5], vectors[30] = centroids, centroids[9], 0
        for found, expected in zip(nearest_centroids(vectors, centroids), compared(vectors, centroids)):
            assert (found == expected).all()
    assert [x.tolist() for x in nearest_centroids(np.zeros((3, 2), int), np.array([[1, -1], [-1, 1], [1, 1]]))] == [[0] * 3, [2] * 3]


def test_clusters_equal_those_of_plain_rounds(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=6) * 9 + 20 * (i % 3)).astype(int) for i in range(300)}
    vectors |= {300 + i: vectors[0] for i in range(200)}  # many copies
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in vectors.items()], "vec_id long, vector array<long>, cluster int").repartition(4)
    found = cluster_vectors(rows, 12, 3, seed=2)
    ids, table = np.array([*vectors]), np.array([*vectors.values()])
    centroids = np.array([vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]])
    for _ in range(3):
        label, _ = compared(table, centroids)
        centroids = np.array([table[label == c].sum(0) // (label == c).sum() if (label == c).any() else centroids[c] for c in range(12)])
    label, distance = compared(table, centroids)
    assert {tuple(r) for r in found.members.collect()} == set(zip(ids.tolist(), label.tolist(), distance.tolist()))
    expected = {(c, int((label == c).sum()), int(distance[label == c].sum()), tuple(centroids[c].tolist())) for c in range(12)}
    assert {(*r[:3], tuple(r[3])) for r in found.centroids.collect()} == expected


def test_odd_vectors(spark):
    schema = "vec_id long, vector array<long>"
    none = cluster_vectors(spark.createDataFrame([], schema), 4, 2)
    assert none.members.count() == none.centroids.count() == 0
    few = cluster_vectors(spark.createDataFrame([(None, [1, 2]), (7, [1, 2]), (7, [1, 2]), (8, [1, 10**18])], schema), 4, 2)
    assert sorted(map(tuple, few.members.collect()), key=str) == [(7, 0, 0), (7, 0, 0), (None, 0, 0)]
    assert few.centroids.count() == 3
