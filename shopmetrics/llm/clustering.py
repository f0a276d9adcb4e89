"""Clusters whole-number vectors around centroids that move to their members' mean.

The nearest centroid is found by equal-average, equal-variance search. With
components that add up to S and deviate from their mean by V (the root of the
summed squares), two vectors of n components are at least
(S - S')² / n + (V - V')² apart, squared. Centroids are sorted by S and tried
outward from the vector's own: the search ends when the first term alone
exceeds the best distance so far, and only centroids that pass both terms are
compared component by component, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shopmetrics.llm.staging import staged

_EXACT = np.iinfo(np.int64).max
_SLACK = 1 - 1e-9  # for rounding in the bounds, which are not whole numbers


class Clusters(NamedTuple):
    """``members``: vec_id, cluster, distance. ``centroids``: cluster, members, inertia, centroid."""

    members: DataFrame
    centroids: DataFrame


def _deviation(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - vectors.mean(1, keepdims=True)) ** 2).sum(1))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; ties go to the smaller number."""
    width = vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    sorted_centroids = centroids[order]
    centroid_sums, centroid_deviations = sorted_centroids.sum(1), _deviation(sorted_centroids)
    sums, deviations = vectors.sum(1), _deviation(vectors)
    label, best = np.full(len(vectors), len(centroids)), np.full(len(vectors), _EXACT)

    # sentinels on both sides, so that a pointer may leave the list
    fence = np.concatenate(([-np.inf], centroid_sums, [np.inf]))
    above = np.searchsorted(centroid_sums, sums) + 1
    below = above - 1
    left = np.arange(len(vectors))
    while len(left):
        down, up = sums[left] - fence[below[left]], fence[above[left]] - sums[left]
        gap = np.minimum(down, up)
        going = gap**2 / width * _SLACK <= best[left]  # centroids further out are no nearer by their sums
        going &= np.isfinite(gap)
        left, lower = left[going], (down <= up)[going]
        at = np.where(lower, below[left], above[left]) - 1
        below[left] -= lower
        above[left] += ~lower
        apart = np.maximum(np.abs(deviations[left] - centroid_deviations[at]) - 1e-3, 0) ** 2
        close = (gap[going] ** 2 / width + apart) * _SLACK <= best[left]
        rows, at = left[close], at[close]
        distance = ((vectors[rows] - sorted_centroids[at]) ** 2).sum(1)
        number = order[at]
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
        label[rows[nearer]], best[rows[nearer]] = number[nearer], distance[nearer]
    return label, best


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it, or where it was without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch, centroids.shape[1])
            label, _ = nearest_centroids(rows, centroids)
            order = np.argsort(label, kind="stable")
            found, starts = np.unique(label[order], return_index=True)
            totals[found] += np.add.reduceat(rows[order], starts)
            counts += np.bincount(label, minlength=len(counts))
        cluster, component = np.indices(centroids.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component, "total": totals.ravel(), "members": np.repeat(counts, centroids.shape[1])})

    parts = vectors.select("vector").mapInArrow(add, "cluster long, component long, total long, members long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")]
    moved = centroids.copy()
    for cluster, component, total, members in parts.groupBy("cluster", "component").agg(*exact).collect():  # a row for each component
        if members:
            moved[cluster, component] = int(total) // int(members)
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> Clusters:
    """Group the rows of ``vectors`` (vec_id, vector) around ``clusters`` centroids.

    All vectors must be arrays of whole numbers of one length, without NULL.
    The first centroids are the vectors whose text ``<seed>:<vec_id>`` has the
    smallest SHA-256, in that order; fewer vectors give fewer centroids. In each
    of ``rounds`` rounds every vector goes to its nearest centroid, and every
    centroid with members moves to their mean, each component rounded down.
    Ties go to the smaller number. Repeated rows are members of their own.

    Rows with a component so large that a squared distance could exceed 64 bits
    (100 million and more, at 64 components) are left out. ``inertia`` is the
    sum of a cluster's distances, NULL beyond 64 bits. An empty table gives
    empty results. Only centroids pass through the driver.
    """
    spark = vectors.sparkSession
    width = vectors.select(F.max(F.size("vector"))).first()[0] or 0
    largest = isqrt(_EXACT // max(width, 1)) // 2
    fits = (F.array_max("vector") <= largest) & (F.array_min("vector") >= -largest)
    rows = staged(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(fits), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = nearest_centroids(_matrix(batch, width), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(label, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    schema = StructType([rows.schema["vec_id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    members = staged(rows.mapInArrow(assign, schema), "cluster_members")
    sizes = {r.cluster: (r.members, r.inertia) for r in members.groupBy("cluster").agg(F.count("*").alias("members"), F.try_sum("distance").alias("inertia")).collect()}
    table = [(i, *sizes.get(i, (0, 0)), c) for i, c in enumerate(centroids.tolist())]
    return Clusters(members, spark.createDataFrame(table, "cluster int, members long, inertia long, centroid array<long>"))
