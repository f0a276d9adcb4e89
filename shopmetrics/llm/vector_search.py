"""Exact top-k search over vectors by inner product, after MaxScore.

A vector is a document and its dimensions are the terms. In each shard, a
term's smallest and largest value bound what it can add to a query's score.
The terms with the widest bounds are essential: they are summed for every
vector of the shard. A vector is then probed for more terms only while what it
has, plus the most that the other terms can add, still reaches the k-th best
score known. The shards' best are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 1024
_STEPS = 4


def scaled_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and whole-number components floor(scale * x) of ``rows`` (vec_id, embedding).

    Leaves out rows without an id or a vector and those with a component that
    is NULL or not finite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _in_blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack rows into blocks of up to ``size``: ids, all components end to end, and each vector's length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                block = {
                    "ids": part["vec_id"].to_pylist(),
                    "values": part["vector"].flatten().to_pylist(),
                    "lengths": part["vector"].value_lengths().to_pylist(),
                }
                yield pa.RecordBatch.from_arrays([pa.array([block[c]], pa.list_(pa.int64())) for c in block], [f"{name}_{c}" for c in block])

    return vectors.mapInArrow(pack, ", ".join(f"{name}_{c} array<long>" for c in ("ids", "values", "lengths")))


def _matrix(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """A row for each vector; shorter ones end in zeros."""
    table = np.zeros((len(lengths), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = values
    return table


def best_in_shard(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, k: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of at least the ``k`` best vectors of a shard for one query, ties at the last place included."""
    one, two = query * low, query * high
    most, least = np.maximum(one, two), np.minimum(one, two)
    terms = np.argsort(least - most, kind="stable")
    steps = np.array_split(terms, _STEPS)
    rest = most[terms].sum()

    left = np.flatnonzero(ids != own)
    scores = np.zeros(len(left), np.int64)
    for n, step in enumerate(steps):
        scores = scores + vectors[np.ix_(left, step)] @ query[step] if n else vectors[:, step][left] @ query[step]
        rest -= most[step].sum()
        if len(left) > k and n < len(steps) - 1:
            leaders = left[np.argpartition(scores, len(left) - k)[-k:]]
            reached = (vectors[leaders] @ query).min()
            competitive = scores + rest >= reached
            left, scores = left[competitive], scores[competitive]
    if len(left) > k:
        last = np.partition(scores, len(scores) - k)[-k]
        left, scores = left[scores >= last], scores[scores >= last]
    order = np.lexsort((ids[left], -scores))[:k]
    return ids[left[order]], scores[order]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and vector, an array of whole numbers; a shorter vector
    counts as if it ended in zeros. Scores must fit 64 bits. A query isn't
    compared with its own id. Returns query_id, rank from 1, vec_id and score;
    equal scores go to the smaller vec_id. Repeated rows are candidates of
    their own. Queries meet vectors block by block, so memory is bounded.
    """
    grid = _in_blocks(queries, QUERY_ROWS, "query").crossJoin(_in_blocks(vectors, SHARD_ROWS, "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q_values, q_lengths, ids, values, lengths = (c[row].values.to_numpy() for c in batch.columns)
                width = int(max(q_lengths.max(initial=0), lengths.max(initial=0)))
                asked, shard = _matrix(q_values, q_lengths, width), _matrix(values, lengths, width)
                low, high = shard.min(0), shard.max(0)
                found = [best_in_shard(q, shard, ids, own, k, low, high) for q, own in zip(asked, q_ids)]
                sizes = [len(x) for x, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_ids, sizes)), pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                    ["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = grid.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
