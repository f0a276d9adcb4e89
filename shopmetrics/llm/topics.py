"""Groups documents into topics by the words they use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopmetrics.llm.text import slices
from shopmetrics.session import run_dir

FEATURES = 1 << 10
PART_BYTES = 1 << 24  # of stored word counts that one task learns from
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_SPARSE = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"  # how vectors are stored


def _mixed(block: np.ndarray) -> np.ndarray:
    block = block * np.uint32(0xCC9E2D51)
    return (block << np.uint32(15) | block >> np.uint32(17)) * np.uint32(0x1B873593)


def word_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """MurmurHash3 (32 bits, seed 42, as in Spark's HashingTF) of the words at these places of ``data``."""
    four = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.uint32)
    for width in (1, 2):
        four = four[:-width] | four[width:] << np.uint32(8 * width)
    found = np.full(len(start), 42, np.uint32)
    left, at = np.arange(len(start)), start
    for end in range(4, int(length.max(initial=0)) + 1, 4):
        longer = length[left] >= end
        left, at = left[longer], at[longer]
        h = found[left] ^ _mixed(four[at])
        found[left] = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        at = at + 4
    rest = (length % 4).astype(np.uint32)
    found ^= _mixed(four[start + length - rest] & ((np.uint32(1) << np.uint32(8) * rest) - np.uint32(1)))
    found ^= length.astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        found = (found ^ found >> np.uint32(shift)) * np.uint32(factor)
    return found


def hashed_words(texts: pa.Array) -> pa.Array:
    """The number of words of each text, and how many fall on each of ``FEATURES`` hashes, as a sparse vector."""
    parts = [_hashed_part(part) for part in slices(texts)]
    return pa.chunked_array(parts or [_hashed_part(texts)]).combine_chunks()


def _hashed_part(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < len(data))]  # words end where texts do
    first[inner], last[inner - 1] = word[inner], word[inner - 1]
    start = np.flatnonzero(first)
    n_words = np.diff(np.searchsorted(start, edges))
    hashes = word_hashes(data, start, np.flatnonzero(last) + 1 - start) % FEATURES
    places, counts = np.unique(np.repeat(np.arange(len(texts)) * FEATURES, n_words) + hashes, return_counts=True)
    bounds = pa.array(np.searchsorted(places, np.arange(len(texts) + 1) * FEATURES), pa.int32())
    vectors = {
        "type": pa.array(np.zeros(len(texts), np.int8)),
        "size": pa.array(np.full(len(texts), FEATURES, np.int32)),
        "indices": pa.ListArray.from_arrays(bounds, pa.array(places % FEATURES, pa.int32())),
        "values": pa.ListArray.from_arrays(bounds, pa.array(counts, pa.float64())),
    }
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.StructArray.from_arrays([*vectors.values()], [*vectors])], ["n_words", "word_counts"])


def with_topics(docs: DataFrame, topics: int = 8, seed: int = 0) -> DataFrame:
    """Topic and number of words of each row of ``docs`` (doc_id, text), beside its other columns except text.

    Adds ``n_words`` (runs without white space, 0 for NULL) and ``topic``, the
    nearest of ``topics`` cluster centres of hashed word counts. Word weights
    and centres are learned from all documents with words, whose counts are
    stored once and read in small parts, since a task's memory grows with the
    vectors of its part. Without any words to learn from, topic is NULL.
    """
    words = F.arrow_udf(hashed_words, f"struct<n_words: bigint, word_counts: {_SPARSE}>")("text")
    hashed = docs.withColumn("words", words).select(*[c for c in docs.columns if c != "text"], "words.*")
    folder = run_dir(docs.sparkSession, "word_counts")
    hashed.write.option("parquet.block.size", PART_BYTES).parquet(folder)
    schema = StructType([*hashed.schema.fields[:-1], StructField("word_counts", VectorUDT())])
    counted = docs.sparkSession.read.schema(schema).parquet(folder)
    learning = docs.sparkSession.newSession()  # with its own setting
    learning.conf.set("spark.sql.files.maxPartitionBytes", PART_BYTES)
    known = learning.read.schema(schema).parquet(folder).where("n_words > 0")
    if known.isEmpty():
        return counted.drop("word_counts").withColumn("topic", F.lit(None).cast("int"))
    weighted = Pipeline(stages=[IDF(inputCol="word_counts", outputCol="word_weights"), Normalizer(inputCol="word_weights", outputCol="word_vector")]).fit(known)
    # by rows, because the blocks of KMeans fail with fewer different texts than topics
    clustering = KMeans(featuresCol="word_vector", predictionCol="topic", k=topics, seed=seed, maxIter=10, solver="row")
    # stored on disk here, since KMeans would keep vectors that aren't stored as objects in memory
    vectors = weighted.transform(known).select("word_vector").persist(StorageLevel.DISK_ONLY)
    try:
        model = clustering.fit(vectors)
    finally:
        vectors.unpersist()
    return model.transform(weighted.transform(counted)).drop("word_counts", "word_weights", "word_vector")
