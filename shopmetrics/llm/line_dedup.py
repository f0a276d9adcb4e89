"""Removes lines that earlier documents hold, with an index of line hashes.

The index is a set of sorted runs. A batch of documents is joined with every
run to find the lines that are new, and these become a run of the lowest level.
When a level has ``RUNS_PER_LEVEL`` runs, they are merged into one of the next,
so an index of n batches has about log(n) runs and each hash is rewritten as
often. Runs are bucketed by hash: a join reads them where they lie. A saved
index can be opened by a later session, for the next delivery of documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged
from shopmetrics.llm.text import ascii_lower
from shopmetrics.session import run_dir

RUNS_PER_LEVEL = 4
LEAST_LENGTH = 10
KEY = ["hash", "check"]
SAVED = "version int, buckets int, level int, run string"


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, place and 128-bit key of each line long enough to be compared."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    trimmed = lines.select("doc_id", "place", F.btrim("line", F.lit(" \t\n\x0b\f\r")).alias("line")).where(F.char_length("line") >= LEAST_LENGTH)
    lowered = trimmed.select("doc_id", "place", ascii_lower(F.col("line")).alias("line"))
    return lowered.select("doc_id", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"))


class LineIndex:
    """Hashes of all lines seen so far, as levelled sorted runs in a shared folder.

    A new index is empty. :meth:`save` records which runs belong to it, and
    :meth:`open` finds them again. Save after the results of a batch are
    stored: if a job stops before, the batch can simply be given again.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.folder = folder or run_dir(spark, "line_index")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.version = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineIndex:
        """The index last saved in ``folder``."""
        saved = spark.read.schema(SAVED).parquet(f"{folder}/saved")
        last = saved.join(F.broadcast(saved.agg(F.max("version").alias("version"))), "version").orderBy("level", "run").collect()
        index = cls(spark, folder, last[0].buckets)
        index.version = last[0].version
        index.levels = [[r.run for r in last if r.level == level] for level in range(last[-1].level + 1)]
        for r in last:
            bucketed = f"CLUSTERED BY (hash, `check`) SORTED BY (hash, `check`) INTO {r.buckets} BUCKETS"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {r.run} (hash BIGINT, `check` BIGINT) USING parquet {bucketed} LOCATION '{folder}/{r.run}'")
        return index

    def save(self) -> None:
        """Record the runs of this index, one row each; there are about as many as the logarithm of the batches."""
        self.version += 1
        rows = [(self.version, self.buckets, level, run) for level, runs in enumerate(self.levels) for run in runs]
        self.spark.createDataFrame(rows, SAVED).coalesce(1).write.mode("append").parquet(f"{self.folder}/saved")

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hash is in no run."""
        return reduce(lambda left, run: left.join(run, KEY, "left_anti"), self.runs(), keys)

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Add a run of keys that no other run holds; merge the level if it is full."""
        name = f"line_run_{uuid.uuid4().hex}"
        rows = keys.select(*KEY).repartition(self.buckets, *KEY)
        rows.write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", f"{self.folder}/{name}").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = reduce(DataFrame.union, [self.spark.table(n) for n in self.levels[level]])
            self.levels[level] = []
            self.add(merged, level + 1)


def dedup_batch(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop the repeated lines of one batch of documents and add its lines to the index.

    ``docs`` has doc_id and text. A line is compared without white space at its
    ends and with A-Z lower-cased; lines shorter than ``LEAST_LENGTH`` stay. A
    line stays in the document with the smallest doc_id of the first batch that
    holds it, each time it stands there, and goes from all others. Returns
    doc_id, n_lines, n_dropped and the text left. A NULL text is one empty
    line. A doc_id names one document; a row without one stays whole and is
    not indexed.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = staged(_keyed_lines(texts.where("doc_id is not null")), "line_keys")
    owners = staged(index.unseen(lines.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))), "line_owners")
    dropped = lines.join(owners, [*KEY, "doc_id"], "left_anti").groupBy("doc_id").agg(F.collect_set("place").alias("dropped"))
    index.add(owners)

    all_lines = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped"))
    left: Column = F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n")
    return texts.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("text"),
    )


def dedup_lines(batches: Iterable[DataFrame], index: LineIndex) -> DataFrame:
    """:func:`dedup_batch` for several batches in turn; earlier ones keep their lines."""
    return reduce(DataFrame.union, [dedup_batch(batch, index) for batch in batches])


def in_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``docs`` by ascending doc_id into parts of about equal size; rows without one come first."""
    bounds = docs.select(F.col("doc_id").cast("double").alias("doc_id")).approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.001)
    edges = sorted({int(b) for b in bounds})
    if not edges:
        return [docs]
    key = F.col("doc_id")
    middle = [docs.where((key >= low) & (key < high)) for low, high in zip(edges, edges[1:])]
    return [docs.where(key.isNull() | (key < edges[0])), *middle, docs.where(key >= edges[-1])]
