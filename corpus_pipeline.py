"""From raw documents to training tokens, in five stages.

``STAGES`` lists them in order. Each takes the session, the documents that the
stage before kept, and the folder of stored tables. :func:`run` applies them to
the stored documents, writing each stage's result as Parquet below the shared
folder and reading it again, so a stage never repeats the work before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.llm import stages
from shopmetrics.llm.staging import staged

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify language", stages.keep_known_languages),
    ("drop near-duplicates", stages.keep_one_of_each_group),
    ("drop benchmark passages", stages.drop_contaminated),
    ("mix sources", stages.sample_to_targets),
    ("write tokens", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the token index of what is left."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
