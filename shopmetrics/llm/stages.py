"""Stages of the corpus pipeline.

Each takes the session, the documents to work on and the folder of stored
tables. All but the last return the documents they keep, with the columns that
came in. Documents without a doc_id can't be judged by stages that look up
their decision by id, and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import decontamination, language, simhash
from shopmetrics.llm.jobs import SHINGLE_WORDS, SIMHASH_BITS, mixture, write_and_index
from shopmetrics.llm.staging import staged


BROADCAST_ROWS = 2_000_000  # of one number each


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = staged(dropped.select("doc_id"), "dropped")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; drop texts that are in none.

    Languages are learned from the labelled rows of ``docs``. If no row with
    letters has a label, only texts without a letter are dropped, and the rest
    keep ``lang`` NULL.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # carries whole rows past the prediction
    found = language.identify_language(rows, profiles).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("doc_id")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, SIMHASH_BITS)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.contaminated_documents(docs, benchmark).where("contaminated"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares of tokens."""
    return _without(docs, mixture(docs, os.environ["TOKENIZER_DIR"]).where(~F.col("selected")))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into token files and return their index."""
    return write_and_index(docs, os.environ["TOKENIZER_DIR"])
