"""The operators of this package applied to a folder of stored tables.

Each job takes the session and the folder, reads whole tables, and returns one
row per document, page or ranked hit.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import archives, clustering, decontamination, extraction, language, line_dedup, mixing, passages, pseudonyms, simhash, token_files, topics, vector_search
from shopmetrics.llm.staging import staged
from shopmetrics.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
LINE_BATCHES = 4
SHINGLE_WORDS = 4
SIMHASH_BITS = 4
QUERY_EVERY = 100
NEIGHBOURS = 10
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 5, 2
DIMENSIONS, CLUSTER_SCALE = 64, 256
TEMPER = {"source": 0.9, "lang": 0.9, "topic": 0.9}
TOKEN_BUDGET = 0.8  # share of the corpus's tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items."""
    found = decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_BITS)


def write_and_index(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Encode ``docs`` into token files in a new shared folder and index them as read back."""
    out = run_dir(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, out, os.path.join(tokenizers, TOKENIZER), END_OF_DOCUMENT)
    return token_files.token_file_index(docs.sparkSession, out)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the token files of the whole corpus."""
    return write_and_index(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def mixture(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Which of ``docs`` (doc_id, text, source, lang) to train on, for evener sources, languages and topics.

    The targets lie between the corpus's own shares of tokens and equal ones.
    The mixture holds about ``TOKEN_BUDGET`` of all tokens, however rare some
    combinations are; those too rare to reach their target are taken whole.
    Tokens are those that :func:`write_and_index` writes.
    Returns doc_id, source, lang, topic, tokens, probability and selected.
    """
    counted = token_files.with_token_counts(docs.select("doc_id", "text", "source", "lang"), os.path.join(tokenizers, TOKENIZER))
    sized = staged(topics.with_topics(counted), "document_topics")
    tokens = F.col("tokens")
    targets = {name: mixing.tempered_shares(sized, name, tokens, exponent) for name, exponent in TEMPER.items()}
    return mixing.mix_to_targets(sized, targets, tokens, keep=["source", "lang", "topic"], budget=TOKEN_BUDGET)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture over all documents."""
    return mixture(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into archives that store equal payloads once, and list the records read back."""
    out = run_dir(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), out)
    return archives.read_archives(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses.

    The key comes from the environment variable PSEUDONYM_KEY. Without it, each
    run draws a key of its own, which links equal values within the run only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"), key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 400 bytes or more that stand anywhere else in the documents.

    ``text`` is what is left; a character that a cut falls into becomes U+FFFD.
    """
    left = passages.remove_repeated(_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector, among all others."""
    vectors = vector_search.scaled_vectors(_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of every four labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out: they teach
    nothing, so their labels measure the accuracy.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language.fit_profiles(docs.where(~held_out))
    return language.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, over all documents in four deliveries."""
    batches = line_dedup.in_batches(_table(spark, folder, "documents"), LINE_BATCHES)
    left = line_dedup.dedup_lines(batches, line_dedup.LineIndex(spark))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all vectors of 64 components, with the spread of each and of all."""
    vectors = vector_search.scaled_vectors(_table(spark, folder, "embeddings"), CLUSTER_SCALE).where(F.size("vector") == DIMENSIONS)
    found = clustering.cluster_vectors(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    clusters = found.centroids.crossJoin(found.centroids.agg(F.try_sum("inertia").alias("total"))).select(  # a row for each cluster
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.col("total").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
