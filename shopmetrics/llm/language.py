"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a text, most frequent
first. A document gets the language whose profile is nearest by the
out-of-place distance: the sum, over the document's n-grams, of how far each
stands from its rank in the language's profile, where a missing n-gram counts
as a full profile length (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
PROFILE_LENGTH = 300
SAMPLE_PER_LANGUAGE = 2000
_BLOCK = 1 << 20
_SHIFT = 21  # bits of a code point


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]`` is the place of n-gram ``codes[i]`` in language ``languages[j]``."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    length: int


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _block_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = 0
    points = np.concatenate(([0], points, [0]))
    kept = points[1:] != 0
    kept |= points[:-1] != 0
    c = np.concatenate(([0], points[1:][kept]))
    pairs = c[:-1] << _SHIFT | c[1:]
    inner = c[1:-1] != 0
    triples = (pairs[:-1] << _SHIFT | c[2:])[inner]
    return np.concatenate((c[c != 0], pairs, triples))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of the words of a whole text.

    Words are runs of letters, lower-cased and padded by one blank on both
    sides. Long texts are counted block by block; a block ends before a
    character that is no letter, or at its full size within one endless word.
    """
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    start = 0
    while start < len(text):
        end = start + _BLOCK
        if end < len(text):
            cut = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
            end = cut if cut > start else end
        block, n = np.unique(_block_codes(text[start:end]), return_counts=True)
        if start:
            codes, back = np.unique(np.concatenate((codes, block)), return_inverse=True)
            counts = np.bincount(back, np.concatenate((counts, n))).astype(np.int64)
        else:
            codes, counts = block, n
        start = end
    return codes, counts


def fit_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH, sample: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Learn a profile per language from ``labelled`` (doc_id, text, lang).

    Takes about ``sample`` documents of each language, chosen by a hash of
    their ids; rows without text or language teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("documents"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(sizes), "lang").where(place * F.col("documents") < sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                by_language.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, found in by_language.items():
                codes, back = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(back, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "n": n})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = (
        chosen.select("lang", "text")
        .mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best) - 1)
        .where(F.col("place") < length)
        .select("lang", "code", "place")
        .toPandas()
    )
    languages = sorted(ranked["lang"].unique())
    codes = np.unique(ranked["code"].to_numpy(np.int64))
    ranks = np.full((len(codes), len(languages)), -1, np.int32)
    columns = np.array([languages.index(x) for x in ranked["lang"]], np.int64)
    ranks[np.searchsorted(codes, ranked["code"].to_numpy(np.int64)), columns] = ranked["place"]
    return Profiles(languages, codes, ranks, length)


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language of one text and 1 minus its share of the largest distance."""
    if not text or not profiles.languages:
        return UNDETERMINED, 0.0
    codes, counts = ngram_counts(text)
    if not len(codes) or codes[-1] == 0:
        return UNDETERMINED, 0.0
    top = codes[np.argsort(-counts, kind="stable")[: profiles.length]]
    at = np.minimum(np.searchsorted(profiles.codes, top), len(profiles.codes) - 1)
    ranks = profiles.ranks[at]
    known = (profiles.codes[at] == top)[:, None] & (ranks >= 0)
    away = np.where(known, np.abs(ranks - np.arange(len(top))[:, None]), profiles.length).sum(0)
    best = int(away.argmin())
    return profiles.languages[best], 1.0 - float(away[best]) / (len(top) * profiles.length)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predicted language of each row of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score (0 to 1), one row per input row. Texts
    that are NULL or hold no letter give ``und`` with score 0. Equal distances
    go to the language that sorts first. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text.as_py(), shared.value) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    schema = StructType([docs.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
