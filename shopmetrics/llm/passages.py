"""Removes passages that stand anywhere else in the corpus, exact to the byte.

A passage is any string of ``LENGTH`` bytes. Among the eight-byte grams at the
start of a passage, the one with the least hash is its anchor, so equal
passages have equal anchors at equal distances. Neighbouring passages mostly
share an anchor, and what follows the anchor is common to all of them. Three
comparisons, each over fewer rows, find all repeats:

1. anchors whose common text stands once have no repeated passage;
2. anchors that agree in the text of all their passages repeat all of them;
3. the passages of the other anchors are compared one by one.

Only hashes are compared. Wherever one decides alone, it is a 64-bit hash
among texts that agree in a 64-bit hash of another part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged

LENGTH = 400
REACH = 128  # places in which a passage's anchor is searched
BROADCAST_ROWS = 2_000_000  # of a few numbers each
_BLOCK = 1 << 22
_PART = 1 << 16  # rows made at a time
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(anchor, first, last): the places of the passages of ``data``, grouped by anchor."""
    for start in range(0, len(data) - LENGTH + 1, _BLOCK):
        passages = min(_BLOCK, len(data) - LENGTH + 1 - start)
        grams = np.frombuffer(data, np.uint8, passages + REACH + 6, start).astype(np.uint64)
        for width in (1, 2, 4):
            grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        for width in (1, 2, 4, 8, 16, 32, 64):
            least = np.minimum(least[:-width], least[width:])
        own = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        last = np.append(first[1:], passages) - 1
        yield from zip((own[first] + start).tolist(), (first + start).tolist(), (last + start).tolist(), strict=True)


def _hash(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _anchor_rows(docs: DataFrame, full: bool) -> DataFrame:
    """Each anchor's ``common`` hash and, if ``full``, where it is and the hash of all its text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(located(batch), _PART):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    def located(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            data = (text.as_py() or "").encode()
            for at, first, last in anchors(data):
                common = _hash(data[at : at + LENGTH - REACH + 1])
                yield (common, doc_id, at, first, last, _hash(data[first : last + LENGTH], at - first)) if full else (common,)

    names = ["common", "doc_id", "at", "first", "last", "whole"] if full else ["common"]
    return docs.mapInArrow(find, ", ".join(f"{n} long" for n in names))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _single_passages(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """The hash of each passage of the anchors in ``samples``, with its distance to the anchor."""
    wanted = samples.groupBy("doc_id").agg(F.collect_list(F.struct("common", "whole", "at", "first", "last")).alias("anchors"))
    joined = docs.join(_small(wanted, samples.count()), "doc_id").select("text", "anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch["text"], batch["anchors"].to_pylist()):
                data, rows = text.as_py().encode(), []
                for a in found:
                    rows += [(a["common"], a["whole"], a["at"] - p, _hash(data[p : p + LENGTH])) for p in range(a["first"], a["last"] + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["common", "whole", "distance", "passage"])

    return joined.mapInArrow(cut, "common long, whole long, distance long, passage long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where passages of ``docs`` (doc_id, text) stand that stand elsewhere too.

    Returns doc_id and ``spans``, the start and end of each unbroken stretch of
    bytes in turn, for documents that have any.
    """
    common = _anchor_rows(docs, full=False).groupBy("common").count().where("count > 1").select("common")
    common = staged(common, "repeated_anchors")
    found = staged(_anchor_rows(docs, full=True).join(_small(common, common.count()), "common", "left_semi"), "anchors")

    place = F.struct("doc_id", "at", "first", "last")
    texts = staged(found.groupBy("common", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("sample")), "anchor_texts")
    differing = texts.groupBy("common").count().where("count > 1").select("common")
    singles = staged(_single_passages(docs, texts.join(differing, "common", "left_semi").select("common", "whole", "sample.*")), "passages")
    again = singles.groupBy("common", "distance", "passage").count().where("count > 1").drop("count")
    partly = singles.join(again, ["common", "distance", "passage"], "left_semi").groupBy("common", "whole").agg(F.collect_set("distance").alias("distances"))

    known = texts.join(partly, ["common", "whole"], "left").where("copies > 1 or distances is not null")
    known = staged(known.select("common", "whole", F.when(F.col("copies") == 1, F.col("distances")).alias("distances")), "repeated_texts")
    each = F.when(F.col("distances").isNull(), F.array(F.struct("first", "last"))).otherwise(
        F.transform("distances", lambda d: F.struct((F.col("at") - d).alias("first"), (F.col("at") - d).alias("last")))
    )
    hits = found.join(known, ["common", "whole"]).select("doc_id", F.inline(each))
    places = hits.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_merged(*(x.to_numpy() for x in found.values.flatten())) for found in batch["places"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(pa.int64()))], ["doc_id", "spans"])

    return places.mapInArrow(merge, "doc_id long, spans array<long>")


def _merged(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The start and end of each unbroken stretch that passages at these places cover, in turn."""
    order = np.argsort(first)
    start, end = first[order], np.maximum.accumulate(last[order]) + LENGTH
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return np.stack((start[new], end[np.append(new[1:], True)]), 1).ravel()


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) inside a passage that starts anywhere else too.

    All repeats go, the first one included, and are judged on the texts given.
    Returns for each input row doc_id, n_bytes, n_removed, n_spans (unbroken
    removed stretches) and ``kept``, the bytes left as binary, since a cut may
    fall inside a character. A NULL text is empty. A doc_id names one document;
    a row without one stays whole and is not compared.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = staged(repeated_spans(texts.where("doc_id is not null")), "repeated_spans")
    stretches = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    rows = texts.join(_small(spans, stretches), "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_py().encode()
                edges = [0, *(spans.as_py() or []), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                found.append((len(data), len(data) - len(left), len(edges) // 2 - 1, left))
            sizes = [pa.array(c, pa.int64()) for c in list(zip(*found))[:3]] if found else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, pa.array([f[3] for f in found], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
