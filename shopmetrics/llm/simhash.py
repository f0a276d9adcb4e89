"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it, so texts that share most shingles differ in few bits. To find
all fingerprints within a few bits of each other, each is cut into so few
segments that two such fingerprints must agree in one segment but for one bit
at most. Every segment is indexed once for each of its bits, with that bit
left out; fingerprints that share an entry are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.components import connected_components
from shopmetrics.llm.staging import staged

BITS = 64
SEED = 42
BLOCK_BYTES = 1 << 20
CELL_ROWS = 8192
BROADCAST_ROWS = 1_000_000  # of two numbers each
_BLANKS = b" \t\n\x0b\x0c\r"


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a block at a time."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end] not in _BLANKS:
            end += 1
        yield data[start:end].lower().split()
        start = end


def _bit_counts(words: list[bytes], size: int) -> np.ndarray:
    """How many shingles of ``size`` words have each hash bit set."""
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]
    return np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; 0 if it has no words.

    A text of fewer than ``shingle_words`` words is one shingle.
    """
    counts, shingles, rest = np.zeros(BITS, np.int64), 0, []
    for block in _word_blocks((text or "").encode("utf-8", "surrogatepass")):
        words = rest + block
        if len(words) >= shingle_words:
            counts += _bit_counts(words, shingle_words)
            shingles += len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1 :]
        rest = words
    if not shingles and rest:
        counts, shingles = _bit_counts(rest, len(rest)), 1
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fp, the fingerprint's bits as a signed long, for each row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fp long")


def segment_masks(max_bits: int) -> list[int]:
    """For each bit, the mask of its segment without that bit, as a signed long."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in zip(edges, edges[1:]) for bit in range(low, high)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _entry(max_bits: int) -> Column:
    """The index entry of the fingerprint ``fp`` with ``bit`` left out of its segment."""
    masks = F.array(*map(F.lit, segment_masks(max_bits)))
    return F.xxhash64("bit", F.col("fp").bitwiseAND(F.get(masks, F.col("bit"))))


def _links_within(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what fingerprints with equal keys, which stand together, join.

    Short runs give each of their close pairs. In a long run most rows soon
    hang together; only the others are then compared with the whole run.
    """
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    short = np.repeat(sizes <= 32, sizes)
    left, right = [], []
    at = np.flatnonzero(short)
    for step in range(1, 32):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= max_bits]
        left.append(fps[near])
        right.append(fps[near + step])
    for start, size in zip(first[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
        a, b = _spanning_links(fps[start : start + size], max_bits)
        left.append(fps[start + a])
        right.append(fps[start + b])
    return (np.concatenate(left), np.concatenate(right)) if left else (fps[:0], fps[:0])


def _spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between places of ``fps`` that connect all that its close pairs connect."""
    group = np.full(len(fps), -1)
    left, right = [], []
    todo = np.arange(len(fps))
    while len(todo):  # grow a group from one row; each row is compared with the rest once
        reached = todo[:1]
        group[reached] = reached[0]
        todo = todo[1:]
        while len(reached) and len(todo):
            row, reached = reached[0], reached[1:]
            near = np.bitwise_count(fps[todo] ^ fps[row]) <= max_bits
            found, todo = todo[near], todo[~near]
            left.append(np.full(len(found), row))
            right.append(found)
            reached = np.concatenate((reached, found))
    return (np.concatenate(left), np.concatenate(right)) if left else (group[:0], group[:0])


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all fingerprints connected by steps of at most ``max_bits`` bits.

    ``prints`` has distinct fingerprints ``fp``. Only they and the number of the
    left-out bit are shuffled; the index entry follows from both. An entry with
    very many rows is cut into blocks, and every two blocks meet in a task of
    their own.
    """
    entry = _entry(max_bits)
    variants = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    sizes = variants.groupBy(entry.alias("entry")).count().where(F.col("count") > CELL_ROWS)
    crowded = staged(sizes.select("entry", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")), "crowded_entries")
    crowded = F.broadcast(crowded) if crowded.count() <= BROADCAST_ROWS else crowded
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    )
    dealt = variants.join(crowded, entry == F.col("entry"), "left").select("fp", "bit", F.explode(cells).alias("cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            rows = [batch[c].to_numpy() for c in ("entry", "cell", "fp")] if batch is not None else None
            if rows is not None and rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            if batch is None:
                if rest is None:
                    return
                ready, rest = rest, None
            else:
                other = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
                cut = other[-1] + 1 if len(other) else 0
                ready, rest = [x[:cut] for x in rows], [x[cut:] for x in rows]
            if len(ready[0]):
                runs = np.cumsum(np.concatenate(([0], (ready[0][1:] != ready[0][:-1]) | (ready[1][1:] != ready[1][:-1]))))
                a, b = _links_within(runs, ready[2].view(np.uint64), max_bits)
                pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    met = dealt.repartition(entry, "cell").select(entry.alias("entry"), "cell", "fp")
    return met.sortWithinPartitions("entry", "cell").mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate texts in ``docs`` (doc_id, text).

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits. Returns doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links, for each input
    row. Words are runs without ASCII white space, with A-Z lower-cased. Texts
    without words, NULL included, have fingerprint zero and are linked like any
    others. Rows without a doc_id link nothing and have no component.
    """
    prints = staged(fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words), "fingerprints")
    nodes = staged(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    joined = connected_components(close_links(nodes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    least = nodes.join(joined, "fp").groupBy("component").agg(F.min("id").alias("least"))
    groups = nodes.join(joined.join(least, "component"), "fp", "left").select("fp", F.coalesce("least", "id").alias("component_id"))
    return prints.join(groups, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
