"""Groups spelling variants: words that differ from a far more frequent one by a single letter.

Every word probes the words one edit away from it against Bloom filters of the
vocabulary, one filter for each length. A filter is cut into blocks of 64
bits, and all bits of a word lie in one block. Hashes are sums over the
letters, so that of an edited word follows from the word's own. Only the few
edits that a filter lets through are written out and joined with the
vocabulary, which removes the false ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged
from shopmetrics.llm.text import ascii_lower

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
BITS_PER_WORD = 24
FILTER_BLOCKS = 1 << 22  # 32 MB; a larger filter is broadcast and probed in parts
_LEAST_BLOCKS = 256
_MARKS = 6  # bits set for each word
_PROBES = 1 << 17


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, letters: str = LETTERS) -> DataFrame:
    """word and n, how often it occurs in the texts of ``docs`` (text), for words worth comparing.

    Words are unbroken runs of ``letters`` after A to Z became lower case.
    Those of fewer than ``shortest`` letters or ``least`` occurrences are left
    out. NULL texts have no words.
    """
    run = f"[{re.escape(letters)}]{{{shortest},}}"
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(run), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class WordHash:
    """Hashes words of one length as the sum of a value for each letter times a factor for its place."""

    def __init__(self, letters: str):
        points = np.array(sorted(map(ord, letters)), np.uint32)
        self.points = points
        self.values = _scrambled(np.arange(1, len(points) + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))

    def numbers(self, words: list[str]) -> np.ndarray:
        """A row for each word: the places of its characters in the alphabet."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        return np.searchsorted(self.points, points)

    def terms(self, numbers: np.ndarray, start: int = 0) -> np.ndarray:
        """What each letter adds to its word's hash if the word's first letter is at place ``start``."""
        return self.values[numbers] * self.factors(numbers.shape[1], start)

    def factors(self, length: int, start: int = 0) -> np.ndarray:
        return _scrambled(np.arange(start + 1, start + length + 1, dtype=np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(36)) * np.uint64(blocks) >> np.uint64(28)).astype(np.int64)


def _bit(hashes: np.ndarray, mark: int) -> np.ndarray:
    return hashes >> np.uint64(6 * mark) & np.uint64(63)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    words = np.array(batch["word"].to_pylist(), object)
    lengths = np.array([*map(len, words)], np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, words[rows].tolist()


def _sizes(vocabulary: DataFrame) -> dict[int, tuple[int, int]]:
    """For each word length, where its filter starts in the row of all filters, and its blocks."""
    found = vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).orderBy("length").collect()
    start, sizes = 0, {}
    for length, words in found:
        blocks = max(_LEAST_BLOCKS, words * BITS_PER_WORD // 64)
        sizes[length] = (start, blocks)
        start += blocks
    return sizes


def _filter_blocks(vocabulary: DataFrame, word_hash: WordHash, sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """block, its place in the row of all filters, and its bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, words in _by_length(batch):
                start, blocks = sizes[length]
                hashes = _scrambled(word_hash.terms(word_hash.numbers(words)).sum(1, dtype=np.uint64))
                bits = np.zeros(len(words), np.uint64)
                for m in range(_MARKS):
                    bits |= np.uint64(1) << _bit(hashes, m)
                yield pa.RecordBatch.from_arrays([pa.array(start + _block(hashes, blocks)), pa.array(bits.view(np.int64))], ["block", "bits"])

    return vocabulary.select("word").mapInArrow(mark, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


class EditProbe:
    """Finds edits of words that one part of the filters, from block ``first`` on, lets through."""

    def __init__(self, word_hash: WordHash, sizes: dict[int, tuple[int, int]], first: int, bits: np.ndarray):
        self.word_hash, self.sizes, self.first, self.bits = word_hash, sizes, first, bits

    def passing(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Places in ``sums``, the letter sums of words of ``length``, that may be in the vocabulary."""
        start, blocks = self.sizes[length]
        hashes = _scrambled(sums.ravel())
        at = _block(hashes, blocks) + (start - self.first)
        inside = slice(None)
        if start < self.first or start + blocks > self.first + len(self.bits):
            inside = np.flatnonzero((at >= 0) & (at < len(self.bits)))
            hashes, at = hashes[inside], at[inside]
        found = self.bits[at]
        left = np.flatnonzero(found >> _bit(hashes, 0) & np.uint64(1))
        for m in range(1, _MARKS):
            left = left[(found[left] >> _bit(hashes[left], m) & np.uint64(1)).astype(bool)]
        return left if isinstance(inside, slice) else inside[left]

    def _reaches(self, length: int) -> bool:
        start, blocks = self.sizes.get(length, (0, 0))
        return blocks > 0 and start < self.first + len(self.bits) and start + blocks > self.first

    def replaced(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and new letters of words in which one letter gives way to a later one of the alphabet."""
        count, length = numbers.shape
        if not self._reaches(length):
            return
        values, factors = self.word_hash.values, self.word_hash.factors(length)
        sums = self.word_hash.terms(numbers).sum(1, dtype=np.uint64)
        step = max(1, _PROBES // len(values))
        rows, places = np.divmod(np.arange(count * length), length)
        for begin in range(0, len(rows), step):
            row, place = rows[begin : begin + step], places[begin : begin + step]
            old = numbers[row, place]
            rest = sums[row] - values[old] * factors[place]
            found = self.passing(rest[:, None] + factors[place][:, None] * values, length)
            which, new = np.divmod(found, len(values))
            later = new > old[which]
            which, new = which[later], new[later]
            edited = numbers[row[which]]
            edited[np.arange(len(which)), place[which]] = new
            yield row[which], edited

    def shortened(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and letters of words that lose one letter; of equal neighbours, the last."""
        length = numbers.shape[1]
        if not self._reaches(length - 1):
            return
        step = max(1, _PROBES // length)
        for begin in range(0, len(numbers), step):
            part = numbers[begin : begin + step]
            before = np.cumsum(self.word_hash.terms(part), 1, dtype=np.uint64) - self.word_hash.terms(part)
            moved = self.word_hash.terms(part, -1)  # as if every letter stood one place further left
            after = moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
            row, place = np.divmod(self.passing(before + after, length - 1), length)
            last = (place == length - 1) | (part[row, place] != part[row, np.minimum(place + 1, length - 1)])
            row, place = row[last], place[last]
            kept = np.arange(length) != place[:, None]
            yield begin + row, part[row][kept].reshape(len(row), length - 1)

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """word, n and near, an edit of the word that may be in the vocabulary."""
        for batch in batches:
            for _, rows, words in _by_length(batch):
                numbers = self.word_hash.numbers(words)
                for edits in (self.replaced(numbers), self.shortened(numbers)):
                    for row, edited in edits:
                        if len(row):
                            joined = self.word_hash.points[edited].tobytes().decode("utf-32-le")
                            width = edited.shape[1]
                            near = [joined[i : i + width] for i in range(0, len(joined), width)]
                            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows[row])).select(["word", "n"]).columns, pa.array(near)], ["word", "n", "near"])


def near_words(vocabulary: DataFrame, letters: str = LETTERS) -> DataFrame:
    """All pairs of words in ``vocabulary`` (word, n) that differ by one inserted, deleted or replaced letter.

    Returns word, n, near and near_n, once for each pair: ``near`` is shorter
    or has the later letter. Words must be distinct and made of ``letters``.
    """
    spark = vocabulary.sparkSession
    word_hash, sizes = WordHash(letters), _sizes(vocabulary)
    total = sum(blocks for _, blocks in sizes.values())
    blocks = staged(_filter_blocks(vocabulary, word_hash, sizes), "word_filter") if total > FILTER_BLOCKS else _filter_blocks(vocabulary, word_hash, sizes)
    found = None
    for first in range(0, max(total, 1), FILTER_BLOCKS):
        part = blocks.where((F.col("block") >= first) & (F.col("block") < first + FILTER_BLOCKS)).toArrow()
        bits = np.zeros(min(FILTER_BLOCKS, total - first), np.uint64)
        bits[part["block"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
        probe = spark.sparkContext.broadcast(EditProbe(word_hash, sizes, first, bits))
        passed = vocabulary.select("word", "n").mapInArrow(lambda batches, probe=probe: probe.value.candidates(batches), "word string, n long, near string")
        found = passed if found is None else found.union(passed)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms, for every row of ``forms`` (word, root)."""
    while True:
        forms = staged(forms, "word_forms")
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if forms.join(ahead, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(vocabulary: DataFrame, times: int = 10, letters: str = LETTERS) -> DataFrame:
    """For each row of ``vocabulary`` (word, n), the more frequent word that it's probably a variant of.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. ``form`` is the near word with the largest n (the first in
    code-point order among equals), if that is at least ``times`` the word's
    own, else NULL; ``form_n`` is its n. ``root`` follows the forms to the last
    one and is the word itself without any. ``n_near`` counts all near words.
    An empty vocabulary gives an empty result.
    """
    words = staged(vocabulary.select("word", "n"), "vocabulary")
    one = lambda word, near, n: F.struct(F.col(word).alias("word"), (-F.col(n)).alias("less"), F.col(near).alias("near"))
    both = near_words(words, letters).select(F.inline(F.array(one("word", "near", "near_n"), one("near", "word", "n"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_variant = -F.col("best.less") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"),
        F.when(is_variant, -F.col("best.less")).alias("form_n"),
    )
    judged = staged(judged, "word_variants")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
