"""Token ids in flat binary files with 64-bit document offsets.

A folder holds, for each part in ascending document order:

* ``tokens-NNNNN.bin``: the ids of its documents, end to end, as little-endian
  unsigned integers of 2 or 4 bytes, whichever the vocabulary needs;
* ``offsets-NNNNN.bin``: where each document starts in that file and, last,
  where the file ends, counted in ids, as little-endian 64-bit integers;
* ``documents-NNNNN.bin``: the documents' ids as little-endian 64-bit integers.

``parts`` is a Parquet table with a row for each part: its number, documents,
tokens, id width, and ``base``, the number of ids in all parts before it.
Readers map the files into memory and copy only what they use.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, batched, chain, compress, repeat
from operator import attrgetter, not_
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.staging import SharedFile, open_shared
from shopmetrics.llm.text import slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

NO_ID = np.iinfo(np.int64).min
LEARNED_AT_ONCE = 1 << 12  # new words
_PLAIN = r"^([\x{00}-\x{3B}\x{3D}-\x{FF}])*$"  # Latin-1 without the sign that opens special tokens
_STOP = r"([a-z\x{E0}-\x{F6}\x{F8}-\x{FF}])([.,])$"  # at the end of a word
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))  # of Latin-1
PARTS = "part int, documents long, tokens long, width int"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins tokens across blanks.

    Between blanks, equal words get equal ids. Texts are split into words and
    their distinct words numbered in bulk, so Python sees each distinct word of
    a slice once. The ids of up to ``most_words`` words are kept from slice to
    slice, and only new words reach the tokenizer, many at a time. Words of
    Latin-1 letters go straight to its model if all that comes before is a
    change of single letters (:func:`_letter_forms`), which is much faster.
    """

    def __init__(self, tokenizer: str, most_words: int = 1 << 19):
        self.tokenizer, self.most_words = tokenizer, most_words
        self.folds_case = '"Lowercase"' in tokenizer
        self._model = None

    def __getstate__(self) -> dict:
        return {"tokenizer": self.tokenizer, "most_words": self.most_words, "folds_case": self.folds_case, "_model": None}

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(self.tokenizer)
        self._forms = _letter_forms(self._model)
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._starts = np.zeros(1, np.int64)  # word n has the ids from starts[n] to starts[n + 1]
        self._ids = np.empty(0, np.uint32)

    def _encoded(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The number of ids of each word, and all their ids end to end, for some words at a time."""
        for some in batched(words, LEARNED_AT_ONCE):  # what the tokenizer returns is many times larger than the ids
            found = [x.ids for x in self._model.encode_batch_fast(some, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            yield lengths, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())

    def _encoded_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for all ``words``, which hold only letters of ``_forms``."""
        tokenize, id_of = self._model.model.tokenize, attrgetter("id")
        lengths, ids = array("q"), array("I")
        for form in "\n".join(words).translate(self._forms).split("\n"):
            found = tokenize(form)
            lengths.append(len(found))
            ids.extend(map(id_of, found))
        return np.array(lengths, np.int64), np.array(ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        letters, others = [], words
        if self._forms:
            plain = pc.match_substring_regex(pa.array(words, pa.string()), f"^[{_LETTERS}]+$").to_pylist()
            letters, others = [*compress(words, plain)], [*compress(words, map(not_, plain))]
        found = [*([self._encoded_letters(letters)] if letters else []), *self._encoded(others)]
        self._place.update(zip(chain(letters, others), range(len(self._place), len(self._place) + len(words))))
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(np.concatenate([lengths for lengths, _ in found]))))
        self._ids = np.concatenate((self._ids, *(ids for _, ids in found)))

    def _known(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 for new ones."""
        return np.fromiter(map(self._place.get, words, repeat(-1)), np.int64, len(words))

    def _places(self, words: pa.Array) -> np.ndarray:
        """The number of each word, new ones learned."""
        if self._model is None:
            self._load()
        elif len(self._place) > self.most_words:
            self._forget()
        distinct = words.dictionary_encode()
        texts = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        at = self._known(texts)
        if new := [texts[i] for i in np.flatnonzero(at < 0)]:
            self._learn(new)
            at[at < 0] = self._known(new)
        return at[distinct.indices.to_numpy()]

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The slice's distinct words, and which of them each text holds.

        Returns where the ids of each distinct word start and all their ids, the
        number of each word of all texts end to end, and where each text begins.
        If the tokenizer lower-cases, and splits words from stops, so does this
        search for known words, but for characters beyond Latin-1 and special tokens.
        """
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = words.dictionary
        if self.folds_case:
            plain = pc.match_substring_regex(parts, _PLAIN)
            parts = pc.if_else(plain, pc.replace_substring_regex(pc.utf8_lower(parts), _STOP, r"\1 \2"), parts)
        parts = pc.split_pattern(parts, " ")
        starts, ids = _gathered(self._places(parts.flatten()), self._starts, self._ids)
        begins = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        return starts[parts.offsets.to_numpy()], ids, words.indices.to_numpy(), begins

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        lengths = [np.zeros(0, np.int64)]
        for part in slices(texts):
            starts, _, words, begins = self._words(part)
            lengths.append(np.add.reduceat(np.diff(starts)[words], begins))
        return np.concatenate(lengths)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the texts, the ids of all its texts end to end, ``end_id`` after each, and their lengths."""
        for part in slices(texts):
            starts, ids, words, begins = self._words(part)
            ends, ids = _gathered(words, starts, ids)
            ends = np.append(ends[begins[1:]], ends[-1])
            yield np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What ``tokenizer`` makes of each Latin-1 letter before its model reads a word.

    Empty if it treats letters in a word differently than alone: splits or joins
    them, marks where a word begins, or finds added tokens that letters make up.
    """

    def prepared(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    forms = {ord(letter): "".join(prepared(letter)) for letter in _LETTERS}
    every = _LETTERS * 2
    alike = prepared(every) == [every.translate(forms)]
    return forms if alike and not any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()) else {}


def _gathered(places: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids from ``starts[p]`` to ``starts[p + 1]`` for each place p, end to end, and where each begins and the last ends."""
    lengths = np.diff(starts)[places]
    ends = np.cumsum(lengths)
    at = np.repeat(starts[places] - ends + lengths, lengths)
    at += np.arange(len(at))
    return np.concatenate(([0], ends)), ids[at]


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (text) with ``tokens``, the number of ids that each text takes in token files.

    The id that ends a document counts too, but a text without any other has 0.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8")))

    def count(texts: pa.Array) -> pa.Array:
        found = encoder.value.count(texts)
        return pa.array(found + (found > 0), pa.int64())

    return docs.withColumn("tokens", F.arrow_udf(count, "long")("text"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into token files in ``folder``.

    Documents stand in ascending doc_id order, those without an id first. Each
    ends with ``end_id``; a NULL or empty text is ``end_id`` alone. Repeated
    ids are kept as repeated documents. Returns the ``parts`` table. The
    tokenizer must split at blanks and line ends and drop them.
    """
    spark = docs.sparkSession
    description = Path(tokenizer_file).read_text(encoding="utf-8")
    model = json.loads(description)
    largest = max(end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens") or []))
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    encoder = spark.sparkContext.broadcast(WordEncoder(description))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        files: list[SharedFile] = []
        documents = tokens = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if not files:
                files = [SharedFile(folder, f"{x}-{part:05d}.bin", attempt) for x in ("tokens", "offsets", "documents")]
            for ids, lengths in encoder.value.encode(batch["text"], end_id):
                files[0].write(ids.astype(kind))
                files[1].write((tokens + np.cumsum(lengths) - lengths).astype("<i8"))
                tokens += int(lengths.sum())
            files[2].write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8"))
            documents += batch.num_rows
        if files:
            files[1].write(np.array([tokens], "<i8"))
            for f in files:
                f.commit()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "documents": [documents], "tokens": [tokens], "width": pa.array([kind.itemsize], pa.int32())})

    ordered = docs.selectExpr("cast(doc_id as long) as doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = sorted(map(tuple, ordered.mapInArrow(write, PARTS).collect()))  # a row for each file
    bases = accumulate((p[2] for p in written), initial=0)
    parts = spark.createDataFrame([(*p, base) for p, base in zip(written, bases)], f"{PARTS}, base long")
    parts.coalesce(1).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    with open_shared(folder, name) as source:
        return np.frombuffer(source.read_buffer(), kind)


def stored_documents(folder: str, part: int, width: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, start within the part, ids) of each document of one part."""
    tokens = _mapped(folder, f"tokens-{part:05d}.bin", f"<u{width}")
    offsets = _mapped(folder, f"offsets-{part:05d}.bin", "<i8")
    ids = _mapped(folder, f"documents-{part:05d}.bin", "<i8")
    for doc_id, start, end in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield doc_id, start, tokens[start:end]


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of ``folder`` hold, read back from them.

    Returns for each document doc_id (NULL if it had none), start (ids of all
    documents before it), n_tokens, and ids_crc32, the unsigned CRC-32 of its
    ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                rows = [
                    (None if doc_id == NO_ID else doc_id, p["base"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in stored_documents(folder, p["part"], p["width"])
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [x.split()[0] for x in schema.split(", ")])

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, schema)
