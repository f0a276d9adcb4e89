"""Keyed pseudonyms for personal numbers, dates and addresses that keep their format.

A value is found by its pattern, checked by the rules of its kind, and mapped
to another valid value of the same kind by a Feistel permutation under a
secret key. Equal values get equal pseudonyms in every document, different
ones never meet, and whoever holds the key can undo the mapping.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
PATTERNS = {
    "email": r"\b[A-Za-z0-9][A-Za-z0-9._%+-]*(?=@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\d-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
}
KINDS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
EACH_KIND = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
SHORTEST_CARD, SHORTEST_IBAN = 13, 15
COUNTRIES = {  # by the length of their account numbers
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTHS = {country: length for length, names in COUNTRIES.items() for country in names.split()}


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def mixed(turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind}:{size}:{turn}:{half}".encode(), key=key, digest_size=24).digest())

    while True:  # numbers beyond size are stepped over
        left, right = divmod(value, right_size)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if turn % 2:
                right = (right + sign * mixed(turn, left)) % right_size
            else:
                left = (left + sign * mixed(turn, right)) % left_size
        value = left * right_size + right
        if value < size:
            return value


def _walk(text: str, valid: Callable[[str], bool], key: bytes, kind: str, undo: bool) -> str:
    """Permute the digits and letters of ``text`` within their classes until the result is valid."""
    sizes = [(48, 10) if c.isdigit() else (65, 26) if c.isupper() else (97, 26) for c in text]
    size = 1
    for _, n in sizes:
        size *= n
    while True:
        value = 0
        for c, (base, n) in zip(text, sizes):
            value = value * n + ord(c) - base
        value = permute(value, size, key, kind + "".join("9" if n == 10 else chr(b) for b, n in sizes), undo)
        letters = []
        for base, n in reversed(sizes):
            value, rest = divmod(value, n)
            letters.append(chr(base + rest))
        text = "".join(reversed(letters))
        if valid(text):
            return text


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _valid_phone(digits: str) -> bool:
    return digits[0] > "1" and digits[3] > "1"


def _valid_social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _shape(day: date) -> tuple[bool, bool, bool]:
    """What a written date shows of its day and month: their digits, and whether the day can be told from a month."""
    return day.day > 9, day.day > 12, day.month > 9


@lru_cache
def _days_like(shape: tuple[bool, bool, bool]) -> list[date]:
    """All days of a shape, in order."""
    return [day for n in range(FIRST_DAY, LAST_DAY + 1) if _shape(day := date.fromordinal(n)) == shape]


def _new_date(text: str, key: bytes, undo: bool) -> str | None:
    """Another day of the same shape, so that all formats of one day agree and keep their length."""
    parts = re.findall(r"\d+", text)
    year, month, day = order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        old = date(*(int(parts[i]) for i in order))
    except ValueError:
        return None
    if not FIRST_DAY <= old.toordinal() <= LAST_DAY:
        return None
    alike = _days_like(_shape(old))
    new = alike[permute(bisect_left(alike, old), len(alike), key, f"date{_shape(old)}", undo)]
    for place, number in ((year, new.year), (month, new.month), (day, new.day)):
        parts[place] = f"{number:0{len(parts[place])}d}"
    return _replaced(text, "".join(parts))


def _replaced(text: str, new: str) -> str:
    """``text`` with its letters and digits changed to those of ``new``."""
    letters = iter(new)
    return "".join(next(letters) if c.isalnum() else c for c in text)


def pseudonym(kind: str, text: str, key: bytes, undo: bool = False) -> str | None:
    """The pseudonym of one value, or None if it isn't a valid one of its kind."""
    plain = "".join(c for c in text if c.isalnum())
    if kind == "date":
        return _new_date(text, key, undo)
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, kind, undo).to_bytes(4)))
    if kind == "card":
        if _luhn(plain[:-1]) != int(plain[-1]):
            return None
        after = _luhn(plain)  # stays, so that digits after the number pass or fail with it as they did before
        new = _walk(plain[:-1], lambda x: _luhn(f"{x}{_luhn(x)}") == after, key, kind, undo)
        return _replaced(text, f"{new}{_luhn(new)}")
    if kind == "iban":
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if _iban_check(country, account) != check:
            return None
        new = _walk(account, lambda _: True, key, kind + country, undo)
        return _replaced(text, country + _iban_check(country, new) + new)
    if kind == "email":
        return _replaced(text, _walk(plain, lambda _: True, key, kind, undo))
    rule = {"phone": _valid_phone, "social": _valid_social}[kind]
    prefix, number = ("", plain) if kind == "social" else (plain[:-10], plain[-10:])
    return _replaced(text, prefix + _walk(number, rule, key, kind, undo)) if rule(number) else None


def _spans(kind: str, text: str) -> Iterator[str]:
    """The parts of ``text`` from its start that may be a value of ``kind``, likeliest first.

    Digits or capitals after a card or account number can match as if they
    belonged to it. An account number has its country's length; a card number
    may end at any group.
    """
    length = IBAN_LENGTHS.get(text[:2]) if kind == "iban" else None
    places = [i for i, c in enumerate(text, 1) if c.isalnum()]
    if length and length < len(places):
        yield text[: places[length - 1]]
    yield text
    if kind == "card" or kind == "iban" and not length:
        least = SHORTEST_CARD if kind == "card" else SHORTEST_IBAN
        for n in range(len(places) - 1, least - 1, -1):
            if places[n] > places[n - 1] + 1:
                yield text[: places[n - 1]]


def _value_at(text: str, start: int, key: bytes, undo: bool) -> tuple[int, str] | None:
    """End and pseudonym of the valid value that starts at ``start``, if there is one."""
    for kind, pattern in EACH_KIND.items():
        if match := pattern.match(text, start):
            for part in _spans(kind, match[0]):
                if (new := _cached(kind, part, key, undo)) is not None:
                    return start + len(part), new
    return None


def replace_all(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """The text with pseudonyms for all valid values, and their number.

    Where a match isn't valid, the search goes on after its first blank. If
    other digits stand right before a value, a pseudonym can by chance let
    them pass as part of it; undoing the text then misses that value.
    """
    done = at = n = 0
    parts = []
    while match := KINDS.search(text, at):
        if found := _value_at(text, match.start(), key, undo):
            parts += text[done : match.start()], found[1]
            done = at = found[0]
            n += 1
        else:
            at = text.find(" ", match.start(), match.end()) + 1 or match.end()
    return "".join([*parts, text[done:]]), n


_cached = lru_cache(1 << 16)(pseudonym)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values in ``docs`` (doc_id, text) by pseudonyms under ``key`` (up to 64 bytes).

    Handles payment cards, bank accounts, social security and North American
    phone numbers, IPv4 addresses, dates from 1900 to 2099 and the local part of
    e-mail addresses. ``3/4/1980`` is read with the day first. Values that break the rules of their kind stay. Returns
    doc_id, text and n_replaced for each input row; a NULL text stays NULL.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if (t := x.as_py()) is None else replace_all(t, key) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                ["doc_id", "text", "n_replaced"],
            )

    schema = StructType([docs.schema["doc_id"], StructField("text", StringType()), StructField("n_replaced", LongType())])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(change, schema)
