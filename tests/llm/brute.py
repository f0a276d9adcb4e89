"""Plain-Python versions of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"


def contamination(docs: dict, items: dict, window: int = 13) -> dict:
    """doc_id -> (n_words, n_hit, item ids sorted as strings)."""
    runs = defaultdict(set)
    for item, text in items.items():
        words = WORD.findall((text or "").translate(FOLD))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            runs[tuple(words[i : i + window])].add(str(item))
    lengths = {len(r) for r in runs}
    found = {}
    for doc, text in docs.items():
        words = WORD.findall((text or "").translate(FOLD))
        hit, whose = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (run := tuple(words[i : i + n])) in runs:
                    hit.update(range(i, i + n))
                    whose |= runs[run]
        found[doc] = (len(words), len(hit), sorted(whose))
    return found


def simhash(text: str | None, size: int = 4) -> int:
    words = [w for w in re.split(f"[{BLANKS}]+", (text or "").translate(FOLD)) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b) and find(a) != find(b):
                high, low = sorted((find(a), find(b)), reverse=True)
                root[high] = low
    return {n: find(n) for n in nodes}


def lines(docs: dict, least: int = 10) -> dict:
    """doc_id -> (n_lines, n_dropped, text left)."""
    key = lambda line: line.strip(BLANKS).translate(FOLD)
    first = {}
    for doc in sorted(docs):
        for line in (docs[doc] or "").split("\n"):
            first.setdefault(key(line), doc)
    found = {}
    for doc, text in docs.items():
        given = (text or "").split("\n")
        kept = [x for x in given if len(key(x)) < least or first[key(x)] == doc]
        found[doc] = (len(given), len(given) - len(kept), "\n".join(kept))
    return found


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def raked(tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """``tokens``, scaled so that the sums along each axis follow ``targets``."""
    table = tokens / tokens.sum()
    for _ in range(500):
        for axis, target in enumerate(targets):
            sums = table.sum(tuple(a for a in range(table.ndim) if a != axis), keepdims=True)
            table = table * np.expand_dims(target / target.sum(), [a for a in range(table.ndim) if a != axis]) / sums
    return table
