"""Spelling variants against a comparison of all pairs of words. All texts are made up."""

from __future__ import annotations

import random

from shopmetrics.llm import spelling
from shopmetrics.llm.spelling import LETTERS, count_words, near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def vocabulary() -> dict[str, int]:
    rng = random.Random(8)
    words = {"".join(rng.choices("aabé÷", k=rng.randint(1, 7))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(500)}
    return words | {"a" * 3000: 50, "a" * 3001: 4, "a" * 2999 + "b": 500, "unlike": 9, "aaaaaaab": 10**17, "xaaaaaaab": 10**15}


def expected(words: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= times * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    words = vocabulary()
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string").repartition(3)
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected(words)
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", 300)  # filters in several parts, split within a length
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected(words)


def test_each_pair_is_found_once(spark):
    rows = spark.createDataFrame([("aab", 5), ("ab", 2), ("abb", 1), ("aaab", 9), ("acb", 3)], "word string, n long")
    assert sorted(tuple(r) for r in near_words(rows).collect()) == sorted(
        [("aab", 5, "ab", 2), ("abb", 1, "ab", 2), ("acb", 3, "ab", 2), ("aaab", 9, "aab", 5), ("aab", 5, "abb", 1), ("aab", 5, "acb", 3), ("abb", 1, "acb", 3)]
    )


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Cottage COTTAGE cottages", "cottages,ÉTÉétéé short 日cottage", None, "", " \n", "x" * 9000 + " end " + "x" * 9000, "Straße-Straßen"]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, n int, word int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("cottage", 3), ("cottages", 2), ("x" * 9000, 2)}
    assert {r.word for r in count_words(docs, least=1).collect()} >= {"ÉtÉétéé", "straßen"}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
    assert len(LETTERS) == 90
