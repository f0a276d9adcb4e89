"""Operators against plain-Python versions, round trips and held-out labels.

All texts, pages and personal values are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

import corpus_pipeline
from shopmetrics.llm import archives, decontamination, jobs, language, line_dedup, mixing, passages, pseudonyms, simhash, stages, staging, token_files, topics, vector_search
from shopmetrics.session import run_dir

from tests.llm import brute

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
CLASHING = "text string, doc_id long, words string, gram long, place int, fp string, lang string, source string"


def sentence(rng: random.Random, words: int, letters: str = "aeiourst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def corpus() -> tuple[dict, dict]:
    """Documents with copies, near copies, shared passages and lines, and odd texts; benchmark items."""
    rng = random.Random(5)
    items = {i: sentence(rng, n) for i, n in enumerate([13, 14, 40, 3, 1, 12])} | {7: None, 8: " .,", 10: "É été ÉTÉ"}
    docs = {i: sentence(rng, rng.randint(5, 300)) for i in range(40)}
    docs |= {40: docs[3], 41: docs[3].upper(), 42: docs[4] + " end", 43: f"{docs[5]} {items[2]} {docs[6]}", 44: items[1], 45: items[3]}
    docs |= {46: None, 47: "", 48: " \t\n", 49: "É été", 50: "a" * 2000, 51: "b\n" * 900, 52: f"{docs[7]}\n{docs[8]}\n  {docs[9]} ", 53: f"{docs[9]}\n{docs[9]}"}
    docs |= {54: sentence(rng, 30_000), 55: "日本語 " * 300, 56: f"x {docs[8]}"}
    return docs, items


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(text, i, "w", 1, 2, "f", None, "s") for i, text in corpus()[0].items()]
    return spark.createDataFrame(rows, CLASHING).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], CLASHING)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_contamination(spark, docs, none):
    texts, items = corpus()
    benchmark = spark.createDataFrame([*items.items(), (None, "no id")], "item_id long, text string")
    found = by_id(decontamination.contaminated_documents(docs, benchmark))
    expected = brute.contamination(texts, items)
    assert {k: v[:3] for k, v in found.items()} == expected
    assert all(v[3] == (v[1] > 0 and 20 * v[1] >= v[0]) for v in found.values())
    assert decontamination.contaminated_documents(none, benchmark).count() == 0
    assert not any(v[1] for v in by_id(decontamination.contaminated_documents(docs, benchmark.limit(0))).values())


def test_near_duplicates(docs, none):
    texts, _ = corpus()
    prints = {i: brute.simhash(t) for i, t in texts.items()}
    groups = brute.smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert by_id(simhash.near_duplicates(docs)) == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_entries_keep_all_links(spark, monkeypatch):
    rng = random.Random(1)
    near = {rng.getrandbits(64) & 0xFF0F | 1 << 60: None for _ in range(300)}
    prints = [*near, *(rng.getrandbits(64) for _ in range(50))]
    monkeypatch.setattr(simhash, "CELL_ROWS", 20)
    places = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(prints)}
    found = simhash.close_links(spark.createDataFrame([(p,) for p in places], "fp long"), 4).collect()
    links = {tuple(sorted((places[a], places[b]))) for a, b in found}
    close = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    everyone = [*range(len(prints))]
    assert all(close(a, b) for a, b in links)
    assert brute.smallest_reachable(everyone, lambda a, b: (b, a) in links) == brute.smallest_reachable(everyone, close)


def test_lines_over_several_batches(spark, docs, none):
    batches = line_dedup.in_batches(docs, 6)  # enough to merge runs
    left = by_id(line_dedup.dedup_lines(batches, line_dedup.LineIndex(spark)))
    assert left == brute.lines(corpus()[0])
    assert line_dedup.dedup_lines(line_dedup.in_batches(none, 3), line_dedup.LineIndex(spark)).count() == 0


def test_a_saved_line_index_takes_later_deliveries(spark, docs):
    first, second, third = (docs.where(f"doc_id >= {low} and doc_id < {high}") for low, high in ((0, 20), (20, 45), (45, 99)))
    index = line_dedup.LineIndex(spark)
    left = by_id(line_dedup.dedup_lines([first, second], index))
    index.save()
    line_dedup.dedup_batch(third, index)  # stopped before its result was stored and the index saved
    later = spark.newSession()
    for run in (run for runs in index.levels for run in runs):
        later.sql(f"DROP TABLE {run}")  # another cluster has no record of the tables; their files stay
    reopened = line_dedup.LineIndex.open(later, index.folder)
    parts = later.createDataFrame(third.collect(), docs.schema)
    left |= by_id(line_dedup.dedup_batch(parts, reopened))
    assert left == brute.lines(corpus()[0])
    reopened.save()
    assert line_dedup.LineIndex.open(later, index.folder).levels == [sorted(runs) for runs in reopened.levels]


def test_repeated_passages(docs, none):
    texts = {i: (t or "").encode() for i, t in corpus()[0].items()}
    starts: dict[bytes, int] = {}
    for data in texts.values():
        for i in range(len(data) - 399):
            starts[data[i : i + 400]] = starts.get(data[i : i + 400], 0) + 1
    found = by_id(passages.remove_repeated(docs))
    for i, data in texts.items():
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 399):
            if starts[data[at : at + 400]] > 1:
                gone[at : at + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert found[i] == (len(data), gone.sum(), spans, np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()), i
    assert passages.remove_repeated(none).count() == 0


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names the folder of tokenizer files")
def test_token_files(spark, docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(TOKENIZER)
    texts = corpus()[0] | {60: "It's <|endoftext|> <|EndOfText|>... (A). B", 61: "ΑΣ. İx é H̱", None: "no id"}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    out = run_dir(spark, "token_test")
    token_files.write_token_files(rows, out, TOKENIZER, 2)
    start, expected = 0, {}
    for i in sorted(texts, key=lambda i: -1 if i is None else i):
        ids = np.array([*model.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(token_files.token_file_index(spark, out)) == expected
    empty = run_dir(spark, "token_test")
    token_files.write_token_files(rows.limit(0), empty, TOKENIZER, 2)
    assert token_files.token_file_index(spark, empty).count() == 0


def test_archives_round_trip(spark):
    page = "<p>é</p>\r\n\r\n" * 20
    pages = {5: page, 3: page, 9: page, 1: "short", 2: "short", 4: None, 6: "", 7: page + "!"}
    rows = spark.createDataFrame([(i, "http://a b/\r\nX: y", h, 0) for i, h in pages.items()], "page_id long, url string, html string, refers_to int")
    out = run_dir(spark, "archive_test")
    archives.write_archives(rows, out)
    found = {r.page_id: r for r in archives.read_archives(spark, out).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {i: 3 if i in (5, 9) else None for i in pages}
    for i, html in pages.items():
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), brute.sha256(html or ""))
        assert found[i].payload == (None if found[i].record_type == "revisit" else data)


def test_pseudonyms_keep_format_and_link():
    key = b"a key for tests"
    text = "Card 4539 1488 0343 6467, call +1 (212) 555-0147, born 1980-02-29 or 29/02/1980, 10.0.0.255, 078-05-1120, DE89 3704 0044 0532 0130 00, jo.doe7@mail.example"
    new, n = pseudonyms.replace_all(text, key)
    assert n == 8 and new != text
    assert [c if not c.isalnum() else "9" if c.isdigit() else "a" for c in new.split("10.")[0][:60]] == [c if not c.isalnum() else "9" if c.isdigit() else "a" for c in text[:60]]
    assert pseudonyms.replace_all(new, key, undo=True)[0] == text
    assert pseudonyms.replace_all(f"again {text}", key)[0] == f"again {new}"
    assert pseudonyms.replace_all("4539 1488 0343 6468, 1980-02-30, 300.1.1.1", key)[1] == 0
    assert sorted(pseudonyms.permute(i, 1000, key, "n") for i in range(1000)) == [*range(1000)]


def test_dates_agree_in_all_formats_and_keep_their_length():
    key, seen = b"a key for tests", set()
    for n in range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()):
        d = date.fromordinal(n)
        new = date.fromisoformat(pseudonyms.pseudonym("date", d.isoformat(), key))
        seen.add(new)
        if n % 20 and d.year != 1980:
            continue
        formats = ["{0.day:02d}/{0.month:02d}/{0.year}", "{0.day}.{0.month}.{0.year}", "{0.day}/{0.month:02d}/{0.year}"]
        formats += ["{0.month:02d}/{0.day:02d}/{0.year}", "{0.month}/{0.day}/{0.year}"] if d.day > 12 else []
        for written in formats:
            old, changed = written.format(d), written.format(new)
            assert pseudonyms.pseudonym("date", old, key) == changed and len(old) == len(changed)
            assert pseudonyms.pseudonym("date", changed, key, undo=True) == old
    assert len(seen) == 73_049


def test_pseudonyms_of_values_beside_digits_and_capitals():
    key = b"a key for tests"  # this and all values are made up for the test
    card, account, phone = "4111 1111 1111 1111", "BE68 5390 0754 7034", "212 555 0147"
    new_card, new_account, new_phone = (pseudonyms.replace_all(x, key)[0] for x in (card, account, phone))
    assert card != new_card and account != new_account and phone != new_phone
    for after in (" 12/27", " 123", " 12", "-123", " 1227 123", " EUR", "-1227-123"):
        assert pseudonyms.replace_all(card + after, key) == (new_card + after, 1)
        assert pseudonyms.replace_all(new_card + after, key, undo=True) == (card + after, 1)
    for after in (" EUR", " 100 EUR", " PAID", " 12/27"):
        assert pseudonyms.replace_all(account + after, key) == (new_account + after, 1)
        assert pseudonyms.replace_all(new_account + after, key, undo=True) == (account + after, 1)
    assert pseudonyms.replace_all("4111111111111111 123", key) == (new_card.replace(" ", "") + " 123", 1)
    assert pseudonyms.replace_all(f"{account} {card} 12/27", key) == (f"{new_account} {new_card} 12/27", 2)
    assert pseudonyms.replace_all(f"AB12 {card}", key) == (f"AB12 {new_card}", 1)
    assert pseudonyms.replace_all(f"No 17 {card}", key) == (f"No 17 {new_card}", 1)
    assert pseudonyms.replace_all(f"{phone} 124", key) == (f"{new_phone} 124", 1)


def test_pseudonyms_of_odd_rows(docs, none):
    found = by_id(pseudonyms.pseudonymize(docs, b"k"))
    assert {i: t for i, (t, _) in found.items()} == corpus()[0]
    assert pseudonyms.pseudonymize(none, b"k").count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(400)} | {500: [0.5] * 8, 600: [0.5] * 8}
    odd = [(700, None), (800, [None] * 8), (900, [float("nan")] * 8), (1000, [float("inf")] * 8)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(3)
    scaled = vector_search.scaled_vectors(rows)
    found = {tuple(r) for r in vector_search.top_k(scaled.where("vec_id % 100 = 0"), scaled, 5).collect()}
    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected
    assert vector_search.top_k(scaled.limit(0), scaled, 5).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    letters = {"aa": "aeioxyz", "bb": "aeustrn"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    labelled = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    profiles = language.fit_profiles(labelled)
    rest = spark.createDataFrame([*rows[80:], (200, None, "aa"), (201, "12 ...", "bb")], labelled.schema)
    found = by_id(language.identify_language(rest, profiles))
    assert all(found[i][0] == lang and 0 < found[i][1] <= 1 for i, _, lang in rows[80:])
    assert found[200] == found[201] == ("und", 0.0)
    nothing = language.fit_profiles(labelled.limit(0))
    assert {v[0] for v in by_id(language.identify_language(rest, nothing)).values()} == {"und"}


def test_unlabelled_texts_stay(spark, docs):
    left = stages.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {i: None for i in corpus()[0] if i not in (46, 47, 48)}


def test_rare_topics_get_a_centre(spark):
    text = "case when id % 10000 = 7 then 'moon star comet' when id % 2 = 0 then 'apple pear plum' else 'steel iron zinc' end"
    rows = spark.range(40_000).selectExpr("id as doc_id", f"{text} as text", "substr(text, 1, 1) as first")
    found = topics.with_topics(rows, topics=3).groupBy("first").agg(F.collect_set("topic").alias("topics")).collect()
    assert sorted(t for r in found for t in r.topics) == [0, 1, 2]


def test_topics_are_learned_in_small_parts(spark, monkeypatch):
    """Many rows in one file still reach the learner as many parts."""
    parts, fit = [], topics.KMeans.fit
    monkeypatch.setattr(topics, "PART_BYTES", 1 << 16)
    monkeypatch.setattr(topics.KMeans, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id as doc_id", "concat_ws(' ', id, id * 7, id * 31, id * 101) as text")
    assert topics.with_topics(rows, topics=2).count() == 20_000
    assert parts[0] > 1


def test_hashed_words_equal_spark(spark):
    """Word counts made in bulk are those of Spark's own feature, also where texts meet without white space."""
    texts = [*corpus()[0].values(), "abc", "def", "\ta\x0bbc  d\u00e9\f\r", "abcd abcde abcdefgh \u20ac"]
    rows = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=topics.FEATURES).transform(rows.select("id", words.alias("words")))
    found = topics.hashed_words(pa.array(texts)).to_pylist()
    for r in counted.collect():
        vector = found[r.id]["word_counts"]
        assert found[r.id]["n_words"] == len(r.words)
        assert (vector["indices"], vector["values"]) == (r.counts.indices.tolist(), r.counts.values.tolist())


@pytest.mark.parametrize("first", [False, True])
def test_words_of_letters_skip_the_slow_way(monkeypatch, first):
    """Unless the tokenizer marks where words begin, only words with other characters need all its steps."""
    tokenizers = pytest.importorskip("tokenizers")
    split = tokenizers.pre_tokenizers.WhitespaceSplit()
    marked = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=first, use_regex=False)
    letters = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    model = tokenizers.Tokenizer(tokenizers.models.BPE(vocab={c: i for i, c in enumerate([*letters, "ab"])}, merges=[("a", "b")]))
    model.normalizer = tokenizers.normalizers.Lowercase()
    model.pre_tokenizer = tokenizers.pre_tokenizers.Sequence([split, marked])
    texts, slow, encoded = ["abba \u00c9t\u00e9 ab7", "ABBA ab\u65e5", ""], [], token_files.WordEncoder._encoded
    monkeypatch.setattr(token_files.WordEncoder, "_encoded", lambda self, words: slow.extend(words) or encoded(self, words))
    ids = [i.tolist() for i, _ in token_files.WordEncoder(model.to_str()).encode(pa.array(texts), 999)]
    assert sum(ids, []) == [i for t in texts for i in [*model.encode(t).ids, 999]]
    assert {"ab7", "ab\u65e5"} <= set(slow) and ("abba" in slow) == first


def shares(spark, targets: dict[str, dict[str, float]]) -> dict:
    return {name: spark.createDataFrame([*values.items()], "value string, share double") for name, values in targets.items()}


def test_raking_equals_a_plain_version(spark):
    tokens = np.random.default_rng(1).integers(1, 900, (7, 3, 4))
    targets = [np.arange(1.0, n + 1) for n in tokens.shape]
    rows = spark.createDataFrame([(*map(str, i), int(tokens[i])) for i in np.ndindex(tokens.shape)], "a string, b string, c string, tokens long")
    wanted = shares(spark, {n: {str(i): x for i, x in enumerate(t.tolist())} for n, t in zip("abc", targets)})
    found = {tuple(map(int, r[:3])): r.weight for r in mixing.rake(rows, wanted, tolerance=1e-9).collect()}
    expected = brute.raked(tokens, targets)
    assert all(abs(found[i] - expected[i]) < 1e-7 for i in np.ndindex(tokens.shape))


def test_each_of_many_sources_meets_its_target(spark):
    rows = spark.range(100_000).selectExpr("id as doc_id", "cast(id % 5000 as string) as source", "if(id % 7 < 5, 'x', null) as lang", "1 + id % 5000 as size")
    targets = {"source": mixing.tempered_shares(rows, "source", F.col("size"), 0.5)} | shares(spark, {"lang": {"x": 0.5, "other": 0.5}})
    mixed = mixing.mix_to_targets(rows, targets, F.col("size"), keep=["source", "lang"])
    drawn = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect()}
    wanted = {str(i): (20 * (1 + i)) ** 0.5 for i in range(5000)}
    factor = sum(drawn.values()) / sum(wanted.values())
    assert len(drawn) == 5000 and all(abs(drawn[s] / (wanted[s] * factor) - 1) < 0.01 for s in wanted)


def test_mixture_meets_its_targets(spark, none):
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 8, 'big', 'small') as source", "if(id % 3 = 0, null, 'x') as lang")
    targets = shares(spark, {"source": {"big": 0.5, "small": 0.5}, "lang": {"x": 0.5, "other": 0.5}})
    mixed = mixing.mix_to_targets(rows, targets, F.lit(3), keep=["source", "lang"]).where("selected")
    total = mixed.count()
    assert abs(mixed.where("source = 'big'").count() / total - 0.5) < 0.03
    assert abs(mixed.where("lang is null").count() / total - 0.5) < 0.03
    assert mixing.mix_to_targets(none, targets, F.lit(3)).count() == 0


def test_mixture_weighs_texts_by_tokens(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    letters = {c: i for i, c in enumerate("abc日本語")}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocab=letters, merges=[]))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / jobs.TOKENIZER))
    rows = [(1, "日本語" * 100, "s", "ja"), (2, "ab c", "s", "en"), (3, None, "s", "en"), (4, " \n", "s", None)]
    mixed = jobs.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), str(tmp_path))
    assert {r.doc_id: r.tokens for r in mixed.collect()} == {1: 301, 2: 4, 3: 0, 4: 0}


def test_rare_sources_do_not_shrink_the_mixture(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "case when id < 2 then 'rare' when id % 3 = 0 then 'small' else 'big' end as source")
    targets = {"source": mixing.tempered_shares(rows, "source", F.lit(3), 0.5)}
    mixed = mixing.mix_to_targets(rows, targets, F.lit(3), keep=["source"], budget=0.6)
    drawn = {r.source: (r.n, r.p) for r in mixed.where("selected").groupBy("source").agg(F.count("*").alias("n"), F.max("probability").alias("p")).collect()}
    assert drawn["rare"] == (2, 1.0)
    assert abs(sum(n for n, _ in drawn.values()) / 20_000 - 0.6) < 0.02
    assert abs(drawn["big"][0] / drawn["small"][0] - 2**0.5) < 0.1
    cells = spark.createDataFrame([(1, 50.0), (9, 18.0), (90, 90.0)], "tokens long, weight double")
    assert sorted(r.probability for r in mixing.fill_budget(cells, 55.0).collect()) == [0.5, 1.0, 1.0]
    assert {r.probability for r in mixing.fill_budget(cells, 101.0).collect()} == {1.0}


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names the folder of tokenizer files")
def test_pipeline_stages(spark, docs):
    folder = run_dir(spark, "pipeline_test")
    texts, items = corpus()
    docs.withColumn("lang", F.lit("aa")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*items.items()], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        left = staging.staged(stage(spark, left, folder), "stage")
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
        assert left.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert set(texts) - kept[0] == {46, 47, 48}
    assert not {40, 41} & kept[1] and 3 in kept[1]
    assert not {43, 44, 45} & kept[2] and 10 in kept[2]
    assert kept[4] == kept[3] <= kept[2]
