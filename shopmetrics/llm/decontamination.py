"""Finds benchmark passages in training documents by winnowing.

Every run of ``WINDOW`` words has ``WINDOW - GRAM + 1`` word grams. The gram
with the least hash stands for the run. Equal runs have equal least grams, and
neighbouring runs mostly share theirs, so a text is looked up by few hashes.
Where one is found, the hit is extended to the runs that it stands for, and
these are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged
from shopmetrics.llm.text import ascii_lower

WINDOW = 13
GRAM = 6
STARTS = 8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _least_gram(words: list[Column]) -> Column:
    """The least hash of the grams of a run, given its words' hashes."""
    return F.least(*[F.xxhash64(*words[i : i + GRAM]) for i in range(WINDOW - GRAM + 1)])


def _word(words: str, place: int) -> Column:
    return F.xxhash64(F.get(words, F.lit(place)))


def benchmark_runs(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to look for in documents, and where it comes from.

    The first table has a row for each different run of an item's words: its
    text ``run``, its number of words ``length`` and the hash ``gram`` that
    finds it. Items of fewer words than a run are one short run, found by their
    first word. The second table has run and item_id. Items without words or
    without an id have no runs.
    """
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, WINDOW))).alias("words"))
    sources = runs.select(F.array_join("words", " ").alias("run"), "item_id").distinct()
    whole = F.size("words") == WINDOW
    gram = F.when(whole, _least_gram([_word("words", i) for i in range(WINDOW)])).otherwise(_word("words", 0))
    return runs.select("words").distinct().select(F.array_join("words", " ").alias("run"), F.size("words").alias("length"), gram.alias("gram")), sources


def _parts(docs: DataFrame) -> DataFrame:
    """Cut texts into a row for every ``STARTS`` places, with the hashes of the runs that start there.

    Returns doc_id, ``first`` (the part's place in the text), ``words`` (as many
    as a run from its last place needs), their hashes ``word0``, ``word1`` and so
    on, and ``gram0`` and so on, NULL where the text is too short for a run.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    firsts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(STARTS))
    parts = texts.select("doc_id", F.posexplode(F.transform(firsts, lambda i: F.slice("all", i + 1, STARTS + WINDOW - 1))).alias("part", "words"))
    names = [f"word{i}" for i in range(STARTS + WINDOW - 1)]
    hashed = parts.select("doc_id", (F.col("part") * STARTS).alias("first"), "words", *[_word("words", i).alias(n) for i, n in enumerate(names)])
    grams = [f"hash{i}" for i in range(len(names) - GRAM + 1)]
    hashed = hashed.select("*", *[F.xxhash64(*names[i : i + GRAM]).alias(g) for i, g in enumerate(grams)])
    least = [F.least(*grams[i : i + WINDOW - GRAM + 1]) for i in range(STARTS)]
    found = [F.when(F.size("words") >= i + WINDOW, x).alias(f"gram{i}") for i, x in enumerate(least)]
    return hashed.select("doc_id", "first", "words", *names[:STARTS], *found)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, text) stands in ``benchmark`` (item_id, text).

    Returns for each input row doc_id, n_words, n_hit (words inside any run of
    13 words that an item has too; a shorter item counts as a whole), item_ids
    (the items with such runs, sorted as strings) and contaminated (hit words
    are at least ``least_share`` of all). A doc_id names one document. A NULL
    text has no words; a row without doc_id is not searched.
    """
    runs, sources = benchmark_runs(benchmark)
    runs = staged(runs, "benchmark_runs")
    number, lengths = runs.agg(F.count("*"), F.collect_set("length")).first()  # at most WINDOW lengths
    short = [n for n in lengths if n < WINDOW]
    known = F.broadcast(runs) if number <= BROADCAST_ROWS else runs

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    looked_up = [f"{kind}{i}" for kind in ["gram", *["word"] * bool(short)] for i in range(STARTS)]
    grams = _parts(texts).select("doc_id", F.explode(F.array_distinct(F.array(*looked_up))).alias("gram"))
    candidates = staged(grams.join(known, "gram", "left_semi").select("doc_id").distinct(), "benchmark_candidates")

    places = [F.struct(F.lit(i).alias("at"), F.lit(WINDOW).alias("size"), F.col(f"gram{i}").alias("gram")) for i in range(STARTS)]
    places += [F.struct(F.lit(i).alias("at"), F.lit(n).alias("size"), F.col(f"word{i}").alias("gram")) for n in short for i in range(STARTS)]
    starts = _parts(texts.join(candidates, "doc_id", "left_semi")).select("doc_id", "first", "words", F.inline(F.array(*places)))
    text = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ")
    same = starts.join(known, (starts["gram"] == known["gram"]) & (F.col("size") == F.col("length")) & (text == F.col("run")))
    same = same.select("doc_id", (F.col("first") + F.col("at")).alias("start"), "length", "run")
    hits = same.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "run")).alias("hits"))
    hits = staged(hits, "benchmark_hits")

    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    counts = hits.select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    items = (
        hits.select("doc_id", F.explode(F.array_distinct(F.col("hits.run"))).alias("run"))
        .join(sources, "run")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(counts, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit >= F.lit(least_share).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"),
        )
    )
