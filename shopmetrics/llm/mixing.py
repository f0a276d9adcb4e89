"""Samples documents so that their tokens follow target shares.

Targets are given per attribute, such as source, language and topic, not per
combination. Iterative proportional fitting scales the corpus's token counts to
one attribute's targets after another until all hold at once, which keeps the
dependence between the attributes that the corpus has. Each document is then
drawn with the probability that its combination's weight and the budget of
tokens ask for.

Counts and targets are tables with a row for each value, so an attribute may
have many values, such as one for each web site.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged

OTHER = "other"
BROADCAST_ROWS = 200_000  # of a few short texts and a number each


def _value(attribute: str) -> Column:
    return F.coalesce(F.col(attribute).cast("string"), F.lit(OTHER))


def tempered_shares(docs: DataFrame, attribute: str, tokens: Column, exponent: float) -> DataFrame:
    """value and share: targets between the corpus's own shares of tokens and equal ones.

    A value with n tokens gets n ** exponent, in proportion to all others: 1
    keeps the corpus, 0 treats all values alike. NULL counts as ``other``.
    """
    sizes = docs.groupBy(_value(attribute).alias("value")).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    return sizes.select("value", F.pow("tokens", F.lit(exponent)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-9, most_rounds: int = 1000) -> DataFrame:
    """``cells`` (a column for each attribute, tokens) with ``weight``, whose sums follow ``targets``.

    Every attribute's sums are in proportion to the shares of its values, within
    ``tolerance`` of the total. Values without tokens can't be filled; their
    share goes to the rest in proportion. Cells of values without a share are
    left out. If the missing cells let no weights meet all targets, the result
    is the last round's, which meets those of the last attribute. The scaling
    runs on the driver over one number for each combination that occurs.
    """
    for name, shares in targets.items():
        cells = cells.join(shares.where("share > 0").select(F.col("value").alias(name), F.col("share").alias(f"{name} share")), name)
    table = cells.where("tokens > 0").toArrow()
    axes = []
    for name in targets:
        place = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        share = np.zeros(place.max(initial=-1) + 1)
        share[place] = table[f"{name} share"].to_numpy()
        axes.append((place, share / max(share.sum(), 1e-300)))
    weight = table["tokens"].to_numpy().astype(float)
    for _ in range(most_rounds):
        worst = 0.0
        for place, share in axes:
            sums = np.bincount(place, weight, len(share))
            worst = max(worst, float(np.abs(sums - share).max(initial=0)))
            weight = weight * (share / sums)[place]
        if worst < tolerance:
            break
    raked = table.select([*targets, "tokens"]).append_column("weight", pa.array(weight))
    return cells.sparkSession.createDataFrame(raked)


def fill_budget(cells: DataFrame, budget: float | None) -> DataFrame:
    """``cells`` with ``probability``, in proportion to weight / tokens, that draws ``budget`` of all tokens in expectation.

    Whatever would exceed probability 1 is taken whole, and the others share the
    rest of the budget. A budget beyond all tokens takes them all. Without a
    budget, the cell with the largest weight for its tokens is taken whole, and
    all others in proportion.
    """
    rate = F.col("weight") / F.col("tokens")
    largest = cells.agg(F.max(rate)).first()[0] or 1.0
    if budget is None:
        return cells.withColumn("probability", rate / largest)
    scale = 0.0
    while True:  # each turn takes more cells whole, or ends
        whole = rate * scale >= 1
        taken, left = cells.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        if not left:
            return cells.withColumn("probability", F.lit(1.0))
        wider = (budget - float(taken or 0)) / left
        if wider <= scale * (1 + 1e-12):
            return cells.withColumn("probability", F.least(rate * scale, F.lit(1.0)))
        scale = wider


def mix_to_targets(docs: DataFrame, targets: Mapping[str, DataFrame], tokens: Column, keep: Sequence[str] = (), seed: int = 0, budget: float | None = None) -> DataFrame:
    """Decide for each row of ``docs`` whether it belongs to the mixture.

    ``targets`` maps each attribute column to a table of value and share, the
    part of all tokens that documents with this value should have, in proportion
    to the other values. NULL has the value ``other``. Values without a share get
    nothing. ``tokens`` gives a document's size. Returns doc_id, the columns
    ``keep``, tokens, probability and selected for each input row.

    ``budget`` is the share of all tokens to draw (:func:`fill_budget`).
    Combinations too rare for their part of it are taken whole, and the others
    fill the budget in proportion. Without a budget, the sample is the largest
    that meets all targets. No document is repeated. The draw is a hash of doc_id
    and ``seed``: the same document is always drawn alike, and copies of a row
    together. A row without doc_id is drawn like any other. Texts without tokens
    are never selected.
    """
    cells = [f"cell{i}" for i in range(len(targets))]
    sized = docs.select("doc_id", *keep, F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"), *[_value(a).alias(c) for a, c in zip(targets, cells)])
    table = staged(sized.groupBy(*cells).agg(F.sum("tokens").alias("tokens")), "mixture_tokens")
    total = table.agg(F.sum("tokens")).first()[0] or 0
    raked = rake(table, dict(zip(cells, targets.values())))
    rates = staged(fill_budget(raked, None if budget is None else budget * total).select(*cells, "probability"), "mixture_rates")
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_ROWS else rates
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return sized.join(rates, cells, "left").select("doc_id", *keep, "tokens", probability.alias("probability"), (draw < probability).alias("selected"))
