"""What visitors do in order: visits up to a sale, and steps up to a purchase."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.neighbours import with_previous

STEPS = ("view_product", "add_to_cart", "ffl_submitted", "purchase")


def visit_transitions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """How visits follow each other, added up by source.

    A path is a user's visits up to one with an order; the next visit starts a
    new path. Returns starts (whether the visit begins a path), before (the
    source of the visit before it in the path), traffic_source, visits, sales
    (those with orders) and revenue of their distinct orders.
    """
    visits = sessions.filter(F.col("user_id").isNotNull()).select("session_id", "user_id", "session_start", "traffic_source").distinct()
    placed = orders.filter(F.col("session_id").isNotNull()).select("order_id", "session_id", "revenue").distinct()
    bought = placed.groupBy("session_id").agg(F.sum("revenue").alias("revenue"), F.lit(True).alias("sale"))
    judged = visits.join(bought, "session_id", "left").withColumn("sale", F.coalesce("sale", F.lit(False)))
    chained = with_previous(judged, "user_id", ["session_start", "session_id"], ["sale", "traffic_source"])
    starts = F.coalesce("previous.sale", F.lit(True))
    return chained.groupBy(starts.alias("starts"), F.when(~starts, F.col("previous.traffic_source")).alias("before"), "traffic_source").agg(
        F.count("*").alias("visits"), F.count_if("sale").alias("sales"), F.sum("revenue").alias("revenue")
    )


def removal_effects(entries: np.ndarray, moves: np.ndarray, sales: np.ndarray) -> np.ndarray:
    """Share of sales lost without each state of a chain of visits; NaN without sales.

    ``entries`` counts the paths that start in each state, ``moves[i, j]`` the
    visits to i followed by one to j, and ``sales`` the visits that end in a
    sale. What is lost with a state are the paths that ever reach it and would
    go on to a sale from there.
    """
    visits = entries + moves.sum(0)
    stays = np.linalg.inv(np.eye(len(visits)) - moves / visits[:, None])  # expected visits to j from i on
    sale_from = stays @ (sales / visits)
    share = entries / entries.sum()
    reached = share @ stays / stays.diagonal()
    with np.errstate(invalid="ignore"):
        return reached * sale_from / (share @ sale_from)


def removal_effect_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue credited to traffic sources by the sales that would be lost without each.

    Visits follow each other as a Markov chain with the observed shares. All
    revenue of the visits' orders is credited, in proportion to the removal
    effects; effects and credits are NULL without sales. A NULL source is one of
    its own. Only the counts between sources reach the driver, which solves one
    linear system: meant for up to a few thousand sources.
    """
    rows = visit_transitions(sessions, orders).collect()  # at most a row for each pair of sources
    sources = sorted({r.traffic_source for r in rows}, key=lambda s: (s is not None, s))
    place = {s: i for i, s in enumerate(sources)}
    entries, sales, moves = np.zeros(len(sources)), np.zeros(len(sources)), np.zeros((len(sources),) * 2)
    for r in rows:
        at = place[r.traffic_source]
        sales[at] += r.sales
        if r.starts:
            entries[at] += r.visits
        else:
            moves[place[r.before], at] += r.visits
    revenue = float(sum(r.revenue or 0 for r in rows))
    found = []
    if sales.any():
        effects = removal_effects(entries, moves, sales)
        found = zip(effects.tolist(), (revenue * effects / effects.sum()).tolist())
    visits = (entries + moves.sum(0)).astype(int).tolist()
    table = [(s, n, *e) for s, n, e in zip(sources, visits, found or [(None, None)] * len(sources))]
    return sessions.sparkSession.createDataFrame(table, "traffic_source string, visits long, removal_effect double, credited_revenue double")


def ordered_funnel(events: DataFrame, products: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions that take one product through all steps in order, within ``minutes``.

    A step counts if the session has an event of it and of every step before for
    the same product, none earlier than the one before, and the last at most
    ``minutes`` after the first, whatever lies between. Only products that need
    a licence have the licence step. Counts distinct sessions by that need; NULL
    holds unknown products too.

    Going through a product's events in time, each keeps the latest possible
    start of a chain that ends in it. Chains are short, so events are compared
    within overlapping periods of twice ``minutes``: each event is in two of
    them, each chain is whole in one, and a very long session is cut up.
    """
    step = F.array_position(F.array(*map(F.lit, STEPS)), F.col("event_type")).cast("int")
    taken = (
        events.filter(F.col("session_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_type").isin(*STEPS))
        .select("session_id", "product_id", step.alias("step"), F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "event_timestamp").alias("at"))
        .distinct()
    )
    limit = minutes * 60_000_000
    period = F.floor(F.col("at") / limit)
    placed = taken.select("*", F.explode(F.array(period - 1, period)).alias("period"))
    so_far = Window.partitionBy("session_id", "product_id", "period").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def started(number: int, start: str):
        return F.max(F.when(F.col("step") == number, F.col(start))).over(so_far)

    chained = placed.withColumn("view", started(1, "at")).withColumn("add", started(2, "view")).withColumn("ffl", started(3, "add"))

    def done(number: int, start: str):
        return F.coalesce(F.bool_or((F.col("step") == number) & (F.col("at") - F.col(start) <= limit)), F.lit(False))

    per_product = chained.groupBy("session_id", "product_id").agg(
        F.bool_or(F.col("step") == 1).alias("viewed"),
        done(2, "view").alias("added"),
        done(3, "add").alias("licensed"),
        done(4, "add").alias("bought"),
        done(4, "ffl").alias("bought_licensed"),
    )
    known = products.select("product_id", "requires_ffl")
    per_session = (
        per_product.filter("viewed")
        .join(known, "product_id", "left")
        .withColumn("bought", F.when(F.col("requires_ffl"), F.col("bought_licensed")).otherwise(F.col("bought")))
        .groupBy("requires_ffl", "session_id")
        .agg(*[F.bool_or(c).alias(c) for c in ("added", "licensed", "bought")])
    )
    counts = per_session.groupBy("requires_ffl").agg(F.count("*").alias("views"), *[F.count_if(c).alias(c) for c in ("added", "licensed", "bought")])
    return counts.select(
        "requires_ffl",
        "views",
        F.col("added").alias("adds"),
        F.when(F.col("requires_ffl"), F.col("licensed")).alias("ffl"),
        F.col("bought").alias("purchases"),
        (F.col("bought") / F.col("views")).alias("completion_rate"),
    )
