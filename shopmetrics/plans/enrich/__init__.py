"""Enrichment and derivation of store rows.

Denormalising the event log, routing purchases to licensed dealers, scoring
sessions with the expected stage rates, turning per-session stage flags into
events, and making orders from purchase events. All rules are column
expressions; rule tables are parameters, compiled into ``CASE`` expressions
rather than joined, so they add no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.flags import is_regulated, is_restricted
from shopmetrics.operators.stages import FOUR_STAGES

# Expected stage rates by product type, each conditional on the stage before:
# view, cart add, purchase. "default" covers every other type, NULL included.
STAGE_RATES: dict[str, tuple[float, float, float]] = {
    "handgun": (0.70, 0.35, 0.25),
    "rifle": (0.65, 0.30, 0.22),
    "ammo": (0.80, 0.50, 0.45),
    "default": (0.85, 0.55, 0.50),
}
# Multipliers of the cart-add and purchase rates in a restricted state.
RESTRICTED_ADD_FACTOR = 0.85
RESTRICTED_PURCHASE_FACTOR = 0.70
# Pass rate of the licensing step for regulated products.
FFL_PASS_RATE = 0.85

# The alternative purchase-only rule: rate by product type, and its
# multiplier in a restricted state.
PURCHASE_RATES: dict[str, float] = {"handgun": 0.30, "rifle": 0.30, "ammo": 0.50, "default": 0.65}
RESTRICTED_PURCHASE_ONLY_FACTOR = 0.75


def by_type(product_type: Column, values: Mapping[str, float]) -> Column:
    """A value per exact product type, the 'default' entry for anything else."""
    expr = None
    for kind, value in values.items():
        if kind == "default":
            continue
        cond = product_type == F.lit(kind)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    default = F.lit(values["default"])
    return default if expr is None else expr.otherwise(default)


def route_orders(df: DataFrame) -> DataFrame:
    """Add order_status and shipped_to_ffl: firearms wait for a dealer, the rest complete."""
    regulated = is_regulated("product_type")
    return df.withColumn(
        "order_status", F.when(regulated, F.lit("pending_ffl")).otherwise(F.lit("completed"))
    ).withColumn("shipped_to_ffl", regulated)


def routed_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct purchase event with its product type and routing."""
    purchases = events.filter(F.col("event_type") == "purchase").select("event_id", "product_id").distinct()
    typed = purchases.join(products.select("product_id", "product_type"), "product_id", "left")
    return route_orders(typed).select("event_id", "product_id", "product_type", "order_status", "shipped_to_ffl")


def enrich_events(events: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct event with its product's type and price and its user's state.

    No event is dropped: unknown users and products give NULLs. A user with
    several distinct states yields one row per state.
    """
    states = users.select("user_id", "state").distinct()
    catalogue = products.select("product_id", "product_type", "price")
    joined = events.distinct().join(catalogue, "product_id", "left").join(states, "user_id", "left")
    return joined.select(
        "event_id",
        "session_id",
        "user_id",
        "event_type",
        "product_id",
        "event_timestamp",
        "ingested_at",
        "product_type",
        "price",
        "state",
        is_regulated("product_type").alias("is_regulated"),
        is_restricted("state").alias("is_restricted"),
    )


def session_products(events: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (session, user, product) triples with product type and restricted flag.

    restricted is true when any row of the user has a restricted state.
    """
    triples = (
        events.filter(
            F.col("session_id").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        )
        .select("session_id", "user_id", "product_id")
        .distinct()
    )
    restricted_users = (
        users.filter(is_restricted("state")).select("user_id").distinct().withColumn("restricted", F.lit(True))
    )
    typed = triples.join(products.select("product_id", "product_type"), "product_id", "left")
    flagged = typed.join(restricted_users, "user_id", "left")
    return flagged.select(
        "session_id",
        "user_id",
        "product_id",
        "product_type",
        F.coalesce(F.col("restricted"), F.lit(False)).alias("restricted"),
    )


def score_stage_rates(
    scored: DataFrame,
    rates: Mapping[str, tuple[float, float, float]] = STAGE_RATES,
    add_factor: float = RESTRICTED_ADD_FACTOR,
    purchase_factor: float = RESTRICTED_PURCHASE_FACTOR,
    ffl_rate: float = FFL_PASS_RATE,
) -> DataFrame:
    """Add view, cart, licensing and purchase rates by product type and state."""
    kind = F.col("product_type")
    restricted = F.col("restricted")
    view = by_type(kind, {k: v[0] for k, v in rates.items()})
    add = by_type(kind, {k: v[1] for k, v in rates.items()})
    buy = by_type(kind, {k: v[2] for k, v in rates.items()})
    return scored.select(
        "*",
        view.alias("view_prob"),
        F.when(restricted, add * F.lit(add_factor)).otherwise(add).alias("add_prob"),
        F.when(is_regulated(kind), F.lit(ffl_rate)).cast("double").alias("ffl_prob"),
        F.when(restricted, buy * F.lit(purchase_factor)).otherwise(buy).alias("purchase_prob"),
    )


def score_purchase_rate(
    scored: DataFrame,
    rates: Mapping[str, float] = PURCHASE_RATES,
    factor: float = RESTRICTED_PURCHASE_ONLY_FACTOR,
) -> DataFrame:
    """Add the purchase-only rate by product type, cut in restricted states."""
    buy = by_type(F.col("product_type"), rates)
    return scored.select(
        "*", F.when(F.col("restricted"), buy * F.lit(factor)).otherwise(buy).alias("purchase_prob")
    )


STAGE_FLAGS = ("view", "add", "ffl", "purchase")


def flags_to_events(flags: DataFrame) -> DataFrame:
    """Funnel events from per-session stage flags, stamped with the session start.

    Input columns: session_id, user_id, product_id, session_start and the
    boolean flags view, add, ffl, purchase. Each true flag at position pos
    (0 to 3) becomes event session_id * 4 + pos of that stage.
    """
    stages = list(FOUR_STAGES.values())
    entries = F.array(
        *[F.struct(F.col(flag).alias("on"), F.lit(stage).alias("stage")) for flag, stage in zip(STAGE_FLAGS, stages)]
    )
    exploded = flags.select(
        "session_id", "user_id", "product_id", "session_start", F.posexplode(entries).alias("pos", "entry")
    ).filter(F.coalesce(F.col("entry.on"), F.lit(False)))
    return exploded.select(
        (F.col("session_id") * 4 + F.col("pos")).cast("bigint").alias("event_id"),
        F.col("entry.stage").alias("event_type"),
        "session_id",
        "user_id",
        "product_id",
        F.col("session_start").alias("event_timestamp"),
    ).select("event_id", "session_id", "user_id", "event_type", "product_id", "event_timestamp")


def orders_from_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """One order per distinct purchase event of a known product, at its list price."""
    purchases = (
        events.filter(F.col("event_type") == "purchase")
        .select("event_id", "user_id", "session_id", "event_timestamp", "product_id")
        .distinct()
    )
    priced = purchases.join(products.select("product_id", "product_type", "price"), "product_id", "inner")
    return route_orders(priced).select(
        F.col("event_id").alias("order_id"),
        "user_id",
        "session_id",
        F.col("event_timestamp").alias("order_timestamp"),
        "order_status",
        "shipped_to_ffl",
        F.col("price").alias("revenue"),
    )


def abandoned_carts(events: DataFrame, sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Products added to a cart but not bought in the same session.

    The user is the session's and the price the catalogue's; either is NULL
    when unknown. Buying another product doesn't take this one off the list.
    """
    kind = F.col("event_type")
    pairs = (
        events.filter(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
        .filter(kind.isin("add_to_cart", "ffl_submitted", "purchase"))
        .groupBy("session_id", "product_id")
        .agg(
            F.min(F.when(kind == "add_to_cart", F.col("event_timestamp"))).alias("added_at"),
            F.bool_or(kind == "ffl_submitted").alias("ffl_submitted"),
            F.bool_or(kind == "purchase").alias("bought"),
        )
        .filter(F.col("added_at").isNotNull() & ~F.col("bought"))
    )
    visitors = sessions.groupBy("session_id").agg(F.min("user_id").alias("user_id"))
    listed = products.select("product_id", "product_type", "price")
    return (
        pairs.join(visitors, "session_id", "left")
        .join(listed, "product_id", "left")
        .select("session_id", "product_id", "user_id", "added_at", "ffl_submitted", "product_type", "price")
    )


def product_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue, cost of goods, gross profit and margin per product type.

    Cost and profit cover only lines whose amount, quantity and unit cost are
    all known. Lines of unknown products share the NULL row.
    """
    rows = lines.select("order_line_id", "order_id", "product_id", "quantity", "line_amount").distinct()
    typed = rows.join(products.select("product_id", "product_type", "cost"), "product_id", "left")
    goods = F.col("quantity") * F.col("cost")
    costed = F.col("line_amount").isNotNull() & goods.isNotNull()
    sums = typed.groupBy("product_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").cast("decimal(20,2)").alias("revenue"),
        F.sum(F.when(costed, F.col("line_amount"))).alias("costed_revenue"),
        F.sum(F.when(costed, goods)).alias("costed_goods"),
    )
    profit = F.col("costed_revenue") - F.col("costed_goods")
    return sums.select(
        "product_type",
        "orders",
        "units",
        "revenue",
        F.col("costed_goods").cast("decimal(38,2)").alias("goods_cost"),
        profit.cast("decimal(38,2)").alias("gross_profit"),
        F.try_divide(profit.cast("double"), F.col("costed_revenue").cast("double")).alias("margin"),
    )


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every status each order has had, from when to when.

    State 1 is the stored status; each different change adds one, by time.
    """
    created = orders.select("order_id", F.lit(0).alias("step"), F.col("order_timestamp").alias("valid_from"), "order_status").distinct()
    changes = updates.select("order_id", F.lit(1).alias("step"), F.col("updated_at").alias("valid_from"), "order_status").distinct()
    known = changes.join(created.select("order_id"), "order_id", "left_semi")
    states = Window.partitionBy("order_id").orderBy("step", "valid_from", "order_status")  # one order's few changes
    until = F.lead("valid_from").over(states)
    return created.unionByName(known).select(
        "order_id",
        F.row_number().over(states).alias("state_no"),
        "order_status",
        "valid_from",
        until.alias("valid_to"),
        F.lead("step").over(states).isNull().alias("is_current"),
    )
