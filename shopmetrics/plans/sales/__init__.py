"""Analyses that bring sessions, events and orders together.

One table of facts per session, revenue credited to earlier visits, products
seen together, the referral program's cost, and sales on which the store's
tables disagree. Repeated rows change nothing: each large table is reduced to
one row per key, with partial results before the shuffle, and then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.stages import FOUR_STAGES

RELATED = 10


def related_products(events: DataFrame, most: int = RELATED) -> DataFrame:
    """The ``most`` products most often viewed in the same sessions as each product.

    Ties go to the smaller product id. Each pair is counted once, from its
    smaller product, and partly summed before any shuffle; a session adds at
    most one pair for any two products of the catalogue.
    """
    viewed = (
        events.filter((F.col("event_type") == "view_product") & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
        .select("session_id", "product_id")
        .distinct()
    )
    other = viewed.select("session_id", F.col("product_id").alias("related_product_id"))
    pairs = (
        viewed.join(other, "session_id")
        .filter("product_id < related_product_id")
        .groupBy("product_id", "related_product_id")
        .agg(F.count("*").alias("shared_sessions"))
    )
    ways = F.array(
        F.struct(F.col("product_id").alias("product_id"), F.col("related_product_id").alias("related_product_id")),
        F.struct(F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id")),
    )
    both = pairs.select("shared_sessions", F.inline(ways))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_sessions"), "related_product_id")
    top = both.withColumn("related_rank", F.row_number().over(order)).filter(F.col("related_rank") <= most)
    sessions = viewed.groupBy("product_id").agg(F.count("*").alias("sessions"))
    return top.join(sessions, "product_id").select(
        "product_id",
        "related_rank",
        "related_product_id",
        "shared_sessions",
        (F.col("shared_sessions") / F.col("sessions")).alias("share"),
    )


def touch_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Order revenue credited to the sources of the buyer's visits up to the order.

    The first visit, the last one, or all in equal shares get the credit.
    Visits and orders of a user are put on one time line. Going forward, an
    order sees its visits' number, first and last; going back, a visit sees
    the shares of all orders after it. So visits are never paired with orders,
    and all passes use the same shuffle.
    """
    visits = (
        sessions.filter(F.col("user_id").isNotNull())
        .select("user_id", F.col("session_start").alias("at"), F.col("session_id").alias("visit"), "traffic_source")
        .distinct()
    )
    bought = (
        orders.filter(F.col("user_id").isNotNull() & F.col("revenue").isNotNull())
        .select("user_id", F.col("order_timestamp").alias("at"), F.col("order_id").alias("bought"), "revenue")
        .distinct()
    )
    line = visits.unionByName(bought, allowMissingColumns=True)
    is_visit = F.col("visit").isNotNull()
    source = F.when(is_visit, F.struct("traffic_source"))
    # At the same moment a visit comes before an order.
    past = Window.partitionBy("user_id").orderBy("at", F.col("visit").asc_nulls_last(), "bought").rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy("user_id").orderBy(F.desc("at"), F.col("visit").desc_nulls_first(), F.desc("bought")).rowsBetween(Window.unboundedPreceding, 0)
    of_source = Window.partitionBy("user_id", "traffic_source", is_visit).orderBy("at", "visit")
    seen = line.select(
        "*",
        F.count("visit").over(past).alias("touches"),
        F.first(source, ignorenulls=True).over(past).alias("first_touch"),
        F.last(source, ignorenulls=True).over(past).alias("last_touch"),
    ).filter("touches > 0")
    credited = seen.select(
        "*",
        F.count("bought").over(future).alias("later_orders"),
        F.sum(F.col("revenue").cast("double") / F.col("touches")).over(future).alias("later_shares"),
        F.row_number().over(of_source).alias("visit_no"),
    )
    nothing = F.lit(0).cast("decimal(10,2)")

    def credit(source, orders=F.lit(0), first=nothing, last=nothing, linear=F.lit(0.0)):
        return F.struct(
            source.alias("traffic_source"),
            orders.cast("long").alias("orders"),
            first.alias("first"),
            last.alias("last"),
            linear.alias("linear"),
        )

    reached = F.when(F.col("visit_no") == 1, F.col("later_orders")).otherwise(0)
    credits = F.when(
        is_visit, F.array(credit(F.col("traffic_source"), orders=reached, linear=F.coalesce("later_shares", F.lit(0.0))))
    ).otherwise(
        F.array(
            credit(F.col("first_touch.traffic_source"), first=F.col("revenue")),
            credit(F.col("last_touch.traffic_source"), last=F.col("revenue")),
        )
    )
    return (
        credited.select(F.inline(credits))
        .groupBy("traffic_source")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("first").cast("decimal(20,2)").alias("first_touch_revenue"),
            F.sum("last").cast("decimal(20,2)").alias("last_touch_revenue"),
            F.sum("linear").alias("linear_revenue"),
        )
        .filter("orders > 0")
    )


def session_facts(sessions: DataFrame, users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: its visitor's channel, stages reached, orders and revenue.

    A user recorded with several channels has none here. Events and orders
    belong to the session that they name, whatever their user.
    """
    kind = F.col("event_type")
    names = dict(zip(("viewed", "added", "ffl_submitted", "purchased"), FOUR_STAGES.values(), strict=True))
    stages = (
        events.filter(F.col("session_id").isNotNull() & kind.isin(*names.values()))
        .groupBy("session_id")
        .agg(*[F.bool_or(kind == stage).alias(name) for name, stage in names.items()])
    )
    bought = (
        orders.filter(F.col("session_id").isNotNull())
        .select("order_id", "session_id", "revenue")
        .distinct()
        .groupBy("session_id")
        .agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    channel = F.col("acquisition_channel")
    channels = users.groupBy("user_id").agg(F.when(F.min(channel) == F.max(channel), F.min(channel)).alias("acquisition_channel"))
    visits = sessions.select("session_id", "user_id", "session_start", "traffic_source", "device_type").distinct()
    joined = visits.join(stages, "session_id", "left").join(bought, "session_id", "left").join(channels, "user_id", "left")
    return joined.select(
        "session_id",
        "user_id",
        "session_start",
        "traffic_source",
        "device_type",
        "acquisition_channel",
        *[F.coalesce(name, F.lit(False)).alias(name) for name in names],
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def reconcile_sales(events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales on which purchase events, orders and order lines disagree.

    Returns issue, the id of the session or order, and, where an order's
    revenue differs from its lines' total, by how much.
    """
    purchases = events.filter((F.col("event_type") == "purchase") & F.col("session_id").isNotNull()).select("session_id").distinct()
    placed = orders.select("order_id", "session_id", "revenue").distinct()
    totals = (
        lines.select("order_line_id", "order_id", "line_amount")
        .distinct()
        .groupBy(F.col("order_id").alias("billed_id"))
        .agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(20,2)").alias("total"))
    )
    unknown = F.lit(None).cast("decimal(20,2)").alias("difference")
    without_order = purchases.join(placed, "session_id", "left_anti").select(
        F.lit("purchase_without_order").alias("issue"), F.col("session_id").alias("id"), unknown
    )
    without_purchase = placed.join(purchases, "session_id", "left_anti").select(
        F.lit("order_without_purchase").alias("issue"), F.col("order_id").alias("id"), unknown
    )
    difference = (F.col("revenue") - F.col("total")).cast("decimal(20,2)")
    issue = (
        F.when(F.col("billed_id").isNull(), "order_without_lines")
        .when(F.col("order_id").isNull(), "lines_without_order")
        .when(difference != 0, "total_differs")
    )
    billing = placed.join(totals, F.col("order_id") == F.col("billed_id"), "full").select(
        issue.alias("issue"), F.coalesce("order_id", "billed_id").alias("id"), difference.alias("difference")
    )
    return without_order.unionByName(without_purchase).unionByName(billing.filter("issue is not null"))


def referral_program(users: DataFrame, rewards: DataFrame, orders: DataFrame, channel: str = "referral") -> DataFrame:
    """Rewards paid for each signup month's referred users against their revenue.

    Rewards and orders are summed per user first, so each meets a user once.
    """
    referred = (
        users.filter((F.col("acquisition_channel") == channel) & F.col("signup_date").isNotNull())
        .select("user_id", F.trunc("signup_date", "month").alias("signup_month"))
        .distinct()
    )
    paid = (
        rewards.select("reward_id", F.col("referred_user_id").alias("user_id"), "amount")
        .distinct()
        .groupBy("user_id")
        .agg(F.sum("amount").alias("reward"), F.lit(1).alias("rewarded"))
    )
    spent = orders.select("order_id", "user_id", "revenue").distinct().groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    cost = F.coalesce(F.sum("reward"), F.lit(0)).cast("decimal(20,2)")
    months = (
        referred.join(paid, "user_id", "left")
        .join(spent, "user_id", "left")
        .groupBy("signup_month")
        .agg(
            F.count("user_id").alias("users"),
            F.count("rewarded").alias("rewarded_users"),
            cost.alias("reward_cost"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )
    return months.select(
        "signup_month",
        "users",
        "rewarded_users",
        "reward_cost",
        (F.col("reward_cost").cast("double") / F.col("users")).alias("cac"),
        "total_revenue",
        (F.col("total_revenue") - F.col("reward_cost")).cast("decimal(20,2)").alias("profit"),
    )
