"""Channel economics: acquisition cost, revenue and profit per marketing channel.

Revenue follows the buyer's acquisition channel (from the users table), not
the session's traffic source, and counts every order whatever its status.
Exactly repeated order rows count once; an order counts once per distinct
channel of its buyer. Channel text matches exactly (case and spaces count).

Acquisition cost divides a channel's spend by all of its signed-up users,
buyers or not. Channels missing from either side vanish from the cost table;
a channel without orders has NULL revenue and profit, not a loss.

Plan shape: spend and users are aggregated to one row per channel before they
meet, so the only large inputs (orders, users) are shuffled once each; the
per-channel tables are tiny, so ranking them in one task is safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.formatting import dollars
from shopmetrics.functions.stats import safe_ratio


def spend_without_nan(spend: DataFrame) -> DataFrame:
    """Spend rows with NaN cost turned into NULL; the row count is unchanged."""
    return spend.withColumn("cost", F.nanvl(F.col("cost"), F.lit(None).cast("double")))


def spend_by_channel(spend: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Total spend per channel over distinct ledger rows, NaN and NULL skipped.

    Re-imported days (identical rows) count once. NULL when nothing remains.
    """
    rows = spend_without_nan(spend.distinct())
    return rows.groupBy(F.col("channel").alias("acquisition_channel"), *by).agg(
        F.sum("cost").alias("cost")
    )


def users_per_channel(users: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Distinct users per acquisition channel (NULL is its own channel)."""
    return users.groupBy("acquisition_channel", *by).agg(F.count_distinct("user_id").alias("users"))


def cac_by_channel(users: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend, acquired users and cost per user for channels on both sides."""
    joined = spend_by_channel(spend).join(users_per_channel(users), "acquisition_channel", "inner")
    return joined.select(
        "acquisition_channel", "cost", "users", safe_ratio("cost", "users").alias("cac")
    )


def cac_ranked(cac: DataFrame) -> DataFrame:
    """Add a dense rank of cac and sort by it, cheapest first; NULL cac gets a NULL rank."""
    order = Window.orderBy(F.col("cac").asc_nulls_last())
    rank = F.when(F.col("cac").isNotNull(), F.dense_rank().over(order)).cast("bigint")
    return cac.withColumn("cac_rank", rank).orderBy(F.col("cac_rank").asc_nulls_last(), "acquisition_channel")


def cac_best_worst(cac: DataFrame) -> DataFrame:
    """Cheapest and dearest channel; ties to the first and the last name."""
    known = cac.filter(F.col("cac").isNotNull())
    return known.agg(
        F.min(F.struct("cac", "acquisition_channel")).alias("best"),
        F.max(F.struct("cac", "acquisition_channel")).alias("worst"),
    ).select(
        F.col("best.acquisition_channel").alias("best_channel"),
        F.col("best.cac").alias("best_cac"),
        F.col("worst.acquisition_channel").alias("worst_channel"),
        F.col("worst.cac").alias("worst_cac"),
    )


def with_buyers(orders: DataFrame, users: DataFrame, user_columns: Sequence[str]) -> DataFrame:
    """Orders joined to their buyers' distinct ``user_columns`` values.

    Orders with a NULL or unknown user drop out. Adaptive execution splits the
    join when one buyer's orders are skewed.
    """
    people = users.select("user_id", *user_columns).distinct()
    return orders.join(people, "user_id", "inner")


def buyer_orders(
    orders: DataFrame, users: DataFrame, user_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Each order's ``order_columns`` once, joined to its buyer (:func:`with_buyers`).

    Order rows with the same order_id are copies, so only the columns asked
    for are read and shuffled.
    """
    return with_buyers(orders.select("order_id", "user_id", *order_columns).distinct(), users, user_columns)


def channel_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Order revenue per buyer acquisition channel, paid channel or not."""
    rows = buyer_orders(orders, users, ["acquisition_channel"], ["revenue"])
    return rows.groupBy("acquisition_channel").agg(F.sum("revenue").alias("total_revenue"))


def channel_profit(ranked: DataFrame, revenue: DataFrame) -> DataFrame:
    """Ranked cost table with revenue and revenue minus spend (NULL propagates)."""
    joined = ranked.join(revenue, "acquisition_channel", "left")
    return joined.withColumn("profit", F.col("total_revenue").cast("double") - F.col("cost"))


def channel_economics_report(users: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend, users, cac, its rank, revenue, profit, and the best and worst channel."""
    profit = channel_profit(cac_ranked(cac_by_channel(users, spend)), channel_revenue(users, orders))
    everything = Window.partitionBy()
    known = F.when(F.col("cac").isNotNull(), F.struct("cac", "acquisition_channel"))
    best = F.min(known).over(everything)
    worst = F.max(known).over(everything)
    return profit.select(
        "acquisition_channel",
        "cost",
        "users",
        "cac",
        "cac_rank",
        "total_revenue",
        "profit",
        F.coalesce(best.acquisition_channel == F.col("acquisition_channel"), F.lit(False)).alias("is_best"),
        F.coalesce(worst.acquisition_channel == F.col("acquisition_channel"), F.lit(False)).alias("is_worst"),
    )


def channel_leaders(report: DataFrame) -> DataFrame:
    """Channel with the greatest profit and with the greatest revenue.

    NULL values are skipped; ties go to the alphabetically last channel.
    """

    def leader(metric: str) -> Column:
        candidate = F.when(F.col(metric).isNotNull(), F.struct(metric, "acquisition_channel"))
        return F.max(candidate).acquisition_channel

    return report.agg(
        leader("profit").alias("top_profit_channel"),
        leader("total_revenue").alias("top_revenue_channel"),
    )


def channel_ltv_cac(report: DataFrame) -> DataFrame:
    """Revenue per acquired user and revenue per unit of spend, per paid channel."""
    return report.select(
        "acquisition_channel",
        "users",
        "cac",
        safe_ratio("total_revenue", "users").alias("revenue_per_user"),
        safe_ratio("total_revenue", "cost").alias("revenue_to_cost"),
    )


def cac_by_signup_month(users: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend in a month over the users who signed up that month, per channel."""
    month = F.trunc("signup_date", "month").alias("signup_month")
    joined = users_per_channel(users.filter(F.col("signup_date").isNotNull()), [month]).join(
        spend_by_channel(spend, [F.trunc("spend_date", "month").alias("signup_month")]),
        ["acquisition_channel", "signup_month"],
        "inner",
    )
    return joined.select(
        "acquisition_channel", "signup_month", "users", "cost", safe_ratio("cost", "users").alias("cac")
    )


def revenue_by_traffic_source(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source of the session each order was placed in."""
    sources = sessions.select("session_id", "traffic_source").distinct()
    rows = orders.select("order_id", "session_id", "revenue").distinct().join(sources, "session_id", "inner")
    return rows.groupBy("traffic_source").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("total_revenue")
    )


def channel_revenue_by(users: DataFrame, orders: DataFrame, column: str, by: Column) -> DataFrame:
    """Orders and revenue per buyer channel and ``by``, an expression over the order's ``column``."""
    rows = buyer_orders(orders, users, ["acquisition_channel"], ["revenue", column])
    return rows.groupBy("acquisition_channel", by).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("total_revenue")
    )


def channel_revenue_by_status(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per channel and stored order status."""
    return channel_revenue_by(users, orders, "order_status", F.col("order_status"))


def channel_revenue_daily(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per channel and calendar day of the order."""
    return channel_revenue_by(users, orders, "order_timestamp", F.to_date("order_timestamp").alias("day"))


LOST_STATUSES = ("cancelled", "refunded")


def net_channel_revenue(users: DataFrame, current: DataFrame) -> DataFrame:
    """Gross and net revenue per channel from orders carrying their latest status.

    Net leaves out orders whose status is exactly 'cancelled' or 'refunded';
    NULL and other spellings are kept.
    """
    rows = with_buyers(current, users, ["acquisition_channel"])
    lost = F.coalesce(F.col("order_status").isin(*LOST_STATUSES), F.lit(False))
    return rows.groupBy("acquisition_channel").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum(F.when(~lost, F.col("revenue"))).alias("net_revenue"),
    )


def dealer_transfer_backlog(current: DataFrame, users: DataFrame) -> DataFrame:
    """Orders still waiting for a dealer transfer, per buyer state."""
    waiting = current.filter(F.col("order_status") == "pending_ffl")
    rows = with_buyers(waiting, users, ["state"])
    return rows.groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("total_revenue"),
        F.min("order_timestamp").alias("oldest_order_at"),
    )


def multi_order_sessions(orders: DataFrame) -> DataFrame:
    """Sessions holding more than one distinct order, with their revenue."""
    rows = orders.filter(F.col("session_id").isNotNull()).select("order_id", "session_id", "revenue").distinct()
    per_session = rows.groupBy("session_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("total_revenue")
    )
    return per_session.filter(F.col("orders") > 1)


def approx_users_per_channel(users: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per acquisition channel."""
    return users.groupBy("acquisition_channel").agg(
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("users")
    )


def order_value_quantiles(
    orders: DataFrame, users: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per buyer channel.

    The sketch's rank error is at most 1/accuracy of the channel's orders, and
    it merges map-side, so no channel's orders are ever sorted in one task.
    """
    valued = orders.filter(F.col("revenue").isNotNull())
    rows = buyer_orders(valued, users, ["acquisition_channel"], ["revenue"])
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    per_channel = rows.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("orders"), quantiles.alias("q")
    )
    return per_channel.select(
        "acquisition_channel",
        "orders",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def cohort_revenue(users: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue of each monthly signup cohort against that month's spend, per channel.

    A cohort is the users of one acquisition channel who signed up in one
    calendar month (NULL signup dates skip). revenue is the sum of non-null
    revenue over the distinct orders of the cohort's users, whenever placed;
    cost is the channel's spend in the signup month. Cohorts without spend
    keep a NULL cost. revenue_per_user = revenue / users and revenue_to_cost =
    revenue / cost, NULL on a zero or NULL divisor.
    """
    month = F.trunc("signup_date", "month").alias("signup_month")
    members = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", "acquisition_channel", month
    ).distinct()
    cohorts = (
        members.join(orders.select("order_id", "user_id", "revenue").distinct(), "user_id", "left")
        .groupBy("acquisition_channel", "signup_month")
        .agg(F.count_distinct("user_id").alias("users"), F.sum("revenue").alias("revenue"))
    )
    monthly_spend = spend_by_channel(spend, [F.trunc("spend_date", "month").alias("signup_month")])
    # Spend channels are never NULL, so the NULL-channel cohort keeps a NULL cost.
    with_cost = cohorts.join(monthly_spend, ["acquisition_channel", "signup_month"], "left")
    return with_cost.select(
        "acquisition_channel",
        "signup_month",
        "users",
        "revenue",
        "cost",
        safe_ratio("revenue", "users").alias("revenue_per_user"),
        safe_ratio("revenue", "cost").alias("revenue_to_cost"),
    )


def cohort_retention(users: DataFrame, sessions: DataFrame, weeks: int = 12) -> DataFrame:
    """Share of each monthly signup cohort with a session in each week after signup.

    A cohort is the users of one acquisition channel who signed up in one
    calendar month (NULL signup dates skip). Week k covers days 7k to 7k + 6
    after the user's own signup date. A user counts in a week only if the
    session log, from its first to its last day, covers all of it. Every cohort
    has a row for each week 0 to ``weeks``: observed_users, those of them who
    came, and their share, which is NULL where nobody was observed.

    Each user stays one row, with a column for each week, until the cohorts
    are counted.
    """
    first, last = sessions.agg(F.to_date(F.min("session_start")), F.to_date(F.max("session_start"))).first()
    days = sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(F.to_date("session_start")).alias("days"))
    members = (
        users.filter(F.col("signup_date").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "acquisition_channel", "signup_date")
        .distinct()
        .join(days, "user_id", "left")
    )

    def between(begin: Column, end: Column) -> Callable[[Column], Column]:
        return lambda day: day.between(begin, end)

    of_user, of_cohort, rows = [], [], []
    for week in range(weeks + 1):
        begin, end = F.date_add("signup_date", 7 * week), F.date_add("signup_date", 7 * week + 6)
        covered = F.coalesce((begin >= F.lit(first)) & (end <= F.lit(last)), F.lit(False))
        came = covered & F.exists("days", between(begin, end))
        for name, met in ((f"observed_{week}", covered), (f"active_{week}", came)):
            of_user.append(F.bool_or(met).alias(name))
            of_cohort.append(F.count_if(F.col(name)).alias(name))
        rows.append(
            F.struct(F.lit(week).alias("week"), F.col(f"observed_{week}").alias("observed_users"), F.col(f"active_{week}").alias("active_users"))
        )
    cohorts = (
        members.groupBy("user_id", "acquisition_channel", F.trunc("signup_date", "month").alias("signup_month"))
        .agg(*of_user)
        .groupBy("acquisition_channel", "signup_month")
        .agg(F.count("*").alias("cohort_users"), *of_cohort)
    )
    return cohorts.select("acquisition_channel", "signup_month", "cohort_users", F.inline(F.array(*rows))).select(
        "acquisition_channel",
        "signup_month",
        "week",
        "cohort_users",
        "observed_users",
        "active_users",
        safe_ratio("active_users", "observed_users").alias("retention"),
    )


def cac_ranking_display(report: DataFrame) -> DataFrame:
    """The channel report's costs as printed for readers, cheapest channel first."""
    order = Window.orderBy(F.col("cac").asc_nulls_last(), "acquisition_channel")  # one row for each channel
    return report.select(
        F.row_number().over(order).alias("position"),
        "acquisition_channel",
        dollars("cac").alias("cac_text"),
        "is_best",
        "is_worst",
    ).orderBy("position")


def payback_days(users: DataFrame, orders: DataFrame, spend: DataFrame, rewards: DataFrame) -> DataFrame:
    """Days until a monthly signup cohort's revenue exceeds what its channel cost that month.

    Rewards paid for referrals are the cost of channel 'referral'. Only cohorts
    whose channel and month have spend rows appear. Days count from the first of
    the month; earlier orders count on it. NULL while the cost isn't recovered.
    """
    month = F.trunc("signup_date", "month").alias("signup_month")
    members = users.select("user_id", "acquisition_channel", month).dropna().distinct()
    paid = rewards.select("reward_id", F.to_date("granted_at").alias("spend_date"), F.lit("referral").alias("channel"), F.col("amount").cast("double").alias("cost"))
    ledger = spend.select("spend_date", "channel", "cost").distinct().unionByName(paid.distinct().drop("reward_id"))
    costs = (
        spend_without_nan(ledger)
        .groupBy(F.col("channel").alias("acquisition_channel"), F.trunc("spend_date", "month").alias("signup_month"))
        .agg(F.sum("cost").alias("cost"))
    )
    cohort = ["acquisition_channel", "signup_month"]
    placed = orders.select("order_id", "user_id", "revenue", F.to_date("order_timestamp").alias("day")).distinct()
    daily = (
        members.join(placed, "user_id", "left")
        .groupBy(*cohort, F.greatest("day", "signup_month").alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    so_far = Window.partitionBy(*cohort).orderBy("day")  # a row for each day
    running = daily.join(costs, cohort).withColumn("total", F.sum("revenue").over(so_far))
    recovered = F.when(F.col("total").cast("double") > F.col("cost"), F.datediff("day", "signup_month"))
    return running.groupBy(*cohort).agg(
        F.first("cost").alias("cost"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.min(recovered).cast("bigint").alias("payback_days"),
    )
