"""What the users of two experiment arms do after they were assigned.

Users are what an experiment randomises, so each counts once here: by the day
of the first order, by the time until then, or by revenue. A user belongs to
the arm they were assigned to and starts on the earliest assignment date there;
users assigned to both arms are left out. Orders belong to the user of their
session. They are reduced to one row per user and day before they meet the
assignments, so a very active user is a few rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.stats import is_significant, log_factorial, two_sided_p_value
from shopmetrics.plans.experiments import CONTROL, DEFAULT_EXPERIMENT, TREATMENT

ALPHA = 0.05


def arm_users(assignments: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """user_id, variant and start of every user in exactly one of the two arms; start is NULL without a date."""
    held = assignments.filter(
        F.col("user_id").isNotNull() & (F.col("experiment_name") == experiment) & F.col("variant").isin(CONTROL, TREATMENT)
    )
    arms = held.groupBy("user_id").agg(
        F.min("variant").alias("variant"), F.max("variant").alias("other"), F.min("assignment_date").alias("start")
    )
    return arms.filter(F.col("variant") == F.col("other")).select("user_id", "variant", "start")


def user_order_days(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """user_id, day and revenue: the distinct orders of each user per day, by the user of their session."""
    placed = orders.filter(F.col("session_id").isNotNull()).select("order_id", "session_id", "order_timestamp", "revenue").distinct()
    per_session = placed.groupBy("session_id", F.to_date("order_timestamp").alias("day")).agg(F.sum("revenue").alias("revenue"))
    owners = sessions.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    return per_session.join(owners, "session_id").groupBy("user_id", "day").agg(F.sum("revenue").alias("revenue"))


def _first_orders(users: DataFrame, order_days: DataFrame) -> DataFrame:
    """``users`` with first_order, the first day with an order on or after their start, else NULL."""
    later = users.join(order_days.select("user_id", "day"), "user_id").filter(F.col("day") >= F.col("start"))
    return users.join(later.groupBy("user_id").agg(F.min("day").alias("first_order")), "user_id", "left")


def _in_arm(variant: str, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(F.col("variant") == variant, value)), F.lit(0)).cast("bigint")


def running_verdict(converted: DataFrame, by: tuple[str, ...] = (), alpha: float = ALPHA) -> DataFrame:
    """Compare two evenly split arms after every day without raising false alarms.

    ``converted`` (``by``..., variant, day) has a row per converted user. Without
    an effect, each conversion falls into either arm like a fair coin. The
    evidence against that after N conversions, C and T of them in control and
    treatment, is their probability when every coin is as likely as any other,
    over that of the fair one: 2^N C! T! / (N + 1)!. It averages 1 for a fair coin
    at any time, so the chance that it ever reaches 1 / alpha is at most alpha
    (Ville's inequality). ``p_value`` is 1 over the largest evidence so far, so a
    significant verdict stays. Returns a row per calendar day from the first to
    the last conversion of each group in ``by``; rows without a day are ignored.
    """
    days = (
        converted.filter(F.col("day").isNotNull())
        .groupBy(*by, "day")
        .agg(_in_arm(CONTROL, F.lit(1)).alias("new_control"), _in_arm(TREATMENT, F.lit(1)).alias("new_treatment"))
    )
    in_order = Window.partitionBy(*by).orderBy("day")  # a row for each day
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.select(
        *by,
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day")).alias("until"),
        F.sum("new_control").over(so_far).alias("control_converted"),
        F.sum("new_treatment").over(so_far).alias("treatment_converted"),
    )
    c, t = F.col("control_converted"), F.col("treatment_converted")
    log_evidence = (c + t) * math.log(2) + log_factorial(c) + log_factorial(t) - log_factorial(c + t + 1)
    judged = counted.withColumn("evidence", F.exp(log_evidence))
    judged = judged.withColumn("p_value", F.least(F.lit(1.0), 1 / F.max("evidence").over(so_far)))
    every_day = F.explode(F.sequence("day", "until", F.expr("interval 1 day"))).alias("day")
    return judged.select(*by, every_day, "control_converted", "treatment_converted", "evidence", "p_value").withColumn(
        "significant", is_significant("p_value", alpha)
    )


def daily_verdict(assignments: DataFrame, sessions: DataFrame, orders: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """:func:`running_verdict` for one experiment; users convert on the day of their first order since their start."""
    users = arm_users(assignments, experiment).filter(F.col("start").isNotNull())
    return running_verdict(_first_orders(users, user_order_days(sessions, orders)).select("variant", F.col("first_order").alias("day")))


def waiting_times(users: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of two arms and the log-rank test between them.

    ``users`` (variant, days, ordered) tells for each user after how many days
    they ordered, or until when they were watched without an order. Returns for
    each arm and each day with orders: at_risk, the users not gone before;
    ordered; waiting_share, the estimated share still without an order after
    that day; and the two-sided p_value of the difference between the arms, the
    same in all rows and NULL when the test's variance is 0.
    """
    leaves = [
        _in_arm(v, value).alias(f"{v}_{name}") for v in (CONTROL, TREATMENT) for name, value in (("left", F.lit(1)), ("ordered", F.col("ordered").cast("int")))
    ]
    days = users.groupBy("days").agg(*leaves)
    from_here = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each number of days
    risks = days.select("*", *[F.sum(f"{v}_left").over(from_here).alias(f"{v}_at_risk") for v in (CONTROL, TREATMENT)])

    n1, n = F.col(f"{TREATMENT}_at_risk").cast("double"), (F.col(f"{TREATMENT}_at_risk") + F.col(f"{CONTROL}_at_risk")).cast("double")
    d = F.col(f"{TREATMENT}_ordered") + F.col(f"{CONTROL}_ordered")
    whole = Window.partitionBy()
    surplus = F.sum(F.col(f"{TREATMENT}_ordered") - d * n1 / n).over(whole)
    variance = F.sum(F.when(n > 1, d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1)).otherwise(0.0)).over(whole)
    tested = risks.withColumn("p_value", two_sided_p_value(F.when(variance > 0, surplus / F.sqrt(variance))))

    def arm(variant: str) -> Column:
        return F.struct(F.lit(variant).alias("variant"), "days", F.col(f"{variant}_at_risk").alias("at_risk"), F.col(f"{variant}_ordered").alias("ordered"), "p_value")

    rows = tested.select(F.inline(F.array(arm(CONTROL), arm(TREATMENT)))).filter("ordered > 0")
    until = Window.partitionBy("variant").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("waiting_share", F.product(1 - F.col("ordered") / F.col("at_risk")).over(until))


def time_to_first_order(assignments: DataFrame, sessions: DataFrame, orders: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """:func:`waiting_times` from assignment to first order for one experiment.

    Users without an order are watched until the last day with any order;
    users who start later or without a date are left out.
    """
    last = orders.agg(F.max(F.to_date("order_timestamp")).alias("last_day"))
    users = arm_users(assignments, experiment).join(F.broadcast(last), F.col("start") <= F.col("last_day"))
    watched = _first_orders(users, user_order_days(sessions, orders)).select(
        "variant",
        F.datediff(F.coalesce("first_order", "last_day"), "start").alias("days"),
        F.col("first_order").isNotNull().alias("ordered"),
    )
    return waiting_times(watched).select("variant", F.col("days").alias("day"), "at_risk", "ordered", "waiting_share", "p_value")


def adjusted_difference(users: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Difference between two arms in ``after``, adjusted by what each user did ``before``.

    ``users`` (variant, before, after) has a row per user. What a user did
    before the start can't depend on the arm, but explains part of what they do
    after. That part, theta (before - mean before) with theta = covariance /
    variance, is taken off, which leaves the expected difference as it is and
    makes its error smaller. One row; what can't be computed is NULL.
    """
    moments = [F.count("*").alias("n")]
    for name, f in (("mean", F.avg), ("variance", F.var_samp)):
        moments += [f("before").alias(f"before_{name}"), f("after").alias(f"after_{name}")]
    arms = users.groupBy("variant").agg(*moments, F.covar_samp("before", "after").alias("covariance"))
    overall = users.agg(
        F.coalesce(F.when(F.var_pop("before") > 0, F.covar_pop("before", "after") / F.var_pop("before")), F.lit(0.0)).alias("theta"),
        F.avg("before").alias("mean_before"),
    )
    theta = F.col("theta")
    adjusted = arms.join(F.broadcast(overall)).select(  # two rows and one
        "variant",
        "n",
        "theta",
        (F.col("after_mean") - theta * (F.col("before_mean") - F.col("mean_before"))).alias("mean"),
        F.when(
            F.col("n") > 1, F.greatest(F.lit(0.0), F.col("after_variance") + theta**2 * F.col("before_variance") - 2 * theta * F.col("covariance"))
        ).alias("variance"),
    )

    def of(variant: str, column: str) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(column)))

    result = adjusted.agg(
        *[F.coalesce(of(v, "n"), F.lit(0)).alias(f"{v}_users") for v in (CONTROL, TREATMENT)],
        F.coalesce(F.max("theta"), F.lit(0.0)).alias("theta"),
        *[of(v, "mean").alias(f"{v}_mean") for v in (CONTROL, TREATMENT)],
        F.sqrt(of(CONTROL, "variance") / of(CONTROL, "n") + of(TREATMENT, "variance") / of(TREATMENT, "n")).alias("standard_error"),
    ).withColumn("difference", F.col(f"{TREATMENT}_mean") - F.col(f"{CONTROL}_mean"))
    tested = result.withColumn("p_value", two_sided_p_value(F.try_divide("difference", "standard_error")))
    columns = [f"{CONTROL}_users", f"{TREATMENT}_users", "theta", f"{CONTROL}_mean", f"{TREATMENT}_mean", "difference", "standard_error", "p_value"]
    return tested.select(*columns, is_significant("p_value", alpha).alias("significant"))


def adjusted_revenue(assignments: DataFrame, sessions: DataFrame, orders: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """:func:`adjusted_difference` in revenue per user since their start, by their revenue before it."""
    users = arm_users(assignments, experiment).filter(F.col("start").isNotNull())
    spent = users.select("user_id", "start").join(user_order_days(sessions, orders), "user_id").groupBy("user_id").agg(
        F.sum(F.when(F.col("day") < F.col("start"), F.col("revenue"))).alias("before"),
        F.sum(F.when(F.col("day") >= F.col("start"), F.col("revenue"))).alias("after"),
    )
    amounts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("before", "after")]
    return adjusted_difference(users.join(spent, "user_id", "left").select("variant", *amounts))
