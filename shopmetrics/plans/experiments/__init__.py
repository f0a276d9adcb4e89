"""Experiment analyses: conversion per arm, lift, z-test, balance and exposure checks.

Sessions are the trials: a session belongs to every distinct variant its user
holds (in one experiment, or in all of them together), and its orders are the
orders that name the session. Conversion is orders per session, so it can
exceed 1. Users are what is randomised, so the session-level p-value is
optimistic when one user's sessions are correlated; the user-level views
(:func:`user_conversion`, :func:`bootstrap_lift`) exist for that reason.

Plan shape: orders are reduced to one row per session before the join, the
sessions are joined to their users' variants, and the per-arm counts come from
two aggregations that both combine map-side. Each order is taken to name a
single session (order rows that share an id are copies), so summing distinct
orders per session gives the distinct orders per arm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.stats import (
    is_significant,
    pooled_z,
    relative_lift,
    safe_ratio,
    two_sided_p_value,
)

CONTROL = "control"
TREATMENT = "treatment"
DEFAULT_EXPERIMENT = "ffl_checkout_banner"


def _assignments_of(assignments: DataFrame, experiment: str | None) -> DataFrame:
    kept = assignments.filter(F.col("user_id").isNotNull())
    if experiment is not None:
        kept = kept.filter(F.col("experiment_name") == F.lit(experiment))
    return kept


def orders_per_session(orders: DataFrame) -> DataFrame:
    """(session_id, n_orders): distinct non-null orders per non-null session."""
    return (
        orders.filter(F.col("session_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )


def session_arms(
    sessions: DataFrame,
    assignments: DataFrame,
    experiment: str | None = None,
    session_columns: Sequence[str] = (),
    assignment_columns: Sequence[str] = (),
    post_assignment: bool = False,
) -> DataFrame:
    """Sessions labelled with their users' variants (inner join on user_id).

    Sessions with a NULL or unassigned user drop out. With ``post_assignment``
    a session only joins an assignment whose non-null date is on or before
    the session's start date.
    """
    wanted_sessions = ["session_id", "user_id", *session_columns]
    if post_assignment and "session_start" not in wanted_sessions:
        wanted_sessions.append("session_start")
    wanted_assignments = ["user_id", "variant", *assignment_columns]
    if post_assignment:
        wanted_assignments.append("assignment_date")
    left = sessions.filter(F.col("user_id").isNotNull()).select(*wanted_sessions)
    right = _assignments_of(assignments, experiment).select(*wanted_assignments)
    joined = left.join(right, "user_id", "inner")
    if post_assignment:
        joined = joined.filter(F.col("assignment_date") <= F.to_date("session_start"))
    return joined


def _per_session(
    arms: DataFrame, orders: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """One row per (keys..., session_id) with the session's distinct order count."""
    joined = arms.join(orders_per_session(orders), "session_id", "left")
    return joined.groupBy(*keys, "session_id").agg(
        F.coalesce(F.max("n_orders"), F.lit(0)).alias("n_orders"), *extra
    )


def conversion_counts(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str | None = None,
    session_columns: Sequence[str] = (),
    assignment_columns: Sequence[str] = (),
    post_assignment: bool = False,
) -> DataFrame:
    """Distinct sessions and orders per (assignment cols, session cols, variant)."""
    arms = session_arms(
        sessions, assignments, experiment, session_columns, assignment_columns, post_assignment
    )
    keys = [*assignment_columns, *session_columns, "variant"]
    per_session = _per_session(arms, orders, keys)
    return per_session.groupBy(*keys).agg(
        F.count("session_id").alias("sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def ab_conversion(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str | None = None,
) -> DataFrame:
    """Sessions, orders and orders per session for each variant.

    With ``experiment=None`` all experiments are pooled, so a user in several
    experiments puts each session under each of their distinct variants.
    Variant text is exact and NULL is a variant of its own.
    """
    counts = conversion_counts(sessions, assignments, orders, experiment)
    return counts.select(
        "variant", "sessions", "orders", safe_ratio("orders", "sessions").alias("conversion_rate")
    )


def pivot_arms(
    counts: DataFrame,
    by: Sequence[str] = (),
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Control and treatment counts side by side, zero for a missing arm."""

    def arm(name: str, column: str) -> Column:
        value = F.max(F.when(F.col("variant") == F.lit(name), F.col(column)))
        return F.coalesce(value, F.lit(0)).cast("bigint")

    return counts.groupBy(*by).agg(
        arm(control, "sessions").alias("control_sessions"),
        arm(control, "orders").alias("control_orders"),
        arm(treatment, "sessions").alias("treatment_sessions"),
        arm(treatment, "orders").alias("treatment_orders"),
    )


def with_test_statistics(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add rates, relative lift, pooled z, two-sided p and the verdict."""
    return (
        arms.withColumn("control_rate", safe_ratio("control_orders", "control_sessions"))
        .withColumn("treatment_rate", safe_ratio("treatment_orders", "treatment_sessions"))
        .withColumn("lift", relative_lift("treatment_rate", "control_rate"))
        .withColumn(
            "z",
            pooled_z("control_orders", "control_sessions", "treatment_orders", "treatment_sessions"),
        )
        .withColumn("p_value", two_sided_p_value("z"))
        .withColumn("significant", is_significant("p_value", alpha))
    )


def ab_test(
    conversion: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """Treatment against control from a per-variant conversion table; one row.

    A missing arm gives NULL rates and statistics; z and p are NULL unless the
    pooled rate lies strictly between 0 and 1; ``significant`` is false when p
    is NULL. Swapping the arms negates z and keeps p.
    """
    stats = with_test_statistics(pivot_arms(conversion, (), control, treatment), alpha)
    return stats.select("control_rate", "treatment_rate", "lift", "z", "p_value", "significant")


_ARM_COLUMNS = ("control_sessions", "control_orders", "treatment_sessions", "treatment_orders")
_TEST_COLUMNS = ("lift", "z", "p_value", "significant")


def ab_test_by_experiment(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """The A/B test for every non-null experiment at once, one row each.

    An experiment whose users have no sessions still appears, with zero
    counts and NULL statistics.
    """
    named = assignments.filter(F.col("experiment_name").isNotNull())
    counts = conversion_counts(sessions, named, orders, assignment_columns=["experiment_name"])
    arms = pivot_arms(counts, ["experiment_name"], control, treatment)
    every = named.select("experiment_name").distinct().join(arms, "experiment_name", "left")
    filled = every.select(
        "experiment_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _ARM_COLUMNS]
    )
    stats = with_test_statistics(filled, alpha)
    return stats.select("experiment_name", *_ARM_COLUMNS, *_TEST_COLUMNS)


def ab_test_by_segment(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    segment: str = "device_type",
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """The A/B test of one experiment within each value of a session column."""
    counts = conversion_counts(sessions, assignments, orders, experiment, session_columns=[segment])
    stats = with_test_statistics(pivot_arms(counts, [segment], control, treatment), alpha)
    return stats.select(segment, *_ARM_COLUMNS, *_TEST_COLUMNS)


def ab_test_report(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
    post_assignment: bool = False,
) -> DataFrame:
    """One-row verdict for one experiment: counts, rates, lift, z, p, verdict.

    With ``post_assignment`` only sessions starting on or after the user's
    assignment date count.
    """
    counts = conversion_counts(
        sessions, assignments, orders, experiment, post_assignment=post_assignment
    )
    return verdict_from_conversion(counts, control, treatment, alpha)


def verdict_from_conversion(
    conversion: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, alpha: float = 0.05
) -> DataFrame:
    """The one-row verdict from a per-variant table of sessions and orders."""
    stats = with_test_statistics(pivot_arms(conversion, (), control, treatment), alpha)
    return stats.select(
        *_ARM_COLUMNS, "control_rate", "treatment_rate", "lift", "z", "p_value", "significant"
    )


def user_conversion(
    assignments: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Assigned users and users with at least one ordering session, per variant.

    Orders are matched to users through the session they name, not through
    the order's own user_id.
    """
    assigned = (
        _assignments_of(assignments, experiment).select("user_id", "variant").distinct()
    )
    ordering_sessions = orders.filter(F.col("session_id").isNotNull()).select("session_id")
    buyers = (
        sessions.filter(F.col("user_id").isNotNull())
        .select("session_id", "user_id")
        .join(ordering_sessions, "session_id", "left_semi")
        .select("user_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    labelled = assigned.join(buyers, "user_id", "left")
    return labelled.groupBy("variant").agg(
        F.count("user_id").alias("users"),
        F.count_if(F.col("converted").isNotNull()).cast("bigint").alias("converted_users"),
    ).withColumn("conversion_rate", safe_ratio("converted_users", "users"))


def cumulative_daily(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Cumulative sessions and orders per arm up to each day, with lift, z and p.

    Every calendar day from the first to the last session start of either arm
    appears, days without sessions included. A session counts from its start
    day, its orders on the same day. The day table has one row per day, so
    the running sums run in one small task.
    """
    arms = session_arms(sessions, assignments, experiment, session_columns=["session_start"]).filter(
        F.col("variant").isin(control, treatment)
    )
    per_session = _per_session(
        arms, orders, ["variant"], [F.min(F.to_date("session_start")).alias("day")]
    )

    def on_arm(name: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("variant") == F.lit(name), value)), F.lit(0))

    daily = per_session.groupBy("day").agg(
        on_arm(control, F.lit(1)).alias("new_control_sessions"),
        on_arm(control, F.col("n_orders")).alias("new_control_orders"),
        on_arm(treatment, F.lit(1)).alias("new_treatment_sessions"),
        on_arm(treatment, F.col("n_orders")).alias("new_treatment_orders"),
    )
    by_day = Window.orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.filter(F.col("day").isNotNull()).select(
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")).alias("until"),
        *[F.sum(f"new_{name}").over(running).cast("bigint").alias(name) for name in _ARM_COLUMNS],
    )
    # Days without sessions repeat the totals of the day before them.
    cumulative = totals.select(
        F.explode(F.sequence("day", "until", F.expr("INTERVAL 1 DAY"))).alias("day"), *_ARM_COLUMNS
    )
    stats = with_test_statistics(cumulative)
    return stats.select("day", *_ARM_COLUMNS, "lift", "z", "p_value")


def assign_variants(
    users: DataFrame,
    experiment: str,
    assignment_date: str,
    variants: Sequence[str] = (CONTROL, TREATMENT),
) -> DataFrame:
    """Deterministic even split of users across variants by a stable hash.

    bucket = (first 8 hex digits of md5(experiment + ':' + user_id), read as an
    unsigned integer) modulo the number of variants; bucket 0 is the first
    variant. The same user and experiment always get the same variant.
    """
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), F.col("user_id").cast("string")))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(len(variants)))
    choices = F.array(*[F.lit(v) for v in variants])
    return (
        users.filter(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .select(
            "user_id",
            F.lit(experiment).alias("experiment_name"),
            F.element_at(choices, (bucket + 1).cast("int")).alias("variant"),
            F.to_date(F.lit(assignment_date)).alias("assignment_date"),
        )
    )


def variant_counts(assignments: DataFrame) -> DataFrame:
    """Assigned users per experiment and variant and their share of the experiment.

    A user with two variants counts in both, so shares may add up to more
    than 1.
    """
    held = F.struct(F.lit(True).alias("assigned"), "variant")
    per_user = (
        assignments.filter(F.col("experiment_name").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("experiment_name", "user_id")
        .agg(F.collect_set(held).alias("variants"))
    )
    # Each user also counts once under a marker, which gives the experiment's total.
    marker = F.array(F.struct(F.lit(False).alias("assigned"), F.lit(None).cast("string").alias("variant")))
    counts = (
        per_user.select("experiment_name", F.explode(F.concat("variants", marker)).alias("held"))
        .groupBy("experiment_name", "held.assigned", "held.variant")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    whole = F.max(F.when(~F.col("assigned"), F.col("users"))).over(Window.partitionBy("experiment_name"))
    return (
        counts.withColumn("experiment_users", whole)
        .filter("assigned")
        .select("experiment_name", "variant", "users", safe_ratio("users", "experiment_users").alias("share"))
    )


def conflicting_assignments(assignments: DataFrame) -> DataFrame:
    """(experiment, user) pairs holding more than one distinct non-null variant."""
    grouped = assignments.filter(F.col("experiment_name").isNotNull()).groupBy(
        "experiment_name", "user_id"
    )
    return (
        grouped.agg(
            F.array_sort(F.collect_set("variant")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.size("variants") > 1)
        .select("experiment_name", "user_id", "variants", "rows")
    )


def sessions_before_assignment(
    sessions: DataFrame, assignments: DataFrame, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Per assigned variant: counted sessions, and those that began before the assignment date.

    A variant whose users have no sessions has zero counts and a NULL share.
    """
    arms = session_arms(
        sessions,
        assignments,
        experiment,
        session_columns=["session_start"],
        assignment_columns=["assignment_date"],
    )
    early = F.to_date("session_start") < F.col("assignment_date")
    per_session = arms.groupBy("variant", "session_id").agg(
        F.coalesce(F.bool_or(early), F.lit(False)).alias("before")
    )
    counts = per_session.groupBy(F.col("variant").alias("counted_variant")).agg(
        F.count("session_id").alias("counted"), F.count_if("before").alias("early")
    )
    every = assignments.filter(F.col("experiment_name") == F.lit(experiment)).select("variant").distinct()
    return (
        every.join(counts, F.col("variant").eqNullSafe(F.col("counted_variant")), "left")
        .select(
            "variant",
            F.coalesce("counted", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("early", F.lit(0)).cast("bigint").alias("sessions_before"),
        )
        .withColumn("share_before", safe_ratio("sessions_before", "sessions"))
    )


def _poisson_one(uniform: Column, terms: int = 14) -> Column:
    """Poisson(1) draw from a uniform in [0, 1) by its inverse distribution."""
    import math

    cumulative, total = [], 0.0
    for k in range(terms):
        total += math.exp(-1.0) / math.factorial(k)
        cumulative.append(total)
    draw = F.lit(0)
    for bound in cumulative:
        draw = draw + (uniform >= F.lit(bound)).cast("int")
    return draw


def bootstrap_lift(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 17,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Confidence interval for the lift by resampling users with replacement.

    Uses the Poisson bootstrap: in each replicate every user's weight is an
    independent Poisson(1) draw from a hash of (seed, replicate, user), so the
    result is reproducible and no user list is ever gathered in one place.
    Each user's sessions and orders are summed first; the replicate sums then
    combine map-side, so a very active user costs no more than any other.
    One row: experiment, point lift, interval bounds, replicates, confidence.
    """
    arms = session_arms(sessions, assignments, experiment).filter(
        F.col("variant").isin(control, treatment)
    )
    per_session = _per_session(arms, orders, ["variant", "user_id"])
    per_user = per_session.groupBy("variant", "user_id").agg(
        F.count("session_id").alias("n"), F.sum("n_orders").alias("x")
    )
    # Replicate -1 weighs every user once and gives the point estimate.
    hashed = F.xxhash64(F.lit(seed), F.col("replicate"), F.col("user_id"))
    uniform = F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(2**53))
    weighted = per_user.select(
        "variant", "user_id", "n", "x",
        F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("replicate"),
    ).withColumn("w", F.when(F.col("replicate") < 0, F.lit(1)).otherwise(_poisson_one(uniform)))

    def arm_sum(name: str, column: str) -> Column:
        return F.sum(F.when(F.col("variant") == name, F.col("w") * F.col(column)))

    per_replicate = weighted.groupBy("replicate").agg(
        relative_lift(
            safe_ratio(arm_sum(treatment, "x"), arm_sum(treatment, "n")),
            safe_ratio(arm_sum(control, "x"), arm_sum(control, "n")),
        ).alias("lift_b")
    )
    tail = (1.0 - confidence) / 2.0
    resampled = F.when(F.col("replicate") >= 0, F.col("lift_b"))
    summary = per_replicate.agg(
        F.max(F.when(F.col("replicate") < 0, F.col("lift_b"))).alias("lift"),
        F.percentile(resampled, F.lit(tail)).alias("ci_lower"),
        F.percentile(resampled, F.lit(1.0 - tail)).alias("ci_upper"),
        F.count(resampled).alias("replicates"),
    )
    return summary.select(
        F.lit(experiment).alias("experiment_name"),
        "lift",
        "ci_lower",
        "ci_upper",
        "replicates",
        F.lit(confidence).alias("confidence"),
    )


def sample_ratio_check(
    assignments: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    treatment_share: float = 0.5,
    alpha: float = 0.001,
) -> DataFrame:
    """Sample-ratio mismatch per experiment: is the split of users as intended?

    Distinct users assigned to exactly ``control`` and ``treatment`` are
    compared with the intended treatment share by a chi-square test with one
    degree of freedom (equivalently a one-sample z-test of the share). A very
    small p-value means assignment or logging is broken and the experiment's
    results should not be trusted. ``mismatch`` is p below ``alpha``.
    """
    pairs = (
        assignments.filter(F.col("experiment_name").isNotNull() & F.col("variant").isin(control, treatment))
        .select("experiment_name", "variant", "user_id")
        .distinct()
    )
    counts = pairs.groupBy("experiment_name").agg(
        F.count_if(F.col("variant") == control).cast("bigint").alias("control_users"),
        F.count_if(F.col("variant") == treatment).cast("bigint").alias("treatment_users"),
    )
    n = (F.col("control_users") + F.col("treatment_users")).cast("double")
    expected_t = n * F.lit(treatment_share)
    expected_c = n * F.lit(1.0 - treatment_share)
    chi = F.try_divide(F.pow(F.col("treatment_users") - expected_t, 2), expected_t) + F.try_divide(
        F.pow(F.col("control_users") - expected_c, 2), expected_c
    )
    with_chi = counts.withColumn("chi_square", chi)
    p = two_sided_p_value(F.sqrt("chi_square"))
    return with_chi.select(
        "experiment_name",
        "control_users",
        "treatment_users",
        safe_ratio("treatment_users", n).alias("treatment_share"),
        "chi_square",
        p.alias("p_value"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("mismatch"),
    )


def revenue_per_session(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """Mean order revenue per session in each arm, with Welch's test of the difference.

    A session's revenue is the sum of non-null revenue over its distinct
    order rows (0 without orders); it belongs to every distinct arm of its
    user. Welch's statistic (mean_t - mean_c) / sqrt(var_t/n_t + var_c/n_c),
    with sample variances, is compared with the normal distribution, which
    holds for the large arms experiments run with. One row.
    """
    arms = session_arms(sessions, assignments, experiment).filter(F.col("variant").isin(control, treatment))
    revenue = (
        orders.filter(F.col("session_id").isNotNull())
        .select("order_id", "session_id", "revenue")
        .distinct()
        .groupBy("session_id")
        .agg(F.sum("revenue").cast("double").alias("session_revenue"))
    )
    per_session = (
        arms.join(revenue, "session_id", "left")
        .groupBy("variant", "session_id")
        .agg(F.coalesce(F.max("session_revenue"), F.lit(0.0)).alias("value"))
    )

    def arm(name: str, agg) -> Column:
        return agg(F.when(F.col("variant") == name, F.col("value")))

    summary = per_session.agg(
        arm(control, F.count).alias("control_sessions"),
        arm(control, F.avg).alias("control_mean"),
        arm(control, F.var_samp).alias("control_var"),
        arm(treatment, F.count).alias("treatment_sessions"),
        arm(treatment, F.avg).alias("treatment_mean"),
        arm(treatment, F.var_samp).alias("treatment_var"),
    )
    spread = F.sqrt(
        F.try_divide(F.col("treatment_var"), F.col("treatment_sessions").cast("double"))
        + F.try_divide(F.col("control_var"), F.col("control_sessions").cast("double"))
    )
    z = F.when(spread > 0, F.try_divide(F.col("treatment_mean") - F.col("control_mean"), spread))
    return summary.select(
        "control_sessions",
        "control_mean",
        "treatment_sessions",
        "treatment_mean",
        relative_lift("treatment_mean", "control_mean").alias("lift"),
        z.alias("z"),
    ).withColumn("p_value", two_sided_p_value("z")).withColumn("significant", is_significant("p_value", alpha))
