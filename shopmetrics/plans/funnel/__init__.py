"""Conversion funnels: distinct sessions reaching each stage.

Stages are counted independently and in no order, as the store's reports
always have: a purchase without a view counts, and a later stage may hold more
sessions than an earlier one. Event types match exactly, so 'Purchase' or
' purchase ' is no purchase. NULL sessions never count.

The regulated funnel adds the licensed-dealer branch: cart adds and purchases
of products that require a licence, and the licence submission between them.
It joins events to users and products (inner joins), so events with a NULL or
unknown user or product drop out of it, unlike the plain funnel.

All counts go through :mod:`shopmetrics.operators.stages`, which reduces the
rows to one per group and session before counting, so the plans have no
``Expand`` and hot products or days are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.dates import minutes_between
from shopmetrics.functions.flags import is_restricted
from shopmetrics.functions.stats import safe_ratio
from shopmetrics.plans.experiments import DEFAULT_EXPERIMENT
from shopmetrics.operators.stages import (
    BASIC_STAGES,
    FOUR_STAGES,
    count_flagged_sessions,
    distinct_sessions_per_stage,
    session_stage_flags,
    stage_conditions,
)

REGULATED_COLUMNS = ("views", "adds", "firearm_adds", "ffl", "firearm_purchases", "purchases")


def _regulated_conditions() -> dict:
    event = F.col("event_type")
    licensed = F.coalesce(F.col("requires_ffl"), F.lit(False))
    return {
        "views": event == "view_product",
        "adds": event == "add_to_cart",
        "firearm_adds": (event == "add_to_cart") & licensed,
        "ffl": event == "ffl_submitted",
        "firearm_purchases": (event == "purchase") & licensed,
        "purchases": event == "purchase",
    }


def funnel_basic(events: DataFrame) -> DataFrame:
    """Sessions with a product view, a cart add and a purchase; exactly one row.

    Straight from the event log with no join. The stage filter is stated
    outside the counts so that it reaches the Parquet scan.
    """
    stage_rows = events.filter(
        F.col("session_id").isNotNull() & F.col("event_type").isin(*BASIC_STAGES.values())
    ).select("session_id", "event_type")
    return distinct_sessions_per_stage(stage_rows, stage_conditions(BASIC_STAGES))


def joined_events(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    user_columns: Sequence[str] = ("state",),
) -> DataFrame:
    """Events inner-joined to their users and products.

    A user with several distinct values of ``user_columns`` yields one row per
    value. With no user columns the users only have to exist (a semi join).
    """
    kept = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "session_id", "user_id", "product_id", "event_type"
    )
    if user_columns:
        people = users.select("user_id", *user_columns).distinct()
        with_users = kept.join(people, "user_id", "inner")
    else:
        with_users = kept.join(users.select("user_id"), "user_id", "left_semi")
    catalogue = products.select("product_id", "product_type", "requires_ffl")
    return with_users.join(catalogue, "product_id", "inner")


def regulated_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The six regulated-funnel counts over joined event rows, per group of ``by``.

    Without groups the result is one row, zeros on empty input. With groups
    every group present among the rows appears, even with all zeros.
    """
    if not by:
        rows = rows.filter(F.col("event_type").isin(*FOUR_STAGES.values()))
    counts = distinct_sessions_per_stage(rows, _regulated_conditions(), by)
    return counts.select(*by, *REGULATED_COLUMNS)


def regulated_funnel(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The six regulated-funnel counts over all joined events; exactly one row."""
    return regulated_counts(joined_events(events, users, products, ()))


def funnel_rates(funnel: DataFrame) -> DataFrame:
    """Add the five step rates, each over its own denominator; NULL on zero."""
    return funnel.select(
        "*",
        safe_ratio("adds", "views").alias("add_rate"),
        safe_ratio("firearm_adds", "views").alias("firearm_add_rate"),
        safe_ratio("ffl", "firearm_adds").alias("ffl_rate"),
        safe_ratio("firearm_purchases", "ffl").alias("firearm_purchase_rate"),
        safe_ratio("purchases", "adds").alias("purchase_rate"),
    )


def funnel_report(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The six regulated counts and five step rates; exactly one row."""
    return funnel_rates(regulated_funnel(events, users, products))


def funnel_by_segment(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The regulated funnel for every (state, product_type) pair among joined rows."""
    rows = joined_events(events, users, products, ["state"])
    return regulated_counts(rows, ["state", "product_type"])


def funnel_by_restriction(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The regulated funnel split by whether the buyer lives in a restricted state.

    A user with rows in both kinds of state counts on both sides.
    """
    rows = joined_events(events, users, products, ["state"]).withColumn(
        "restricted", is_restricted("state")
    )
    return regulated_counts(rows, ["restricted"])


def funnel_stages(basic: DataFrame) -> DataFrame:
    """The three-stage funnel as three rows with each stage's share of views.

    The share is NULL for the first stage and when there are no views.
    """
    rows = basic.select(
        "views",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("stage_no"),
                        F.lit(stage).alias("stage"),
                        F.col(name).alias("sessions"),
                    )
                    for i, (name, stage) in enumerate(BASIC_STAGES.items())
                ]
            )
        ),
    )
    share = F.when(F.col("stage_no") > 1, safe_ratio("sessions", "views"))
    return rows.select(
        F.col("stage_no").cast("int"), "stage", "sessions", share.alias("share_of_views")
    )


def funnel_by_day(events: DataFrame) -> DataFrame:
    """Sessions reaching each of the four stages per calendar day of the event.

    Every day holding any event appears; a session active on two days counts
    on both, and late rows count on their event day.
    """
    rows = events.select("session_id", "event_type", F.to_date("event_timestamp").alias("day"))
    return distinct_sessions_per_stage(rows, stage_conditions(FOUR_STAGES), ["day"])


def funnel_by_variant(
    events: DataFrame, assignments: DataFrame, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """The four stage counts per variant of one experiment.

    Events are first reduced to one row per (session, user), then joined to
    the users' distinct variants, so the join carries flags, not raw events.
    """
    conditions = stage_conditions(FOUR_STAGES)
    per_user_session = session_stage_flags(
        events.filter(F.col("user_id").isNotNull()), conditions, ["user_id"]
    )
    variants = (
        assignments.filter(
            (F.col("experiment_name") == F.lit(experiment)) & F.col("user_id").isNotNull()
        )
        .select("user_id", "variant")
        .distinct()
    )
    labelled = per_user_session.join(variants, "user_id", "inner")
    per_variant_session = labelled.groupBy("variant", "session_id").agg(
        *[F.bool_or(name).alias(name) for name in conditions]
    )
    return count_flagged_sessions(per_variant_session, list(conditions), ["variant"])


def funnel_by_product(events: DataFrame) -> DataFrame:
    """Viewing, adding and purchasing sessions per product seen in the log.

    Products unknown to the catalogue are kept. purchase_rate = purchases /
    views, NULL without views, and it may exceed 1.
    """
    rows = events.filter(F.col("product_id").isNotNull()).select(
        "product_id", "session_id", "event_type"
    )
    counts = distinct_sessions_per_stage(rows, stage_conditions(BASIC_STAGES), ["product_id"])
    return counts.withColumn("purchase_rate", safe_ratio("purchases", "views"))


def funnel_by_traffic_source(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The three-stage funnel per session traffic source.

    Events are reduced to one row of flags per session, then joined to the
    sessions on session_id; both sides shuffle once on that key and the
    per-source counts reuse the partitioning.
    """
    conditions = stage_conditions(BASIC_STAGES)
    per_session = session_stage_flags(
        events.filter(F.col("session_id").isNotNull()), conditions
    )
    sources = sessions.select("session_id", "traffic_source")
    joined = per_session.join(sources, "session_id", "inner")
    per_source_session = joined.groupBy("traffic_source", "session_id").agg(
        *[F.bool_or(name).alias(name) for name in conditions]
    )
    return count_flagged_sessions(per_source_session, list(conditions), ["traffic_source"])


def top_products_by_views(events: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products viewed in the most distinct sessions, ties to the smaller id.

    Only the n winners are joined to the catalogue for their type.
    """
    viewed = (
        events.filter(
            (F.col("event_type") == "view_product")
            & F.col("session_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .groupBy("product_id")
        .agg(F.count_distinct("session_id").alias("viewing_sessions"))
    )
    order = [F.col("viewing_sessions").desc(), F.col("product_id").asc()]
    top = viewed.orderBy(*order).limit(n)
    typed = top.join(products.select("product_id", "product_type"), "product_id", "left")
    rank = F.row_number().over(Window.orderBy(*order))
    return typed.select(
        rank.cast("int").alias("view_rank"), "product_id", "product_type", "viewing_sessions"
    )


def fit_stage_rates(events: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Observed stage counts and step rates per product type and restricted flag."""
    rows = joined_events(events, users, products, ["state"]).withColumn(
        "restricted", is_restricted("state")
    )
    counts = distinct_sessions_per_stage(
        rows, stage_conditions(FOUR_STAGES), ["product_type", "restricted"]
    )
    return counts.select(
        "*",
        safe_ratio("adds", "views").alias("add_rate"),
        safe_ratio("ffl", "adds").alias("ffl_rate"),
        safe_ratio("purchases", "adds").alias("purchase_rate"),
    )


def approx_funnel_counts(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The three-stage funnel with HyperLogLog++ distinct counts, in one pass.

    One sketch per stage, grouped by event type, so each row updates a single
    sketch; sketches merge map-side, so the cost does not grow with the
    number of distinct sessions. ``relative_error`` is the sketch's standard
    error. One row, zeros on empty input.
    """
    stage_rows = events.filter(
        F.col("session_id").isNotNull() & F.col("event_type").isin(*BASIC_STAGES.values())
    )
    per_stage = stage_rows.groupBy("event_type").agg(
        F.approx_count_distinct("session_id", relative_error).alias("sessions")
    )
    return per_stage.agg(
        *[
            F.coalesce(F.max(F.when(F.col("event_type") == stage, F.col("sessions"))), F.lit(0))
            .cast("double")
            .alias(name)
            for name, stage in BASIC_STAGES.items()
        ]
    )


def time_to_purchase(events: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Minutes from a session's first view of a product to its first purchase of it.

    Only (session, product) pairs with both a view and a purchase count. The
    time may be negative, since stages need not follow each other. Per
    product type of the catalogue (NULL when unknown): the number of pairs,
    the mean minutes, and approximate median and 90th percentile minutes. The
    percentile sketch merges map-side, with rank error at most 1/accuracy of
    the pairs, so no product type's pairs are gathered in one task.
    """
    stage_rows = events.filter(
        F.col("session_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin("view_product", "purchase")
    )
    firsts = stage_rows.groupBy("session_id", "product_id").agg(
        F.min(F.when(F.col("event_type") == "view_product", F.col("event_timestamp"))).alias("first_view"),
        F.min(F.when(F.col("event_type") == "purchase", F.col("event_timestamp"))).alias("first_purchase"),
    )
    pairs = firsts.filter(F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull()).select(
        "product_id", minutes_between("first_view", "first_purchase").alias("minutes")
    )
    typed = pairs.join(products.select("product_id", "product_type"), "product_id", "left")
    quantiles = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return typed.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("minutes").alias("avg_minutes"),
        quantiles.alias("q"),
    ).select("product_type", "pairs", "avg_minutes", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes"))
