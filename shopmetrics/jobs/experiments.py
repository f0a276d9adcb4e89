"""Experiment jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.formatting import percent, fixed
from shopmetrics.plans import experiments as ex
from shopmetrics.plans import outcomes
from shopmetrics.session import run_dir
from shopmetrics.sources.tables import ShopTables


def ab_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, orders and conversion per variant, all experiments pooled."""
    t = ShopTables(spark, folder)
    return ex.ab_conversion(t.sessions, t.assignments, t.orders)


def ab_test(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment against control over the pooled per-variant table."""
    return ex.ab_test(ab_conversion(spark, folder).select("variant", "sessions", "orders"))


def ab_test_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.ab_test_by_experiment(t.sessions, t.assignments, t.orders)


def ab_test_post_assignment(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.ab_test_report(t.sessions, t.assignments, t.orders, experiment, post_assignment=True)


def ab_conversion_by_user(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.user_conversion(t.assignments, t.sessions, t.orders, experiment)


def ab_test_by_segment(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.ab_test_by_segment(t.sessions, t.assignments, t.orders, experiment, "device_type")


def ab_cumulative_daily(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.cumulative_daily(t.sessions, t.assignments, t.orders, experiment)


def assign_variants(
    spark: SparkSession,
    folder: str,
    experiment: str = "holiday_bundle_test",
    assignment_date: str = "2026-06-01",
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.assign_variants(t.users, experiment, assignment_date)


def variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ex.variant_counts(ShopTables(spark, folder).assignments)


def conflicting_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return ex.conflicting_assignments(ShopTables(spark, folder).assignments)


def sessions_before_assignment(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.sessions_before_assignment(t.sessions, t.assignments, experiment)


def lift_user_bootstrap(
    spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT, replicates: int = 200
) -> DataFrame:
    t = ShopTables(spark, folder)
    return ex.bootstrap_lift(t.sessions, t.assignments, t.orders, experiment, replicates)


def ab_test_report(
    spark: SparkSession,
    folder: str,
    experiment: str = ex.DEFAULT_EXPERIMENT,
    output: str | None = None,
) -> DataFrame:
    """The whole A/B job: writes the per-variant table, then the verdict row.

    The verdict is computed from the stored conversion table, so the joins
    run once. Returns the stored verdict.
    """
    t = ShopTables(spark, folder)
    out = output or run_dir(spark, "ab_test_report")
    conversion = ex.ab_conversion(t.sessions, t.assignments, t.orders, experiment)
    conversion.select(F.lit(experiment).alias("experiment_name"), "*").write.mode("overwrite").parquet(f"{out}/conversion")
    stored = spark.read.parquet(f"{out}/conversion")
    ex.verdict_from_conversion(stored).write.mode("overwrite").parquet(f"{out}/verdict")
    return spark.read.parquet(f"{out}/verdict")


def format_metrics(spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """Display strings for the A/B verdict: lift in percent, p with four places."""
    t = ShopTables(spark, folder)
    verdict = ex.ab_test_report(t.sessions, t.assignments, t.orders, experiment)
    return verdict.select(
        percent("lift", 2).alias("lift_text"),
        fixed("p_value", 4).alias("p_value_text"),
        "significant",
    )


def experiment_srm_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-ratio mismatch of the control/treatment split, per experiment."""
    return ex.sample_ratio_check(ShopTables(spark, folder).assignments)


def ab_revenue_per_session(spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """Revenue per session by arm for one experiment, with Welch's test."""
    t = ShopTables(spark, folder)
    return ex.revenue_per_session(t.sessions, t.assignments, t.orders, experiment)


def ab_daily_verdict(spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """Verdict after each day of one experiment that may be acted on at once."""
    t = ShopTables(spark, folder)
    return outcomes.daily_verdict(t.assignments, t.sessions, t.orders, experiment)


def time_to_first_order(spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """How long users of each arm take to order, counting those who haven't yet."""
    t = ShopTables(spark, folder)
    return outcomes.time_to_first_order(t.assignments, t.sessions, t.orders, experiment)


def ab_adjusted_revenue(spark: SparkSession, folder: str, experiment: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """Revenue effect of one experiment, adjusted by what users spent before it."""
    t = ShopTables(spark, folder)
    return outcomes.adjusted_revenue(t.assignments, t.sessions, t.orders, experiment)
