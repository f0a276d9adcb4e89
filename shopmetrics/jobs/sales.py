"""Jobs that bring sessions, events and orders of a folder of store tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import journeys, patterns, sales, visitors
from shopmetrics.session import run_dir
from shopmetrics.sources.tables import ShopTables


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for product pages: what the same sessions viewed."""
    return sales.related_products(ShopTables(spark, folder).events)


def touch_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per traffic source by first, last and equally shared credit."""
    t = ShopTables(spark, folder)
    return sales.touch_attribution(t.orders, t.sessions)


def build_session_facts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the session facts that other analyses start from; a rerun into ``output`` replaces them."""
    t = ShopTables(spark, folder)
    out = output or run_dir(spark, "session_facts")
    sales.session_facts(t.sessions, t.users, t.events, t.orders).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reconcile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All sales that events, orders and order lines tell differently."""
    t = ShopTables(spark, folder)
    return sales.reconcile_sales(t.events, t.orders, t.lines)


def referral_program_report(spark: SparkSession, folder: str) -> DataFrame:
    """What referred users cost in rewards and bring in, per signup month."""
    t = ShopTables(spark, folder)
    return sales.referral_program(t.users, t.rewards, t.orders)


def removal_effect_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per traffic source by the sales that would be lost without it."""
    t = ShopTables(spark, folder)
    return journeys.removal_effect_attribution(t.sessions, t.orders)


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that take a product from view to purchase in order, within half an hour."""
    t = ShopTables(spark, folder)
    return journeys.ordered_funnel(t.events, t.products)


def product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that many of the same customers buy."""
    t = ShopTables(spark, folder)
    stored = run_dir(spark, "baskets")
    patterns.customer_baskets(t.lines, t.orders).write.parquet(stored)
    return patterns.product_sets(spark.read.schema("user_id long, products array<long>").parquet(stored))


def visitors_by_range(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store one summary per day of sessions, and count visitors of 1, 7 and 28 days from the summaries alone."""
    stored = output or run_dir(spark, "daily_visitors")
    visitors.add_summaries(ShopTables(spark, folder).sessions, stored)
    return visitors.visitors_by_range(visitors.read_summaries(spark, stored))


def revenue_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a channel's daily revenue moves to a new level."""
    t = ShopTables(spark, folder)
    return patterns.revenue_level_changes(t.users, t.orders)
