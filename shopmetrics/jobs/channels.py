"""Channel-economics jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators.order_status import current_orders
from shopmetrics.plans import channels as ch
from shopmetrics.session import run_dir
from shopmetrics.sources.tables import ShopTables


def cac_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.cac_by_channel(t.users, t.spend)


def cac_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return ch.cac_ranked(cac_by_channel(spark, folder))


def cac_best_worst(spark: SparkSession, folder: str) -> DataFrame:
    return ch.cac_best_worst(cac_by_channel(spark, folder))


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.channel_revenue(t.users, t.orders)


def channel_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.channel_profit(ch.cac_ranked(ch.cac_by_channel(t.users, t.spend)), ch.channel_revenue(t.users, t.orders))


def _report(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.channel_economics_report(t.users, t.orders, t.spend)


def channel_economics_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole channel job: writes the ranked table and the best/worst row.

    Returns the stored channel table.
    """
    out = output or run_dir(spark, "channel_economics_report")
    _report(spark, folder).write.mode("overwrite").parquet(f"{out}/channels")
    stored = spark.read.parquet(f"{out}/channels")
    ch.cac_best_worst(stored).write.mode("overwrite").parquet(f"{out}/best_worst")
    return stored


def channel_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return ch.channel_leaders(_report(spark, folder))


def channel_ltv_cac(spark: SparkSession, folder: str) -> DataFrame:
    return ch.channel_ltv_cac(_report(spark, folder))


def cac_by_signup_month(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.cac_by_signup_month(t.users, t.spend)


def revenue_by_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.revenue_by_traffic_source(t.orders, t.sessions)


def channel_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.channel_revenue_by_status(t.users, t.orders)


def channel_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.channel_revenue_daily(t.users, t.orders)


def net_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.net_channel_revenue(t.users, current_orders(t.orders, t.order_updates))


def dealer_transfer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.dealer_transfer_backlog(current_orders(t.orders, t.order_updates), t.users)


def multi_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ch.multi_order_sessions(ShopTables(spark, folder).orders)


def approx_users_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ch.approx_users_per_channel(ShopTables(spark, folder).users)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return ch.order_value_quantiles(t.orders, t.users)


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return ch.spend_without_nan(ShopTables(spark, folder).spend)


def channel_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each monthly signup cohort per channel against that month's spend."""
    t = ShopTables(spark, folder)
    return ch.cohort_revenue(t.users, t.orders, t.spend)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of monthly signup cohorts per acquisition channel."""
    t = ShopTables(spark, folder)
    return ch.cohort_retention(t.users, t.sessions)


def cac_ranking_display(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition costs in dollars, cheapest channel first, best and worst marked."""
    return ch.cac_ranking_display(_report(spark, folder))


def channel_payback_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days until each monthly signup cohort has paid back its channel's spend."""
    t = ShopTables(spark, folder)
    return ch.payback_days(t.users, t.orders, t.spend, t.rewards)
