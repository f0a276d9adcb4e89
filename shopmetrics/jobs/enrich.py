"""Enrichment jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import enrich as en
from shopmetrics.sources.tables import ShopTables


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return en.enrich_events(t.events, t.products, t.users)


def route_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return en.routed_purchases(t.events, t.products)


def score_stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return en.score_stage_rates(en.session_products(t.events, t.products, t.users))


def score_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return en.score_purchase_rate(en.session_products(t.events, t.products, t.users))


def orders_from_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return en.orders_from_purchases(t.events, t.products)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in carts, for reminders."""
    t = ShopTables(spark, folder)
    return en.abandoned_carts(t.events, t.sessions, t.products)


def product_profit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit and margin per product type."""
    t = ShopTables(spark, folder)
    return en.product_profit(t.lines, t.products)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """All states of all orders, for reports as of a past date."""
    t = ShopTables(spark, folder)
    return en.order_status_history(t.orders, t.order_updates)
