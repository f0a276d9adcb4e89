"""Data-quality jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import quality as qa
from shopmetrics.sources.schema import STORED_SCHEMAS
from shopmetrics.sources.tables import ShopTables

_STORE_TABLES = (
    "shop_users",
    "shop_products",
    "shop_sessions",
    "shop_events",
    "shop_orders",
    "experiment_assignments",
)


def _store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = ShopTables(spark, folder)
    return {name: t.table(name) for name in _STORE_TABLES}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_primary_keys(_store(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_foreign_keys(_store(spark, folder))


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    return qa.conform_report(_store(spark, folder), STORED_SCHEMAS)


def check_user_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return qa.check_user_consistency(t.events, t.orders, t.sessions)


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return qa.session_durations(ShopTables(spark, folder).sessions)


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return qa.event_lateness(ShopTables(spark, folder).events)


def membership_flags(spark: SparkSession, folder: str) -> DataFrame:
    return qa.membership_flags(ShopTables(spark, folder).products)
