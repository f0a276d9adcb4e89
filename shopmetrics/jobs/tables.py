"""Table-upkeep jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import tables as tb
from shopmetrics.session import run_dir
from shopmetrics.sources.schema import LOAD_ORDER, SESSIONS
from shopmetrics.sources.tables import ShopTables, read_table as read_declared


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions table read with its declared schema, rows exactly as stored."""
    return read_declared(spark, f"{folder.rstrip('/')}/shop_sessions.parquet", SESSIONS)


def write_events_by_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the event log partitioned by event date and read it back."""
    out = output or run_dir(spark, "events_by_day")
    tb.write_events_by_day(ShopTables(spark, folder).events, out)
    return tb.read_events_by_day(spark, out)


def load_shop_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Full, quarantining load of the six store tables; returns the per-table counts."""
    t = ShopTables(spark, folder)
    out = output or run_dir(spark, "store")
    return tb.load_store_tables(spark, {name: t.table(name) for name in LOAD_ORDER}, out)


def upsert_order_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the order status feed into the orders; returns the merged orders table."""
    t = ShopTables(spark, folder)
    out = output or run_dir(spark, "orders_current")
    return tb.upsert_order_updates(spark, t.orders, t.order_updates, out)


