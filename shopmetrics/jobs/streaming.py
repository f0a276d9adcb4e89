"""Streaming jobs that read a folder of raw store tables as file streams.

Each job keeps its result table and checkpoint below one run folder under the
session's shared folder, processes every file available (``availableNow``),
and returns the result table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import streaming as st
from shopmetrics.plans.experiments import session_arms
from shopmetrics.session import run_dir
from shopmetrics.sources.schema import ORDER_UPDATES, ORDERS, RAW_EVENTS
from shopmetrics.sources.tables import ShopTables
from shopmetrics.streaming import followups


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return st.table_stream(spark, folder, "shop_events.parquet", RAW_EVENTS)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return st.table_stream(spark, folder, "shop_orders.parquet", ORDERS)


def ingest_events_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or run_dir(spark, "events_stream")
    st.ingest_events(_events(spark, folder), f"{out}/table", f"{out}/checkpoint")
    return st.read_ingested_events(spark, f"{out}/table")


def stream_funnel_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or run_dir(spark, "funnel_stream")
    st.running_funnel(_events(spark, folder), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_events_per_hour(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or run_dir(spark, "hourly_stream")
    st.hourly_event_counts(_events(spark, folder), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_channel_revenue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or run_dir(spark, "channel_revenue_stream")
    users = ShopTables(spark, folder).users
    st.running_channel_revenue(_orders(spark, folder), users, f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_ab_conversion(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-variant conversion over all experiments while orders stream in."""
    out = output or run_dir(spark, "conversion_stream")
    t = ShopTables(spark, folder)
    session_arms(t.sessions, t.assignments).select("session_id", "variant").distinct().write.mode(
        "overwrite"
    ).parquet(f"{out}/arms")
    arms = spark.read.parquet(f"{out}/arms")
    arms.groupBy("variant").agg(F.count(F.lit(1)).alias("sessions")).write.mode("overwrite").parquet(
        f"{out}/sessions_per_variant"
    )
    per_variant = spark.read.parquet(f"{out}/sessions_per_variant")
    st.running_conversion(_orders(spark, folder), arms, per_variant, f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_order_status(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current order status while the change feed streams in."""
    out = output or run_dir(spark, "order_status_stream")
    updates = st.table_stream(spark, folder, "order_updates.parquet", ORDER_UPDATES)
    st.status_changes(updates, ShopTables(spark, folder).orders, out, f"{out}/checkpoint")
    return st.current_status(spark, out)


def stream_cart_reminders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Carts left alone for half an hour while events stream in."""
    out = output or run_dir(spark, "cart_reminders")
    followups.cart_reminders(_events(spark, folder), f"{out}/reports", f"{out}/checkpoint")
    return followups.read_cart_reminders(spark, f"{out}/reports")


def stream_missing_orders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Purchases without an order within an hour while events and orders stream in."""
    out = output or run_dir(spark, "missing_orders")
    followups.missing_orders(_events(spark, folder), _orders(spark, folder), f"{out}/reports", f"{out}/checkpoint")
    return followups.read_missing_orders(spark, f"{out}/reports")
