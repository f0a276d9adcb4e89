"""Streaming jobs: stopping and restarting loses and repeats nothing, and the
final tables equal the batch results."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopmetrics import streaming as st
from shopmetrics.jobs import tables as jt
from shopmetrics.plans import funnel as fu
from shopmetrics.session import shared_dir
from shopmetrics.sources.schema import ORDER_UPDATES, RAW_EVENTS
from shopmetrics.sources.tables import ShopTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def work(spark) -> Path:
    path = Path(shared_dir(spark).removeprefix("file:")) / f"stream-test-{uuid.uuid4().hex[:8]}"
    path.mkdir(parents=True)
    return path


def _split_into_files(df, order_column: str, parts: int, folder: Path) -> list[Path]:
    """Write df as `parts` files in arrival order; returns them oldest first."""
    staging = folder / "staging"
    df.repartitionByRange(parts, order_column).sortWithinPartitions(order_column).write.parquet(str(staging))
    return sorted(staging.glob("part-*.parquet"))


def _deliver(files: list[Path], source: Path) -> None:
    source.mkdir(exist_ok=True)
    for path in files:
        shutil.copy(path, source / path.name)


def test_ingest_restarts_without_loss_or_repeats(spark, sf01, work):
    events = ShopTables(spark, sf01).events
    files = _split_into_files(events, "ingested_at", 4, work)
    source, table, checkpoint = work / "source", str(work / "table"), str(work / "checkpoint")
    _deliver(files[:2], source)
    st.ingest_events(st.file_stream(spark, str(source), RAW_EVENTS, max_files_per_trigger=1), table, checkpoint)
    first = st.read_ingested_events(spark, table).count()
    _deliver(files[2:], source)
    st.ingest_events(st.file_stream(spark, str(source), RAW_EVENTS, max_files_per_trigger=1), table, checkpoint)
    final = st.read_ingested_events(spark, table)
    assert 0 < first < final.count()
    assert final.count() == final.select("event_id").distinct().count()
    assert _rows(final) == _rows(events.distinct())


def test_running_funnel_ends_at_batch_counts(spark, sf01, work):
    events = ShopTables(spark, sf01).events
    files = _split_into_files(events, "ingested_at", 3, work)
    source, result, checkpoint = work / "source", str(work / "result"), str(work / "checkpoint")
    _deliver(files[:1], source)
    st.running_funnel(st.file_stream(spark, str(source), RAW_EVENTS, max_files_per_trigger=1), result, checkpoint)
    _deliver(files[1:], source)
    st.running_funnel(st.file_stream(spark, str(source), RAW_EVENTS, max_files_per_trigger=1), result, checkpoint)
    assert _rows(spark.read.parquet(result)) == _rows(fu.funnel_basic(events))


def test_late_status_changes_never_overwrite_newer_ones(spark, sf01, work):
    tables = ShopTables(spark, sf01)
    # Deliver the newest changes first, so older ones arrive late.
    files = _split_into_files(tables.order_updates.withColumn("rank", -F.unix_micros(F.col("updated_at").cast("timestamp"))), "rank", 3, work)
    source, root, checkpoint = work / "source", str(work / "orders"), str(work / "checkpoint")
    for delivered in (files[:1], files[1:]):  # the second run restarts from the checkpoint
        _deliver(delivered, source)
        updates = st.file_stream(spark, str(source), ORDER_UPDATES, max_files_per_trigger=1)
        st.status_changes(updates, tables.orders, root, checkpoint)
    streamed = st.current_status(spark, root)
    batch = jt.upsert_order_updates(spark, sf01, str(work / "batch"))
    assert _rows(streamed) == _rows(batch)


def test_hourly_counts_and_channel_revenue_survive_a_restart(spark, sf01, work):
    from shopmetrics.plans.channels import channel_revenue
    from shopmetrics.sources.schema import ORDERS

    tables = ShopTables(spark, sf01)
    event_files = _split_into_files(tables.events, "ingested_at", 3, work / "events")
    order_files = _split_into_files(tables.orders, "order_timestamp", 3, work / "orders")
    for files, source in ((event_files, work / "event_source"), (order_files, work / "order_source")):
        _deliver(files[:1], source)
    hourly, revenue = str(work / "hourly"), str(work / "revenue")

    def run():
        st.hourly_event_counts(
            st.file_stream(spark, str(work / "event_source"), RAW_EVENTS, max_files_per_trigger=1), hourly, str(work / "cp1")
        )
        st.running_channel_revenue(
            st.file_stream(spark, str(work / "order_source"), ORDERS, max_files_per_trigger=1),
            tables.users,
            revenue,
            str(work / "cp2"),
        )

    run()
    _deliver(event_files[1:], work / "event_source")
    _deliver(order_files[1:], work / "order_source")
    run()
    expected_hourly = (
        tables.events.select("event_id", F.date_trunc("hour", "event_timestamp").alias("window_start"), "event_type")
        .distinct()
        .groupBy("window_start", "event_type")
        .agg(F.count("event_id").alias("events"))
    )
    assert _rows(spark.read.parquet(hourly)) == _rows(expected_hourly.select("window_start", "event_type", "events"))
    assert _rows(spark.read.parquet(revenue)) == _rows(channel_revenue(tables.users, tables.orders))


def test_running_conversion_survives_a_restart(spark, sf01, work):
    from shopmetrics.plans.experiments import ab_conversion, session_arms
    from shopmetrics.sources.schema import ORDERS

    tables = ShopTables(spark, sf01)
    files = _split_into_files(tables.orders, "order_timestamp", 3, work)
    arms = session_arms(tables.sessions, tables.assignments).select("session_id", "variant").distinct()
    per_variant = arms.groupBy("variant").agg(F.count("session_id").alias("sessions"))
    for delivered in (files[:1], files[1:]):
        _deliver(delivered, work / "source")
        orders = st.file_stream(spark, str(work / "source"), ORDERS, max_files_per_trigger=1)
        st.running_conversion(orders, arms, per_variant, str(work / "result"), str(work / "checkpoint"))
    expected = ab_conversion(tables.sessions, tables.assignments, tables.orders)
    assert _rows(spark.read.parquet(str(work / "result"))) == _rows(expected)
