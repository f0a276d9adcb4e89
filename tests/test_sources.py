"""Table declarations, reads with declared schemas, appends by name, literal spend."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import channels as ch
from shopmetrics.session import shared_dir
from shopmetrics.sources.schema import RAW_EVENTS, RAW_SCHEMAS, STORED_SCHEMAS, create_tables
from shopmetrics.sources.tables import ShopTables, append_table, literal_spend, read_table

from tests.fixtures import START, _frame


def test_create_tables_declares_six_typed_tables(spark):
    database = f"store_{uuid.uuid4().hex[:6]}"
    names = create_tables(spark, database, f"{shared_dir(spark)}/{database}")
    assert len(names) == 6
    for name, schema in zip(names, STORED_SCHEMAS.values()):
        assert spark.table(name).schema == schema


def test_raw_tables_read_with_declared_schemas(spark, sf001):
    t = ShopTables(spark, sf001)
    for name, schema in RAW_SCHEMAS.items():
        assert t.table(name).schema == schema


def test_read_table_keeps_every_row(spark, sf001):
    path = f"{sf001}/shop_sessions.parquet"
    df = read_table(spark, path, RAW_SCHEMAS["shop_sessions"])
    assert df.count() == spark.read.parquet(path).count()
    assert df.exceptAll(spark.read.parquet(path)).count() == 0


def test_append_matches_columns_by_name(spark):
    path = f"{shared_dir(spark)}/append-{uuid.uuid4().hex[:8]}"
    first = _frame(spark, "shop_events", [{"event_id": 1, "session_id": 10, "event_type": "view_product", "event_timestamp": START, "ingested_at": START}])
    first.write.parquet(path)
    batch = _frame(
        spark, "shop_events", [{"event_id": 2, "session_id": 20, "user_id": 7, "event_type": "purchase", "event_timestamp": START, "ingested_at": START}]
    )
    append_table(batch.select(*reversed(batch.columns)), path, RAW_EVENTS)
    rows = {r.event_id: r for r in spark.read.schema(RAW_EVENTS).parquet(path).collect()}
    assert set(rows) == {1, 2}
    assert (rows[2].session_id, rows[2].user_id, rows[2].event_type) == (20, 7, "purchase")


def test_append_rejects_a_batch_missing_columns(spark):
    batch = _frame(spark, "shop_events", []).drop("ingested_at")
    with pytest.raises(ValueError):
        append_table(batch, f"{shared_dir(spark)}/never-{uuid.uuid4().hex[:8]}", RAW_EVENTS)


def test_published_channel_table(spark):
    """Channel users, spend and revenue as in the store's published sample give its costs and profits."""
    counts = {"email": 249, "organic": 233, "social": 256, "paid_search": 262}
    revenue = {"email": "9305.13", "organic": "8561.96", "social": "8900.25", "paid_search": "9906.62"}
    users, orders = [], []
    next_id = 1
    for channel, n in counts.items():
        for i in range(n):
            users.append({"user_id": next_id, "acquisition_channel": channel})
            if i == 0:
                orders.append({"order_id": next_id, "user_id": next_id, "session_id": next_id, "order_timestamp": START, "revenue": Decimal(revenue[channel])})
            next_id += 1
    report = ch.channel_economics_report(
        _frame(spark, "shop_users", users), _frame(spark, "shop_orders", orders), literal_spend(spark)
    )
    rows = {r.acquisition_channel: r for r in report.collect()}
    expected = {
        "email": (1.204819, 1, 9005.13),
        "organic": (2.145923, 2, 8061.96),
        "social": (3.125, 3, 8100.25),
        "paid_search": (7.633588, 4, 7906.62),
    }
    for channel, (cac, rank, profit) in expected.items():
        assert abs(rows[channel].cac - cac) < 1e-6
        assert rows[channel].cac_rank == rank
        assert abs(rows[channel].profit - profit) < 1e-6
    assert rows["email"].is_best and rows["paid_search"].is_worst
    leaders = ch.channel_leaders(report).first()
    assert (leaders.top_profit_channel, leaders.top_revenue_channel) == ("email", "paid_search")


def test_nan_spend_is_skipped(spark):
    spend = spark.createDataFrame(
        [(None, "email", float("nan")), (None, "email", 5.0), (None, "email", 5.0), (None, "social", None)],
        RAW_SCHEMAS["channel_spend"],
    )
    got = {r.acquisition_channel: r.cost for r in ch.spend_by_channel(spend).collect()}
    assert got == {"email": 5.0, "social": None}
    assert ch.spend_without_nan(spend).filter(F.isnan("cost")).count() == 0
