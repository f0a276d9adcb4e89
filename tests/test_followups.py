"""Carts and purchases without a follow-up, streamed in parts with late rows and a restart, against SQL."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from shopmetrics.jobs import streaming as jobs
from shopmetrics.plans.statements import statement
from shopmetrics.session import run_dir

from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["stream_cart_reminders", "stream_missing_orders"])
def test_streams_match_sql(spark, odd, name):
    assert assert_same_rows(getattr(jobs, name)(spark, odd), odd, statement(name)) > 5


def test_late_rows_correct_earlier_reports(spark, sf001):
    """Events and orders arrive in random thirds, so most carts and purchases are reported before they are complete."""
    raw, out = run_dir(spark, "followups_raw"), run_dir(spark, "followups_test")
    seen = []
    for part in range(3):
        for table, key in (("shop_events", "event_id"), ("shop_orders", "order_id")):
            rows = spark.read.parquet(f"{sf001}/{table}.parquet")
            mine = F.pmod(F.xxhash64(key), F.lit(3)) == part
            again = F.pmod(F.xxhash64(key), F.lit(7)) == 0  # delivered in every part
            rows.filter(mine | again).coalesce(1).write.mode("append").parquet(f"{raw}/{table}.parquet")
        # each call starts the queries again from their checkpoints
        seen.append([getattr(jobs, name)(spark, raw, f"{out}/{name}").count() for name in ("stream_cart_reminders", "stream_missing_orders")])
    for name in ("stream_cart_reminders", "stream_missing_orders"):
        rows = getattr(jobs, name)(spark, raw, f"{out}/{name}")
        assert_same_rows(rows, sf001, statement(name))
    assert seen[0] != seen[1] != seen[2]


@pytest.mark.parametrize("name, kind", [("stream_cart_reminders", "add_to_cart"), ("stream_missing_orders", "purchase")])
def test_many_sessions_take_little_time(spark, name, kind):
    """300,000 made-up sessions of one event each: the cost lies in the rows, not in the number of sessions."""
    raw = run_dir(spark, "many_sessions")
    events = f"id as event_id, id as session_id, id as user_id, '{kind}' as event_type, id % 9 as product_id, timestamp_ntz '2026-03-01' as event_timestamp"
    spark.range(300_000).selectExpr(*events.split(", ")).write.parquet(f"{raw}/shop_events.parquet")
    order = "-id as order_id, id as session_id, timestamp_ntz '2026-03-01 01:00:00' as order_timestamp"
    spark.range(100_000).selectExpr(*order.split(", ")).write.parquet(f"{raw}/shop_orders.parquet")
    start = time.monotonic()
    assert getattr(jobs, name)(spark, raw).count() == (300_000 if kind == "add_to_cart" else 200_000)
    assert time.monotonic() - start < 60
