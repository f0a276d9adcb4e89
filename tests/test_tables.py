"""Loads, merges and partitioned writes on hand-written and sample tables."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators.order_status import current_orders, latest_changes, merge_changes
from shopmetrics.plans import tables as tb
from shopmetrics.session import shared_dir
from shopmetrics.sources.schema import LOAD_ORDER, RAW_SCHEMAS
from shopmetrics.sources.tables import ShopTables

from tests.fixtures import START, edge_tables


def _root(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _add(spark, df, table, row):
    schema = RAW_SCHEMAS[table]
    return df.unionByName(spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema))


def test_clean_rows_all_load(spark):
    t = edge_tables(spark)
    summary = {r.table_name: r for r in tb.load_store_tables(spark, t, _root(spark, "load")).collect()}
    assert set(summary) == set(LOAD_ORDER)
    for row in summary.values():
        assert row.rows_quarantined == 0 and row.rows_read == row.rows_loaded


@pytest.mark.parametrize(
    "table, row, reason",
    [
        ("shop_users", {"user_id": 1, "state": "NV", "acquisition_channel": "email"}, "conflicting_key"),
        ("shop_users", {"user_id": None, "state": "NV"}, "null_key"),
        ("experiment_assignments", {"user_id": 1, "experiment_name": "exp_a", "variant": "treatment"}, "conflicting_key"),
        ("shop_orders", {"order_id": 99, "user_id": 1, "session_id": 99, "order_timestamp": START, "revenue": Decimal("1.00")}, "orphan_session_id"),
        ("shop_users", {"user_id": 7, "state": "CALIFORNIA!", "acquisition_channel": "email"}, "too_long"),
        ("shop_orders", {"order_id": 1, "user_id": 1, "session_id": 1, "order_timestamp": START, "order_status": "pending_ffl", "revenue": Decimal("500.00")}, "repeated_row"),
    ],
)
def test_one_planted_violation_is_found(spark, table, row, reason):
    t = edge_tables(spark)
    t[table] = _add(spark, t[table], table, row)
    root = _root(spark, "load")
    summary = {r.table_name: r for r in tb.load_store_tables(spark, t, root).collect()}
    quarantine = spark.read.parquet(f"{root}/_quarantine").collect()
    reasons = {(q.table_name, q.reason) for q in quarantine}
    assert (table, reason) in reasons
    assert summary[table].rows_read == summary[table].rows_loaded + summary[table].rows_quarantined
    if reason in ("null_key", "too_long", "orphan_session_id", "repeated_row"):
        assert summary[table].rows_quarantined == 1


def test_rejections_cascade_to_children(spark):
    t = edge_tables(spark)
    # A second, differing row for user 3 quarantines the user, then the user's sessions and events.
    t["shop_users"] = _add(spark, t["shop_users"], "shop_users", {"user_id": 3, "state": "OR"})
    root = _root(spark, "load")
    summary = {r.table_name: r for r in tb.load_store_tables(spark, t, root).collect()}
    assert summary["shop_users"].rows_quarantined == 2
    assert summary["shop_sessions"].rows_quarantined == 2
    assert summary["shop_orders"].rows_quarantined == 1


def test_load_rerun_gives_same_tables(spark, sf001):
    t = ShopTables(spark, sf001)
    raw = {name: t.table(name) for name in LOAD_ORDER}
    root = _root(spark, "load")
    first = sorted(map(tuple, tb.load_store_tables(spark, raw, root).collect()))
    users = sorted(map(tuple, tb.read_stored_table(spark, root, "shop_users").collect()))
    second = sorted(map(tuple, tb.load_store_tables(spark, raw, root).collect()))
    assert first == second
    assert users == sorted(map(tuple, tb.read_stored_table(spark, root, "shop_users").collect()))


def test_merging_changes_in_batches_equals_one_merge(spark, sf01):
    t = ShopTables(spark, sf01)
    updates = t.order_updates
    one_go = sorted(map(tuple, latest_changes(updates).collect()))
    a, b = updates.randomSplit([0.5, 0.5], seed=3)
    in_batches = merge_changes(merge_changes(latest_changes(b), a), b)
    assert sorted(map(tuple, in_batches.collect())) == one_go
    merged = current_orders(t.orders, updates)
    again = current_orders(t.orders, updates.unionByName(updates))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))


def test_rewriting_some_days_keeps_the_others(spark, sf001):
    events = ShopTables(spark, sf001).events
    path = _root(spark, "by_day")
    tb.write_events_by_day(events, path)
    before = tb.read_events_by_day(spark, path)
    days = [r.event_date for r in before.select("event_date").distinct().orderBy("event_date").limit(2).collect()]
    tb.write_events_by_day(events.filter(F.to_date("event_timestamp") == F.lit(days[0])).limit(1), path)
    after = tb.read_events_by_day(spark, path)
    assert after.filter(F.col("event_date") == F.lit(days[0])).count() == 1
    assert after.filter(F.col("event_date") == F.lit(days[1])).count() == before.filter(F.col("event_date") == F.lit(days[1])).count()
    assert after.count() == before.filter(F.col("event_date") != F.lit(days[0])).count() + 1


def test_refresh_rewrites_only_touched_days(spark, sf001):
    from pathlib import Path

    from shopmetrics.plans.funnel import funnel_by_day

    events = ShopTables(spark, sf001).events
    cut = F.to_timestamp_ntz(F.lit("2026-05-20 00:00:00"))
    initial, batch = events.filter(F.col("ingested_at") < cut), events.filter(F.col("ingested_at") >= cut)
    root = _root(spark, "refresh")
    tb.write_event_batch(initial, f"{root}/log", "0")
    tb.write_daily_funnel(funnel_by_day(initial), f"{root}/result")
    result_dir = Path(root.removeprefix("file:")) / "result"

    def files():
        return {p.parent.name: p.name for p in result_dir.glob("day=*/*.parquet")}

    before = files()
    touched = {f"day={r.d}" for r in batch.select(F.to_date("event_timestamp").alias("d")).distinct().collect()}
    tb.refresh_funnel_days(batch, "1", f"{root}/log", f"{root}/result")
    after = files()
    untouched = set(before) - touched
    assert untouched, "the batch should leave some days alone"
    assert all(after[day] == before[day] for day in untouched)
    assert any(after[day] != before.get(day) for day in touched)
    expected = sorted(map(tuple, funnel_by_day(events).select("day", "views", "adds", "ffl", "purchases").collect()))
    assert sorted(map(tuple, tb.read_daily_funnel(spark, f"{root}/result").collect())) == expected
    tb.refresh_funnel_days(batch, "1", f"{root}/log", f"{root}/result")
    assert sorted(map(tuple, tb.read_daily_funnel(spark, f"{root}/result").collect())) == expected


def test_later_batches_of_a_day_see_earlier_ones(spark):
    def batch(session):
        row = {"event_id": session, "session_id": session, "event_type": "view_product", "event_timestamp": START, "ingested_at": START}
        return _add(spark, edge_tables(spark)["shop_events"].limit(0), "shop_events", row)

    root = _root(spark, "batches")
    for name in ("first", "second", "third", "third"):
        tb.refresh_funnel_days(batch(len(name)), name, f"{root}/log", f"{root}/result")
    # "first" and "third" hold the same session, "second" another one.
    assert [r.views for r in tb.read_daily_funnel(spark, f"{root}/result").collect()] == [2]


def test_quarantine_keeps_the_whole_raw_row(spark):
    t = edge_tables(spark)
    row = {"event_id": 77, "session_id": 999, "event_type": "search", "event_timestamp": START, "ingested_at": START}
    t["shop_events"] = _add(spark, t["shop_events"], "shop_events", row)
    root = _root(spark, "load")
    tb.load_store_tables(spark, t, root)
    kept = [r for r in spark.read.parquet(f"{root}/_quarantine").collect() if r.table_name == "shop_events"]
    assert [(r.reason, json.loads(r.raw_row), r.copies) for r in kept] == [
        (
            "orphan_session_id",
            {
                "event_id": 77,
                "session_id": 999,
                "user_id": None,
                "event_type": "search",
                "product_id": None,
                "event_timestamp": "2026-03-01T10:00:00.000",
                "ingested_at": "2026-03-01T10:00:00.000",
            },
            1,
        )
    ]
