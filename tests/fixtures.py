"""Small hand-written store tables covering the edge cases of the analyses.

The rows are made up for the tests. Columns no analysis reads are left NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.sources.schema import RAW_SCHEMAS

START = dt.datetime(2026, 3, 1, 10, 0, 0)


def _frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(tuples, schema)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    users = [
        {"user_id": 1, "state": "CA", "acquisition_channel": "email"},
        {"user_id": 2, "state": "TX", "acquisition_channel": "email"},
        {"user_id": 3, "state": "WA", "acquisition_channel": "organic"},
        {"user_id": 4, "state": "FL", "acquisition_channel": "social"},
        {"user_id": 5, "state": "TX", "acquisition_channel": "referral"},
        {"user_id": 6, "state": "AZ", "acquisition_channel": None},
    ]
    spend = [
        {"spend_date": dt.date(2026, 3, 1), "channel": "email", "cost": 300.0},
        {"spend_date": dt.date(2026, 3, 1), "channel": "organic", "cost": 150.0},
        {"spend_date": dt.date(2026, 3, 1), "channel": "social", "cost": 800.0},
        {"spend_date": dt.date(2026, 3, 1), "channel": "paid_search", "cost": 2000.0},
    ]
    products = [
        {"product_id": 1, "product_type": "handgun", "requires_ffl": True, "price": Decimal("500.00")},
        {"product_id": 2, "product_type": "ammo", "requires_ffl": False, "price": Decimal("20.00")},
        {"product_id": 3, "product_type": "accessory", "requires_ffl": False, "price": Decimal("50.00")},
    ]
    sessions = [
        {"session_id": s, "user_id": u, "session_start": START}
        for s, u in [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 3)]
    ]
    assignments = [
        {"user_id": u, "experiment_name": e, "variant": v}
        for u, e, v in [
            (1, "exp_a", "control"),
            (2, "exp_a", "treatment"),
            (3, "exp_a", "treatment"),
            (4, "exp_a", "control"),
            (5, "exp_a", "control"),
            (1, "exp_b", "treatment"),
        ]
    ]
    event_rows = [
        (1, 1, 1, "view_product", 1),
        (2, 1, 1, "view_product", 1),
        (3, 1, 1, "add_to_cart", 1),
        (4, 1, 1, "ffl_submitted", 1),
        (5, 1, 1, "purchase", 1),
        (6, 2, 1, "view_product", 3),
        (7, 3, 2, "view_product", 2),
        (8, 3, 2, "add_to_cart", 2),
        (9, 3, 2, "purchase", 2),
        (10, 3, 2, "purchase", 2),
        (11, 4, 3, "view_product", 1),
        (12, 4, 3, "add_to_cart", 1),
        (13, 5, 4, "view_product", None),
        (14, 6, 5, "purchase", 3),
        (15, 7, 6, "view_product", 2),
        (16, 8, 3, "view_product", 2),
        (17, 8, 3, "add_to_cart", 2),
        (18, 8, 3, "purchase", 2),
        (19, None, 2, "view_product", 2),
    ]
    events = [
        {
            "event_id": e,
            "session_id": s,
            "user_id": u,
            "event_type": t,
            "product_id": p,
            "event_timestamp": START,
            "ingested_at": START,
        }
        for e, s, u, t, p in event_rows
    ]
    orders = [
        {"order_id": o, "user_id": u, "session_id": s, "order_timestamp": START, "order_status": st, "revenue": Decimal(r)}
        for o, u, s, st, r in [
            (1, 1, 1, "pending_ffl", "500.00"),
            (2, 2, 3, "completed", "20.00"),
            (3, 2, 3, "completed", "20.00"),
            (4, 5, 6, "completed", "50.00"),
            (5, 3, 8, "completed", "20.00"),
        ]
    ]
    return {
        "shop_users": _frame(spark, "shop_users", users),
        "channel_spend": _frame(spark, "channel_spend", spend),
        "shop_products": _frame(spark, "shop_products", products),
        "shop_sessions": _frame(spark, "shop_sessions", sessions),
        "experiment_assignments": _frame(spark, "experiment_assignments", assignments),
        "shop_events": _frame(spark, "shop_events", events),
        "shop_orders": _frame(spark, "shop_orders", orders),
        "order_updates": _frame(spark, "order_updates", []),
    }


def empty(spark: SparkSession, table: str) -> DataFrame:
    return _frame(spark, table, [])
