"""Sales analyses over small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopmetrics.plans import sales

from tests.fixtures import _frame, empty


def day(number: int) -> dt.datetime:
    return dt.datetime(2026, 3, number)


def table(spark, name: str, columns: str, *values: tuple):
    rows = [dict(zip(columns.split(), v)) for v in values]
    return _frame(spark, name, rows + rows[:1])  # one row is repeated


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_products_seen_together(spark):
    seen = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 12), (3, 10), (None, 11), (4, None)]
    events = table(spark, "shop_events", "event_id session_id product_id event_type", *[(i, s, p, "view_product") for i, (s, p) in enumerate(seen)], (90, 3, 11, "purchase"))
    assert found(sales.related_products(events, most=1)) == [(10, 1, 12, 2, 2 / 3), (11, 1, 10, 1, 1.0), (12, 1, 10, 2, 1.0)]
    assert found(sales.related_products(empty(spark, "shop_events"))) == []


def test_credit_for_visits(spark):
    sessions = table(
        spark,
        "shop_sessions",
        "session_id user_id session_start traffic_source",
        (2, 1, day(1), "ads"),
        (1, 1, day(1), "mail"),  # as early as the other, but with a smaller id
        (3, 1, day(5), None),
        (4, 1, day(9), "late"),
        (5, None, day(1), "ads"),
    )
    orders = table(
        spark,
        "shop_orders",
        "order_id user_id order_timestamp revenue",
        (1, 1, day(1), Decimal(10)),
        (2, 1, day(5), Decimal(30)),
        (3, 2, day(5), Decimal(99)),
        (4, 1, day(6), None),
        (5, None, day(6), Decimal(99)),
    )
    assert found(sales.touch_attribution(orders, sessions)) == [
        ("ads", 2, Decimal(0), Decimal(10), 15.0),
        ("mail", 2, Decimal(40), Decimal(0), 15.0),
        (None, 1, Decimal(0), Decimal(30), 10.0),
    ]
    assert found(sales.touch_attribution(empty(spark, "shop_orders"), sessions)) == []


def test_facts_of_sessions(spark):
    sessions = table(spark, "shop_sessions", "session_id user_id", (1, 1), (2, 2), (3, None))
    users = table(spark, "shop_users", "user_id acquisition_channel", (1, "email"), (1, None), (2, "email"), (2, "social"))
    events = table(spark, "shop_events", "event_id session_id event_type", (1, 1, "view_product"), (2, 1, "purchase"), (3, 2, "Purchase"), (4, None, "purchase"))
    orders = table(spark, "shop_orders", "order_id session_id revenue", (1, 1, Decimal(5)), (2, 1, Decimal(5)), (3, 2, None), (4, None, Decimal(7)))
    facts = sales.session_facts(sessions, users, events, orders).select("session_id", "acquisition_channel", "viewed", "added", "purchased", "orders", "revenue")
    assert found(facts) == [
        (1, "email", True, False, True, 2, Decimal(10)),
        (2, None, False, False, False, 1, None),
        (3, None, False, False, False, 0, None),
    ]


def test_sales_told_differently(spark):
    events = table(spark, "shop_events", "event_id session_id event_type", (1, 1, "purchase"), (2, 2, "purchase"), (3, None, "purchase"))
    orders = table(spark, "shop_orders", "order_id session_id revenue", (1, 1, Decimal(9)), (2, None, Decimal(4)), (3, 1, None), (4, 1, Decimal(6)))
    lines = table(spark, "order_lines", "order_line_id order_id line_amount", (1, 1, Decimal(5)), (2, 1, Decimal(4)), (3, 3, Decimal(1)), (4, 4, None), (5, 8, Decimal(1)))
    assert found(sales.reconcile_sales(events, orders, lines)) == [
        ("lines_without_order", 8, None),
        ("order_without_lines", 2, None),
        ("order_without_purchase", 2, None),
        ("purchase_without_order", 2, None),
        ("total_differs", 4, Decimal(6)),
    ]


def test_cost_of_referrals(spark):
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    users = table(
        spark,
        "shop_users",
        "user_id signup_date acquisition_channel",
        (1, march, "referral"),
        (2, dt.date(2026, 3, 9), "referral"),
        (3, april, "referral"),
        (4, march, "email"),
        (5, None, "referral"),
    )
    rewards = table(spark, "referral_rewards", "reward_id referred_user_id amount", (1, 1, Decimal(10)), (2, 1, Decimal(5)), (3, 2, None), (4, 4, Decimal(50)))
    orders = table(spark, "shop_orders", "order_id user_id revenue", (1, 1, Decimal(40)), (2, 2, Decimal(1)), (3, 4, Decimal(9)))
    assert found(sales.referral_program(users, rewards, orders)) == [
        (march, 2, 2, Decimal(15), 7.5, Decimal(41), Decimal(26)),
        (april, 1, 0, Decimal(0), 0.0, None, None),
    ]
