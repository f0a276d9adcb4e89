"""Results worked out by hand over small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopmetrics.plans import channels as ch
from shopmetrics.plans import enrich as en
from shopmetrics.plans import experiments as ex
from shopmetrics.plans import funnel as fu
from shopmetrics.plans import quality as qu
from shopmetrics.sources.schema import RAW_SCHEMAS

from tests.fixtures import _frame, edge_tables

DAY = dt.date(2026, 3, 2)


def at(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def arms(spark):
    held = [(1, "control", DAY), (2, "treatment", DAY), (3, "unseen", DAY), (4, None, None)]
    assignments = [{"user_id": u, "experiment_name": "e", "variant": v, "assignment_date": d} for u, v, d in held]
    assignments.append(assignments[0])  # a repeated row
    starts = [(1, 1, 1), (2, 1, 3), (3, 2, 2), (4, 2, 5), (5, None, 2)]
    sessions = [{"session_id": s, "user_id": u, "session_start": at(d)} for s, u, d in starts]
    orders = [{"order_id": o, "session_id": s, "order_timestamp": at(5)} for o, s in [(1, 1), (2, 4), (2, 4), (3, None)]]
    return _frame(spark, "shop_sessions", sessions), _frame(spark, "experiment_assignments", assignments), _frame(spark, "shop_orders", orders)


def test_every_assigned_variant_is_reported(spark):
    sessions, assignments, _ = arms(spark)
    found = rows(ex.sessions_before_assignment(sessions, assignments, "e"))
    assert found == [("control", 2, 1, 0.5), ("treatment", 2, 0, 0.0), ("unseen", 0, 0, None), (None, 0, 0, None)]


def test_sessions_count_from_the_assignment_day_on(spark):
    row = ex.ab_test_report(*arms(spark), "e", post_assignment=True).first()
    assert (row.control_sessions, row.control_orders, row.treatment_sessions, row.treatment_orders) == (1, 0, 2, 1)


def test_days_without_sessions_repeat_the_totals(spark):
    found = rows(ex.cumulative_daily(*arms(spark), "e"), "day", "control_sessions", "control_orders", "treatment_sessions", "treatment_orders")
    assert found == [(dt.date(2026, 3, d), *n) for d, n in enumerate([(1, 1, 0, 0), (1, 1, 1, 0), (2, 1, 1, 0), (2, 1, 1, 0), (2, 1, 2, 1)], 1)]


def test_conversion_and_shares_by_variant(spark):
    sessions, assignments, orders = arms(spark)
    assert rows(ex.ab_conversion(sessions, assignments, orders)) == [("control", 2, 1, 0.5), ("treatment", 2, 1, 0.5)]
    assert rows(ex.variant_counts(assignments)) == [("e", v, 1, 0.25) for v in ("control", "treatment", "unseen")] + [("e", None, 1, 0.25)]


def test_keys_and_references(spark):
    users = _frame(spark, "shop_users", [{"user_id": u, "state": s} for u, s in [(1, "CA"), (1, "CA"), (2, "TX"), (2, "WA"), (3, None), (None, "NY")]])
    assert rows(qu.key_summary(users, ("user_id",))) == [(6, 1, 2, 4, 1)]
    sessions = _frame(spark, "shop_sessions", [{"session_id": s, "user_id": u} for s, u in [(1, 1), (2, 9), (3, 9), (4, None)]])
    assert rows(qu.orphans(sessions, "user_id", users, "user_id")) == [(2, 1)]


def test_retention_counts_only_observed_weeks(spark):
    signups = [(1, dt.date(2025, 12, 1)), (2, dt.date(2026, 3, 1)), (3, dt.date(2026, 3, 12))]
    users = _frame(spark, "shop_users", [{"user_id": u, "acquisition_channel": "email", "signup_date": d} for u, d in signups])
    sessions = _frame(spark, "shop_sessions", [{"session_id": i, "user_id": u, "session_start": at(d)} for i, (u, d) in enumerate([(1, 1), (2, 9), (3, 14)])])
    found = rows(ch.cohort_retention(users, sessions, weeks=1), "signup_month", "week", "observed_users", "active_users", "retention")
    # The log runs from day 1 to 14: it misses user 1's first weeks, and user 3's weeks end after it.
    december, march = dt.date(2025, 12, 1), dt.date(2026, 3, 1)
    assert found == [(december, 0, 0, 0, None), (december, 1, 0, 0, None), (march, 0, 1, 0, 0.0), (march, 1, 1, 1, 1.0)]


def test_payback_and_net_revenue(spark):
    users = _frame(spark, "shop_users", [{"user_id": u, "acquisition_channel": c, "signup_date": DAY} for u, c in [(1, "email"), (2, "referral")]])
    bought = [(1, 1, 1, "60.00", "completed"), (2, 1, 4, "50.00", "refunded"), (2, 1, 4, "50.00", "refunded"), (3, 2, 3, "5.00", None)]
    orders = _frame(spark, "shop_orders", [{"order_id": o, "user_id": u, "order_timestamp": at(d), "revenue": Decimal(r), "order_status": s} for o, u, d, r, s in bought])
    spend = _frame(spark, "channel_spend", [{"spend_date": DAY, "channel": "email", "cost": c} for c in (100.0, 100.0, float("nan"))])
    rewards = _frame(spark, "referral_rewards", [{"reward_id": 1, "granted_at": at(20), "amount": Decimal("5.00")}])
    month = dt.date(2026, 3, 1)
    assert rows(ch.payback_days(users, orders, spend, rewards)) == [
        ("email", month, 100.0, Decimal("110.00"), 3),
        ("referral", month, 5.0, Decimal("5.00"), None),
    ]
    net = rows(ch.net_channel_revenue(users, orders.distinct()))
    assert net == [("email", 2, Decimal("110.00"), Decimal("60.00")), ("referral", 1, Decimal("5.00"), Decimal("5.00"))]


def test_costs_are_printed_in_order(spark):
    report = spark.createDataFrame(
        [("b", 3.125, True, False), ("a", 1200.0, False, True), ("c", None, False, False)],
        "acquisition_channel string, cac double, is_best boolean, is_worst boolean",
    )
    assert [tuple(r)[:3] for r in ch.cac_ranking_display(report).collect()] == [(1, "b", "$3.13"), (2, "a", "$1200.00"), (3, "c", None)]


def test_carts_profit_and_history(spark):
    seen = [(1, 1, "add_to_cart", 5), (1, 1, "ffl_submitted", 6), (1, 2, "add_to_cart", 5), (1, 2, "purchase", 7), (9, 3, "add_to_cart", 5)]
    events = _frame(spark, "shop_events", [{"event_id": i, "session_id": s, "product_id": p, "event_type": t, "event_timestamp": at(d)} for i, (s, p, t, d) in enumerate(seen)])
    sessions = _frame(spark, "shop_sessions", [{"session_id": 1, "user_id": 8}])
    products = _frame(spark, "shop_products", [{"product_id": 1, "product_type": "rifle", "price": Decimal("9.00"), "cost": Decimal("4.00")}])
    assert rows(en.abandoned_carts(events, sessions, products)) == [
        (1, 1, 8, at(5), True, "rifle", Decimal("9.00")),
        (9, 3, None, at(5), False, None, None),
    ]
    sold = [(1, 1, 1, 2, "10.00"), (1, 1, 1, 2, "10.00"), (2, 1, 1, None, "3.00"), (3, 2, 7, 1, "4.00")]
    lines = _frame(spark, "order_lines", [dict(zip(RAW_SCHEMAS["order_lines"].fieldNames(), (*x[:4], Decimal(x[4])))) for x in sold])
    assert rows(en.product_profit(lines, products)) == [
        ("rifle", 1, 2, Decimal("13.00"), Decimal("8.00"), Decimal("2.00"), 0.2),
        (None, 1, 1, Decimal("4.00"), None, None, None),
    ]
    orders = _frame(spark, "shop_orders", [{"order_id": 1, "order_status": "new", "order_timestamp": at(5)}])
    updates = _frame(spark, "order_updates", [{"order_id": o, "order_status": s, "updated_at": at(d)} for o, s, d in [(1, "late", 8), (1, "early", 2), (1, "late", 8), (2, "x", 3)]])
    assert rows(en.order_status_history(orders, updates)) == [
        (1, 1, "new", at(5), at(2), False),
        (1, 2, "early", at(2), at(8), False),
        (1, 3, "late", at(8), None, True),
    ]


def test_order_revenue_reads_only_its_columns(spark, sf001):
    from shopmetrics.jobs.channels import channel_revenue

    plan = channel_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "order_id" in plan and "order_status" not in plan and "order_timestamp" not in plan


def test_funnels_of_restricted_states(spark):
    t = edge_tables(spark)
    events, users, products = t["shop_events"], t["shop_users"], t["shop_products"]
    assert rows(fu.funnel_by_restriction(events, users, products)) == [(False, 2, 1, 0, 0, 0, 2), (True, 4, 3, 2, 1, 1, 2)]
    assert rows(fu.fit_stage_rates(events, products, users)) == [
        ("accessory", False, 0, 0, 0, 1, None, None, None),
        ("accessory", True, 1, 0, 0, 0, 0.0, None, None),
        ("ammo", False, 2, 1, 0, 1, 0.5, 0.0, 1.0),
        ("ammo", True, 1, 1, 0, 1, 1.0, 0.0, 1.0),
        ("handgun", True, 2, 2, 1, 1, 1.0, 0.5, 0.5),
    ]


def test_repeated_orders_are_found_in_one_scan(spark, sf001):
    from shopmetrics.jobs.channels import net_channel_revenue

    plan = net_channel_revenue(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_id") == 2  # the orders and their changes, once each
