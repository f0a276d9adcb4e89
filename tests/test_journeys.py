"""Visit paths and ordered steps against hand-worked cases, plain Python and SQL. All made-up tables are small."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest

from shopmetrics.jobs import sales as jobs
from shopmetrics.operators.neighbours import with_previous
from shopmetrics.plans import journeys
from shopmetrics.plans.statements import statement

from tests.compare import assert_same_rows
from tests.fixtures import _frame, empty

START = dt.datetime(2026, 3, 1)


def visits(spark, paths: dict[int, str], sold: dict[int, int]):
    """Users' visits, a letter each for its source, and what the nth visit of all was worth."""
    rows, n = [], 0
    for user, path in paths.items():
        for i, source in enumerate(path):
            n += 1
            rows.append({"session_id": n, "user_id": user, "session_start": START + dt.timedelta(hours=30 * i), "traffic_source": source})
    orders = [{"order_id": s, "session_id": s, "order_timestamp": START, "revenue": Decimal(r)} for s, r in sold.items()]
    rows.append({"session_id": 999, "session_start": START, "traffic_source": "x"})  # nobody's
    return _frame(spark, "shop_sessions", rows + rows[:2]), _frame(spark, "shop_orders", orders + orders[:1])


def test_credit_of_three_sources(spark):
    # Half of all paths start at a, a quarter each at b and c. From a, half are sold and half go on to b,
    # from where half are sold: P = 1/2 (1/2 + 1/4) + 1/4 1/2 = 1/2. Without a 1/8 are sold, without b 1/4.
    sessions, orders = visits(spark, {1: "aab", 2: "b", 3: "c"}, {1: 10, 3: 20})
    found = {r.traffic_source: tuple(r)[1:] for r in journeys.removal_effect_attribution(sessions, orders).collect()}
    assert {s: tuple(round(x, 9) for x in v) for s, v in found.items()} == {"a": (2, 0.75, 18.0), "b": (2, 0.5, 12.0), "c": (1, 0.0, 0.0)}


def test_credit_without_sales_or_visits(spark):
    sessions, orders = visits(spark, {1: "ab"}, {})
    assert {tuple(r) for r in journeys.removal_effect_attribution(sessions, orders).collect()} == {("a", 1, None, None), ("b", 1, None, None)}
    assert journeys.removal_effect_attribution(empty(spark, "shop_sessions"), orders).count() == 0


def test_credits_add_up_to_the_revenue(spark, sf01):
    found = jobs.removal_effect_attribution(spark, sf01).collect()
    paid = spark.read.parquet(f"{sf01}/shop_orders.parquet").distinct().join(
        spark.read.parquet(f"{sf01}/shop_sessions.parquet").where("user_id is not null").select("session_id").distinct(), "session_id"
    )
    assert abs(sum(r.credited_revenue for r in found) - float(paid.agg({"revenue": "sum"}).first()[0])) < 0.01
    assert all(0 <= r.removal_effect <= 1 for r in found)


def test_previous_row_within_and_across_days(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2]), START + dt.timedelta(minutes=rng.randrange(9000)), i) for i in range(400)]
    found = with_previous(spark.createDataFrame(rows, "user long, at timestamp_ntz, n long"), "user", ["at", "n"], ["n"]).collect()
    before = {}
    for user in (1, 2):
        mine = [n for u, _, n in sorted(rows) if u == user]
        before |= dict(zip(mine, [None, *mine]))
    assert {r.n: r.previous and r.previous.n for r in found} == before


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_ordered_funnel_matches_sql(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    assert assert_same_rows(jobs.ordered_funnel(spark, folder), folder, statement("ordered_funnel")) >= 2


def test_ordered_funnel_equals_all_chains_of_events(spark):
    rng = random.Random(6)
    events = [(s, rng.choice([1, 2]), rng.choice(journeys.STEPS), rng.choice([0, 0, 9, 15, 30, 31, 45, 60, 75])) for s in range(150) for _ in range(rng.randint(4, 20))]
    licence = {1: True, 2: False}
    reached = {(r, step): set() for r in (True, False) for step in range(4)}
    for s, p in {(s, p) for s, p, _, _ in events}:
        steps = [x for x in journeys.STEPS if licence[p] or x != "ffl_submitted"]
        times = [[t for es, ep, e, t in events if (es, ep, e) == (s, p, step)] for step in steps]
        for n in range(1, len(steps) + 1):
            if any(list(chain) == sorted(chain) and chain[-1] - chain[0] <= 30 for chain in product(*times[:n])):
                reached[licence[p], journeys.STEPS.index(steps[n - 1])].add(s)
    rows = [{"event_id": i, "session_id": s, "product_id": p, "event_type": e, "event_timestamp": START + dt.timedelta(minutes=t)} for i, (s, p, e, t) in enumerate(events)]
    products = _frame(spark, "shop_products", [{"product_id": p, "requires_ffl": r} for p, r in licence.items()])
    found = {r.requires_ffl: tuple(r)[1:5] for r in journeys.ordered_funnel(_frame(spark, "shop_events", rows), products).collect()}
    sizes = {k: len(v) for k, v in reached.items()}
    assert found == {True: tuple(sizes[True, i] for i in range(4)), False: (sizes[False, 0], sizes[False, 1], None, sizes[False, 3])}
    assert sizes[True, 3] > 5
