"""Product sets, revenue levels and visitor summaries against plain searches. All made-up values are small."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shopmetrics.jobs import sales as jobs
from shopmetrics.plans import patterns, visitors
from shopmetrics.session import run_dir


def test_product_sets_equal_a_count_of_all_subsets(spark, sf001):
    orders = {r.order_id: r.user_id for r in spark.read.parquet(f"{sf001}/shop_orders.parquet").collect()}
    held: dict[int, set[int]] = {}
    for r in spark.read.parquet(f"{sf001}/order_lines.parquet").collect():
        if r.product_id is not None and orders.get(r.order_id) is not None:
            held.setdefault(orders[r.order_id], set()).add(r.product_id)
    sets = Counter(s for b in held.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {s: (c, c / len(held), c / len(held) / math.prod(sets[p,] / len(held) for p in s)) for s, c in sets.items() if len(s) > 1 and c > 1}
    found = {tuple(r.products): tuple(r)[1:] for r in jobs.product_sets(spark, sf001).collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[s], expected[s]) for s in found)


def test_sets_of_three_and_no_baskets(spark):
    rows = spark.createDataFrame([([1, 2, 3],), ([3, 2, 1, 9],), ([1, 5],), ([7],)], "products array<long>")
    found = {tuple(r.products): r.customers for r in patterns.product_sets(rows).collect()}
    assert found == {(1, 2): 2, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2}
    assert patterns.product_sets(rows, least_share=0.75).count() == 0
    assert patterns.product_sets(rows.limit(0)).count() == 0


def cheapest(values: np.ndarray, shortest: int) -> list[int]:
    n = len(values)
    step = 3 * math.log(n) * (np.diff(values) ** 2).sum() / (2 * (n - 1))
    ways = [(0, *cuts) for k in range(n // shortest) for cuts in combinations(range(1, n), k)]
    ways = [w for w in ways if all(b - a >= shortest for a, b in zip(w, (*w[1:], n)))]
    cost = {w: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(w, (*w[1:], n))) + step * (len(w) - 1) for w in ways}
    return list(min(ways, key=lambda w: (round(cost[w], 7), len(w), w)))


def test_periods_equal_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(5)
    for trial in range(60):
        values = rng.integers(0, 4, 15) + 6 * (np.arange(15) > rng.integers(3, 12)) * (trial % 3)
        assert patterns.level_periods(values, 3) == cheapest(values, 3)
    assert patterns.level_periods(np.array([0, 0, 0, 9, 9, 9, 0, 0, 0]), 3) == cheapest(np.array([0, 0, 0, 9, 9, 9, 0, 0, 0]), 3)


def test_planted_levels_are_found_and_flat_series_left_alone():
    rng = np.random.default_rng(0)
    noise = rng.normal(0, 10, 365)
    steps = np.repeat([100, 160, 130], [100, 200, 65])
    found = patterns.level_periods(steps + noise)
    assert len(found) == 3 and abs(found[1] - 100) < 4 and abs(found[2] - 300) < 4
    assert [patterns.level_periods(x) for x in (noise, np.full(50, 3.3), np.arange(13) > 6, np.zeros(1))] == [[0]] * 4


def test_revenue_levels_cover_every_day_of_every_channel(spark, sf01):
    found = jobs.revenue_level_changes(spark, sf01).orderBy("acquisition_channel", "first_day").collect()
    days = {r.d for r in spark.read.parquet(f"{sf01}/shop_orders.parquet").select(F.to_date("order_timestamp").alias("d")).distinct().collect()}
    for channel in {r.acquisition_channel for r in found}:
        periods = [r for r in found if r.acquisition_channel == channel]
        assert (periods[0].first_day, periods[-1].last_day, periods[0].change) == (min(days), max(days), None)
        for a, b in zip(periods, periods[1:]):
            assert b.first_day == a.last_day + dt.timedelta(1) and math.isclose(b.change, b.mean_revenue - a.mean_revenue)


def test_visitors_of_any_range_are_close(spark, sf01):
    sessions = spark.read.parquet(f"{sf01}/shop_sessions.parquet")
    seen = [(r.d, r.user_id) for r in sessions.where("user_id is not null").select(F.to_date("session_start").alias("d"), "user_id").collect()]
    found = jobs.visitors_by_range(spark, sf01).collect()
    assert len(found) == 3 * ((max(seen)[0] - min(seen)[0]).days + 1)
    for r in found:
        exact = len({u for d, u in seen if 0 <= (r.day - d).days < r.days})
        assert abs(r.visitors - exact) <= 0.05 * exact


def test_summaries_of_several_deliveries_merge(spark):
    stored = run_dir(spark, "visitors_test")
    rows = spark.range(30_000).selectExpr("id % 20000 as user_id", "timestamp_ntz '2026-01-01' + make_dt_interval(int(id % 3) * 2) as session_start")
    visitors.add_summaries(rows.where("user_id % 2 = 0"), stored)
    visitors.add_summaries(rows.where("user_id % 3 > 0 or user_id is null"), stored)  # partly known, all days known
    ranges = spark.sql("select date '2026-01-01' as first_day, date '2026-01-05' as last_day union all select date '2026-01-02', date '2026-01-02'")
    found = {r.first_day.day: r.visitors for r in visitors.visitors_in_ranges(visitors.read_summaries(spark, stored), ranges).collect()}
    exact = rows.where("user_id % 2 = 0 or user_id % 3 > 0").select("user_id").distinct().count()
    assert found[2] == 0 and abs(found[1] - exact) < 0.02 * exact
