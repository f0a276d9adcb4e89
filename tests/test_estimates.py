"""Queries without an exact answer, checked against brute force or held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopmetrics.jobs import channels, experiments, funnel
from shopmetrics.plans.channels import buyer_orders
from shopmetrics.plans.propensity import held_out_auc
from shopmetrics.sources.tables import ShopTables


def test_approx_funnel_within_five_percent(spark, sf01):
    exact = funnel.funnel_basic(spark, sf01).first()
    approx = funnel.approx_funnel_counts(spark, sf01).first()
    for name in ("views", "adds", "purchases"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name], name


def test_approx_users_within_five_percent(spark, sf01):
    users = ShopTables(spark, sf01).users
    exact = {r.acquisition_channel: r.n for r in users.groupBy("acquisition_channel").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.acquisition_channel: r.users for r in channels.approx_users_per_channel(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for channel, n in exact.items():
        assert abs(approx[channel] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    t = ShopTables(spark, sf01)
    values = {}
    for row in buyer_orders(t.orders.filter(F.col("revenue").isNotNull()), t.users, ["acquisition_channel"], ["revenue"]).select(
        "acquisition_channel", "revenue"
    ).collect():
        values.setdefault(row.acquisition_channel, []).append(row.revenue)
    got = {r.acquisition_channel: r for r in channels.order_value_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for channel, revenue in values.items():
        revenue.sort()
        n = len(revenue)
        assert got[channel].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert revenue[lo - 1] <= got[channel][name] <= revenue[hi - 1], (channel, name)


def test_bootstrap_interval_brackets_the_lift(spark, sf01):
    boot = experiments.lift_user_bootstrap(spark, sf01).first()
    report = experiments.ab_test_report(spark, sf01).first()
    assert math.isclose(boot.lift, report.lift, rel_tol=1e-9)
    assert boot.ci_lower < boot.lift < boot.ci_upper
    assert boot.replicates == 200
    again = experiments.lift_user_bootstrap(spark, sf01).first()
    assert (again.ci_lower, again.ci_upper) == (boot.ci_lower, boot.ci_upper)


def test_propensity_beats_chance_on_new_sessions(spark, sf01):
    scored = funnel.purchase_propensity_model(spark, sf01).cache()
    assert scored.count() > 0
    assert scored.filter((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0
    assert held_out_auc(scored) > 0.55


def test_time_to_purchase_against_brute_force(spark, sf01):
    t = ShopTables(spark, sf01)
    firsts = {}
    for r in t.events.filter(F.col("event_type").isin("view_product", "purchase")).select(
        "session_id", "product_id", "event_type", "event_timestamp"
    ).collect():
        if r.session_id is None or r.product_id is None:
            continue
        slot = firsts.setdefault((r.session_id, r.product_id), {})
        if r.event_type not in slot or r.event_timestamp < slot[r.event_type]:
            slot[r.event_type] = r.event_timestamp
    types = {r.product_id: r.product_type for r in t.products.collect()}
    by_type = {}
    for (_, product), slot in firsts.items():
        if "view_product" in slot and "purchase" in slot:
            minutes = (slot["purchase"] - slot["view_product"]).total_seconds() / 60.0
            by_type.setdefault(types.get(product), []).append(minutes)
    got = {r.product_type: r for r in funnel.funnel_time_to_purchase(spark, sf01).collect()}
    assert set(got) == set(by_type)
    for kind, values in by_type.items():
        values.sort()
        n = len(values)
        row = got[kind]
        assert row.pairs == n
        assert math.isclose(row.avg_minutes, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
        for q, name in ((0.5, "median_minutes"), (0.9, "p90_minutes")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-9 <= row[name] <= values[hi - 1] + 1e-9, (kind, name)
