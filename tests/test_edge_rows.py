"""Analyses on small hand-written tables, against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from shopmetrics.plans import channels as ch
from shopmetrics.plans import experiments as ex
from shopmetrics.plans import funnel as fu

from tests.fixtures import edge_tables, empty


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def _by(df, key):
    return {row[key]: row for row in df.collect()}


def test_conversion_for_one_experiment(t):
    rows = _by(ex.ab_conversion(t["shop_sessions"], t["experiment_assignments"], t["shop_orders"], "exp_a"), "variant")
    assert (rows["control"].sessions, rows["control"].orders) == (4, 2)
    assert (rows["treatment"].sessions, rows["treatment"].orders) == (3, 3)
    assert rows["treatment"].conversion_rate == 1.0


def test_conversion_pools_experiments(t):
    rows = _by(ex.ab_conversion(t["shop_sessions"], t["experiment_assignments"], t["shop_orders"]), "variant")
    assert (rows["control"].sessions, rows["control"].orders) == (4, 2)
    assert (rows["treatment"].sessions, rows["treatment"].orders) == (5, 4)
    assert set(rows) == {"control", "treatment"}


def test_missing_arm_gives_null_statistics(t):
    conv = ex.ab_conversion(t["shop_sessions"], t["experiment_assignments"], t["shop_orders"], "exp_b")
    row = ex.ab_test(conv).first()
    assert row.treatment_rate == 0.5
    assert row.control_rate is None and row.lift is None and row.z is None and row.p_value is None
    assert row.significant is False


def test_basic_funnel(t):
    row = fu.funnel_basic(t["shop_events"]).first()
    assert (row.views, row.adds, row.purchases) == (7, 4, 4)


def test_regulated_funnel_and_rates(t):
    row = fu.funnel_report(t["shop_events"], t["shop_users"], t["shop_products"]).first()
    assert (row.views, row.adds, row.firearm_adds, row.ffl, row.firearm_purchases, row.purchases) == (6, 4, 2, 1, 1, 4)
    assert math.isclose(row.add_rate, 4 / 6)
    assert math.isclose(row.firearm_add_rate, 2 / 6)
    assert (row.ffl_rate, row.firearm_purchase_rate, row.purchase_rate) == (0.5, 1.0, 1.0)


def test_every_segment_appears(t):
    got = {
        (r.state, r.product_type): (r.views, r.adds, r.firearm_adds, r.ffl, r.firearm_purchases, r.purchases)
        for r in fu.funnel_by_segment(t["shop_events"], t["shop_users"], t["shop_products"]).collect()
    }
    assert got == {
        ("AZ", "ammo"): (1, 0, 0, 0, 0, 0),
        ("CA", "accessory"): (1, 0, 0, 0, 0, 0),
        ("CA", "handgun"): (1, 1, 1, 1, 1, 1),
        ("TX", "accessory"): (0, 0, 0, 0, 0, 1),
        ("TX", "ammo"): (1, 1, 0, 0, 0, 1),
        ("WA", "ammo"): (1, 1, 0, 0, 0, 1),
        ("WA", "handgun"): (1, 1, 1, 0, 0, 0),
    }


def test_funnels_on_no_events(spark, t):
    none = empty(spark, "shop_events")
    basic = fu.funnel_basic(none).collect()
    assert [tuple(r) for r in basic] == [(0, 0, 0)]
    report = fu.funnel_report(none, t["shop_users"], t["shop_products"]).collect()
    assert len(report) == 1
    assert tuple(report[0])[:6] == (0,) * 6
    assert tuple(report[0])[6:] == (None,) * 5
    stages = fu.funnel_stages(fu.funnel_basic(none)).collect()
    assert [(r.stage_no, r.sessions, r.share_of_views) for r in stages] == [(1, 0, None), (2, 0, None), (3, 0, None)]


def test_stage_shares(t):
    stages = fu.funnel_stages(fu.funnel_basic(t["shop_events"])).orderBy("stage_no").collect()
    assert [r.stage for r in stages] == ["view_product", "add_to_cart", "purchase"]
    assert stages[0].share_of_views is None
    assert math.isclose(stages[1].share_of_views, 4 / 7)


def test_cac_dense_rank_and_ties(t):
    ranked = _by(ch.cac_ranked(ch.cac_by_channel(t["shop_users"], t["channel_spend"])), "acquisition_channel")
    assert set(ranked) == {"email", "organic", "social"}
    assert (ranked["email"].cac, ranked["email"].cac_rank) == (150.0, 1)
    assert (ranked["organic"].cac, ranked["organic"].cac_rank) == (150.0, 1)
    assert (ranked["social"].cac, ranked["social"].cac_rank) == (800.0, 2)
    best = ch.cac_best_worst(ch.cac_by_channel(t["shop_users"], t["channel_spend"])).first()
    assert (best.best_channel, best.worst_channel) == ("email", "social")


def test_revenue_profit_and_leaders(t):
    revenue = {r.acquisition_channel: float(r.total_revenue) for r in ch.channel_revenue(t["shop_users"], t["shop_orders"]).collect()}
    assert revenue == {"email": 540.0, "organic": 20.0, "referral": 50.0}
    report = _by(ch.channel_economics_report(t["shop_users"], t["shop_orders"], t["channel_spend"]), "acquisition_channel")
    assert report["email"].profit == 240.0
    assert report["organic"].profit == -130.0
    assert report["social"].profit is None and report["social"].total_revenue is None
    assert report["email"].is_best and report["social"].is_worst
    assert not report["organic"].is_best
    leaders = ch.channel_leaders(ch.channel_economics_report(t["shop_users"], t["shop_orders"], t["channel_spend"])).first()
    assert (leaders.top_profit_channel, leaders.top_revenue_channel) == ("email", "email")


def test_repeated_rows_change_no_funnel(t):
    events = t["shop_events"]
    once = fu.funnel_basic(events).first()
    twice = fu.funnel_basic(events.unionByName(events)).first()
    assert once == twice
    seg_once = sorted(map(tuple, fu.funnel_by_segment(events, t["shop_users"], t["shop_products"]).collect()))
    seg_twice = sorted(
        map(tuple, fu.funnel_by_segment(events.unionByName(events), t["shop_users"], t["shop_products"]).collect())
    )
    assert seg_once == seg_twice


def test_repartitioning_changes_nothing(t):
    base = sorted(map(tuple, ex.ab_conversion(t["shop_sessions"], t["experiment_assignments"], t["shop_orders"]).collect()))
    shuffled = sorted(
        map(
            tuple,
            ex.ab_conversion(
                t["shop_sessions"].repartition(5), t["experiment_assignments"].repartition(3), t["shop_orders"].repartition(2)
            ).collect(),
        )
    )
    assert base == shuffled


def test_experiment_without_sessions_still_reported(spark, t):
    from tests.fixtures import _frame

    extra = _frame(spark, "experiment_assignments", [{"user_id": 99, "experiment_name": "exp_c", "variant": "control"}])
    rows = _by(
        ex.ab_test_by_experiment(t["shop_sessions"], t["experiment_assignments"].unionByName(extra), t["shop_orders"]),
        "experiment_name",
    )
    assert set(rows) == {"exp_a", "exp_b", "exp_c"}
    c = rows["exp_c"]
    assert (c.control_sessions, c.control_orders, c.treatment_sessions, c.treatment_orders) == (0, 0, 0, 0)
    assert c.z is None and c.p_value is None and c.significant is False
    a = rows["exp_a"]
    assert (a.control_sessions, a.control_orders, a.treatment_sessions, a.treatment_orders) == (4, 2, 3, 3)
