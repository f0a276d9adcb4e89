"""Plan shape: filters reach the scan, no Python runs per row, no Cartesian
products, and the funnels need no Expand."""

from __future__ import annotations

import pytest

from shopmetrics.jobs import channels, experiments, funnel, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        funnel.funnel_basic,
        funnel.funnel_report,
        funnel.funnel_by_segment,
        funnel.funnel_by_day,
        funnel.funnel_by_product,
        funnel.funnel_by_traffic_source,
        funnel.funnel_by_variant,
    ],
)
def test_funnels_have_no_expand(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Expand" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        experiments.ab_conversion,
        experiments.ab_test_by_experiment,
        experiments.lift_user_bootstrap,
        channels.channel_economics_report,
        channels.net_channel_revenue,
        quality.check_primary_keys,
        quality.check_foreign_keys,
    ],
)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_stage_filter_reaches_scan(spark, sf001):
    plan = _plan(funnel.funnel_basic(spark, sf001))
    assert "PushedFilters: [IsNotNull(session_id), In(event_type" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(funnel.funnel_basic(spark, sf001))
    assert "ReadSchema: struct<session_id:bigint,event_type:string>" in plan
