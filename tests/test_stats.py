"""The z-test and p-value expressions against worked cases and math.erfc."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopmetrics.functions.formatting import fixed, percent
from shopmetrics.functions.stats import two_sided_p_value
from shopmetrics.plans.experiments import with_test_statistics

# (control orders, control sessions, treatment orders, treatment sessions,
#  lift, z, p_value, significant); None stands for NULL.
CASES = [
    (206, 1287, 191, 1234, -0.032993, -0.363893, 0.715938, False),
    (100, 1000, 150, 1000, 0.5, 3.380617, 0.000723, True),
    (2, 4, 3, 3, 1.0, 1.449138, 0.147299, False),
    (0, 10, 0, 10, None, None, None, False),
    (15, 10, 12, 10, -0.2, None, None, False),
]


def _close(a, b, tol=1e-6):
    if b is None:
        return a is None
    return a is not None and abs(a - b) <= tol


@pytest.mark.parametrize("case", CASES)
def test_formula_cases(spark, case):
    xc, nc, xt, nt, lift, z, p, significant = case
    arms = spark.createDataFrame(
        [(nc, xc, nt, xt)], "control_sessions bigint, control_orders bigint, treatment_sessions bigint, treatment_orders bigint"
    )
    row = with_test_statistics(arms).first()
    assert _close(row.lift, lift)
    assert _close(row.z, z)
    assert _close(row.p_value, p)
    assert row.significant is significant


def test_swapping_arms_negates_z_and_keeps_p(spark):
    arms = spark.createDataFrame([(1287, 206, 1234, 191)], "control_sessions bigint, control_orders bigint, treatment_sessions bigint, treatment_orders bigint")
    swapped = arms.select(
        F.col("treatment_sessions").alias("control_sessions"),
        F.col("treatment_orders").alias("control_orders"),
        F.col("control_sessions").alias("treatment_sessions"),
        F.col("control_orders").alias("treatment_orders"),
    )
    a, b = with_test_statistics(arms).first(), with_test_statistics(swapped).first()
    assert math.isclose(a.z, -b.z, rel_tol=1e-12)
    assert math.isclose(a.p_value, b.p_value, rel_tol=1e-12)


def test_p_value_matches_erfc(spark):
    zs = [0.0, 0.1, -0.5, 1.0, 1.96, -2.5, 3.0, 5.0, 7.0, 7.2, -10.0, 20.0, 36.9, 40.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double").select("z", two_sided_p_value("z").alias("p"))
    for row in df.collect():
        expected = math.erfc(abs(row.z) / math.sqrt(2))
        assert abs(row.p - expected) <= 1e-14 + 1e-9 * expected, (row.z, row.p, expected)


def test_display_strings(spark):
    df = spark.createDataFrame([(-0.032993, 0.715938), (-0.00001, 0.00004), (None, None)], "lift double, p double")
    got = df.select(percent("lift").alias("l"), fixed("p", 4).alias("p")).collect()
    assert [(r.l, r.p) for r in got] == [("-3.30%", "0.7159"), ("0.00%", "0.0000"), (None, None)]


def test_date_helpers(spark):
    import datetime as dt

    from shopmetrics.functions.dates import days_after, minutes_after, minutes_between, month_start

    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 10, 0), dt.datetime(2026, 3, 1, 10, 1, 30)), (dt.datetime(2026, 3, 1, 10, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        minutes_between("a", "b").alias("m"),
        minutes_between("b", "a").alias("neg"),
        days_after(F.to_date("a"), 30).alias("d"),
        minutes_after("a", 90).alias("t"),
        month_start("a").alias("ms"),
    ).collect()
    assert rows[0].m == 1.5 and rows[0].neg == -1.5
    assert rows[0].d == dt.date(2026, 3, 31)
    assert rows[0].t == dt.datetime(2026, 3, 1, 11, 30)
    assert rows[0].ms == dt.date(2026, 3, 1)
    assert rows[1].m is None
