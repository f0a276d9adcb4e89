"""User-level experiment results: published examples, relabelled arms, and SQL. All made-up tables are small."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.functions.stats import log_factorial
from shopmetrics.jobs import experiments as jobs
from shopmetrics.plans import outcomes
from shopmetrics.plans.statements import statement

from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_results_match_sql(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    assert assert_same_rows(jobs.ab_daily_verdict(spark, folder), folder, statement("ab_daily_verdict")) > 50
    assert assert_same_rows(jobs.time_to_first_order(spark, folder), folder, statement("time_to_first_order")) > 50
    adjusted = jobs.ab_adjusted_revenue(spark, folder)
    assert_same_rows(adjusted, folder, statement("ab_adjusted_revenue"))
    row = adjusted.first()
    assert math.isclose(row.p_value, math.erfc(abs(row.difference / row.standard_error) / math.sqrt(2)), rel_tol=1e-9)


def test_relabelled_arms_rarely_turn_significant(spark):
    """1,000 experiments without an effect, each looked at on 60 days."""
    users = spark.range(1000).select(F.col("id").alias("trial")).join(spark.range(600).withColumnRenamed("id", "user"))
    arm = F.when(F.xxhash64("trial", "user") % 2 == 0, "control").otherwise("treatment")
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("user") / 10).cast("int"))
    verdict = outcomes.running_verdict(users.select("trial", arm.alias("variant"), day.alias("day")), ("trial",))
    ever = verdict.groupBy("trial").agg(F.bool_or("significant").alias("ever"), F.count("*").alias("days")).collect()
    assert len(ever) == 1000 and {r.days for r in ever} == {60}
    assert sum(r.ever for r in ever) <= 50


def test_a_real_effect_is_found_and_stays(spark):
    rows = [("treatment", f"2026-01-{d:02}") for d in range(1, 11)] + [("control", "2026-01-31")] * 10 + [("control", None)]
    found = outcomes.running_verdict(spark.createDataFrame(rows, "variant string, day string").withColumn("day", F.to_date("day"))).orderBy("day").collect()
    assert len(found) == 31
    assert [r.significant for r in found] == [False] * 7 + [True] * 24  # 2^8 / 9 is above 20, 2^7 / 8 is not
    assert math.isclose(found[7].evidence, 2**8 / 9) and math.isclose(found[-1].p_value, 11 / 2**10)
    assert math.isclose(found[-1].evidence, 2**20 * math.factorial(10) ** 2 / math.factorial(21))


def test_log_factorial(spark):
    values = [0, 1, 2, 5, 17, 170, 10_000, 10**9]
    found = spark.createDataFrame([(v,) for v in values], "n long").select("n", log_factorial("n").alias("x")).collect()
    assert all(math.isclose(r.x, math.lgamma(r.n + 1), rel_tol=1e-13, abs_tol=1e-13) for r in found)


def test_waiting_times_of_a_published_trial(spark):
    """Weeks until relapse with and without 6-mercaptopurine (Freireich and others, 1963)."""
    relapsed = {"treatment": [6, 6, 6, 7, 10, 13, 16, 22, 23], "control": [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]}
    watched = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    rows = [(v, d, True) for v, days in relapsed.items() for d in days] + [("treatment", d, False) for d in watched]
    found = outcomes.waiting_times(spark.createDataFrame(rows, "variant string, days int, ordered boolean")).collect()
    share = {r.days: round(r.waiting_share, 3) for r in found if r.variant == "treatment"}
    assert share == {6: 0.857, 7: 0.807, 10: 0.753, 13: 0.690, 16: 0.627, 22: 0.538, 23: 0.448}
    assert min(r.waiting_share for r in found if r.variant == "control") == 0
    assert {round(r.p_value, 7) for r in found} == {round(math.erfc(math.sqrt(16.793 / 2)), 7)}
    one_arm = outcomes.waiting_times(spark.createDataFrame([("control", 3, True)], "variant string, days int, ordered boolean")).collect()
    assert [tuple(r) for r in one_arm] == [("control", 3, 1, 1, None, 0.0)]


def test_adjustment_keeps_the_difference_and_shrinks_its_error(spark):
    rng = np.random.default_rng(3)
    before = rng.gamma(2, 50, 4000)
    after = 0.8 * before + rng.normal(0, 10, 4000)
    plain, adjusted = [], []
    for _ in range(3):
        arm = rng.permutation(np.repeat(["control", "treatment"], 2000))
        rows = spark.createDataFrame([*zip(arm.tolist(), before.tolist(), (after + 5 * (arm == "treatment")).tolist())], "variant string, before double, after double")
        found = outcomes.adjusted_difference(rows).first()
        assert abs(found.difference - 5) < 4 * found.standard_error and found.significant
        plain.append(outcomes.adjusted_difference(rows.withColumn("before", F.lit(1.0))).first())
        adjusted.append(found)
    assert all(a.standard_error < p.standard_error / 4 and p.theta == 0 for a, p in zip(adjusted, plain))


def test_arms_without_users_give_nulls(spark):
    schema = "variant string, before double, after double"
    assert tuple(outcomes.adjusted_difference(spark.createDataFrame([], schema)).first()) == (0, 0, 0.0, None, None, None, None, None, False)
    one = outcomes.adjusted_difference(spark.createDataFrame([("control", 1.0, 2.0)], schema)).first()
    assert tuple(one) == (1, 0, 0.0, 2.0, None, None, None, None, False)
