"""Funnel jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import funnel as fu
from shopmetrics.plans.experiments import DEFAULT_EXPERIMENT
from shopmetrics.plans.propensity import purchase_propensity
from shopmetrics.session import run_dir
from shopmetrics.sources.tables import ShopTables


def funnel_basic(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_basic(ShopTables(spark, folder).events)


def funnel_regulated(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.regulated_funnel(t.events, t.users, t.products)


def funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_rates(funnel_regulated(spark, folder))


def funnel_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.funnel_by_segment(t.events, t.users, t.products)


def funnel_by_restriction(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.funnel_by_restriction(t.events, t.users, t.products)


def funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_stages(funnel_basic(spark, folder))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_by_day(ShopTables(spark, folder).events)


def funnel_by_variant(spark: SparkSession, folder: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.funnel_by_variant(t.events, t.assignments, experiment)


def funnel_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_by_product(ShopTables(spark, folder).events)


def funnel_by_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.funnel_by_traffic_source(t.events, t.sessions)


def top_products_by_views(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.top_products_by_views(t.events, t.products, 10)


def fit_stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return fu.fit_stage_rates(t.events, t.products, t.users)


def approx_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fu.approx_funnel_counts(ShopTables(spark, folder).events)


def funnel_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole funnel job: writes the one-row report and returns it as stored."""
    t = ShopTables(spark, folder)
    out = output or run_dir(spark, "funnel_report")
    fu.funnel_report(t.events, t.users, t.products).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def purchase_propensity_model(spark: SparkSession, folder: str, cut: str = "2026-05-15") -> DataFrame:
    """Purchase probability of each session from the cut date on, learned from earlier ones."""
    t = ShopTables(spark, folder)
    return purchase_propensity(t.events, t.sessions, t.users, t.products, cut)


def funnel_time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from first view to first purchase of a product in a session, per product type."""
    t = ShopTables(spark, folder)
    return fu.time_to_purchase(t.events, t.products)
