"""Jobs on the customers of a folder of store tables: campaign scores and referral trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import customers
from shopmetrics.sources.tables import ShopTables


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored on how recently, how often and for how much they ordered."""
    return customers.customer_segments(ShopTables(spark, folder).orders)


def referral_trees(spark: SparkSession, folder: str) -> DataFrame:
    """What each referrer's direct and indirect referrals brought in and cost."""
    t = ShopTables(spark, folder)
    return customers.referral_trees(t.rewards, t.orders)
