"""Patterns found by search: products bought together, and changes of a revenue's level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_baskets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """user_id and products: everything each customer ever bought, each product once."""
    buyers = orders.filter(F.col("user_id").isNotNull()).select("order_id", "user_id").distinct()
    bought = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    return bought.join(buyers, "order_id").groupBy("user_id").agg(F.collect_set("product_id").alias("products"))


def product_sets(baskets: DataFrame, least_share: float = 0.0001, least_customers: int = 2) -> DataFrame:
    """Every set of two or more products that enough customers have in their ``baskets`` (products).

    Enough is ``least_share`` of all baskets and at least ``least_customers``.
    Sets are found by growing frequent patterns, which deals conditional trees
    of baskets to the tasks, so a set that no basket holds is never tried. The
    baskets are read several times and should be stored. ``share`` is the set's
    share of all baskets; ``lift`` divides it by the share that independent
    purchases of its members would give.
    """
    total = baskets.count()
    least = max(least_customers, math.ceil(least_share * total - 1e-9))
    # half a basket below the limit, so that rounding can't move it
    mining = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    sets = mining.fit(baskets).freqItemsets.filter(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("customers"))
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg((F.count("*") / F.lit(float(max(total, 1)))).alias("share_alone"))
    by_chance = (
        sets.select("products", "customers", F.explode("products").alias("product"))
        .join(alone, "product")
        .groupBy("products", "customers")
        .agg(F.product("share_alone").alias("chance"))
    )
    share = F.col("customers") / F.lit(float(max(total, 1)))
    return by_chance.select("products", "customers", share.alias("share"), (share / F.col("chance")).alias("lift"))


def level_periods(values: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> list[int]:
    """Where the periods begin into which a series of daily values is best cut.

    The best cut has the lowest sum of squared distances from each period's
    mean, plus ``penalty`` * v * ln(days) for each cut, where v is the variance
    from one day to the next. Periods have at least ``shortest`` days. Among
    equals, the fewest and then the earliest cuts win.
    """
    days = len(values)
    values = np.asarray(values, float) - np.mean(values)
    step = float((np.diff(values) ** 2).sum()) / (2 * max(days - 1, 1)) * penalty * math.log(max(days, 1))
    if days < 2 * shortest or step == 0:
        return [0]
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    equal = 1e-10 * squares[-1]
    best = np.full(days + 1, np.inf)  # cost of the rest of the series from each day on
    cuts, after = np.zeros(days + 1, int), np.full(days + 1, days)
    best[days] = -step  # the last period is followed by no cut
    for day in range(days - shortest, -1, -1):
        ends = np.arange(day + shortest, days + 1)
        costs = squares[ends] - squares[day] - (sums[ends] - sums[day]) ** 2 / (ends - day) + step + best[ends]
        ties = ends[costs <= costs.min() + equal]
        after[day] = ties[np.argmin(cuts[ties] + (ties < days))]
        best[day], cuts[day] = costs.min(), cuts[after[day]] + (after[day] < days)
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def revenue_level_changes(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Periods between which the daily revenue of a buyer acquisition channel changes its level.

    Every channel with orders is one series over all days from the first to the
    last order of the shop, 0 on days without revenue. Spark adds up the days;
    only a channel's daily sums meet in one task, where :func:`level_periods`
    cuts them. Returns for each period its days, mean revenue a day, and the
    change from the period before, NULL for the first.
    """
    placed = orders.select("order_id", "user_id", F.to_date("order_timestamp").alias("day"), "revenue").distinct()
    people = users.select("user_id", "acquisition_channel").distinct()
    daily = placed.join(people, "user_id").groupBy("acquisition_channel", "day").agg(F.sum("revenue").cast("double").alias("revenue"))
    bounds = placed.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def cut(channel: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(channel["first"].iloc[0], channel["last"].iloc[0])
        series = channel.assign(day=pd.to_datetime(channel["day"])).set_index("day")["revenue"].fillna(0.0).reindex(days, fill_value=0.0)
        starts = level_periods((series * 100).round().to_numpy())
        ends = [*starts[1:], len(days)]
        means = [series.iloc[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "acquisition_channel": channel["acquisition_channel"].iloc[0],
                "first_day": days[starts].date,
                "last_day": days[[e - 1 for e in ends]].date,
                "mean_revenue": means,
                "change": [None, *np.diff(means)],
            }
        )

    schema = "acquisition_channel string, first_day date, last_day date, mean_revenue double, change double"
    return daily.join(F.broadcast(bounds)).groupBy("acquisition_channel").applyInPandas(cut, schema)
