"""Tables for planning: key figures for every cut of the business, and expected sales of every product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("month", "acquisition_channel", "state", "device_type")
FORECAST = "product_id long, day date, units long, forecast double"
TESTED_DAYS = 14
PRIOR_DAYS = 30  # days of average sales of its type that a product's own history is weighed against


def dashboard_cube(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, visitors, orders and revenue for every combination of month, channel, state and device, with subtotals.

    ``split_by`` names the attributes of a row's combination. A user recorded
    with several channels or states has none.

    Distinct visitors don't add up over months or devices. So each visitor's
    months and devices are marked where they first appear: overall, in a month
    and on a device. The marks do add up, and the subtotals are made from a
    table no larger than the number of combinations.
    """
    one_value = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in ("acquisition_channel", "state")
    ]
    bought = (
        orders.filter(F.col("session_id").isNotNull())
        .select("order_id", "session_id", "revenue")
        .distinct()
        .groupBy("session_id")
        .agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    visits = sessions.select("session_id", "user_id", F.trunc("session_start", "month").alias("month"), "device_type").distinct()
    per_user = (
        visits.join(bought, "session_id", "left")
        .groupBy("user_id", "month", "device_type")
        .agg(F.count("*").alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    marks = {"seen": [], "seen_in_month": ["month"], "seen_on_device": ["device_type"]}
    first = {
        name: (F.row_number().over(Window.partitionBy("user_id", *within).orderBy("month", "device_type")) == 1)
        & F.col("user_id").isNotNull()
        for name, within in marks.items()
    }
    combinations = (
        per_user.select("*", *[mark.alias(name) for name, mark in first.items()])
        .join(users.groupBy("user_id").agg(*one_value), "user_id", "left")
        .groupBy(*ATTRIBUTES)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.count("user_id").alias("seen_in_both"),
            *[F.count_if(F.col(name)).alias(name) for name in first],
        )
    )
    by_month, by_device = F.grouping("month") == 0, F.grouping("device_type") == 0
    visitors = (
        F.when(by_month & by_device, F.sum("seen_in_both"))
        .when(by_month, F.sum("seen_in_month"))
        .when(by_device, F.sum("seen_on_device"))
        .otherwise(F.sum("seen"))
    )
    cube = combinations.cube(*ATTRIBUTES).agg(
        F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in ATTRIBUTES]).alias("split_by"),
        F.sum("sessions").alias("sessions"),
        visitors.alias("visitors"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    rate = (F.col("orders") / F.col("sessions")).alias("conversion_rate")
    return cube.select("split_by", *ATTRIBUTES, "sessions", "visitors", "orders", "revenue", rate)


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """product_id, day and units sold, dated by the order; lines without product, quantity or known order are left out."""
    sold = (
        lines.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .select("order_line_id", "order_id", "product_id", "quantity")
        .distinct()
    )
    dated = orders.select("order_id", F.to_date("order_timestamp").alias("day")).distinct()
    return sold.join(dated, "order_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def expected_units(sales: DataFrame, products: DataFrame, first: date, until: date) -> DataFrame:
    """product_id, weekday and forecast: units expected on such a day, learnt from ``sales`` from ``first`` to ``until``.

    A product's mean units a day are drawn towards the mean of its type, the
    more so the shorter the history, because most products sell rarely. All
    products share one pattern of weekdays. Without any day to learn from, 0.
    """
    days = max((until - first).days + 1, 1)
    catalogue = products.select("product_id", "product_type").distinct()
    known = sales.filter(F.col("day").between(first, until))
    own = known.groupBy("product_id").agg(F.sum("units").alias("units"))
    histories = catalogue.join(own, "product_id", "left").select("product_id", "product_type", F.coalesce("units", F.lit(0)).alias("units"))
    of_type = F.avg("units").over(Window.partitionBy("product_type")) / days
    means = histories.select("product_id", ((F.col("units") + PRIOR_DAYS * of_type) / (days + PRIOR_DAYS)).alias("mean"))
    dates = sales.sparkSession.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    by_weekday = (
        dates.join(known.groupBy("day").agg(F.sum("units").alias("units")), "day", "left")
        .groupBy(F.weekday("day").alias("weekday"))
        .agg((F.coalesce(F.sum("units"), F.lit(0)) / F.count("*")).alias("units"))
    )
    overall = known.agg((F.sum("units") / days).alias("overall"))
    week = sales.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday")).join(by_weekday, "weekday", "left")
    factors = week.join(F.broadcast(overall), how="cross").select(
        "weekday", F.coalesce(F.col("units") / F.nullif("overall", F.lit(0)), F.lit(1.0)).alias("factor")
    )
    return means.join(F.broadcast(factors), how="cross").select("product_id", "weekday", (F.col("mean") * F.col("factor")).alias("forecast"))


def demand_forecast(sales: DataFrame, products: DataFrame, tested_days: int = TESTED_DAYS) -> DataFrame:
    """Expected units of every product for the days after the last sale, and for as many days before as a test.

    ``sales`` is the result of :func:`daily_units`. The tested days are
    forecast from sales before them alone, and carry the units really sold;
    coming days have NULL there. Without sales there are no rows.
    """
    spark = sales.sparkSession
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame([], FORECAST)

    def following(until: date) -> DataFrame:
        days = spark.range(1, tested_days + 1).select(F.date_add(F.lit(until), F.col("id").cast("int")).alias("day"))
        return expected_units(sales, products, first, until).join(F.broadcast(days), F.weekday("day") == F.col("weekday"))

    forecasts = following(last - timedelta(tested_days)).union(following(last))
    units = F.when(F.col("day") <= F.lit(last), F.coalesce("units", F.lit(0))).cast("long").alias("units")
    return forecasts.join(sales, ["product_id", "day"], "left").select("product_id", "day", units, "forecast")
