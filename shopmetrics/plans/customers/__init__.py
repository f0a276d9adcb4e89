"""Customers: scores for campaigns, and everyone whom a referrer brought in.

Scores need every buyer's place among all others, without sorting all buyers in
one task. Referral trees need every chain of referrals followed to its end, in
a number of steps that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.session import run_dir

SCORES = 5
HOUR = 3_600_000_000  # microseconds
PAIRS = "referrer_id long, user_id long, depth int"


def _as_number(time: Column) -> Column:
    """Microseconds since 1970 of a time without time zone, alike in all session time zones."""
    clock = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    return F.unix_date(F.to_date(time)).cast("long") * 24 * HOUR + (clock * 1_000_000).cast("long")


def customer_segments(orders: DataFrame, scores: int = SCORES) -> DataFrame:
    """Every buyer's latest order, number of orders and revenue, each scored from 1 to ``scores``.

    A score is 1 plus the number of whole ``scores``-ths of all buyers that lie
    strictly below the buyer, so equal values get equal scores. Buyers with one
    value are counted together first. Values are then counted up within hours,
    order numbers and hundreds of revenue, and those among each other, which
    gives the value that each score starts above. Repeated rows count once.
    """
    buyers = (
        orders.filter(F.col("user_id").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(
            F.max("order_timestamp").alias("last_order_at"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )
    measures = {
        "recency_score": (_as_number(F.col("last_order_at")), HOUR),
        "frequency_score": (F.col("orders"), 1),
        "revenue_score": ((F.col("revenue") * 100).cast("long"), 10_000),
    }
    entries = [
        F.struct(F.lit(name).alias("score"), value.alias("value"), F.floor(value / width).alias("range"))
        for name, (value, width) in measures.items()
    ]
    values = buyers.select(F.inline(F.array(*entries))).groupBy("score", "range", "value").agg(F.count("*").alias("buyers"))
    ranges = values.groupBy("score", "range").agg(F.sum("buyers").alias("in_range"))
    lower = Window.partitionBy("score").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        "score",
        "range",
        F.coalesce(F.sum("in_range").over(lower), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy("score")).alias("all_buyers"),
    )
    within = Window.partitionBy("score", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = values.join(before, ["score", "range"]).withColumn("reached", F.col("before") + F.sum("buyers").over(within))
    steps = [
        F.min(F.when((F.col("score") == name) & (scores * F.col("reached") >= n * F.col("all_buyers")), F.col("value"))).alias(f"{name}_{n}")
        for name in measures
        for n in range(1, scores)
    ]
    found = {
        name: sum(((value > F.col(f"{name}_{n}")).cast("int") for n in range(1, scores)), F.lit(1)).alias(name)
        for name, (value, _) in measures.items()
    }
    return buyers.crossJoin(F.broadcast(reached.agg(*steps))).select(*buyers.columns, *found.values())  # one row of bounds


def referral_pairs(rewards: DataFrame) -> DataFrame:
    """referrer_id, user_id and depth: everyone reached from each referrer, by the fewest referrals in a row.

    Each step doubles the length of the chains that are known: chains of the
    full length so far go on with any known chain from where they end. The
    pairs of each step are stored, so a lost executor repeats one step at most.
    """
    spark = rewards.sparkSession
    folder = run_dir(spark, "referrals")
    depth = 1
    pairs = (
        rewards.select("referrer_id", F.col("referred_user_id").alias("user_id"), F.lit(1).alias("depth"))
        .filter("referrer_id <> user_id")
        .distinct()
    )
    while True:
        pairs.write.parquet(f"{folder}/{depth}")
        pairs = spark.read.schema(PAIRS).parquet(f"{folder}/{depth}")
        longest = pairs.filter(F.col("depth") == depth)
        if longest.isEmpty():
            return pairs
        onward = pairs.select(F.col("referrer_id").alias("via"), F.col("user_id").alias("member"), F.col("depth").alias("further"))
        longer = longest.join(onward, F.col("user_id") == F.col("via")).select(
            "referrer_id", F.col("member").alias("user_id"), (F.col("depth") + F.col("further")).alias("depth")
        )
        pairs = pairs.union(longer.filter("referrer_id <> user_id")).groupBy("referrer_id", "user_id").agg(F.min("depth").alias("depth"))
        depth *= 2


def referral_trees(rewards: DataFrame, orders: DataFrame) -> DataFrame:
    """Size, depth, revenue and reward cost of the tree below each referrer.

    A tree holds everyone reached by referrals in a row, each once, and never
    the referrer, even where referrals form a loop. Rewards count for the user
    they were paid for. Repeated rows count once.
    """
    spent = orders.distinct().groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    paid = rewards.distinct().groupBy(F.col("referred_user_id").alias("user_id")).agg(F.sum("amount").alias("reward"))
    trees = (
        referral_pairs(rewards)
        .join(spent, "user_id", "left")
        .join(paid, "user_id", "left")
        .groupBy("referrer_id")
        .agg(
            F.count_if(F.col("depth") == 1).alias("direct_users"),
            F.count("*").alias("tree_users"),
            F.max("depth").alias("depth"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("reward").alias("reward"),
        )
    )
    referrers = rewards.select("referrer_id").filter(F.col("referrer_id").isNotNull()).distinct()
    return referrers.join(trees, "referrer_id", "left").select(
        "referrer_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("direct_users", "tree_users", "depth")],
        "revenue",
        F.coalesce("reward", F.lit(0)).cast("decimal(20,2)").alias("reward_cost"),
    )
