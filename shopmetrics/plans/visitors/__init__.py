"""Distinct visitors for any range of days, from small stored summaries.

Distinct counts of days don't add up, because visitors return. Sketches of the
days do merge: each summary is a HyperLogLog sketch of one day's visitors, and
the sketch of a range is the union of its days'. Reading a year takes 365 small
rows instead of all its sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 16  # 2^16 registers: a standard error of 0.4 %, in at most 64 KB a day
SUMMARY = "day date, visitors binary"


def daily_summaries(sessions: DataFrame, precision: int = PRECISION) -> DataFrame:
    """day and visitors, a sketch of the distinct non-null users whose sessions start on that day."""
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(F.hll_sketch_agg("user_id", precision).alias("visitors"))


def add_summaries(sessions: DataFrame, path: str) -> None:
    """Append the summaries of newly arrived sessions to those at ``path``.

    What is stored stays as it is. Late sessions of a known day become a second
    summary of it, and sessions delivered twice change no estimate.
    """
    daily_summaries(sessions).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def visitors_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first_day, last_day) with visitors, how many distinct users came in each; 0 if nobody."""
    days = ranges.distinct().select("*", F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("day"))
    counted = days.join(summaries, "day").groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("found"))
    known = counted.select(F.col("first_day").alias("_first"), F.col("last_day").alias("_last"), "found")
    same = (F.col("first_day") == F.col("_first")) & (F.col("last_day") == F.col("_last"))
    return ranges.join(known, same, "left").select(*ranges.columns, F.coalesce("found", F.lit(0)).cast("double").alias("visitors"))


def visitors_by_range(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Distinct visitors in the last 1, 7 and 28 days up to every day from the first to the last with a summary."""
    bounds = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    days = bounds.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("last_day"))
    ranges = days.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days")).withColumn("first_day", F.date_sub("last_day", F.col("days") - 1))
    return visitors_in_ranges(summaries, ranges).select(F.col("last_day").alias("day"), "days", "visitors")
