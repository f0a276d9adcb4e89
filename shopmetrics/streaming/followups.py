"""Streams that watch for what doesn't happen: carts without a purchase, purchases without an order.

Rows count however late they arrive, so what was reported may have to be taken
back. Each batch therefore stores the little that must be remembered of its
rows, and judges anew all sessions that it touches, from what all batches
stored of them. Reports are stored by batch; the newest of each key is valid. A
replayed batch replaces its own rows and reports. What is remembered has no
end, because late rows have none; it lies on disk, and a batch skips files whose
session ids are all below or above its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmetrics.streaming import run_stream

MINUTE = 60_000_000  # microseconds
PAUSE = 30 * MINUTE  # between two visits of a session
ORDER_WITHIN = 60 * MINUTE  # of the purchase, before or after

_CARTS = "session_id long, visit_start long, last_event_at long, products array<long>, missing boolean"
_MISSING = "event_id long, session_id long, user_id long, product_id long, at long, missing boolean"


def _microseconds(at: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), at)


def _timestamp(microseconds: str) -> Column:
    return F.timestamp_add("MICROSECOND", microseconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def _span(at: str, length: int) -> Column:
    """Start of the span of ``length`` microseconds that ``at`` lies in."""
    return F.col(at) - F.pmod(at, F.lit(length))


def _report(
    rows: DataFrame, remember: Callable[[DataFrame], DataFrame], judge: Callable[[DataFrame], DataFrame], reports: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Write for each batch of ``rows`` what ``judge`` finds in all that ``remember`` kept of its sessions.

    ``judge`` marks what is ``missing``. What isn't is written too, to take back
    earlier reports, but for the first batch, which has none before it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = remember(batch)
        kept.write.mode("overwrite").parquet(f"{reports}/rows/batch_id={batch_id}")
        stored = batch.sparkSession.read.schema(f"{kept.schema.toDDL()}, batch_id long").parquet(f"{reports}/rows")
        new = stored.where(F.col("batch_id") == batch_id)
        if batch_id == 0:
            found = judge(new).where("missing")
        else:
            least, most = new.agg(F.min("session_id"), F.max("session_id")).first()
            known = stored.where((F.col("batch_id") < batch_id) & F.col("session_id").between(least, most))
            found = judge(new.unionByName(known.join(new.select("session_id").distinct(), "session_id", "left_semi")))
        found.write.mode("overwrite").parquet(f"{reports}/found/batch_id={batch_id}")

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def _valid(spark: SparkSession, reports: str, schema: str, key: str) -> DataFrame:
    """What is missing by the newest report of each key."""
    stored = spark.read.schema(f"{schema}, batch_id long").parquet(f"{reports}/found")
    newest = stored.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return stored.where("missing").join(newest, [key, "batch_id"])


def _parts_of_visits(events: DataFrame) -> DataFrame:
    """A row for each session, half hour and product put in the cart.

    Events of one half hour are always of one visit, so even a very busy session
    comes down to a few rows before it is put together.
    """
    carted, bought = (F.col("event_type").eqNullSafe(kind) for kind in ("add_to_cart", "purchase"))
    rows = events.select("session_id", "at", carted.alias("carted"), bought.alias("bought"), F.when(carted, F.col("product_id")).alias("product_id"))
    parts = rows.groupBy("session_id", _span("at", PAUSE).alias("half_hour"), "product_id").agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought")
    )
    return parts.drop("half_hour")


def _visits(parts: DataFrame) -> DataFrame:
    """Visits of each session, ``missing`` a purchase if they have a cart and no purchase."""
    in_order = Window.partitionBy("session_id").orderBy("start")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("begins", F.when(F.coalesce(F.col("start") - before >= PAUSE, F.lit(True)), F.col("start")))
    visits = begins.withColumn("visit_start", F.max("begins").over(in_order)).groupBy("session_id", "visit_start")
    return visits.agg(
        F.max("last").alias("last_event_at"),
        F.array_sort(F.collect_set("product_id")).alias("products"),
        (F.bool_or("carted") & ~F.bool_or("bought")).alias("missing"),
    )


def cart_reminders(events: DataFrame, reports: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report visits that put something in the cart and buy nothing, while events stream in.

    A visit is a run of a session's events of any type with less than 30 minutes
    between them. Late events may extend, join or clear visits already reported.
    Read the result with :func:`read_cart_reminders`.
    """
    rows = events.filter(F.col("session_id").isNotNull()).select("session_id", _microseconds("event_timestamp").alias("at"), "event_type", "product_id")
    return _report(rows, _parts_of_visits, _visits, reports, checkpoint, available_now)


def read_cart_reminders(spark: SparkSession, reports: str) -> DataFrame:
    """Carts left alone as of the last batch; a reminder may go out once ``due_at`` has passed."""
    left = _valid(spark, reports, _CARTS, "session_id")
    last = _timestamp("last_event_at")
    return left.select("session_id", _timestamp("visit_start").alias("visit_start"), last.alias("last_event_at"), (last + F.expr("interval 30 minutes")).alias("due_at"), "products")


def _judged_purchases(rows: DataFrame) -> DataFrame:
    """Purchases among ``rows``, ``missing`` an order if none of their session is near.

    Any order in the hour of the purchase is near. Of the hour before only the
    last order can decide, and of the hour after only the first, so each session
    and hour needs no more than these two.
    """
    rows = rows.withColumn("hour", _span("at", ORDER_WITHIN))
    purchases = rows.where("event_id is not null").dropDuplicates(["event_id"])
    orders = rows.where("event_id is null").groupBy("session_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    beside = orders.select("session_id", "first", "last", F.col("hour").alias("own"), F.explode(F.array(*[F.col("hour") + x for x in (-ORDER_WITHIN, F.lit(0), ORDER_WITHIN)])).alias("hour"))
    near = beside.groupBy("session_id", "hour").agg(
        F.max(F.when(F.col("own") <= F.col("hour"), F.col("last"))).alias("before"), F.min(F.when(F.col("own") >= F.col("hour"), F.col("first"))).alias("after")
    )
    ordered = (F.col("at") - F.col("before") <= ORDER_WITHIN) | (F.col("after") - F.col("at") <= ORDER_WITHIN)
    found = purchases.join(near, ["session_id", "hour"], "left")
    return found.select("event_id", "session_id", "user_id", "product_id", "at", (~F.coalesce(ordered, F.lit(False))).alias("missing"))


def missing_orders(events: DataFrame, orders: DataFrame, reports: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report purchases without an order of their session within an hour before or after, while both stream in.

    Purchases without a session are always missing. Read the result with
    :func:`read_missing_orders`.
    """
    purchases = events.filter(F.col("event_type") == "purchase").select("event_id", "session_id", "user_id", "product_id", _microseconds("event_timestamp").alias("at"))
    placed = orders.filter(F.col("session_id").isNotNull()).select("session_id", _microseconds("order_timestamp").alias("at"))
    rows = purchases.unionByName(placed, allowMissingColumns=True)
    return _report(rows, DataFrame.distinct, _judged_purchases, reports, checkpoint, available_now)


def read_missing_orders(spark: SparkSession, reports: str) -> DataFrame:
    """Purchases without an order as of the last batch."""
    missing = _valid(spark, reports, _MISSING, "event_id")
    return missing.select("event_id", "session_id", "user_id", "product_id", _timestamp("at").alias("event_timestamp"))
