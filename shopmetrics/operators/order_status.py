"""Current order status: merging the status-change feed into the orders.

The latest change of an order is the one with the greatest ``updated_at``.
It is found with ``max`` over a struct led by ``updated_at``; that aggregate
combines map-side, and because ``max`` is associative, commutative and
idempotent, merging changes in any order, in any batches, or twice, gives the
same table. Ties on ``updated_at`` break on the rest of the struct, so the
result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "session_id",
    "order_timestamp",
    "order_status",
    "shipped_to_ffl",
    "revenue",
)


def latest_changes(updates: DataFrame) -> DataFrame:
    """(order_id, updated_at, order_status, shipped_to_ffl): the newest change per order."""
    newest = (
        updates.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("updated_at", "order_status", "shipped_to_ffl")).alias("u"))
    )
    return newest.select("order_id", "u.updated_at", "u.order_status", "u.shipped_to_ffl")


def merge_changes(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Fold a batch of changes into the newest-change table kept so far."""
    batch = updates.select("order_id", "updated_at", "order_status", "shipped_to_ffl")
    if previous is not None:
        batch = previous.select("order_id", "updated_at", "order_status", "shipped_to_ffl").unionByName(batch)
    return latest_changes(batch)


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders that merge, order rows set aside).

    Exact copies count once. An order_id held by several differing rows is
    ambiguous and set aside whole rather than merged. Rows of an id are all equal
    if its least and greatest row are, so one pass finds the clean orders.
    """
    row = F.struct(*ORDER_COLUMNS)
    ends = orders.groupBy("order_id").agg(F.min(row).alias("least"), F.max(row).alias("most"))
    clean = ends.filter(F.col("least") == F.col("most")).select("least.*")
    differing = ends.filter(F.col("least") != F.col("most")).select("order_id")
    return clean, orders.select(*ORDER_COLUMNS).join(differing, "order_id", "left_semi").distinct()


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders carrying their newest change.

    The change sets order_status and, when its flag is non-null,
    shipped_to_ffl; other columns keep their values. last_updated_at is the
    applied change's time, NULL for orders without changes.
    """
    joined = base.join(
        changes.select(
            "order_id",
            F.col("updated_at").alias("last_updated_at"),
            F.col("order_status").alias("new_status"),
            F.col("shipped_to_ffl").alias("new_flag"),
            F.lit(True).alias("changed"),
        ),
        "order_id",
        "left",
    )
    return joined.select(
        "order_id",
        "user_id",
        "session_id",
        "order_timestamp",
        F.when(F.col("changed"), F.col("new_status")).otherwise(F.col("order_status")).alias("order_status"),
        F.coalesce(F.col("new_flag"), F.col("shipped_to_ffl")).alias("shipped_to_ffl"),
        "revenue",
        "last_updated_at",
    )


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per unambiguous order with its latest status (the upsert result)."""
    clean, _ = split_orders(orders)
    return apply_changes(clean, latest_changes(updates))


def unmatched_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes naming no order of the base table; they change nothing."""
    known = orders.select("order_id").distinct()
    return updates.join(known, "order_id", "left_anti")
