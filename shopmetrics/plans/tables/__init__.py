"""Table upkeep: full loads with quarantine, partitioned writes, appends,
status merges and incremental refreshes.

Every job that stores data is safe to rerun: loads and merges overwrite their
outputs with results that depend only on their inputs, partitioned writes
replace only the partitions they hold, and status merges take the newest
change with an idempotent ``max``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.operators.order_status import (
    apply_changes,
    merge_changes,
    split_orders,
    unmatched_changes,
)
from shopmetrics.plans.funnel import funnel_by_day
from shopmetrics.sources.schema import (
    FOREIGN_KEYS,
    LOAD_ORDER,
    PRIMARY_KEYS,
    RAW_EVENTS,
    STORED_NAMES,
    STORED_SCHEMAS,
    STRING_LENGTHS,
)

EVENT_BATCHES = T.StructType(
    RAW_EVENTS.fields + [T.StructField("batch_id", T.StringType()), T.StructField("event_date", T.DateType())]
)
EVENTS_BY_DAY = T.StructType(RAW_EVENTS.fields + [T.StructField("event_date", T.DateType(), True)])


def write_events_by_day(events: DataFrame, path: str, num_partitions: int | None = None, replace_all: bool = False) -> None:
    """Write events below ``path`` in one folder per event date (event_date=YYYY-MM-DD).

    Only the dates present in ``events`` are replaced, unless ``replace_all``. Rows
    are range-partitioned on (event_date, event_id): each writer takes a
    contiguous run of days, so most days land in one file, and the sampled
    range bounds split a busy day across several writers.
    """
    dated = events.withColumn("event_date", F.to_date("event_timestamp"))
    keys = (F.col("event_date"), F.col("event_id"))
    spread = dated.repartitionByRange(num_partitions, *keys) if num_partitions else dated.repartitionByRange(*keys)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_events_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_events_by_day` with its declared types."""
    return spark.read.schema(EVENTS_BY_DAY).parquet(path)


# Reasons a row is kept out of a load, in the order they are tested.
REASON_NULL_KEY = "null_key"
REASON_CONFLICTING_KEY = "conflicting_key"
REASON_TOO_LONG = "too_long"
REASON_REPEATED_ROW = "repeated_row"


def _orphan_reason(column: str) -> str:
    return f"orphan_{column}"


def _load_one(
    spark: SparkSession,
    name: str,
    raw: DataFrame,
    root: str,
) -> None:
    """Settle one table: stage annotated rows, then write loaded and quarantined rows."""
    schema = STORED_SCHEMAS[name]
    columns = [f.name for f in schema.fields]
    key = list(PRIMARY_KEYS[name])
    extra = [c for c in raw.columns if c not in columns]
    also = F.struct(*extra) if extra else F.lit(None).cast("string")
    rows = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], also.alias("_also"))
    # Only rows whose key is repeated are compared in full; the rest pass straight through.
    repeated = rows.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
    copies = rows.join(repeated, key, "left_semi").groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_also").alias("_also")
    )
    per_key = copies.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"))
    once = rows.join(repeated, key, "left_anti").withColumns({"_copies": F.lit(1).cast("bigint"), "_versions": F.lit(1).cast("bigint")})
    annotated = once.unionByName(copies.join(per_key, key))

    reasons: list[tuple[Column, str]] = []
    null_key = F.lit(False)
    for part in key:
        null_key = null_key | F.col(part).isNull()
    reasons.append((null_key, REASON_NULL_KEY))
    reasons.append((F.col("_versions") > 1, REASON_CONFLICTING_KEY))
    too_long = F.lit(False)
    for column, limit in STRING_LENGTHS[name].items():
        too_long = too_long | F.coalesce(F.length(column) > F.lit(limit), F.lit(False))
    reasons.append((too_long, REASON_TOO_LONG))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != name:
            continue
        flag = f"_has_{column}"
        parents = spark.read.parquet(f"{root}/{STORED_NAMES[parent]}").select(
            F.col(parent_column).alias(column), F.lit(True).alias(flag)
        )
        annotated = annotated.join(parents, column, "left")
        reasons.append((F.col(column).isNotNull() & F.col(flag).isNull(), _orphan_reason(column)))

    reason = None
    for cond, label in reasons:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    staged_path = f"{root}/_staging/{STORED_NAMES[name]}"
    annotated.select(*columns, "_also", "_copies", reason.alias("_reason")).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    staged.filter(F.col("_reason").isNull()).select(*columns).write.mode("overwrite").parquet(
        f"{root}/{STORED_NAMES[name]}"
    )
    raw_row = F.to_json(F.struct(*[F.col(f"_also.{c}" if c in extra else c).alias(c) for c in raw.columns]), {"ignoreNullFields": "false"})
    rejected = staged.filter(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), raw_row.alias("raw_row"), F.col("_copies").alias("copies")
    )
    extra_copies = staged.filter(F.col("_reason").isNull() & (F.col("_copies") > 1)).select(
        F.lit(REASON_REPEATED_ROW).alias("reason"), raw_row.alias("raw_row"), (F.col("_copies") - 1).alias("copies")
    )
    rejected.unionByName(extra_copies).write.mode("overwrite").parquet(f"{root}/_quarantine/table_name={name}")


def load_levels() -> list[list[str]]:
    """The store tables grouped by depth in the foreign-key graph, parents first.

    Tables of one level reference only tables of earlier levels, so a level's
    tables can be settled in any order.
    """
    parents = {name: {p for c, _, p, _ in FOREIGN_KEYS if c == name} for name in LOAD_ORDER}
    depth: dict[str, int] = {}
    while len(depth) < len(LOAD_ORDER):
        for name in LOAD_ORDER:
            if name not in depth and all(p in depth for p in parents[name]):
                depth[name] = 1 + max((depth[p] for p in parents[name]), default=-1)
    levels: dict[int, list[str]] = {}
    for name in LOAD_ORDER:
        levels.setdefault(depth[name], []).append(name)
    return [levels[d] for d in sorted(levels)]


def load_store_tables(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Full refresh of the six store tables below ``root``, parents first.

    A row loads when its key is non-null and held by no differing row, its
    strings fit their declared lengths, and each non-null foreign key matches
    a row already loaded into the parent table; at most one copy of identical
    rows loads. Every other row goes to ``root/_quarantine`` with its table,
    reason, raw row with all its columns as JSON, and number of copies; each table's rows sit in ``table_name=<table>``. Values
    are never trimmed or recased. Each table is overwritten, so a rerun after
    a stop gives the same tables.

    Returns the per-table counts: rows_read, rows_loaded, rows_quarantined.
    """
    for level in load_levels():
        for name in level:
            _load_one(spark, name, raw[name], root)
    frames = []
    for name in LOAD_ORDER:
        staged = spark.read.parquet(f"{root}/_staging/{STORED_NAMES[name]}")
        frames.append(
            staged.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count_if(F.col("_reason").isNull()).cast("bigint").alias("rows_loaded"),
            ).withColumn("rows_quarantined", F.col("rows_read") - F.col("rows_loaded"))
        )
    summary = frames[0]
    for frame in frames[1:]:
        summary = summary.unionByName(frame)
    summary.write.mode("overwrite").parquet(f"{root}/_load_summary")
    return spark.read.parquet(f"{root}/_load_summary")


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table written by :func:`load_store_tables`, with its declared schema."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(f"{root}/{STORED_NAMES[name]}")


def upsert_order_updates(
    spark: SparkSession,
    orders: DataFrame,
    updates: DataFrame,
    out: str,
    previous_changes: DataFrame | None = None,
) -> DataFrame:
    """Merge the status feed into the orders; writes four tables below ``out``.

    ``orders``: each unambiguous order with its newest change applied.
    ``latest_changes``: the newest change per order, the state a later batch
    merges into (pass it back as ``previous_changes``). ``conflicting_orders``
    and ``unmatched_updates``: rows set aside. Reapplying the same changes, in
    any order or batches, gives the same tables. Returns the stored orders.
    """
    clean, conflicting = split_orders(orders)
    changes = merge_changes(previous_changes, updates)
    changes.write.mode("overwrite").parquet(f"{out}/latest_changes")
    stored_changes = spark.read.parquet(f"{out}/latest_changes")
    known = stored_changes.join(clean.select("order_id"), "order_id", "left_semi")
    apply_changes(clean, known).write.mode("overwrite").parquet(f"{out}/orders")
    conflicting.write.mode("overwrite").parquet(f"{out}/conflicting_orders")
    unmatched_changes(clean, updates).write.mode("overwrite").parquet(f"{out}/unmatched_updates")
    return spark.read.parquet(f"{out}/orders")


DAILY_FUNNEL = T.StructType(
    [
        T.StructField("views", T.LongType()),
        T.StructField("adds", T.LongType()),
        T.StructField("ffl", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def write_daily_funnel(counts: DataFrame, path: str) -> None:
    """Store per-day funnel rows in one folder per day, replacing only those days."""
    (
        counts.select("views", "adds", "ffl", "purchases", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_daily_funnel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_FUNNEL).parquet(path).select("day", "views", "adds", "ffl", "purchases")


def write_event_batch(batch: DataFrame, log: str, batch_id: str) -> None:
    """Store one delivery of events in ``log``, by event date; a rerun replaces it whole."""
    write_events_by_day(batch.select(*RAW_EVENTS.fieldNames()), f"{log}/batch_id={batch_id}", replace_all=True)


def read_event_batches(spark: SparkSession, log: str) -> DataFrame:
    """All deliveries stored by :func:`write_event_batch`."""
    return spark.read.schema(EVENT_BATCHES).option("basePath", log).parquet(log)


def refresh_funnel_days(batch: DataFrame, batch_id: str, log: str, result_path: str) -> None:
    """Add a batch of events to the log and recompute the daily funnel for the days it touches.

    Late days are included; other days are left as they are. The log keeps each
    batch under its id, so later batches see the earlier ones, and rerunning a
    batch changes nothing. Only the touched days' folders are read.
    """
    spark = batch.sparkSession
    write_event_batch(batch, log, batch_id)
    events = read_event_batches(spark, log)
    days = events.filter(F.col("batch_id") == batch_id).select("event_date").distinct()
    write_daily_funnel(funnel_by_day(events.join(days, "event_date", "left_semi")), result_path)
