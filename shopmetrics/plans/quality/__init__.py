"""Data-quality checks on the raw store tables.

Parquet enforces neither keys nor lengths, so these jobs report what a
database would have rejected: NULL or repeated primary keys, orphaned
foreign keys, strings longer than their declared length, and events or
orders whose user disagrees with their session's. Each check aggregates
before it joins, so a value held by a third of the rows is one row by the
time it meets another table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.dates import microseconds_between, minutes_between
from shopmetrics.functions.flags import is_regulated
from shopmetrics.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS, STRING_LENGTHS


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def key_summary(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows, NULL-key rows, repeated keys, their rows, and differing keys.

    Rows are counted per key from the key columns alone; whole rows are only
    compared where a key is repeated.
    """
    null_key = F.lit(False)
    for part in key:
        null_key = null_key | F.col(part).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", null_key)
    again = ~F.col("null_key") & (F.col("n") > 1)
    repeated = per_key.filter(again).select(*key)
    versions = df.join(repeated, list(key), "left_semi").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
    counts = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("null_key"), F.col("n"))).alias("null_key_rows"),
        F.count_if(again).alias("duplicated_keys"),
        F.sum(F.when(again, F.col("n"))).alias("rows_with_duplicated_key"),
    )
    differing = versions.agg(F.count_if(F.col("versions") > 1).alias("differing_keys"))
    both = counts.unionByName(differing, allowMissingColumns=True)  # one row each
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns])


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key findings for each store table, one row per table."""
    frames = [
        key_summary(tables[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in PRIMARY_KEYS.items()
    ]
    return _union(frames)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose non-null reference has no parent, and their distinct values."""
    values = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column))
    missing = values.join(keys, column, "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts for each of the seven store foreign keys; NULL references are valid."""
    frames = [
        orphans(tables[child], column, tables[parent], parent_column).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            "orphan_rows",
            "orphan_values",
        )
        for child, column, parent, parent_column in FOREIGN_KEYS
    ]
    return _union(frames)


def length_report(df: DataFrame, table: str, lengths: Mapping[str, int]) -> DataFrame:
    """Per declared string column: rows longer than the limit, and the longest value.

    Length counts characters, spaces included; NULL is never too long. All of
    a table's columns are measured in one pass.
    """
    aggregated = df.agg(
        *[
            F.count_if(F.length(c) > F.lit(limit)).cast("bigint").alias(f"{c}__over")
            for c, limit in lengths.items()
        ],
        *[F.max(F.length(c)).cast("int").alias(f"{c}__longest") for c in lengths],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(limit).cast("int").alias("max_length"),
                    F.col(f"{c}__over").alias("rows_too_long"),
                    F.col(f"{c}__longest").alias("longest"),
                )
                for c, limit in lengths.items()
            ]
        )
    )
    return aggregated.select(rows)


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast each declared column to its declared type, dropping undeclared ones."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_report(tables: Mapping[str, DataFrame], schemas: Mapping) -> DataFrame:
    """Over-long string values in every declared column of the six store tables."""
    frames = [
        length_report(conform(tables[name], schemas[name]), name, lengths)
        for name, lengths in STRING_LENGTHS.items()
    ]
    return _union(frames)


def user_consistency(source: DataFrame, key: str, sessions: DataFrame, name: str) -> DataFrame:
    """Distinct rows checked against their session's users, and the mismatches.

    A row is checked when its user and session are non-null and the session
    has a non-null user; it mismatches when no row of that session names its
    user.
    """
    pairs = (
        sessions.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
    )
    named = source.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    rows = named.select(key, "session_id", "user_id").distinct()
    checked = rows.join(pairs.select("session_id").distinct(), "session_id", "left_semi")
    matched = checked.join(pairs.withColumn("matched", F.lit(True)), ["session_id", "user_id"], "left")
    return matched.agg(
        F.lit(name).alias("source_table"),
        F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
        F.count_if(F.col("matched").isNull()).cast("bigint").alias("mismatched_rows"),
    )


def check_user_consistency(events: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events and orders whose user differs from their session's user."""
    return user_consistency(events, "event_id", sessions, "shop_events").unionByName(
        user_consistency(orders, "order_id", sessions, "shop_orders")
    )


def session_durations(sessions: DataFrame) -> DataFrame:
    """Minutes from start to end per distinct session row; negative when reversed."""
    return sessions.select("session_id", "session_start", "session_end").distinct().select(
        "session_id", "session_start", minutes_between("session_start", "session_end").alias("duration_minutes")
    )


# Arrival-delay buckets as (name, upper bound in microseconds), in order.
LATENESS_BUCKETS = (
    ("under_1m", 60_000_000),
    ("1m_to_1h", 3_600_000_000),
    ("1h_to_1d", 86_400_000_000),
    ("over_1d", None),
)


def event_lateness(events: DataFrame) -> DataFrame:
    """Distinct events per delay bucket between event time and ingestion; always four rows."""
    delay = microseconds_between("event_timestamp", "ingested_at")
    bucket = None
    for name, bound in LATENESS_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(name))
        elif bucket is None:
            bucket = F.when(delay < bound, F.lit(name))
        else:
            bucket = bucket.when(delay < bound, F.lit(name))
    per_event = events.select("event_id", bucket.alias("bucket")).distinct()
    counts = per_event.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("bucket") == name).alias(f"n{i}") for i, (name, _) in enumerate(LATENESS_BUCKETS)],
    )
    rows = counts.select(
        "total",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("bucket"), F.col(f"n{i}").cast("bigint").alias("events"))
                    for i, (name, _) in enumerate(LATENESS_BUCKETS)
                ]
            )
        ),
    )
    return rows.select("bucket", "events", F.try_divide(F.col("events").cast("double"), F.col("total")).alias("share"))


def membership_flags(products: DataFrame) -> DataFrame:
    """Regulated flag from the product type, and whether the stored flag disagrees."""
    regulated = is_regulated("product_type")
    return products.select(
        "product_id",
        "product_type",
        "requires_ffl",
        regulated.alias("is_regulated"),
        F.coalesce(F.col("requires_ffl") != regulated, F.lit(False)).alias("ffl_mismatch"),
    )
