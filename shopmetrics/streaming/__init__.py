"""Structured Streaming versions of the store jobs.

Raw tables arrive as files in a folder; each job reads them as a stream with
a declared schema, keeps its progress in a checkpoint folder, and writes a
result table. Stopping a job at any point and starting it again with the same
checkpoint resumes from the last committed batch, so no row is lost or
counted twice:

* appends go to a file sink, whose commit log makes each batch land once;
* running aggregates are written whole by ``foreachBatch`` with an overwrite,
  so replaying a batch rewrites the same table;
* revenue and conversion are counted per batch and stored under the batch id,
  so replaying a batch replaces its counts;
* status changes are written per batch id and merged with an idempotent
  ``max``, so a replay rewrites the same rows.

Redelivered copies are dropped with streaming deduplication on their key.
Because late rows must still count however late they arrive, no watermark
bounds that state: it holds one entry per key, kept in the state store
(RocksDB in sessions made by ``create_session``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from shopmetrics.functions.stats import safe_ratio
from shopmetrics.operators.order_status import apply_changes, latest_changes, split_orders
from shopmetrics.operators.stages import BASIC_STAGES
from shopmetrics.sources.schema import RAW_EVENTS


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored table ``<folder>/<table>`` read as a stream of its files.

    The table may be one file or a folder of part files; the exact-name glob
    takes either, and new part files added to the folder arrive as new input.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}}}")


def run_stream(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start a stream that resumes from ``checkpoint``; with ``available_now``, wait until all stored input is taken."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def ingest_events(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each event_id once to the Parquet table at ``table``.

    Values are stored unchanged; a later copy of an event is dropped however
    late it arrives.
    """
    deduplicated = events.dropDuplicates(["event_id"])
    writer = deduplicated.writeStream.format("parquet").outputMode("append")
    return run_stream(writer, checkpoint, available_now, table)


def read_ingested_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RAW_EVENTS).parquet(table)


def running_funnel(events: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the three-stage funnel current in the table at ``result``.

    Only (stage, session) pairs are kept as state, each once.
    """
    pairs = (
        events.filter(F.col("session_id").isNotNull() & F.col("event_type").isin(*BASIC_STAGES.values()))
        .select("event_type", "session_id")
        .dropDuplicates()
    )
    counts = pairs.groupBy().agg(
        *[F.count_if(F.col("event_type") == stage).cast("bigint").alias(name) for name, stage in BASIC_STAGES.items()]
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
    return run_stream(writer, checkpoint, available_now)


def hourly_event_counts(events: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct events per (event hour, event type), late rows folded into their hour."""
    deduplicated = events.dropDuplicates(["event_id"])
    counts = deduplicated.groupBy(F.window("event_timestamp", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    shaped = counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"), "event_type", "events"
    )
    writer = shaped.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
    return run_stream(writer, checkpoint, available_now)


def _add_up(count: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame], result: str):
    """Count each batch by itself and combine the counts of all batches in the table at ``result``.

    ``count`` sees only the batch's new rows. They are held while it runs, so
    the planner knows their size and can broadcast them to large fixed tables.
    Counts lie beside ``result`` under their batch id: a replay replaces them.
    """
    counts = f"{result.rstrip('/')}_by_batch"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        try:
            new.count()
            counted = count(new)
            counted.write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        finally:
            new.unpersist()
        stored = batch.sparkSession.read.schema(counted.schema).parquet(f"{counts}/batch_id=*")
        combine(stored).write.mode("overwrite").parquet(result)

    return write


def running_channel_revenue(
    orders: DataFrame, users: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Revenue per buyer acquisition channel while orders arrive.

    Exactly repeated order rows count once, however far apart they arrive.
    Each batch joins only its new orders to their buyers.
    """
    people = users.select("user_id", "acquisition_channel").distinct()

    def count(new: DataFrame) -> DataFrame:
        return new.join(people, "user_id").groupBy("acquisition_channel").agg(F.sum("revenue").alias("revenue"))

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("acquisition_channel").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))

    new_orders = orders.select("order_id", "user_id", "revenue").dropDuplicates(["order_id"])
    writer = new_orders.writeStream.outputMode("append").foreachBatch(_add_up(count, combine, result))
    return run_stream(writer, checkpoint, available_now)


def running_conversion(
    orders: DataFrame,
    arms: DataFrame,
    sessions_per_variant: DataFrame,
    result: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-variant sessions and orders kept current while orders arrive.

    ``arms`` holds distinct (session_id, variant) pairs and
    ``sessions_per_variant`` the fixed (variant, sessions) counts; both come
    from the fixed session and assignment tables. Each order is kept once, and
    each batch joins only its new orders to their sessions.
    """
    pairs = (
        orders.filter(F.col("session_id").isNotNull() & F.col("order_id").isNotNull())
        .select("session_id", "order_id")
        .dropDuplicates()
    )

    def count(new: DataFrame) -> DataFrame:
        return new.join(arms, "session_id").groupBy(F.col("variant").alias("order_variant")).agg(F.count("*").alias("orders"))

    def combine(counts: DataFrame) -> DataFrame:
        total = counts.groupBy("order_variant").agg(F.sum("orders").alias("orders"))
        joined = sessions_per_variant.join(total, F.col("variant").eqNullSafe(F.col("order_variant")), "left")
        return joined.select("variant", "sessions", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")).withColumn(
            "conversion_rate", safe_ratio("orders", "sessions")
        )

    writer = pairs.writeStream.outputMode("append").foreachBatch(_add_up(count, combine, result))
    return run_stream(writer, checkpoint, available_now)


def status_changes(
    updates: DataFrame, orders: DataFrame, root: str, checkpoint: str, available_now: bool = True, folders: int = 64
) -> StreamingQuery:
    """Merge a stream of status changes into the orders table below ``root``.

    Orders lie in ``folders`` folders by a hash of order_id. Each batch records
    its newest change per order under its batch id, then rewrites the folders
    it touches from the orders given and all recorded changes, never from what
    it replaces. So a replayed batch gives the same table, and an older change
    that arrives late never replaces a newer one. The first batch writes all
    folders. Read the table with :func:`current_status`.
    """
    base, changes = f"{root}/base", f"{root}/changes"
    folder = F.pmod(F.xxhash64("order_id"), F.lit(folders)).cast("int").alias("folder")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            clean, _ = split_orders(orders)
            clean.select("*", folder).write.mode("overwrite").partitionBy("folder").parquet(base)
        newest = latest_changes(batch).select("*", folder)
        newest.write.mode("overwrite").partitionBy("folder").parquet(f"{changes}/batch_id={batch_id}")
        stored = spark.read.parquet(base)
        recorded = spark.read.schema(_CHANGES).parquet(changes).filter(F.col("batch_id") <= batch_id)
        if batch_id:
            touched = recorded.filter(F.col("batch_id") == batch_id).select("folder").distinct()
            touched = [r["folder"] for r in touched.collect()]  # at most one row for each folder
            stored, recorded = (df.filter(F.col("folder").isin(touched)) for df in (stored, recorded))
        merged = apply_changes(stored.drop("folder"), latest_changes(recorded)).select("*", folder)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(f"{root}/orders")

    writer = updates.writeStream.foreachBatch(write)
    return run_stream(writer, checkpoint, available_now)


_CHANGES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("shipped_to_ffl", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("folder", T.IntegerType()),
    ]
)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """The orders table that :func:`status_changes` keeps."""
    return spark.read.parquet(f"{root}/orders").drop("folder")


__all__ = [
    "run_stream",
    "file_stream",
    "table_stream",
    "ingest_events",
    "read_ingested_events",
    "running_funnel",
    "hourly_event_counts",
    "running_channel_revenue",
    "running_conversion",
    "status_changes",
    "current_status",
]
