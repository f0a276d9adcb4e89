"""Reading and writing store tables.

Tables are read with their declared schema, never inferred, so a drifting
export fails loudly instead of silently changing types. Parquet is the default;
tables kept in a database are read over JDBC in parallel key ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.sources.schema import RAW_SCHEMAS


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read files at ``path`` with a declared schema.

    The result is exactly the stored rows: repeats, NULLs and text as they
    are. Filters and projections applied later reach the scan.
    """
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    key: str,
    num_partitions: int,
    lower_bound: int,
    upper_bound: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``key``.

    Spark's range split gives the first range every key below the lower
    bound plus NULL keys, and the last every key above the upper bound, so no
    row is lost or read twice however the bounds are chosen. Pass bounds from
    :func:`jdbc_key_bounds`. The declared schema becomes the custom column
    types, and the columns are cast so the result has the declared types.
    """
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties={**(properties or {}), "customSchema": custom},
    )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_key_bounds(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None
) -> tuple[int, int]:
    """Smallest and largest ``key`` in a database table, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return 0, 1
    return int(lo), int(hi) + 1


def append_table(df: DataFrame, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Append a batch to a table, matching columns by name, in one write.

    Columns are picked and cast by name from the declared schema, so a batch
    whose columns come in another order lands in the right columns. A single
    write job commits all of the batch's files together; existing files are
    not touched.
    """
    by_name = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"batch lacks columns {missing}")
    aligned = df.select([F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode("append").format(fmt).save(path)


def literal_spend(
    spark: SparkSession,
    rows: tuple[tuple[str, float], ...] = (
        # Marketing spend per channel used when no ledger exists.
        ("paid_search", 2000.0),
        ("organic", 500.0),
        ("email", 300.0),
        ("social", 800.0),
    ),
) -> DataFrame:
    """A small spend table given inline, one row per channel."""
    return spark.createDataFrame(list(rows), "channel string, cost double")


@dataclass
class ShopTables:
    """Lazy access to the raw store tables of one folder.

    Each attribute reads ``<folder>/<table>.parquet`` with its declared raw
    schema; nothing is scanned until an action runs.
    """

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = f"{self.folder.rstrip('/')}/{name}.parquet"
            self._cache[name] = read_table(self.spark, path, RAW_SCHEMAS[name])
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def sessions(self) -> DataFrame:
        return self.table("shop_sessions")

    @property
    def events(self) -> DataFrame:
        return self.table("shop_events")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def assignments(self) -> DataFrame:
        return self.table("experiment_assignments")

    @property
    def rewards(self) -> DataFrame:
        return self.table("referral_rewards")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def spend(self) -> DataFrame:
        return self.table("channel_spend")


def overwrite_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Replace a database table's rows, keeping the table and its definition.

    The table is truncated rather than dropped, so its declared types and
    constraints stay. Tables referenced by foreign keys cannot be truncated
    this way; check and load those through files instead.
    """
    aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    (
        aligned.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def append_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Append rows to a database table by column name, in batched inserts per task."""
    aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties or {})
