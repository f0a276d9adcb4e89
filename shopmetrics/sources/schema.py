"""Declared schemas, keys and string lengths of the store tables.

Two families of schemas exist:

* ``RAW_SCHEMAS``: the tables as exported by the store, read without
  inference. ``shop_events`` carries ``ingested_at``; spend is a daily ledger.
* ``STORED_SCHEMAS``: the six tables a load writes (``create_tables``). Ids are
  64-bit, times are timestamps without time zone, money is decimal(10,2).

Parquet enforces neither keys nor string lengths, so both are listed here and
checked by jobs in :mod:`shopmetrics.plans.quality`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


USERS = _struct(
    ("user_id", _ID),
    ("signup_date", T.DateType()),
    ("state", T.StringType()),
    ("device_type", T.StringType()),
    ("acquisition_channel", T.StringType()),
)
SESSIONS = _struct(
    ("session_id", _ID),
    ("user_id", _ID),
    ("session_start", _TS),
    ("session_end", _TS),
    ("traffic_source", T.StringType()),
    ("device_type", T.StringType()),
)
PRODUCTS = _struct(
    ("product_id", _ID),
    ("product_type", T.StringType()),
    ("caliber", T.StringType()),
    ("manufacturer", T.StringType()),
    ("requires_ffl", T.BooleanType()),
    ("price", _MONEY),
    ("cost", _MONEY),
)
EVENTS = _struct(
    ("event_id", _ID),
    ("session_id", _ID),
    ("user_id", _ID),
    ("event_type", T.StringType()),
    ("product_id", _ID),
    ("event_timestamp", _TS),
)
RAW_EVENTS = T.StructType(EVENTS.fields + [T.StructField("ingested_at", _TS, True)])
ORDERS = _struct(
    ("order_id", _ID),
    ("user_id", _ID),
    ("session_id", _ID),
    ("order_timestamp", _TS),
    ("order_status", T.StringType()),
    ("shipped_to_ffl", T.BooleanType()),
    ("revenue", _MONEY),
)
ORDER_UPDATES = _struct(
    ("order_id", _ID),
    ("order_status", T.StringType()),
    ("shipped_to_ffl", T.BooleanType()),
    ("updated_at", _TS),
    ("update_source", T.StringType()),
)
ASSIGNMENTS = _struct(
    ("user_id", _ID),
    ("experiment_name", T.StringType()),
    ("variant", T.StringType()),
    ("assignment_date", T.DateType()),
)
CHANNEL_SPEND = _struct(
    ("spend_date", T.DateType()),
    ("channel", T.StringType()),
    ("cost", T.DoubleType()),
)
ORDER_LINES = _struct(
    ("order_line_id", _ID),
    ("order_id", _ID),
    ("product_id", _ID),
    ("quantity", T.LongType()),
    ("line_amount", _MONEY),
)
REFERRAL_REWARDS = _struct(
    ("reward_id", _ID),
    ("referrer_id", _ID),
    ("referred_user_id", _ID),
    ("reward_kind", T.StringType()),
    ("amount", _MONEY),
    ("granted_at", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": USERS,
    "shop_products": PRODUCTS,
    "shop_sessions": SESSIONS,
    "shop_events": RAW_EVENTS,
    "shop_orders": ORDERS,
    "order_updates": ORDER_UPDATES,
    "experiment_assignments": ASSIGNMENTS,
    "channel_spend": CHANNEL_SPEND,
    "order_lines": ORDER_LINES,
    "referral_rewards": REFERRAL_REWARDS,
}

# The six stored tables, keyed by the raw table each one is loaded from.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": USERS,
    "shop_products": PRODUCTS,
    "shop_sessions": SESSIONS,
    "shop_events": EVENTS,
    "shop_orders": ORDERS,
    "experiment_assignments": ASSIGNMENTS,
}

# Name of each stored table in the catalog.
STORED_NAMES: dict[str, str] = {
    "shop_users": "users",
    "shop_products": "products",
    "shop_sessions": "sessions",
    "shop_events": "events",
    "shop_orders": "orders",
    "experiment_assignments": "experiment_assignments",
}

# Primary key columns per store table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_users": ("user_id",),
    "shop_products": ("product_id",),
    "shop_sessions": ("session_id",),
    "shop_events": ("event_id",),
    "shop_orders": ("order_id",),
    "experiment_assignments": ("user_id", "experiment_name"),
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_sessions", "user_id", "shop_users", "user_id"),
    ("shop_events", "session_id", "shop_sessions", "session_id"),
    ("shop_events", "user_id", "shop_users", "user_id"),
    ("shop_events", "product_id", "shop_products", "product_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("shop_orders", "session_id", "shop_sessions", "session_id"),
    ("experiment_assignments", "user_id", "shop_users", "user_id"),
)

# Declared VARCHAR lengths of the stored string columns.
STRING_LENGTHS: dict[str, dict[str, int]] = {
    "shop_users": {"state": 10, "device_type": 20, "acquisition_channel": 50},
    "shop_sessions": {"traffic_source": 50, "device_type": 20},
    "shop_products": {"product_type": 50, "caliber": 20, "manufacturer": 50},
    "shop_events": {"event_type": 50},
    "shop_orders": {"order_status": 50},
    "experiment_assignments": {"experiment_name": 100, "variant": 20},
}

# Parents before children: the order in which a full load settles tables.
LOAD_ORDER: tuple[str, ...] = (
    "shop_users",
    "shop_products",
    "shop_sessions",
    "shop_events",
    "shop_orders",
    "experiment_assignments",
)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Declare the store database and its six typed Parquet tables.

    Each table is an external catalog table at ``location/<name>``, so the
    data outlives the session's catalog. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for raw_name, schema in STORED_SCHEMAS.items():
        name = f"{database}.{STORED_NAMES[raw_name]}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name,
                path=f"{location.rstrip('/')}/{STORED_NAMES[raw_name]}",
                source="parquet",
                schema=schema,
            )
        created.append(name)
    return created
