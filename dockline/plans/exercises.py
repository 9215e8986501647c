"""Batch exercises around the feed: joins, caching and typed rows.

They use the shop tables (``web_orders``, ``web_users``) and the lake table,
and show how the same result is reached with different physical plans.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dockline import schemas
from dockline.operators import joins, profiling
from dockline.sources import tables

ORDERS, USERS, READINGS = "web_orders", "web_users", "station_readings"

# DuckDB SQL, over the tables as views, that states what the jobs below return.
ORDERS_USERS_JOIN_SQL = """
SELECT o.transaction_id, o.quantity, o.users_id, o.amount, o.state, o.items,
       u.uid, u.login, u.email, u.user_state
FROM web_orders o JOIN web_users u ON o.users_id = u.uid
"""
READINGS_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM station_readings"
LITERAL_ROWS_TABLE_SQL = "SELECT uid, login, email, user_state FROM web_users"


def orders_users_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order joined to its user on ``users_id = uid``, shuffling both sides."""
    orders = tables.read_table(spark, tables_dir, ORDERS)
    users = tables.read_table(spark, tables_dir, USERS)
    return joins.shuffle_join(orders, users, "users_id", "uid")


def orders_users_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join with the user side broadcast, after its size is checked."""
    orders = tables.read_table(spark, tables_dir, ORDERS)
    users = tables.read_table(spark, tables_dir, USERS)
    return joins.broadcast_join(orders, users, "users_id", "uid")


def _stand_in_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids ``0 .. n-1`` where n is the lake table's row count."""
    n = tables.read_table(spark, tables_dir, READINGS).count()
    return tables.id_range(spark, n)


def cached_count(ids: DataFrame, level: StorageLevel | None = None) -> DataFrame:
    """Persist ``ids``, fill the copy with one count, and count again from it.

    The returned one-row frame reads the persisted copy, not the source.  Spark
    keeps one copy per plan, so an earlier copy at another level is released.
    """
    ids.unpersist(blocking=True)
    persisted = ids.persist(level) if level is not None else ids.cache()
    persisted.count()
    return profiling.row_count(persisted)


def id_range_cached_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stand-in id table from an in-memory cache."""
    return cached_count(_stand_in_ids(spark, tables_dir))


def id_range_disk_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stand-in id table from a disk-only copy."""
    return cached_count(_stand_in_ids(spark, tables_dir), StorageLevel.DISK_ONLY)


def literal_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user rows under the declared DDL schema, every value kept as given."""
    return tables.apply_ddl_schema(tables.read_table(spark, tables_dir, USERS), schemas.WEB_USER_DDL)
