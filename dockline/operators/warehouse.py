"""The warehouse table and the loads into it.

The table holds the 17 lake columns with the integer counts widened to 64
bits, plus ``ingest_date``, the day of the load that brought the row in.  It
is partitioned by that load day, never by the reading's own ``timestamp``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import schemas, workspace
from dockline.functions import notifications


def warehouse_columns(readings: DataFrame, load_date: dt.date | Column) -> list[Column]:
    """Lake columns in lake order, the counts as BIGINT, then ``ingest_date``."""
    columns = []
    for name in schemas.READING_COLUMNS:
        col = F.col(name)
        columns.append((col.cast("bigint") if name in schemas.WIDENED_COLUMNS else col).alias(name))
    columns.append((load_date if isinstance(load_date, Column) else F.lit(load_date)).cast("date").alias(schemas.INGEST_DATE))
    return columns


def to_warehouse_rows(readings: DataFrame, load_date: dt.date | Column) -> DataFrame:
    """Readings in warehouse shape for one load day."""
    return readings.select(*warehouse_columns(readings, load_date))


def warehouse_ddl(table: str, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for the commented, load-day-partitioned table."""
    lines = []
    for field in schemas.READING.fields:
        sql_type = "BIGINT" if field.name in schemas.WIDENED_COLUMNS else field.dataType.simpleString().upper()
        comment = schemas.WAREHOUSE_COMMENTS[field.name].replace("'", "\\'")
        lines.append(f"  `{field.name}` {sql_type} COMMENT '{comment}'")
    lines.append(f"  `{schemas.INGEST_DATE}` DATE COMMENT 'Day of the load that brought the row in'")
    location_clause = f"\nLOCATION '{location}'" if location else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {table} (\n"
        + ",\n".join(lines)
        + f"\n) USING parquet\nPARTITIONED BY (`{schemas.INGEST_DATE}`){location_clause}"
    )


def create_warehouse(spark: SparkSession, namespace: str, table: str, location: str | None = None) -> str:
    """Create the namespace and the table if absent; return the table's full name."""
    db_location = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{db_location}")
    full_name = f"{namespace}.{table}"
    spark.sql(warehouse_ddl(full_name))
    return full_name


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def landing_folder(spark: SparkSession, table: str) -> str:
    """Folder beside a table where rows of announced files wait for the table."""
    return f"{table_location(spark, table).rstrip('/')}_landing"


def has_stream_log(spark: SparkSession, table: str) -> bool:
    """True when a streaming file sink writes the table (it keeps a commit log there).

    Readers of such a table list only the files in that log, so rows appended
    by a batch insert would stay invisible.
    """
    return workspace.path_exists(spark, f"{table_location(spark, table)}/_spark_metadata")


def decoded_notifications(notices: DataFrame) -> DataFrame:
    """One row per notification with ``bucket`` and ``name`` decoded from ``data``."""
    decoded = notices.select("*", notifications.decode_notification(F.col("data")).alias("object"))
    return decoded.select(
        "message_id",
        "publish_time",
        "event_type",
        F.col("object.bucket").alias("bucket"),
        F.col("object.name").alias("name"),
    )


def data_file_uris(decoded: DataFrame) -> DataFrame:
    """Notifications that name a data file, with each object's URI.

    The event type is not consulted; rows without a bucket or a name are dropped.
    """
    kept = decoded.where(
        F.col("bucket").isNotNull() & F.col("name").isNotNull() & notifications.is_data_file(F.col("name"))
    )
    return kept.select("message_id", notifications.object_uri(F.col("bucket"), F.col("name")).alias("uri"))


def first_announcements(decoded: DataFrame, lake_prefix: str) -> DataFrame:
    """Lake file names announced by data-file notifications, with the time of the first (``announced_at``).

    The name under ``lake_prefix`` is the lake file's base name.  Checksum and
    export objects also pass the data-file test; they simply match no lake
    file later and load nothing.
    """
    kept = decoded.where(F.col("name").isNotNull() & notifications.is_data_file(F.col("name")))
    stripped = F.when(
        F.col("name").startswith(lake_prefix), F.substring(F.col("name"), len(lake_prefix) + 1, 1 << 30)
    )
    named = kept.select(stripped.alias("lake_file"), "publish_time").where(F.col("lake_file").isNotNull())
    return named.groupBy("lake_file").agg(F.min("publish_time").alias("announced_at"))


def file_deliveries(lake_rows: DataFrame, announcements: DataFrame) -> DataFrame:
    """How each lake file was delivered: its readings, its announcement and how long that took.

    ``delay_seconds`` runs from the file's newest reading; a file without an
    announcement is ``recovered``.
    """
    files = lake_rows.groupBy("lake_file").agg(F.count("*").alias("readings"), F.max("timestamp").alias("newest"))
    delay = (F.unix_micros("announced_at") - F.unix_micros("newest")) / 1_000_000.0
    return files.join(announcements, "lake_file", "left").select(
        "lake_file", "readings", "announced_at", delay.alias("delay_seconds"), F.col("announced_at").isNull().alias("recovered"))
