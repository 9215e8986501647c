"""Jobs from the lake to the mart: incremental loads, staging and the station mart.

The lake is a folder of Parquet files written by the feed stream.  The loader
reads it as a file stream with its own checkpoint, so each committed file is
loaded exactly once however often the job runs.  A notification-driven load
keeps a ledger of the files announced so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import schemas, workspace
from dockline.operators import models, timelines, warehouse
from dockline.plans import feed
from dockline.sources import tables
from dockline.streaming import sinks

READINGS = "station_readings"
NOTIFICATIONS = "file_notifications"

# Object-name prefix under which the lake's files live in the bucket.
LAKE_PREFIX = "bikes/"

# Upper bound on lake files per micro-batch of a backfill load.
MAX_FILES_PER_LOAD_BATCH = 1000

# Up to this many names of new files go into the filter of the lake scan.
FILTERED_NAMES = 10_000

# Up to this many names are sent to every task, some 30 MB.  A join by shuffling would move all rows of the lake.
BROADCAST_NAMES = 200_000


WAREHOUSE_RUN = "run_date date, new_files bigint, new_readings bigint, warehouse_readings bigint, mart_rows bigint"

# DuckDB SQL, over the tables as views, that states what the jobs below return.
DECODED_NOTIFICATIONS_SQL = """
SELECT message_id, publish_time, event_type,
       json_extract_string(doc, '$.bucket') AS bucket,
       json_extract_string(doc, '$.name') AS name
FROM (
  SELECT *, CASE WHEN json_type(txt) = 'OBJECT' THEN txt END AS doc
  FROM (SELECT *, try(json(decode(from_base64(data)))) AS txt FROM file_notifications)
)
"""

DATA_FILE_URIS_SQL = f"""
SELECT message_id, 'gs://' || bucket || '/' || name AS uri
FROM ({DECODED_NOTIFICATIONS_SQL})
WHERE bucket IS NOT NULL AND name IS NOT NULL AND contains(name, 'parquet')
"""

WAREHOUSE_COLUMNS_SQL = """
CAST(total_count AS BIGINT) AS total_count, stationcode, name, is_installed,
CAST(capacity AS BIGINT) AS capacity, CAST(numdocksavailable AS BIGINT) AS numdocksavailable,
CAST(numbikesavailable AS BIGINT) AS numbikesavailable, CAST(mechanical AS BIGINT) AS mechanical,
CAST(ebike AS BIGINT) AS ebike, is_renting, is_returning, duedate, logitude, latitude,
nom_arrondissement_communes, code_insee_commune, "timestamp"
"""

LAKE_TO_WAREHOUSE_SQL = f"""
SELECT {WAREHOUSE_COLUMNS_SQL}, current_date AS ingest_date FROM station_readings
"""

NOTIFICATION_LOAD_SQL = f"""
SELECT {WAREHOUSE_COLUMNS_SQL}, current_date AS ingest_date FROM station_readings
WHERE lake_file IN (
  SELECT substr(name, 7) FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE contains(name, 'parquet') AND starts_with(name, 'bikes/')
)
"""

# Each file belongs to the first day that announces it.
STANDING_WAREHOUSE_RUNS_SQL = f"""
WITH notices AS (
  SELECT CAST(publish_time AS DATE) AS run_date, substr(name, 7) AS lake_file FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE contains(name, 'parquet') AND starts_with(name, 'bikes/')
), files AS (SELECT lake_file, min(run_date) AS run_date FROM notices GROUP BY ALL),
loaded AS (SELECT * FROM station_readings JOIN files USING (lake_file)),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(publish_time AS DATE)), max(CAST(publish_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM file_notifications
)
SELECT run_date,
       (SELECT count(DISTINCT lake_file) FROM loaded l WHERE l.run_date = d.run_date) AS new_files,
       (SELECT count(*) FROM loaded l WHERE l.run_date = d.run_date) AS new_readings,
       (SELECT count(*) FROM loaded l WHERE l.run_date <= d.run_date) AS warehouse_readings,
       (SELECT count(DISTINCT (stationcode, name)) FROM loaded l WHERE l.run_date <= d.run_date) AS mart_rows
FROM days d
"""

WAREHOUSE_RECOVERY_SQL = f"""
WITH announced AS (
  SELECT substr(name, 7) AS lake_file, min(publish_time) AS announced_at FROM ({DECODED_NOTIFICATIONS_SQL})
  WHERE contains(name, 'parquet') AND starts_with(name, 'bikes/') GROUP BY ALL
), files AS (SELECT lake_file, count(*) AS readings, max("timestamp") AS newest FROM station_readings GROUP BY ALL)
SELECT lake_file, readings, announced_at, (epoch_us(announced_at) - epoch_us(newest)) / 1000000.0 AS delay_seconds,
       announced_at IS NULL AS recovered
FROM files LEFT JOIN announced USING (lake_file)
"""

STAGING_READINGS_SQL = """
SELECT stationcode AS station_id, name AS station_name, CAST(capacity AS BIGINT) AS capacity,
       CAST(numdocksavailable AS BIGINT) AS number_of_available_docks,
       CAST(numbikesavailable AS BIGINT) AS number_of_available_bikes,
       CAST(mechanical AS BIGINT) AS mechanical, CAST(ebike AS BIGINT) AS electronic_bike,
       duedate AS due_data, is_renting, is_returning
FROM station_readings
"""

STATION_STATS_SQL = """
SELECT stationcode AS station_id, name AS station_name,
       count(numdocksavailable) AS available_docks, count(numbikesavailable) AS available_bikes
FROM station_readings
GROUP BY stationcode, name
"""

FEED_TO_MART_SQL = f"""
SELECT stationcode AS station_id, name AS station_name,
       count(numdocksavailable) AS available_docks, count(numbikesavailable) AS available_bikes
FROM ({feed.FLATTEN_SNAPSHOTS_SQL})
GROUP BY stationcode, name
"""

DEDUPLICATED_STATION_STATS_SQL = f"""
SELECT stationcode AS station_id, name AS station_name,
       count(numdocksavailable) AS available_docks, count(numbikesavailable) AS available_bikes
FROM ({feed.DEDUPLICATED_READINGS_SQL})
GROUP BY stationcode, name
"""

STATION_OCCUPANCY_HOURLY_SQL = """
SELECT stationcode, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       avg(CAST(numdocksavailable AS DOUBLE) / CAST(capacity AS DOUBLE)) AS mean_free_share
FROM station_readings
WHERE stationcode IS NOT NULL AND numdocksavailable IS NOT NULL AND capacity IS NOT NULL AND capacity > 0
GROUP BY stationcode, date_trunc('hour', "timestamp")
"""

STATION_LATEST_STATUS_SQL = f"""
SELECT stationcode, {", ".join(f'"{c}"' for c in models.STATUS_COLUMNS)}
FROM station_readings
WHERE stationcode IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY stationcode
  ORDER BY {", ".join(f'"{c}" DESC NULLS LAST' for c in models.STATUS_COLUMNS)}
) = 1
"""


def today() -> dt.date:
    """The load day of a run started now, in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()


class Warehouse:
    """Names of one warehouse: a namespace holding the readings table, staging and mart."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.namespace = namespace
        self.readings = warehouse.create_warehouse(spark, namespace, "readings", location)
        self.staging = f"{namespace}.staging_bikes"
        self.mart = f"{namespace}.station_stats"
        self.ledger = f"{namespace}.announced_files"
        self.landed = f"{namespace}.landed_loads"

    @classmethod
    def under(cls, spark: SparkSession, work: str) -> "Warehouse":
        """The warehouse of a work folder, created on the first run."""
        return cls(spark, workspace.namespace_of("warehouse", work), f"{work}/warehouse")


def load_lake(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    load_date: dt.date,
    glob: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_LOAD_BATCH,
) -> None:
    """Append every lake file committed since the last run to the warehouse table.

    The file stream's checkpoint records which files were loaded, so a rerun
    with nothing new adds no rows, and new files bring exactly their rows with
    this run's ``load_date``.  Reading the lake by its root honours the lake's
    own commit log, so half-written files are never loaded.  The table then
    belongs to this loader: readers list the files in its sink log, so batch
    inserts into the same table would not be seen.
    """
    if workspace.path_exists(spark, warehouse.landing_folder(spark, table)):
        raise ValueError(f"{table} is filled from notifications; give the lake loader its own table")
    if not warehouse.has_stream_log(spark, table) and spark.table(table).limit(1).count() > 0:
        raise ValueError(f"{table} already holds batch-loaded rows; give the lake loader its own table")
    trigger = trigger or sinks.BACKFILL_TRIGGER
    reader = spark.readStream.schema(schemas.READING).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = warehouse.to_warehouse_rows(reader.parquet(lake), load_date)
    query = sinks.start_table_sink(rows, table, checkpoint, trigger, partition_by=[schemas.INGEST_DATE])
    sinks.run_until_caught_up(query, trigger)


def lake_to_warehouse(
    spark: SparkSession,
    tables_dir: str,
    load_date: dt.date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the lake into a new partitioned warehouse table and return the table."""
    work = work_dir or workspace.run_folder(spark, "lake-to-warehouse")
    wh = Warehouse.under(spark, work)
    load_lake(spark, tables.table_files(tables_dir, READINGS), wh.readings, f"{work}/load_checkpoint", load_date or today())
    return spark.table(wh.readings)


def load_new_files(
    spark: SparkSession,
    wh: Warehouse,
    files: DataFrame,
    lake_rows: DataFrame,
    load_date: dt.date,
    filtered_names: int = FILTERED_NAMES,
    broadcast_names: int = BROADCAST_NAMES,
) -> None:
    """Load those of ``files`` (a column ``lake_file``) that the warehouse does not have yet, each exactly once.

    ``lake_rows`` carries each row's ``lake_file``.  New files are entered in the
    ledger as one load.  The rows of every load that waits are written to a
    landing folder, in one pass over the lake each, and then moved into the
    table.  More than one load waits only after a run that failed.
    A run that fails at any point leaves no row behind twice: the next one
    rewrites loads that had not landed and moves the files that are left.
    Up to ``filtered_names`` names also go into the scan's filter, so Parquet
    skips every other row group.  Up to ``broadcast_names`` are sent to the rows
    of the lake, which are written where they are read; Spark decides how to
    join more.

    The table belongs to this loader, so ``load_lake`` must not feed it too.
    """
    if warehouse.has_stream_log(spark, wh.readings):
        raise ValueError(f"{wh.readings} is loaded by a lake stream; give the notification loader its own table")
    landing = warehouse.landing_folder(spark, wh.readings)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.ledger} (lake_file STRING, ingest_date DATE, load STRING) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.landed} (load STRING) USING parquet")
    new = files.select("lake_file").distinct().join(spark.table(wh.ledger).select("lake_file"), "lake_file", "left_anti")
    # One file, so a load is entered whole or not at all.
    new.select("lake_file", F.lit(load_date).alias("ingest_date"), F.lit(workspace.run_token()).alias("load")).coalesce(1).write.insertInto(wh.ledger)

    waiting = spark.table(wh.ledger).join(spark.table(wh.landed), "load", "left_anti")
    names = [row.lake_file for row in waiting.select("lake_file").limit(filtered_names + 1).collect()]
    if names:
        lake = lake_rows.where(F.col("lake_file").isin(names)) if len(names) <= filtered_names else lake_rows
        few = waiting.count() <= broadcast_names
        for load, day in waiting.select("load", schemas.INGEST_DATE).distinct().collect():
            # Partition columns that are constants spare the writer sorting all rows by them.
            own = waiting.where(F.col("load") == load).select("lake_file")
            loaded = lake.join(F.broadcast(own) if few else own, "lake_file", "left_semi")
            rows = loaded.select(F.lit(load).alias("load"), *warehouse.warehouse_columns(loaded, day))
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("load", schemas.INGEST_DATE).parquet(landing)
        waiting.select("load").distinct().coalesce(1).write.insertInto(wh.landed)
    for partition in workspace.landed_partitions(spark, landing):
        column, day = partition.split("=")
        spark.sql(f"ALTER TABLE {wh.readings} ADD IF NOT EXISTS PARTITION ({column} = DATE'{day}')")
    workspace.move_landed_files(spark, landing, warehouse.table_location(spark, wh.readings))
    spark.catalog.refreshTable(wh.readings)


def load_announced_files(
    spark: SparkSession,
    wh: Warehouse,
    notices: DataFrame,
    lake_rows: DataFrame,
    load_date: dt.date,
    filtered_names: int = FILTERED_NAMES,
) -> None:
    """Load the lake files that notifications announce, each file exactly once.

    Undecodable notifications and objects that are not lake data load nothing.
    """
    announced = warehouse.first_announcements(warehouse.decoded_notifications(notices), LAKE_PREFIX)
    load_new_files(spark, wh, announced, lake_rows, load_date, filtered_names)


def start_notification_loader(
    wh: Warehouse,
    notices: DataFrame,
    lake_rows: DataFrame,
    checkpoint: str,
    load_date: dt.date | None = None,
    trigger: dict | None = None,
):
    """Load announced lake files as notifications stream in; returns the running query.

    Each micro-batch of notifications goes through ``load_announced_files``,
    so a file announced in several batches is still loaded once.  Without a
    fixed ``load_date``, each batch uses the day it runs.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_announced_files(batch.sparkSession, wh, batch, lake_rows, load_date or today())

    writer = notices.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or sinks.LIVE_TRIGGER)).start()


def warehouse_recovery(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None, work_dir: str | None = None) -> DataFrame:
    """Load the lake files that no notification announced, and report how every file was delivered.

    They enter the same ledger as announced files, so a notification that comes
    later does not load them again.
    """
    work = work_dir or workspace.run_folder(spark, "warehouse-recovery")
    notification_load(spark, tables_dir, load_date, work)
    lake_rows = tables.read_table(spark, tables_dir, READINGS)
    announcements = warehouse.first_announcements(decoded_notifications(spark, tables_dir), LAKE_PREFIX)
    missed = lake_rows.select("lake_file").distinct().join(announcements, "lake_file", "left_anti")
    load_new_files(spark, Warehouse.under(spark, work), missed, lake_rows, load_date or today())
    return warehouse.file_deliveries(lake_rows, announcements)


def warehouse_run(spark: SparkSession, wh: Warehouse, notices: DataFrame, lake_rows: DataFrame, run_date: dt.date) -> tuple:
    """One day's run: load what ``notices`` announce and rebuild the mart.

    Returns the day, the files and readings that the warehouse has from it, all
    its readings, and the mart's rows.
    """
    load_announced_files(spark, wh, notices, lake_rows, run_date)
    publish_models(spark, wh)
    own = F.col(schemas.INGEST_DATE) == F.lit(run_date)
    loaded = spark.table(wh.ledger).where(own).join(lake_rows.select("lake_file"), "lake_file", "left_semi").count()
    readings = spark.table(wh.readings).agg(F.count_if(own), F.count("*")).first()
    return run_date, loaded, *readings, spark.table(wh.mart).count()


def notification_load(
    spark: SparkSession,
    tables_dir: str,
    load_date: dt.date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the lake files announced by the bucket's notifications; return the table."""
    work = work_dir or workspace.run_folder(spark, "notification-load")
    wh = Warehouse.under(spark, work)
    load_announced_files(
        spark,
        wh,
        tables.read_table(spark, tables_dir, NOTIFICATIONS),
        tables.read_table(spark, tables_dir, READINGS),
        load_date or today(),
    )
    return spark.table(wh.readings)


def standing_warehouse_runs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the warehouse and rebuild the mart once for each day of notifications; one row per run.

    All runs share the warehouse of ``work_dir``: each finds the tables of the
    runs before it and adds only the files that its day announces first.  A run
    that is repeated adds nothing, so a day can always be run again.
    """
    work = work_dir or workspace.run_folder(spark, "standing-warehouse")
    notices = tables.read_table(spark, tables_dir, NOTIFICATIONS)
    published = F.date_from_unix_date(timelines.utc_day(F.col("publish_time")))
    first, last = notices.agg(F.min(published), F.max(published)).first()
    runs = []
    for number in range((last - first).days + 1 if first else 0):
        run_date = first + dt.timedelta(days=number)
        runs.append(warehouse_run(spark, Warehouse.under(spark, work), notices.where(published == F.lit(run_date)),
                                  tables.read_table(spark, tables_dir, READINGS), run_date))
    return spark.createDataFrame(runs, WAREHOUSE_RUN)


def decoded_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notification with the bucket and object name decoded from its data."""
    return warehouse.decoded_notifications(tables.read_table(spark, tables_dir, NOTIFICATIONS))


def data_file_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URIs of the data files the notifications name."""
    return warehouse.data_file_uris(decoded_notifications(spark, tables_dir))


def _warehouse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake table in warehouse shape, for jobs that treat it as the warehouse."""
    readings = tables.read_table(spark, tables_dir, READINGS)
    return readings.select(
        *[(F.col(c).cast("bigint") if c in schemas.WIDENED_COLUMNS else F.col(c)).alias(c)
          for c in schemas.READING_COLUMNS]
    )


def staging_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging relation as a view over the warehouse readings and return it."""
    view = f"staging_bikes_{workspace.run_token()}"
    models.stage_readings(_warehouse_readings(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def deduplicated_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station mart over feed readings, with redelivered messages counted once."""
    readings = feed.deduplicated_readings(spark, tables_dir)
    return models.order_station_stats(models.station_stats(models.stage_readings(readings)))


def start_incremental_mart(
    spark: SparkSession,
    lake: str,
    mart_table: str,
    checkpoint: str,
    glob: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_LOAD_BATCH,
):
    """Keep the station mart up to date from new lake files only; returns the running query.

    The counts are additive, so a streaming aggregation holds one state row
    per station and folds in each new batch of lake files.  Every batch then
    rewrites the mart table in full from that state.  The mart is one row per
    station, so the rewrite is small, and repeating it after a failure gives
    the same table.  A run reads only the lake files that arrived since the
    last one, instead of the whole warehouse.  The rewrite runs in the
    stream's own session, so other sessions refresh the table before reading.
    """
    reader = spark.readStream.schema(schemas.READING).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    counts = models.station_stats(models.stage_readings(reader.parquet(lake)))

    def replace_mart(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").saveAsTable(mart_table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_mart)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or sinks.BACKFILL_TRIGGER))
    return writer.start()


def incremental_station_mart(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The station mart kept by a streaming aggregation over the lake, ordered by dock count."""
    work = work_dir or workspace.run_folder(spark, "incremental-mart")
    namespace = workspace.namespace_of("marts", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work}/marts'")
    mart = f"{namespace}.station_stats"
    query = start_incremental_mart(spark, tables.table_files(tables_dir, READINGS), mart, f"{work}/mart_checkpoint")
    sinks.run_until_caught_up(query, sinks.BACKFILL_TRIGGER)
    spark.catalog.refreshTable(mart)
    return models.order_station_stats(spark.table(mart))


def station_occupancy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour, how many usable readings the lake holds and the mean share of docks free."""
    return models.hourly_occupancy(tables.read_table(spark, tables_dir, READINGS))


def station_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reading of every station in the lake."""
    return models.latest_status(tables.read_table(spark, tables_dir, READINGS))


def publish_models(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Publish staging as a view over the warehouse table, replace the mart; return it ordered."""
    models.publish_staging_view(spark, wh.readings, wh.staging)
    mart = models.replace_mart_table(spark, wh.staging, wh.mart)
    return models.order_station_stats(mart)


def station_stats_mart(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Staging view and station mart over the warehouse readings, ordered by dock count."""
    work = work_dir or workspace.run_folder(spark, "station-mart")
    namespace = workspace.namespace_of("marts", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work}/marts'")
    view = f"staging_bikes_{workspace.run_token()}"
    models.stage_readings(_warehouse_readings(spark, tables_dir)).createOrReplaceTempView(view)
    mart = models.replace_mart_table(spark, view, f"{namespace}.station_stats")
    return models.order_station_stats(mart)


def lake_to_mart(
    spark: SparkSession,
    tables_dir: str,
    load_date: dt.date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """One application: load new lake files, then rebuild staging and the mart."""
    work = work_dir or workspace.run_folder(spark, "lake-to-mart")
    wh = Warehouse.under(spark, work)
    load_lake(spark, tables.table_files(tables_dir, READINGS), wh.readings, f"{work}/load_checkpoint", load_date or today())
    return publish_models(spark, wh)


def feed_to_mart(
    spark: SparkSession,
    tables_dir: str,
    load_date: dt.date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """End to end: land the feed in the lake, load the warehouse, publish staging and the mart."""
    work = work_dir or workspace.run_folder(spark, "feed-to-mart")
    lake = f"{work}/lake"
    feed.feed_to_lake(spark, tables_dir, work_dir=work)
    wh = Warehouse.under(spark, work)
    load_lake(spark, lake, wh.readings, f"{work}/load_checkpoint", load_date or today())
    return publish_models(spark, wh)
