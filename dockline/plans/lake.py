"""Jobs that look after the lake itself: compaction and the quality gate.

``station_readings`` stands for the lake; its column ``lake_file`` names the
file that holds each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import schemas, workspace
from dockline.operators import compaction, quality, timelines
from dockline.sources import tables

READINGS = "station_readings"
READING_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.READING.fields)

# No more than one file of a day may stay below this size.
SMALL_FILE_BYTES = 64 << 20

# DuckDB SQL, over the tables as views, that states what the jobs below return.
LAKE_COMPACTION_SQL = """
SELECT * EXCLUDE (lake_file), CAST("timestamp" AS DATE) AS reading_date FROM station_readings
"""

_ALL_COLUMNS_SQL = ", ".join(f'"{name}"' for name in [*schemas.READING_COLUMNS, "lake_file"])

READING_QUALITY_GATE_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_ALL_COLUMNS_SQL}) AS copy FROM station_readings
), graded AS (
  SELECT CAST("timestamp" AS DATE) AS day, stationcode, unnest([
    {{'rule': 'missing', 'broken': stationcode IS NULL OR name IS NULL OR capacity IS NULL OR numdocksavailable IS NULL
      OR numbikesavailable IS NULL OR mechanical IS NULL OR ebike IS NULL OR duedate IS NULL OR is_renting IS NULL OR is_returning IS NULL}},
    {{'rule': 'repeated', 'broken': copy > 1}},
    {{'rule': 'negative', 'broken': least(total_count, capacity, numdocksavailable, numbikesavailable, mechanical, ebike) < 0}},
    {{'rule': 'bikes', 'broken': CAST(mechanical AS BIGINT) + ebike <> numbikesavailable}},
    {{'rule': 'docks', 'broken': CAST(numbikesavailable AS BIGINT) + numdocksavailable > capacity}},
    {{'rule': 'flag', 'broken': is_installed NOT IN ('OUI', 'NON') OR is_renting NOT IN ('OUI', 'NON') OR is_returning NOT IN ('OUI', 'NON')}}
  ], recursive := true) FROM numbered
)
SELECT day, rule, count(*) FILTER (broken) AS readings, count(DISTINCT stationcode) FILTER (broken) AS stations
FROM graded GROUP BY day, rule
"""


def _show_last_load(spark: SparkSession, table: str, intake: str) -> int:
    """Point the table at the days of the last load that was entered; return the load's number."""
    last = spark.table(intake).agg(F.max(F.struct("load", "folder")).alias("last")).first().last
    if last is None:
        return 0
    for row in spark.read.parquet(last.folder).select(compaction.DAY).distinct().collect():
        day = f"{compaction.DAY} = DATE'{row[0]}'"
        location = f"{last.folder}/{compaction.DAY}={row[0]}"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({day}) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({day}) SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return last.load


def compact_lake(spark: SparkSession, lake_rows: DataFrame, table: str, folder: str, small_bytes: int = SMALL_FILE_BYTES) -> None:
    """Take new lake files into ``table``, which holds few large files for each day of reading.

    ``lake_rows`` are read straight from files and carry their ``lake_file``.
    Days that get new rows are written anew under ``folder`` together with what
    they held.  Then one small file enters the load, with the names of its lake
    files, into ``<table>_files``, and the table's days are pointed to it.  A
    run that breaks off before that entry has changed nothing; one that breaks
    off later is finished by the next.  Replaced files stay where they are.
    One run at a time may work on a table.
    """
    intake = f"{table}_files"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({READING_DDL}, {compaction.DAY} DATE) USING parquet PARTITIONED BY ({compaction.DAY})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {intake} (lake_file STRING, load INT, folder STRING) USING parquet")
    load = _show_last_load(spark, table, intake) + 1

    # The names are written first, so that files which arrive meanwhile wait for the next run.
    run = f"{folder}/load-{load}-{workspace.run_token()}"
    lake_rows.select("lake_file").distinct().join(spark.table(intake), "lake_file", "left_anti").write.parquet(f"{run}/names")
    names = spark.read.schema("lake_file string").parquet(f"{run}/names")
    if names.isEmpty():
        return
    day = F.date_from_unix_date(timelines.utc_day(F.col("timestamp"))).alias(compaction.DAY)
    placed = lake_rows.select(*schemas.READING_COLUMNS, day, "lake_file", compaction.file_place())
    new = placed.join(names, "lake_file", "left_semi").drop("lake_file")
    days = [row[0] for row in new.select(compaction.DAY).distinct().collect()]
    held = spark.table(table).where(F.col(compaction.DAY).isin(days)).select(*schemas.READING_COLUMNS, compaction.DAY, compaction.file_place())
    written = compaction.write_large_files(new.unionByName(held), f"{run}/days", small_bytes)
    names.select("lake_file", F.lit(load), F.lit(written)).coalesce(1).write.insertInto(intake)
    _show_last_load(spark, table, intake)


def lake_compaction(spark: SparkSession, tables_dir: str, work_dir: str | None = None, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """The lake rewritten as few large files per day of reading, every row kept."""
    work = work_dir or workspace.run_folder(spark, "lake-compaction")
    namespace = workspace.namespace_of("lake", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work}/catalog'")
    compact_lake(spark, tables.read_table(spark, tables_dir, READINGS), f"{namespace}.compacted", f"{work}/compacted", small_bytes)
    return spark.table(f"{namespace}.compacted")


def gate_readings(spark: SparkSession, readings: DataFrame, namespace: str, folder: str) -> tuple[str, str]:
    """Write sound readings to the table ``accepted`` and all others to ``quarantine``; return both names.

    ``folder`` must be new.  Both tables come out of one written grading, so a
    reading ends in exactly one of them; a single write into two folders would
    sort all rows.  Quarantined readings carry the ``rules`` they break.
    """
    quality.graded_readings(readings).write.parquet(f"{folder}/all")
    graded = spark.read.parquet(f"{folder}/all")
    names = []
    for name, kept, columns in (("accepted", F.size("rules") == 0, readings.columns), ("quarantine", F.size("rules") > 0, graded.columns)):
        graded.where(kept).select(*columns).write.parquet(f"{folder}/{name}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in graded.select(*columns).schema.fields)
        names.append(f"{namespace}.{name}")
        spark.sql(f"CREATE TABLE {names[-1]} ({ddl}) USING parquet LOCATION '{folder}/{name}'")
    return names[0], names[1]


def reading_quality_gate(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Set faulty readings aside and count them per day and rule."""
    work = work_dir or workspace.run_folder(spark, "quality-gate")
    namespace = workspace.namespace_of("gate", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work}/catalog'")
    accepted, quarantine = gate_readings(spark, tables.read_table(spark, tables_dir, READINGS), namespace, f"{work}/graded")
    return quality.rule_counts(spark.table(accepted), spark.table(quarantine))
