"""Jobs about single stations: names over time, shortages, neighbours and forecasts.

Each job takes a folder of tables in which ``station_readings`` stands for the
lake, and works on the readings' own timestamps, so late files change nothing
but what they add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import schemas, workspace
from dockline.operators import forecasts, neighbours, timelines
from dockline.sources import tables
from dockline.streaming import sinks

READINGS = "station_readings"
NAME_HISTORY = "stationcode string, name string, valid_from timestamp, valid_to timestamp, is_current boolean"
NAME_OBSERVATIONS = "stationcode string, timestamp timestamp, name string, day int"

# DuckDB SQL, over the tables as views, that states what the jobs below return.
STATION_NAME_HISTORY_SQL = """
WITH named AS (
  SELECT stationcode, "timestamp", max(name) AS name FROM station_readings
  WHERE stationcode IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM named
  QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY stationcode ORDER BY "timestamp")
), ranges AS (
  SELECT stationcode, name, "timestamp" AS valid_from,
         lead("timestamp") OVER (PARTITION BY stationcode ORDER BY "timestamp") AS valid_to FROM starts
)
SELECT *, valid_to IS NULL AS is_current FROM ranges
"""

STATION_SHORTAGES_SQL = """
WITH counts AS (
  SELECT stationcode, 'no_bikes' AS kind, "timestamp", numbikesavailable AS available FROM station_readings
  UNION ALL SELECT stationcode, 'no_docks', "timestamp", numdocksavailable FROM station_readings
), observed AS (
  SELECT stationcode, kind, "timestamp", max(available) <= 0 AS short FROM counts
  WHERE stationcode IS NOT NULL AND available IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, lead("timestamp") OVER w AS following, count(*) FILTER (NOT short) OVER w AS spell
  FROM observed WINDOW w AS (PARTITION BY stationcode, kind ORDER BY "timestamp")
), spells AS (
  SELECT stationcode, kind, min("timestamp") AS started_at, arg_max(coalesce(following, 'infinity'), "timestamp") AS next_at,
         count(*) AS observations
  FROM numbered WHERE short GROUP BY stationcode, kind, spell
)
SELECT stationcode, kind, started_at, CASE WHEN isfinite(next_at) THEN next_at END AS ended_at, observations,
       CASE WHEN isfinite(next_at) THEN (epoch_us(next_at) - epoch_us(started_at)) / 1000000.0 END AS seconds
FROM spells
"""

STATION_BIKE_FLOWS_SQL = """
WITH counts AS (
  SELECT stationcode, "timestamp", max(numbikesavailable) AS bikes FROM station_readings
  WHERE stationcode IS NOT NULL AND numbikesavailable IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT stationcode, date_trunc('hour', "timestamp") AS hour_start,
         coalesce(bikes - lag(bikes) OVER (PARTITION BY stationcode ORDER BY "timestamp"), 0) AS change FROM counts
)
SELECT stationcode, hour_start, CAST(sum(greatest(-change, 0)) AS BIGINT) AS taken, CAST(sum(greatest(change, 0)) AS BIGINT) AS returned
FROM changes GROUP BY ALL
"""

DISTRICT_FLEET_HOURLY_SQL = """
WITH known AS (
  SELECT stationcode, "timestamp", nom_arrondissement_communes AS district, numbikesavailable AS bikes, numdocksavailable AS docks
  FROM station_readings
  WHERE stationcode IS NOT NULL AND nom_arrondissement_communes IS NOT NULL
    AND numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, "timestamp" ORDER BY district, bikes, docks) = 1
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min("timestamp") + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), max("timestamp"), INTERVAL 1 HOUR)) AS hour
  FROM known
), codes AS (SELECT DISTINCT stationcode FROM known)
SELECT hour, district, count(*) AS stations, CAST(sum(bikes) AS BIGINT) AS bikes, CAST(sum(docks) AS BIGINT) AS docks
FROM (SELECT hour, stationcode FROM hours CROSS JOIN codes) h
ASOF JOIN known k ON h.stationcode = k.stationcode AND h.hour >= k."timestamp"
GROUP BY hour, district
"""

STATION_PLACES_SQL = """
SELECT stationcode, logitude AS lon, latitude AS lat FROM station_readings
WHERE stationcode IS NOT NULL AND logitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY "timestamp" DESC, logitude, latitude) = 1
"""

NEAREST_STATIONS_SQL = f"""
WITH places AS ({STATION_PLACES_SQL}), pairs AS (
  SELECT a.stationcode, b.stationcode AS neighbour,
         CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.stationcode <> b.stationcode
)
SELECT stationcode, CAST(row_number() OVER (PARTITION BY stationcode ORDER BY distance_m, neighbour) AS INTEGER) AS rank,
       neighbour, distance_m
FROM pairs QUALIFY rank <= 5
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, READINGS)


def station_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell in which a station had no bikes to rent or no free docks, with its length."""
    return timelines.station_shortages(_readings(spark, tables_dir))


def station_bike_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that riders took from and returned to every station in each hour."""
    return timelines.bike_flows(_readings(spark, tables_dir))


def district_fleet_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks of every district at each full hour, from each station's last known reading."""
    return timelines.district_fleet(_readings(spark, tables_dir))


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other stations of every station, by great-circle distance."""
    return neighbours.nearest_stations(neighbours.station_places(_readings(spark, tables_dir)))


def availability_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes expected at every station in each hour of the newest day, learned from the days before."""
    return forecasts.forecast_bikes(_readings(spark, tables_dir))


def update_name_history(spark: SparkSession, lake: str, history_table: str, state: str, glob: str | None = None) -> None:
    """Bring the stored history of station names up to date with new lake files.

    A file stream takes in each lake file once.  Its observations are appended
    to ``state`` by day, where repeats change nothing, and the history is worked
    out anew only from the earliest new observation of each station on.  Late
    files therefore correct the past, and any order of files ends in the same
    history.  Each batch writes the whole small history as a version of its own
    before it replaces the table, so a batch that fails can run again.
    """
    def revise(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        named = timelines.name_observations(batch).withColumn("day", timelines.utc_day(F.col("timestamp"))).persist()
        named.write.mode("append").partitionBy("day").parquet(f"{state}/observations")
        first_day = named.agg(F.min("day")).first()[0]
        known = session.read.schema(NAME_OBSERVATIONS).parquet(f"{state}/observations").where(F.col("day") >= F.lit(first_day))
        before = f"{state}/history/{batch_id - 1}"
        history = (session.read.schema(NAME_HISTORY).parquet(before) if batch_id else session.createDataFrame([], NAME_HISTORY))
        since = named.groupBy("stationcode").agg(F.min("timestamp").alias("since"))
        timelines.revised_names(history, known, since).write.mode("overwrite").parquet(f"{state}/history/{batch_id}")
        session.read.schema(NAME_HISTORY).parquet(f"{state}/history/{batch_id}").write.mode("overwrite").format("parquet").saveAsTable(history_table)
        named.unpersist()

    reader = spark.readStream.schema(schemas.READING)
    stream = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(lake).select("stationcode", "name", "timestamp")
    query = stream.writeStream.foreachBatch(revise).option("checkpointLocation", f"{state}/checkpoint").trigger(**sinks.BACKFILL_TRIGGER).start()
    sinks.run_until_caught_up(query, sinks.BACKFILL_TRIGGER)


def station_name_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored history of every station's names, with the time each was valid."""
    work = work_dir or workspace.run_folder(spark, "station-names")
    namespace = workspace.namespace_of("stations", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work}/catalog'")
    update_name_history(spark, tables.table_files(tables_dir, READINGS), f"{namespace}.station_names", f"{work}/names")
    spark.catalog.refreshTable(f"{namespace}.station_names")
    return spark.table(f"{namespace}.station_names")
