"""Declared schemas of the feed, the lake, the warehouse and the chart data.

Schemas are applied on read; nothing is inferred.  Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The station record inside one feed message, in the feed's field order.
STATION_RECORD = T.StructType(
    [
        T.StructField("stationcode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("numdocksavailable", T.IntegerType()),
        T.StructField("numbikesavailable", T.IntegerType()),
        T.StructField("mechanical", T.IntegerType()),
        T.StructField("ebike", T.IntegerType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("duedate", T.StringType()),
        T.StructField("coordonnees_geo", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("nom_arrondissement_communes", T.StringType()),
        T.StructField("code_insee_commune", T.StringType()),
    ]
)

# One feed message: the feed's total plus one page of station records.
SNAPSHOT_ENVELOPE = T.StructType(
    [
        T.StructField("total_count", T.IntegerType()),
        T.StructField("results", T.ArrayType(STATION_RECORD)),
    ]
)

# The envelope read one level deep, both fields kept as JSON text.
SHALLOW_ENVELOPE = T.StructType(
    [
        T.StructField("total_count", T.StringType()),
        T.StructField("results", T.StringType()),
    ]
)

# Transport columns of a feed topic, as a stream source delivers them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Default name of the stored longitude column; the lake spells it this way.
LONGITUDE = "logitude"

# The flat reading the stream writes to the lake, in lake column order.
READING = T.StructType(
    [
        T.StructField("total_count", T.IntegerType()),
        T.StructField("stationcode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("numdocksavailable", T.IntegerType()),
        T.StructField("numbikesavailable", T.IntegerType()),
        T.StructField("mechanical", T.IntegerType()),
        T.StructField("ebike", T.IntegerType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("duedate", T.StringType()),
        T.StructField(LONGITUDE, T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("nom_arrondissement_communes", T.StringType()),
        T.StructField("code_insee_commune", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

READING_COLUMNS = [f.name for f in READING.fields]

# Columns that widen from 32 to 64 bits in the warehouse.
WIDENED_COLUMNS = ["total_count", "capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike"]

# Warehouse column comments.  Each row is one station at one poll.
WAREHOUSE_COMMENTS = {
    "total_count": "Number of stations the feed reported for the poll",
    "stationcode": "Station code, kept as text",
    "name": "Station name",
    "is_installed": "Whether the station is installed",
    "capacity": "Number of docks at the station",
    "numdocksavailable": "Free docks at poll time",
    "numbikesavailable": "Bikes available at poll time",
    "mechanical": "Mechanical bikes available",
    "ebike": "Electric bikes available",
    "is_renting": "Whether the station rents bikes",
    "is_returning": "Whether the station takes bikes back",
    "duedate": "Time the station last reported, as ISO text",
    LONGITUDE: "Longitude of the station",
    "latitude": "Latitude of the station",
    "nom_arrondissement_communes": "District or municipality name",
    "code_insee_commune": "Municipality code",
    "timestamp": "Message time of the poll",
}

# Partition column of the warehouse table: the day of the load, not of the reading.
INGEST_DATE = "ingest_date"

# Object-store notification payload fields the loader needs.
NOTIFICATION_OBJECT = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# Music chart entries: 28 CSV columns matched by position.
CHART_ENTRY_DDL = (
    "_c0 INT, title STRING, rank INT, artist STRING, url STRING, region STRING, chart STRING, "
    "trend STRING, streams INT, track_id STRING, album STRING, popularity INT, duration_ms INT, "
    "explicit BOOLEAN, release_date DATE, available_markets STRING, af_danceability FLOAT, "
    "af_energy FLOAT, af_key INT, af_loudness FLOAT, af_mode INT, af_speechiness FLOAT, "
    "af_acousticness FLOAT, af_instrumentalness FLOAT, af_liveness FLOAT, af_valence FLOAT, "
    "af_tempo FLOAT, af_time_signature INT"
)
_CHART_TYPES = {
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "FLOAT": T.FloatType(),
}
# Spark's own DDL parser needs a running session, which an import does not have.
CHART_ENTRY = T.StructType([T.StructField(name, _CHART_TYPES[kind]) for name, kind in map(str.split, CHART_ENTRY_DDL.split(", "))])
CHART_COLUMNS = [f.name for f in CHART_ENTRY.fields]

# The same 28 positions, all read as text (SQL over the raw files).
CHART_TEXT = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(CHART_COLUMNS))])

# The market list and the twelve audio features.
AUDIO_COLUMNS = [
    "available_markets",
    "af_danceability",
    "af_energy",
    "af_key",
    "af_loudness",
    "af_mode",
    "af_speechiness",
    "af_acousticness",
    "af_instrumentalness",
    "af_liveness",
    "af_valence",
    "af_tempo",
    "af_time_signature",
]

# Shop users of the join exercise, as DDL text.
WEB_USER_DDL = "uid BIGINT, login STRING, email STRING, user_state STRING"
