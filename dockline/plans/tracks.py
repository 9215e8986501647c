"""Jobs over the tracks of the music charts: regional rankings, groups by sound and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import profiling, tracks
from dockline.plans import charts
from dockline.sources import tables

ENTRIES = "chart_entries"
TOP_TRACKS = 10

# DuckDB SQL, over the tables as views, that states what the job below returns.
REGIONAL_TOP_TRACKS_SQL = """
WITH known AS (
  SELECT * FROM (SELECT DISTINCT * FROM chart_entries)
  WHERE region IS NOT NULL AND track_id IS NOT NULL AND streams IS NOT NULL
), totals AS (
  SELECT region, track_id, min(title) AS title, CAST(sum(streams) AS BIGINT) AS total_streams FROM known GROUP BY ALL
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY total_streams DESC, track_id) AS INTEGER) AS rank,
       track_id, title, total_streams, total_streams / nullif(sum(total_streams) OVER (PARTITION BY region), 0) AS share
FROM totals QUALIFY rank <= 10
"""


def regional_top_tracks(spark: SparkSession, tables_dir: str, top: int = TOP_TRACKS) -> DataFrame:
    """The most streamed tracks of every chart region, with their share of the region's streams."""
    return tracks.top_tracks(profiling.distinct_rows(tables.read_table(spark, tables_dir, ENTRIES)), top)


def audio_clusters(spark: SparkSession, tables_dir: str, clusters: int = tracks.CLUSTERS) -> DataFrame:
    """The chart tracks in groups that sound alike."""
    return tracks.cluster_tracks(tracks.track_sounds(tables.read_table(spark, tables_dir, ENTRIES)), clusters)


def track_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed record per track, out of the typed entries and the raw chart files together."""
    columns = ["track_id", "rank", *tracks.AGREED_COLUMNS]
    entries = tables.read_table(spark, tables_dir, ENTRIES).select(*columns).unionByName(charts.chart_csv_scan(spark, tables_dir).select(*columns))
    # A header line parses as an entry whose track is the column's name.
    return tracks.agreed_tracks(entries.where(F.col("track_id") != "track_id"))
