"""Jobs over music chart entries: features, profiling, CSV scan, export and ingest.

``chart_entries`` holds the entries already typed; ``chart_files`` holds the
raw CSV files one line per row (``file_name``, ``line_number``, ``line``).
Folder ingest jobs take a real folder of CSV files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline import schemas, workspace
from dockline.operators import features, profiling
from dockline.sources import csv, tables
from dockline.streaming import sinks

ENTRIES = "chart_entries"
FILES = "chart_files"

# Rows kept by the sample export.
SAMPLE_ROWS = 10_000

# Share of entries above which a title counts as frequent.
FREQUENT_SUPPORT = 0.01

# Rows shown by the artist listing.
TOP_ARTIST_ROWS = 20

# Schema of the derived features: the entries with ``index``, then Class and Weight.
FEATURE_SCHEMA = T.StructType(
    [T.StructField("index", T.IntegerType())]
    + list(schemas.CHART_ENTRY.fields[1:])
    + [T.StructField("Class", T.StringType()), T.StructField("Weight", T.FloatType())]
)



def _duckdb_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, features.NUMERIC_TYPES)


def _duckdb_features_select(source: str, filled: bool) -> str:
    """DuckDB select list of the chart features, optionally with numbers filled."""

    def fill(expr: str, field_type: T.DataType) -> str:
        if not filled:
            return expr
        if isinstance(field_type, (T.FloatType, T.DoubleType)):
            return f"CAST(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0 ELSE {expr} END AS {field_type.simpleString().upper()})"
        return f"coalesce({expr}, 0)"

    columns = []
    for field in schemas.CHART_ENTRY.fields:
        name = "index" if field.name == "_c0" else field.name
        expr = "lower(title)" if field.name == "title" else f'"{field.name}"'
        if _duckdb_numeric(field):
            expr = fill(expr, field.dataType)
        columns.append(f'{expr} AS "{name}"')
    columns.append(
        "CASE WHEN af_energy > 0.5 THEN 'High Energy' WHEN af_loudness > 0.5 THEN 'Loud' "
        "ELSE 'Classical' END AS \"Class\""
    )
    columns.append(f'{fill("CAST(af_loudness + af_energy AS FLOAT)", T.FloatType())} AS "Weight"')
    return f"SELECT {', '.join(columns)} FROM {source}"


def _duckdb_describe(source: str, fields: list[T.StructField]) -> str:
    """DuckDB: one typed statistics row per numeric or text column."""
    parts = []
    for field in fields:
        c = f'"{field.name}"'
        if _duckdb_numeric(field):
            stats = (f"avg(CAST({c} AS DOUBLE)), stddev_samp(CAST({c} AS DOUBLE)), "
                     f"min(CAST({c} AS DOUBLE)), max(CAST({c} AS DOUBLE)), NULL::VARCHAR, NULL::VARCHAR")
        elif isinstance(field.dataType, T.StringType):
            stats = f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min({c}), max({c})"
        else:
            continue
        parts.append(f"SELECT '{field.name}' AS column_name, count({c}) AS count, {stats} FROM {source}")
    names = "column_name, count, mean, stddev, min_number, max_number, min_text, max_text"
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) AS t({names})"


# DuckDB SQL, over the tables as views, that states what the jobs below return.
CHART_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM chart_entries"
DANCEABILITY_SUM_SQL = "SELECT sum(CAST(af_danceability AS DOUBLE)) AS danceability_sum FROM chart_entries"
HIGH_ENERGY_ENTRIES_SQL = "SELECT * FROM chart_entries WHERE af_energy > 0.5"
CHART_AUDIO_COLUMNS_SQL = f"SELECT {', '.join(schemas.AUDIO_COLUMNS)} FROM chart_entries"
DISTINCT_CHART_ENTRIES_SQL = "SELECT DISTINCT * FROM chart_entries"
CHART_FEATURES_SQL = _duckdb_features_select("chart_entries", filled=False)
CHART_FEATURES_FILLED_SQL = _duckdb_features_select("chart_entries", filled=True)
DESCRIBE_CHART_ENTRIES_SQL = _duckdb_describe("chart_entries", list(schemas.CHART_ENTRY.fields))
ARTISTS_DESCENDING_TOP20_SQL = (
    "SELECT title, album, artist FROM chart_entries "
    "ORDER BY artist DESC NULLS LAST, title ASC NULLS LAST, album ASC NULLS LAST LIMIT 20"
)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, ENTRIES)


DESCRIBE_FILLED_FEATURES_SQL = _duckdb_describe(f"({CHART_FEATURES_FILLED_SQL})", list(FEATURE_SCHEMA.fields))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.csv_lines(tables.read_table(spark, tables_dir, FILES))


# --- entries -----------------------------------------------------------------


def chart_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with ``index``, a lower-case title, ``Class`` and ``Weight``."""
    return features.chart_features(_entries(spark, tables_dir))


def chart_features_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart features with null and NaN numbers replaced by zero (after the class is set)."""
    return features.fill_missing(features.chart_features(_entries(spark, tables_dir)))


def high_energy_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose energy is strictly above 0.5; NaN energy is kept, null dropped."""
    return features.threshold_filter(_entries(spark, tables_dir), "af_energy", 0.5)


def chart_audio_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market list and the twelve audio features of every entry."""
    return _entries(spark, tables_dir).select(*schemas.AUDIO_COLUMNS)


def chart_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of chart entries."""
    return profiling.row_count(_entries(spark, tables_dir))


def distinct_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with exact repeats removed."""
    return profiling.distinct_rows(_entries(spark, tables_dir))


def describe_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed count, mean, stddev, min and max of every numeric and text column."""
    return profiling.describe_columns(_entries(spark, tables_dir))


def describe_filled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics over the filled features, to compare with the raw entries."""
    return profiling.describe_columns(chart_features_filled(spark, tables_dir))


def summary_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column statistics plus approximate quartiles."""
    return profiling.summary_columns(_entries(spark, tables_dir))


def frequent_titles(spark: SparkSession, tables_dir: str, support: float = FREQUENT_SUPPORT) -> DataFrame:
    """Titles in more than ``support`` of the entries (false positives allowed)."""
    return profiling.frequent_items(_entries(spark, tables_dir), "title", support)


def danceability_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of danceability over all entries."""
    return profiling.column_sum(_entries(spark, tables_dir), "af_danceability", "danceability_sum")


def artists_descending_top20(spark: SparkSession, tables_dir: str, rows: int = TOP_ARTIST_ROWS) -> DataFrame:
    """Title, album and artist of the first rows by artist, descending, nulls last.

    Sort-then-limit plans as a top-k, so each task keeps only ``rows`` rows.
    Title and album break ties so the listing is stable.
    """
    listing = _entries(spark, tables_dir).select("title", "album", "artist")
    return listing.orderBy(
        F.col("artist").desc_nulls_last(), F.col("title").asc_nulls_last(), F.col("album").asc_nulls_last()
    ).limit(rows)


# --- raw CSV lines -----------------------------------------------------------


def chart_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``*.csv`` chart files parsed by position into the declared 28 columns."""
    return csv.parse_csv_lines(_lines(spark, tables_dir), schemas.CHART_ENTRY)


def chart_sql_on_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``SELECT *`` over the chart files with SQL, every field read as text."""
    view = f"chart_lines_{workspace.run_token()}"
    _lines(spark, tables_dir).createOrReplaceTempView(view)
    schema = csv.sql_literal(csv.ddl_of(schemas.CHART_TEXT))
    options = csv.sql_options_map(csv.READ_OPTIONS)
    return spark.sql(f"SELECT parsed.* FROM (SELECT from_csv(line, {schema}, {options}) AS parsed FROM {view})")


def chart_sample_rows(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS, work_dir: str | None = None) -> DataFrame:
    """Save the first ``n`` parsed rows, by file name and line number, as one headed CSV."""
    work = work_dir or workspace.run_folder(spark, "chart-sample")
    # Raw lines are cut to the first n, so only those are parsed.
    first = _lines(spark, tables_dir).orderBy("file_name", "line_number").limit(n)
    sample = csv.parse_csv_lines(first, schemas.CHART_ENTRY)
    csv.write_headed_csv(sample, f"{work}/sample", single_file=True)
    return csv.read_headed_csv(spark, f"{work}/sample", schemas.CHART_ENTRY)


def export_single_csv(
    spark: SparkSession, frame: DataFrame, schema: T.StructType, staging: str, destination: str
) -> None:
    """Write ``frame`` as one headed CSV file, then copy it to ``destination``.

    The copy is a Spark job that reads the staged file with its header and
    writes it again as one headed CSV, so it works between any two file
    systems Spark can reach and never streams the file through the driver.
    """
    csv.write_headed_csv(frame, staging, single_file=True)
    csv.write_headed_csv(csv.read_headed_csv(spark, staging, schema), destination, single_file=True)


def chart_feature_export(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scan the CSV files, derive and fill features, export one headed CSV; return it read back."""
    work = work_dir or workspace.run_folder(spark, "chart-export")
    scanned = csv.parse_csv_lines(_lines(spark, tables_dir), schemas.CHART_ENTRY)
    filled = features.fill_missing(features.chart_features(scanned))
    export = f"{work}/exports/chart_features"
    export_single_csv(spark, filled, FEATURE_SCHEMA, f"{work}/export_staging", export)
    return csv.read_headed_csv(spark, export, FEATURE_SCHEMA)


# --- folder ingest -------------------------------------------------------------

INGEST_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + list(schemas.CHART_ENTRY.fields))


def ingest_chart_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    files_per_batch: int,
    trigger: dict | None = None,
) -> DataFrame:
    """Rewrite each ``*.csv`` file of ``source`` as a headed CSV under its base name.

    Files are taken at most ``files_per_batch`` per micro-batch; each batch
    replaces only the outputs of its own files (``destination/file_name=<base
    name>/<base name>``).  The checkpoint records finished files, so a restart
    skips them.
    The group size does not change the output.  Returns the rewritten rows,
    read back with their header and the schema.
    """
    trigger = trigger or sinks.BACKFILL_TRIGGER
    stream = csv.csv_file_stream(spark, source, schemas.CHART_ENTRY, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        csv.write_headed_csv(batch.repartition("file_name"), destination, partition_by=["file_name"])

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = query.trigger(**trigger).start()
    sinks.run_until_caught_up(query, trigger)
    workspace.name_partition_files(spark, destination)
    return read_ingested(spark, destination)


def read_ingested(spark: SparkSession, destination: str) -> DataFrame:
    """Rows of an ingest destination, ``file_name`` first."""
    frame = csv.read_headed_csv(spark, destination, INGEST_SCHEMA)
    return frame.select(*INGEST_SCHEMA.names)
