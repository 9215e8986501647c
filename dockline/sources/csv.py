"""Chart CSV: read by position into a declared schema, and write headed files.

Two readers share one set of parsing options, so they return the same rows:

* ``read_csv_files`` reads files from a folder (``*.csv`` only), in batch or
  as a file stream that takes a few files per trigger;
* ``parse_csv_lines`` parses a table of text lines (``file_name``,
  ``line_number``, ``line``), which keeps each row's file and line number.

Parsing is permissive: a field that fails its type becomes null, missing
fields are null, extra fields are dropped, empty fields are null, and a header
line is read as data unless ``header`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only files whose names end in this suffix, compared case-sensitively.
CSV_GLOB = "*.csv"
CSV_SUFFIX = ".csv"

# How chart CSV is read: comma separated, double quotes, a doubled quote
# inside quotes is one quote, text kept exactly, NaN spelled ``NaN``.
READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# How headed CSV is written so that it reads back with the same options:
# quotes doubled, leading and trailing spaces kept.
WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def ddl_of(schema: T.StructType) -> str:
    """Flat DDL text of a schema, for functions that take a schema as text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_csv_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    header: bool = False,
    glob: str = CSV_GLOB,
) -> DataFrame:
    """Read the CSV files of a folder by position into ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("header", str(header).lower())
        .option("pathGlobFilter", glob)
        .csv(folder)
    )


def csv_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int,
    header: bool = False,
    glob: str = CSV_GLOB,
) -> DataFrame:
    """The CSV files of a folder as a stream, at most ``max_files_per_trigger`` per batch.

    Adds ``file_name``, the base name of the file each row comes from.
    """
    stream = (
        spark.readStream.schema(schema)
        .options(**READ_OPTIONS)
        .option("header", str(header).lower())
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .csv(folder)
    )
    return stream.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(c) for c in schema.names])


def sql_over_files(
    spark: SparkSession,
    folder: str,
    view: str,
    schema: T.StructType,
    glob: str = CSV_GLOB,
) -> DataFrame:
    """Register ``view`` in SQL directly over the CSV files of a folder; return ``SELECT *``.

    The view declares its columns (by position), so lines with fewer or more
    fields than the first line still map the same way.
    """
    options = {**READ_OPTIONS, "header": "false", "pathGlobFilter": glob, "path": folder}
    rendered = ", ".join(f"{k} {sql_literal(v)}" for k, v in options.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} ({ddl_of(schema)}) USING csv OPTIONS ({rendered})")
    return spark.sql(f"SELECT * FROM {view}")


def sql_literal(value: str) -> str:
    """``value`` as a single-quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_options_map(options: dict[str, str]) -> str:
    """SQL ``map(...)`` text of reader options, for functions such as ``from_csv``."""
    return "map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in options.items()) + ")"


def csv_lines(lines: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Lines of ``*.csv`` files only, with the line terminator's ``\\r`` removed and empty lines dropped."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        lines.where(F.col("file_name").endswith(suffix))
        .select("file_name", "line_number", text.alias("line"))
        .where(F.col("line") != "")
    )


def parse_csv_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a ``line`` column by position into ``schema``; ``keep`` carries other columns along."""
    parsed = F.from_csv(F.col("line"), ddl_of(schema), READ_OPTIONS)
    return lines.select(*keep, parsed.alias("row")).select(*keep, *[F.col(f"row.`{c}`").alias(c) for c in schema.names])


def write_headed_csv(frame: DataFrame, folder: str, single_file: bool = False, partition_by: list[str] | None = None,
                     replace: str = "overwrite") -> None:
    """Write ``frame`` as headed CSV, replacing what ``folder`` held.

    ``single_file`` funnels the finished rows into one task to produce one
    file.  It shuffles into that task instead of coalescing, so the work that
    produces the rows still runs in parallel.  With ``partition_by``, only the
    partitions written are replaced.
    """
    out = frame.repartition(1) if single_file else frame
    writer = out.write.mode(replace).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(folder)


def read_headed_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read back headed CSV written by ``write_headed_csv``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("header", "true").csv(folder)
