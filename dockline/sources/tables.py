"""Batch sources: Parquet tables, catalog relations, id ranges and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(tables_dir: str, name: str) -> str:
    """Path pattern by which a file stream finds the table ``name``, be it one file or a folder of files.

    Spark takes a plain path as a folder to watch; the braces make it a pattern
    that also fits a single file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_relation(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """A named relation (table, view, memory table), or the result of a SQL query."""
    text = name_or_sql.strip()
    if text.split(None, 1)[0].lower() in ("select", "with"):
        return spark.sql(text)
    return spark.table(text)


def id_range(spark: SparkSession, n: int) -> DataFrame:
    """Ids ``0 .. n-1`` as one BIGINT column ``id``."""
    return spark.range(n)


def apply_ddl_schema(rows: DataFrame, ddl: str) -> DataFrame:
    """Give ``rows`` a declared schema by position, keeping every value as given.

    Column names and types come from the DDL.  A value that does not fit its
    declared type raises an error instead of being stored as null, whatever the
    session's ANSI setting.
    """
    declared = T.StructType.fromDDL(ddl)
    if len(declared.fields) != len(rows.columns):
        raise ValueError(f"schema has {len(declared.fields)} columns, rows have {len(rows.columns)}")
    columns = []
    for source, field in zip(rows.columns, declared.fields):
        value = F.col(f"`{source}`")
        if rows.schema[source].dataType == field.dataType:
            columns.append(value.alias(field.name))
            continue
        converted = value.try_cast(field.dataType)
        checked = F.when(
            value.isNotNull() & converted.isNull(),
            F.raise_error(F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
                                   value.cast("string"))),
        ).otherwise(converted)
        columns.append(checked.cast(field.dataType).alias(field.name))
    return rows.select(*columns)
