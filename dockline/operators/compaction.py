"""Few large files a day out of many small ones."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "reading_date"

# A first guess at what a reading takes in a large file; sizes are measured afterwards.
READING_BYTES = 16

# Planned size of a file as a multiple of the small size.  A task reads all rows
# of its file at about eight times this, so it is kept low.
ROOM = 1.5


def file_place() -> Column:
    """A hash of a row's place in its file, for rows read straight from files."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")


def _day_sizes(folder: DataFrame, small_bytes: int) -> DataFrame:
    files = folder.select(DAY, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(DAY).agg(F.count("*").alias("files"), F.count_if(F.col("file_size") < small_bytes).alias("small"),
                                  F.sum("file_size").alias("bytes"))


def write_large_files(rows: DataFrame, folder: str, small_bytes: int) -> str:
    """Write rows by ``reading_date`` with at most one file below ``small_bytes`` a day; return where.

    ``rows`` have a ``place`` that spreads those of a day evenly, equal ones
    too.  How many files a day needs is guessed from its rows.  If files turn
    out too small, the days are written once more, by their measured size and
    in fewer files.  Every file has a task of its own.  Only one number per day
    reaches the driver.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c != "place"]
    counts = rows.groupBy(DAY).agg(F.count("*").alias("rows")).collect()
    if any(row[DAY] is None for row in counts):
        raise ValueError("a reading without a timestamp belongs to no day")
    pieces = {row[DAY]: max(1, int(row.rows * READING_BYTES / (ROOM * small_bytes))) for row in counts}
    attempt = 0
    while True:
        target = f"{folder}/attempt-{attempt}"
        firsts = accumulate(pieces.values(), initial=0)
        wanted = spark.createDataFrame([(day, n, first) for (day, n), first in zip(pieces.items(), firsts)], f"{DAY} date, pieces long, first long")
        task = (F.col("first") + F.pmod("place", "pieces")).cast("int")
        (rows.join(F.broadcast(wanted), DAY).repartitionById(sum(pieces.values()), task).sortWithinPartitions(DAY, "stationcode", "timestamp")
         .select(*columns).write.partitionBy(DAY).parquet(target))
        written = spark.read.schema(rows.select(*columns).schema).parquet(target)
        sizes = _day_sizes(written, small_bytes).collect()
        if all(day.small <= 1 for day in sizes):
            return target
        pieces = {day[DAY]: max(1, min(day.files - (day.small > 1), int(day.bytes / (ROOM * small_bytes)))) for day in sizes}
        rows, attempt = written.select(*columns, file_place()), attempt + 1
