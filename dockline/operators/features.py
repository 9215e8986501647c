"""Chart feature derivation and null filling.

Projections only: they fuse into the scan's code-generated stage and never
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.functions import tracks

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def rename_index(entries: DataFrame, old: str = "_c0", new: str = "index") -> DataFrame:
    """Rename the CSV row-index column."""
    return entries.withColumnRenamed(old, new)


def chart_features(entries: DataFrame, energy: str = "af_energy", loudness: str = "af_loudness") -> DataFrame:
    """Rename the index, lower-case the title, then append ``Class`` and ``Weight``."""
    renamed = rename_index(entries)
    columns = [tracks.lower_title(F.col(c)).alias(c) if c == "title" else F.col(c) for c in renamed.columns]
    return renamed.select(
        *columns,
        tracks.energy_class(F.col(energy), F.col(loudness)).alias("Class"),
        tracks.track_weight(F.col(loudness), F.col(energy)).alias("Weight"),
    )


def numeric_columns(frame: DataFrame) -> list[str]:
    """Names of the numeric columns, in order."""
    return [f.name for f in frame.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def fill_missing(frame: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric columns; others keep their nulls."""
    return frame.fillna(value, subset=numeric_columns(frame))


def threshold_filter(frame: DataFrame, column: str = "af_energy", threshold: float = 0.5) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``; nulls drop out, NaN passes."""
    return frame.where(F.col(column) > F.lit(threshold))
