"""Column profiling: counts, typed statistics, quartiles, frequent items.

Every statistic of every column comes from **one** global aggregate.  Each
task folds its rows into a fixed-size buffer (sums, counts, extremes, a
quantile sketch), and only those buffers are merged, so the cost does not
depend on key skew and nothing row-sized reaches a single task or the driver.
The one exception is the exact quartile mode, which keeps a count per
distinct value and suits bounded domains and checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.operators.features import NUMERIC_TYPES

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75)

STAT_COLUMNS = "column_name string, count bigint, mean double, stddev double, " \
    "min_number double, max_number double, min_text string, max_text string"


def row_count(frame: DataFrame) -> DataFrame:
    """One row: ``row_count``, every row counted, all-null rows included."""
    return frame.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Rows that are unique in every column; null equals null and NaN equals NaN.

    Duplicates collapse in each task before the shuffle.
    """
    return frame.distinct()


def column_sum(frame: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the sum of ``column`` as DOUBLE; nulls skipped, NaN propagates."""
    return frame.agg(F.sum(F.col(column).cast("double")).alias(alias))


def profiled_columns(frame: DataFrame) -> list[tuple[str, bool]]:
    """``(name, is_numeric)`` for numeric and text columns; booleans and dates are skipped."""
    out = []
    for field in frame.schema.fields:
        if isinstance(field.dataType, NUMERIC_TYPES):
            out.append((field.name, True))
        elif isinstance(field.dataType, T.StringType):
            out.append((field.name, False))
    return out


def _quartile_aggregate(name: str, exact: bool) -> Column:
    """The three quartiles of column ``name`` as one array, NaN ranked last.

    The sketch orders NaN wrongly, so NaN enters it as +infinity, which sorts
    last like NaN does; the caller turns it back.
    """
    value = f"CASE WHEN isnan(CAST(`{name}` AS DOUBLE)) THEN double('inf') ELSE CAST(`{name}` AS DOUBLE) END"
    if exact:
        # Discrete percentiles: the value at rank ceil(q * n).  Exact, but each
        # task holds a count per distinct value, so keep it for bounded domains.
        parts = ", ".join(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {value})" for q in QUARTILES)
        return F.expr(f"array({parts})")
    return F.percentile_approx(F.expr(value), list(QUARTILES), QUANTILE_ACCURACY)


def _stat_struct(position: int, name: str, numeric: bool, quartiles: bool, exact: bool = False) -> tuple[list[Column], Column]:
    """Aggregate expressions for one column, and the struct that reads them back."""
    c = F.col(f"`{name}`")
    key = f"stat{position}"
    aggs = [F.count(c).alias(f"{key}_n")]
    if numeric:
        as_double = c.cast("double")
        aggs += [
            F.avg(as_double).alias(f"{key}_mean"),
            F.stddev_samp(as_double).alias(f"{key}_sd"),
            F.min(as_double).alias(f"{key}_min"),
            F.max(as_double).alias(f"{key}_max"),
        ]
        fields = [
            F.col(f"{key}_mean").alias("mean"),
            F.col(f"{key}_sd").alias("stddev"),
            F.col(f"{key}_min").alias("min_number"),
            F.col(f"{key}_max").alias("max_number"),
            F.lit(None).cast("string").alias("min_text"),
            F.lit(None).cast("string").alias("max_text"),
        ]
    else:
        aggs += [F.min(c).alias(f"{key}_min"), F.max(c).alias(f"{key}_max")]
        fields = [
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("stddev"),
            F.lit(None).cast("double").alias("min_number"),
            F.lit(None).cast("double").alias("max_number"),
            F.col(f"{key}_min").alias("min_text"),
            F.col(f"{key}_max").alias("max_text"),
        ]
    if quartiles:
        if numeric:
            as_double = c.cast("double")
            aggs += [
                _quartile_aggregate(name, exact).alias(f"{key}_q"),
                F.count_if(F.isnan(as_double)).alias(f"{key}_nan"),
                F.count_if(as_double == F.lit(float("inf"))).alias(f"{key}_inf"),
            ]
            for i, (label, share) in enumerate(zip(("p25", "p50", "p75"), QUARTILES)):
                value, nans = F.col(f"{key}_q")[i], F.col(f"{key}_nan")
                # Among true infinities, the rank tells which of the two it is.
                is_nan = (nans > 0) & ((F.col(f"{key}_inf") == 0) | (F.ceil(F.col(f"{key}_n") * share) > F.col(f"{key}_n") - nans))
                fields.append(F.when((value == F.lit(float("inf"))) & is_nan, F.lit(float("nan"))).otherwise(value).alias(label))
        else:
            fields += [F.lit(None).cast("double").alias(p) for p in ("p25", "p50", "p75")]
    row = F.struct(F.lit(name).alias("column_name"), F.col(f"{key}_n").alias("count"), *fields)
    return aggs, row


def describe_columns(frame: DataFrame, quartiles: bool = False, exact: bool = False) -> DataFrame:
    """One typed row per numeric or text column: count, mean, sample stddev, min, max.

    ``count`` counts non-null values, NaN included; mean and stddev are NaN if
    any value is NaN; NaN is the largest number; text compares by code point.
    With ``quartiles``, approximate p25, p50 and p75 of numeric columns follow.
    """
    aggs, rows = [], []
    for position, (name, numeric) in enumerate(profiled_columns(frame)):
        column_aggs, row = _stat_struct(position, name, numeric, quartiles, exact)
        aggs += column_aggs
        rows.append(row)
    if not rows:
        columns = STAT_COLUMNS + (", p25 double, p50 double, p75 double" if quartiles else "")
        return frame.sparkSession.createDataFrame([], columns)
    return frame.agg(*aggs).select(F.inline(F.array(*rows)))


def summary_columns(frame: DataFrame, exact: bool = False) -> DataFrame:
    """``describe_columns`` plus quartiles of each numeric column.

    Quartiles come from a mergeable sketch (rank error 1 / QUANTILE_ACCURACY of
    the count) unless ``exact`` asks for discrete percentiles.
    """
    return describe_columns(frame, quartiles=True, exact=exact)


def frequent_items(frame: DataFrame, column: str, support: float = 0.01, exact: bool = False) -> DataFrame:
    """Values of ``column`` found in more than ``support`` of the rows, one row each.

    The default is Spark's one-pass frequent-items sketch: every value above
    the support is reported, together with possible false positives (null
    among them).  ``exact=True`` counts every value instead and keeps only
    those above the support; counts combine map-side, so hot values do not skew.
    """
    if exact:
        total = frame.select(F.count(F.lit(1))).scalar()
        counts = frame.groupBy(column).count()
        return counts.where(F.col("count") > total * F.lit(support)).select(column)
    sketch = frame.stat.freqItems([column], support)
    return sketch.select(F.explode(F.array_distinct(F.col(f"{column}_freqItems"))).alias(column))
