"""Forecast of the bikes available at every station, hour by hour.

A station's forecast for an hour of the day lies between two means of its past
readings: that of the same hour, which follows the daily rhythm but rests on few
readings, and that of all hours.  How far to trust the first is learned by
forecasting the newest day that is already known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline import workspace
from dockline.operators.timelines import utc_day

# Readings of one hour that weigh as much as the station's overall mean.
WEIGHTS = [0.5, 2.0, 8.0, 32.0, 128.0, 512.0, 4096.0, 1e9]
# Used when there is no earlier day to learn it from.
DEFAULT_WEIGHT = 32.0


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Count, sum and squared sum of the bikes per station, day and hour of the day, in UTC."""
    known = readings.where(F.col("stationcode").isNotNull() & F.col("numbikesavailable").isNotNull())
    hour = F.pmod(F.floor(F.unix_seconds("timestamp") / 3600), F.lit(24)).cast("int")
    bikes = F.col("numbikesavailable").cast("double")
    return known.groupBy("stationcode", utc_day(F.col("timestamp")).alias("day"), hour.alias("hour")).agg(
        F.count("*").alias("n"), F.sum(bikes).alias("bikes"), F.sum(bikes * bikes).alias("squares"))


def _past_means(sums: DataFrame) -> DataFrame:
    """Per station and hour of the day: readings and bikes of that hour, and the station's mean."""
    hours = sums.groupBy("stationcode", "hour").agg(F.sum("n").alias("hour_n"), F.sum("bikes").alias("hour_bikes"))
    stations = sums.groupBy("stationcode").agg((F.sum("bikes") / F.sum("n")).alias("mean"))
    every = stations.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    joined = every.join(hours, ["stationcode", "hour"], "left")
    return joined.fillna(0, ["hour_n", "hour_bikes"])


def _blend(weight: float) -> F.Column:
    return (F.col("hour_bikes") + F.lit(weight) * F.col("mean")) / (F.col("hour_n") + F.lit(weight))


def best_weight(sums: DataFrame, day: int) -> float:
    """The weight that would have forecast ``day`` best from the days before it."""
    tested = _past_means(sums.where(F.col("day") < day)).join(sums.where(F.col("day") == day), ["stationcode", "hour"])
    errors = tested.agg(*[F.sum(F.col("squares") - 2 * _blend(w) * F.col("bikes") + _blend(w) * _blend(w) * F.col("n")) for w in WEIGHTS]).first()
    return DEFAULT_WEIGHT if errors[0] is None else min(zip(errors, WEIGHTS))[1]


def forecast_bikes(readings: DataFrame) -> DataFrame:
    """Bikes expected at every known station in each hour of the newest day.

    Only readings of earlier days are used; without any there are no rows.
    Returns ``stationcode``, ``hour_start`` and ``predicted_bikes``, 24 rows for
    each station that the earlier days have.
    """
    workspace.checkpoint_root(readings.sparkSession)
    sums = hourly_sums(readings).checkpoint()
    target = sums.agg(F.max("day")).first()[0]
    past = sums.where(F.col("day") < F.lit(target))
    newest_known = past.agg(F.max("day")).first()[0]
    weight = DEFAULT_WEIGHT if newest_known is None else best_weight(past, newest_known)
    start = F.timestamp_seconds((F.lit(target).cast("long") * 24 + F.col("hour")) * 3600)
    return _past_means(past).select("stationcode", start.alias("hour_start"), _blend(weight).alias("predicted_bikes"))
