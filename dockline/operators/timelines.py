"""Readings of a station in time order: unbroken runs, shortages, flows and names.

Readings arrive in any order and more than once, so every step here goes by
their own timestamps.  Windows run inside one day of one station first, and
only what is left of each day is then put in order, so a station that sends a
large share of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_MICROS = 3_600_000_000


def utc_day(timestamp: Column) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def unbroken_runs(observations: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Longest runs of one value among observations that follow each other in time.

    ``observations`` has one row per ``keys`` and ``timestamp``, with a non-null
    ``value``.  Returns one row per run: ``keys``, ``value``, ``started_at``,
    ``ended_at`` (start of the next run, null for the last) and ``observations``.
    """
    def merged(rows: DataFrame, inside: list[str]) -> DataFrame:
        order = Window.partitionBy(*inside).orderBy("started_at")
        before = F.lag(value).over(order)
        marked = rows.withColumn("starts", F.when(before.eqNullSafe(F.col(value)), 0).otherwise(1))
        numbered = marked.withColumn("run", F.sum("starts").over(order))
        return numbered.groupBy(*inside, "run").agg(
            F.min(value).alias(value), F.min("started_at").alias("started_at"), F.sum("observations").alias("observations")).drop("run")

    rows = observations.select(*keys, value, F.col("timestamp").alias("started_at"), utc_day(F.col("timestamp")).alias("day"),
                               F.lit(1).cast("long").alias("observations"))
    runs = merged(merged(rows, [*keys, "day"]).drop("day"), keys)
    following = F.lead("started_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    return runs.select(*keys, value, "started_at", following.alias("ended_at"), "observations")


def station_shortages(readings: DataFrame) -> DataFrame:
    """Every spell in which a station had no bikes to rent, or no free docks.

    A station is short at a timestamp if none of its readings then has any; null
    counts and null station codes are ignored.  A spell lasts until the
    station's next timestamp that is not short, and is open without one.
    """
    kinds = F.array(F.struct(F.lit("no_bikes").alias("kind"), F.col("numbikesavailable").alias("available")),
                    F.struct(F.lit("no_docks").alias("kind"), F.col("numdocksavailable").alias("available")))
    counts = readings.where(F.col("stationcode").isNotNull()).select("stationcode", "timestamp", F.inline(kinds)).where(F.col("available").isNotNull())
    observed = counts.groupBy("stationcode", "kind", "timestamp").agg((F.max("available") <= 0).alias("short"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000.0
    return unbroken_runs(observed, ["stationcode", "kind"], "short").where("short").select(
        "stationcode", "kind", "started_at", "ended_at", "observations", seconds.alias("seconds"))


def bike_flows(readings: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per UTC hour, from the changes between its counts.

    A timestamp counts once, with its largest number of bikes.  A change belongs
    to the hour of the later count; hours with a count but no change have zeros.
    """
    known = readings.where(F.col("stationcode").isNotNull() & F.col("numbikesavailable").isNotNull())
    counts = known.groupBy("stationcode", "timestamp").agg(F.max("numbikesavailable").cast("long").alias("bikes"))
    counts = counts.withColumn("day", utc_day(F.col("timestamp")))
    in_day = F.lag("bikes").over(Window.partitionBy("stationcode", "day").orderBy("timestamp"))
    inside = counts.select("stationcode", "timestamp", (F.col("bikes") - in_day).alias("change"))
    # What changed between one day's last count and the next one's first.
    days = counts.groupBy("stationcode", "day").agg(F.min(F.struct("timestamp", "bikes")).alias("first"), F.max(F.struct("timestamp", "bikes")).alias("last"))
    overnight = F.lag("last.bikes").over(Window.partitionBy("stationcode").orderBy("day"))
    between = days.select("stationcode", F.col("first.timestamp").alias("timestamp"), (F.col("first.bikes") - overnight).alias("change"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return inside.unionByName(between).groupBy("stationcode", hour.alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).alias("taken"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).alias("returned"))


def district_fleet(readings: DataFrame) -> DataFrame:
    """Stations, bikes and free docks of each district at every full UTC hour.

    A station counts with its newest reading until then, however old; of several at
    one timestamp, the smallest by district and counts.  A station adds to its
    district when such a reading begins to hold and leaves it when the next one
    does, so only these changes are summed up over the hours.
    """
    counts = ["numbikesavailable", "numdocksavailable"]
    known = readings.dropna(subset=["stationcode", "nom_arrondissement_communes", *counts])
    last_hour = known.agg(F.floor(F.unix_micros(F.max("timestamp")) / HOUR_MICROS)).first()[0]
    reading = F.struct((-F.unix_micros("timestamp")).alias("age"), F.col("nom_arrondissement_communes").alias("district"), *counts)
    holding = known.groupBy("stationcode", F.ceil(F.unix_micros("timestamp") / HOUR_MICROS).alias("hour")).agg(F.min(reading).alias("r"))
    until = F.lead("hour").over(Window.partitionBy("stationcode").orderBy("hour"))
    spans = holding.select("hour", until.alias("until"), "r.district", F.lit(1).alias("stations"), *[F.col(f"r.{c}").alias(c) for c in counts])
    values = ["stations", *counts]
    steps = F.array(F.struct("hour", *values), F.struct(F.col("until").alias("hour"), *[(-F.col(c)).alias(c) for c in values]))
    changes = spans.select("district", F.inline(steps)).where(F.col("hour") <= F.lit(last_hour))
    changes = changes.groupBy("district", "hour").agg(*[F.sum(c).alias(c) for c in values])
    so_far = Window.partitionBy("district").orderBy("hour")
    levels = changes.select("district", "hour", F.coalesce(F.lead("hour").over(so_far) - 1, F.lit(last_hour)).alias("until"),
                            *[F.sum(c).over(so_far).alias(c) for c in values]).where("stations > 0")
    hours = levels.select(F.explode(F.sequence("hour", "until")).alias("hour"), "district", *values)
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "district", "stations",
                        F.col("numbikesavailable").alias("bikes"), F.col("numdocksavailable").alias("docks"))


def name_observations(readings: DataFrame) -> DataFrame:
    """The name of each station at each timestamp; of several, the last in code-point order."""
    named = readings.where(F.col("stationcode").isNotNull() & F.col("name").isNotNull())
    return named.groupBy("stationcode", "timestamp").agg(F.max("name").alias("name"))


def with_validity(starts: DataFrame) -> DataFrame:
    """Names with the time each became valid, and until when: the next name's start, null for the current one."""
    until = F.lead("valid_from").over(Window.partitionBy("stationcode").orderBy("valid_from"))
    return starts.select("stationcode", "name", "valid_from", until.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def revised_names(history: DataFrame, observations: DataFrame, since: DataFrame) -> DataFrame:
    """The name history after new observations, worked out anew only from where they begin.

    ``since`` has the earliest new timestamp (``since``) of each ``stationcode``
    that has any; ``observations`` holds at least everything known from then on.
    The name that was valid just before stands for all that came earlier.
    """
    starts = history.select("stationcode", "name", "valid_from").join(since, "stationcode", "left")
    settled = starts.where("since is null or valid_from < since")
    anchors = settled.where("since is not null").groupBy("stationcode").agg(F.max(F.struct("valid_from", "name")).alias("last"))
    recent = observations.join(since, "stationcode").where("timestamp >= since").groupBy("stationcode", "timestamp").agg(F.max("name").alias("name"))
    known = recent.unionByName(anchors.select("stationcode", F.col("last.valid_from").alias("timestamp"), F.col("last.name").alias("name")))
    renewed = unbroken_runs(known, ["stationcode"], "name").select("stationcode", "name", F.col("started_at").alias("valid_from"))
    return with_validity(settled.drop("since").unionByName(renewed).distinct())
