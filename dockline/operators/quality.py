"""Rules that a lake reading must keep before it may reach the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline import schemas
from dockline.operators import models, timelines

FLAGS = ["is_installed", "is_renting", "is_returning"]
FLAG_VALUES = ["OUI", "NON"]
RULES = ["missing", "repeated", "negative", "bikes", "docks", "flag"]

# Copies of one reading that are counted out at a time.
COPIES_AT_ONCE = 10_000


def _any(conditions: list[Column]) -> Column:
    """True if a condition holds; one that compares with null does not."""
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def numbered_copies(rows: DataFrame) -> DataFrame:
    """All rows with ``copy``, which counts the rows equal in every column from 0.

    Null equals null and NaN equals NaN.  Equal rows are counted before the
    shuffle and written out again after it, so however many there are, they
    cost one row per task on the way.
    """
    last = F.col("copies") - 1
    sets = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    chunks = sets.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))).alias("chunk"))
    return chunks.select(*rows.columns, F.explode(F.sequence("chunk", F.least(F.col("chunk") + COPIES_AT_ONCE - 1, last))).alias("copy"))


def graded_readings(readings: DataFrame) -> DataFrame:
    """Every reading with ``rules``, the names of those it breaks; empty for a sound one.

    - ``missing``: a column that the staging relation keeps is null
    - ``repeated``: an equal reading is there already; one of each set is exempt
    - ``negative``: a count is below 0
    - ``bikes``: mechanical and electric bikes do not add up to the bikes available
    - ``docks``: bikes and free docks exceed the capacity
    - ``flag``: a flag is neither ``OUI`` nor ``NON``
    """
    count = {name: F.col(name).cast("long") for name in schemas.WIDENED_COLUMNS}
    broken = {
        "missing": [F.col(source).isNull() for _, source in models.STAGING_COLUMNS],
        "repeated": [F.col("copy") > 0],
        "negative": [value < 0 for value in count.values()],
        "bikes": [count["mechanical"] + count["ebike"] != count["numbikesavailable"]],
        "docks": [count["numbikesavailable"] + count["numdocksavailable"] > count["capacity"]],
        "flag": [~F.col(flag).isin(FLAG_VALUES) for flag in FLAGS],
    }
    rules = F.array_compact(F.array(*[F.when(_any(broken[rule]), F.lit(rule)) for rule in RULES]))
    return numbered_copies(readings).withColumn("rules", rules).drop("copy")


def rule_counts(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per UTC day with readings and rule, the readings that break it and their distinct stations."""
    day = F.date_from_unix_date(timelines.utc_day(F.col("timestamp"))).alias("day")
    days = accepted.select(day).distinct().union(quarantined.select(day).distinct()).distinct()
    broken = quarantined.select(day, "stationcode", F.explode("rules").alias("rule")).groupBy("day", "rule").agg(
        F.count("*").alias("readings"), F.count_distinct("stationcode").alias("stations"))
    every_rule = days.select("day", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    return every_rule.join(broken, ["day", "rule"], "left").fillna(0, ["readings", "stations"])
