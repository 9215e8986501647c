"""The nearest other stations of every station, without comparing all pairs.

Stations are points on a sphere in three dimensions, so nothing special happens
at the poles or at 180 degrees.  Cubes of doubling size tell how far each place
has to look: where its own cube holds enough stations, the nearest ones
cannot lie beyond the next larger cubes around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline import schemas, workspace

EARTH_RADIUS_M = 6_371_000
NEIGHBOURS = 5
# Edges of the cubes in metres, as powers of two: from a few metres to the whole sphere.
SMALLEST_CUBE, LARGEST_CUBE = 2, 24


def great_circle_m(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Distance in whole metres between two points given in degrees."""
    across = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    along = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    half = F.sqrt(across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(half, F.lit(1.0)))).cast("long")


def station_places(readings: DataFrame, longitude: str = schemas.LONGITUDE) -> DataFrame:
    """Where each station's newest usable reading puts it: ``stationcode``, ``lon`` and ``lat``.

    Readings without a code or with coordinates out of range are ignored; of
    several at the newest timestamp, the smallest coordinates count.
    """
    usable = readings.where(F.col("stationcode").isNotNull() & F.col(longitude).between(-180, 180) & F.col("latitude").between(-90, 90))
    newest = usable.groupBy("stationcode").agg(
        F.min(F.struct((-F.unix_micros("timestamp")).alias("age"), F.col(longitude).alias("lon"), F.col("latitude").alias("lat"))).alias("newest"))
    return newest.select("stationcode", "newest.lon", "newest.lat")


def _cube(size: Column | str) -> list[Column]:
    """Number of the cube of that size a point lies in, along each axis."""
    edge = F.pow(F.lit(2.0), F.col(size) if isinstance(size, str) else size)
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(EARTH_RADIUS_M * value / edge).alias(axis) for axis, value in axes.items()]


def nearest_stations(places: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other stations of each station, ``rank`` 1 first.

    Returns ``stationcode``, ``rank``, ``neighbour`` and ``distance_m``; equal
    distances go by the neighbour's code.  Of stations at one place, only the
    first few codes can be anyone's neighbour, so a place that very many
    stations share costs no more than another.
    """
    workspace.checkpoint_root(places.sparkSession)
    wanted = neighbours + 1  # a station finds itself too
    by_code = Window.partitionBy("lon", "lat").orderBy("stationcode")
    candidates = places.withColumn("nth", F.row_number().over(by_code)).where(F.col("nth") <= wanted).drop("nth").checkpoint()
    points = candidates.select("lon", "lat").distinct()

    sizes = F.explode(F.sequence(F.lit(SMALLEST_CUBE), F.lit(LARGEST_CUBE))).alias("size")
    cubes = candidates.select("lon", "lat", sizes).select("lon", "lat", "size", *_cube("size"))
    full = cubes.groupBy("size", "x", "y", "z").agg(F.count("*").alias("held")).where(F.col("held") >= wanted)
    reach = points.select("lon", "lat", sizes).select("lon", "lat", "size", *_cube("size")).join(full, ["size", "x", "y", "z"], "left_semi")
    reach = reach.groupBy("lon", "lat").agg(F.min("size").alias("full_size"))
    searched = points.join(reach, ["lon", "lat"], "left").select("lon", "lat", F.coalesce(F.col("full_size") + 1, F.lit(LARGEST_CUBE)).alias("size"))

    step = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    around = searched.select("lon", "lat", "size", *_cube("size"))
    for axis in "xyz":
        around = around.select("*", step.alias("step")).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    there = candidates.select(F.col("stationcode").alias("neighbour"), "lon", "lat", F.explode(F.sequence(F.lit(SMALLEST_CUBE), F.lit(LARGEST_CUBE + 1))).alias("size"))
    there = there.select("neighbour", F.col("lon").alias("other_lon"), F.col("lat").alias("other_lat"), "size", *_cube("size"))
    pairs = around.join(there, ["size", "x", "y", "z"]).select(
        "lon", "lat", "neighbour", great_circle_m(F.col("lon"), F.col("lat"), F.col("other_lon"), F.col("other_lat")).alias("distance_m"))
    nearest = Window.partitionBy("lon", "lat").orderBy("distance_m", "neighbour")
    found = pairs.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= wanted)

    others = places.join(found, ["lon", "lat"]).where("stationcode <> neighbour")
    rank = F.row_number().over(Window.partitionBy("stationcode").orderBy("distance_m", "neighbour"))
    return others.select("stationcode", rank.alias("rank"), "neighbour", "distance_m").where(F.col("rank") <= neighbours)
