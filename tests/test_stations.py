"""Station and track jobs on small made-up inputs: late files, shared places, and quality bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from dockline import schemas
from dockline.operators import forecasts, neighbours, timelines, tracks
from dockline.plans import stations, warehouse
from dockline.sources import tables

from row_bags import bag

T0 = dt.datetime(2026, 3, 2, 22, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """Readings from (station, minute, name, bikes, docks); the other columns are null."""
    names = ["stationcode", "timestamp", "name", "numbikesavailable", "numdocksavailable"]
    frame = spark.createDataFrame([(code, T0 + dt.timedelta(minutes=minute), name, bikes, docks) for code, minute, name, bikes, docks in rows],
                                  "stationcode string, timestamp timestamp, name string, numbikesavailable int, numdocksavailable int")
    return frame.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.READING.fields])


@pytest.mark.parametrize("seed", range(3))
def test_name_history_is_the_same_whatever_order_files_arrive_in(spark, scratch_dir, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), 60 * rng.randrange(80), rng.choice(["North", "north", "Été", None]), 1, 1) for _ in range(60)]
    files = [rows[:20], rows[10:45], rows[45:] + rows[:3]]
    namespace = f"names_{os.path.basename(scratch_dir).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch_dir}/catalog'")

    def history(label, runs):
        for run in runs:
            _readings(spark, run).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{label}/lake")
            stations.update_name_history(spark, f"{scratch_dir}/{label}/lake", f"{namespace}.{label}", f"{scratch_dir}/{label}/state")
        spark.catalog.refreshTable(f"{namespace}.{label}")
        return bag(spark.table(f"{namespace}.{label}").collect())

    latest = {}
    for code, minute, name, _, _ in rows:
        if name:
            latest[code, minute] = max(name, latest.get((code, minute), name))
    want = []
    for code in "ab":
        for (_, minute), name in sorted((key, name) for key, name in latest.items() if key[0] == code):
            if not want or want[-1][0] != code or want[-1][1] != name:
                want.append((code, name, minute))
    once = history("once", [sum(files, [])])
    assert sorted((code, name) for code, name, *_ in once.elements()) == sorted((code, name) for code, name, _ in want)
    assert history("forward", files) == once == history("backward", files[::-1])


def test_shortages_hold_across_days_and_disagreeing_readings(spark):
    rows = [("a", 0, None, 0, 5), ("a", 100, None, 0, 5), ("a", 130, None, -1, 5), ("a", 200, None, 0, 0), ("a", 200, None, 3, 0), ("a", 200, None, 3, 0),
            ("a", 300, None, 0, None), ("b", 5, None, None, 2), (None, 5, None, 0, 0)]
    got = timelines.station_shortages(_readings(spark, rows)).collect()
    minutes = [(r.stationcode, r.kind, round((r.started_at.astimezone(dt.timezone.utc) - T0).total_seconds() / 60), r.observations, r.seconds) for r in got]
    assert sorted(minutes, key=str) == [("a", "no_bikes", 0, 3, 12000.0), ("a", "no_bikes", 300, 1, None), ("a", "no_docks", 200, 1, None)]


def test_neighbours_match_all_pairs_at_poles_date_line_and_shared_places(spark):
    rng = random.Random(8)
    places = [(f"p{i:03}", 0.0, 0.0) for i in range(40)] + [(f"c{i:03}", 2.3 + rng.gauss(0, 0.02), 48.8 + rng.gauss(0, 0.02)) for i in range(120)]
    places += [("east", 180.0, 10.0), ("west", -180.0, 10.0), ("pole", 12.0, 90.0), ("pole2", -100.0, 90.0), ("south", 5.0, -89.9), ("far", -120.0, -40.0)]

    def metres(a, b):
        (lon, lat), (other_lon, other_lat) = [[math.radians(v) for v in place[1:]] for place in (a, b)]
        half = math.sin((other_lat - lat) / 2)**2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2)**2
        return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))) + 0.5)

    want = {(a[0], rank, b, d) for a in places
            for rank, (d, b) in enumerate(sorted((metres(a, b), b[0]) for b in places if b is not a)[:5], 1)}
    frame = spark.createDataFrame(places, "stationcode string, lon double, lat double")
    assert set(map(tuple, neighbours.nearest_stations(frame).collect())) == want
    few = neighbours.nearest_stations(frame.where("stationcode in ('far', 'east', 'pole')"))
    assert few.count() == 6 and neighbours.nearest_stations(frame.limit(0)).count() == 0


def test_forecast_follows_the_daily_rhythm_and_ignores_the_target_day(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("a", int((start - T0).total_seconds() // 60) + 60 * hour + 7 * i, None, round(20 + 15 * math.sin(hour % 24 / 4) + rng.gauss(0, 2)), 1)
            for hour in range(24 * 8) for i in range(4)]
    forecast = forecasts.forecast_bikes(_readings(spark, rows)).collect()
    assert len(forecast) == 24 and {r.hour_start.astimezone(dt.timezone.utc).day for r in forecast} == {9}
    errors = [r.predicted_bikes - (20 + 15 * math.sin(r.hour_start.astimezone(dt.timezone.utc).hour / 4)) for r in forecast]
    assert max(map(abs, errors)) < 2.5
    last_day = int((start + dt.timedelta(days=7) - T0).total_seconds() // 60)
    changed = [row if row[1] < last_day else (*row[:3], 1000, 1) for row in rows]
    assert bag(forecasts.forecast_bikes(_readings(spark, changed)).collect()) == bag(forecast)
    assert forecasts.forecast_bikes(_readings(spark, rows[:20])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_about_as_good_as_the_better_mean(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    known = tables.read_table(spark, folder, "station_readings").dropna(subset=["stationcode", "numbikesavailable"]).select(
        "stationcode", F.col("numbikesavailable").alias("bikes"), F.date_trunc("hour", "timestamp").alias("hour_start")).toPandas()
    target = known.hour_start.max().floor("D")
    past, now = known[known.hour_start < target], known[known.hour_start >= target]
    now = now[now.stationcode.isin(past.stationcode)]
    overall = now.stationcode.map(past.groupby("stationcode").bikes.mean())
    hourly = past.groupby(["stationcode", past.hour_start.dt.hour]).bikes.mean().to_dict()
    same_hour = [hourly.get((code, hour.hour), mean) for code, hour, mean in zip(now.stationcode, now.hour_start, overall)]
    forecast = stations.availability_forecast(spark, folder).toPandas().set_index(["stationcode", "hour_start"]).predicted_bikes
    predicted = forecast.loc[list(zip(now.stationcode, now.hour_start))].to_numpy()

    def error(guess):
        return float(np.sqrt(np.mean((now.bikes.to_numpy() - np.asarray(guess))**2)))

    assert error(predicted) <= 1.1 * min(error(overall), error(same_hour))


def test_clusters_are_as_tight_as_those_of_ten_random_starts(spark, data_root):
    sounds = tracks.track_sounds(tables.read_table(spark, os.path.join(data_root, "sf0.01"), "chart_entries"))
    found = dict(map(tuple, tracks.cluster_tracks(sounds).collect()))
    rows = sounds.collect()
    values = np.array([[r[name] for name in tracks.AUDIO_FEATURES] for r in rows])
    spread = values.std(0)
    values = (values - values.mean(0)) / np.where(spread > 0, spread, 1)

    def looseness(labels):
        return sum(((values[labels == c] - values[labels == c].mean(0))**2).sum() for c in set(labels))

    best = []
    for seed in range(10):
        centres, labels = values[np.random.default_rng(seed).choice(len(values), 8, replace=False)], None
        while True:
            nearest = ((values[:, None] - centres)**2).sum(2).argmin(1)
            if labels is not None and (nearest == labels).all():
                break
            labels = nearest
            centres = np.array([values[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(8)])
        best.append(looseness(labels))
    assert len(found) == len(rows) and set(found.values()) <= set(range(8))
    assert looseness(np.array([found[r.track_id] for r in rows])) <= 1.1 * min(best)


def test_a_day_that_runs_again_adds_nothing(spark, odd_tables, scratch_dir):
    first = warehouse.standing_warehouse_runs(spark, odd_tables, work_dir=scratch_dir).collect()
    with duckdb.connect() as con:
        con.sql("SET TimeZone = 'UTC'")
        for name in ("file_notifications", "station_readings"):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables.table_path(odd_tables, name)}')")
        assert bag(first) == bag(con.sql(warehouse.STANDING_WAREHOUSE_RUNS_SQL).fetchall())
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    notices = tables.read_table(spark, odd_tables, "file_notifications")
    lake_rows = tables.read_table(spark, odd_tables, "station_readings")
    for run in (first[0], first[-1]):
        own = notices.where(F.to_date("publish_time") == F.lit(run.run_date))
        again = warehouse.warehouse_run(spark, wh, own, lake_rows, run.run_date)
        assert again == (run.run_date, run.new_files, run.new_readings, first[-1].warehouse_readings, first[-1].mart_rows)


def test_a_recovered_file_is_not_loaded_again_when_it_is_announced(spark, odd_tables, scratch_dir):
    lake_rows = tables.read_table(spark, odd_tables, "station_readings")
    first = bag(warehouse.warehouse_recovery(spark, odd_tables, work_dir=scratch_dir).collect())
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    assert spark.table(wh.readings).count() == lake_rows.count()
    warehouse.load_new_files(spark, wh, lake_rows.select("lake_file"), lake_rows, warehouse.today())
    assert bag(warehouse.warehouse_recovery(spark, odd_tables, work_dir=scratch_dir).collect()) == first
    assert spark.table(wh.readings).count() == lake_rows.count()


def test_name_history_reads_a_table_that_is_a_folder_of_files(spark, small_tables, scratch_dir):
    tables.read_table(spark, small_tables, "station_readings").repartition(3).write.parquet(f"{scratch_dir}/station_readings.parquet")
    names = bag(stations.station_name_history(spark, scratch_dir).collect())
    assert names and names == bag(stations.station_name_history(spark, small_tables).collect())
