"""The compacted lake, the quality gate and the track catalogue, against plain Python and after broken runs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dockline import schemas
from dockline.operators import compaction, quality
from dockline.plans import charts, lake, tracks
from dockline.sources import tables

from row_bags import bag


@pytest.fixture()
def namespace(spark, scratch_dir):
    name = f"lake_{os.path.basename(scratch_dir).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/catalog'")
    return name


def _expected(rows):
    return bag(rows.select(*schemas.READING_COLUMNS, F.to_date("timestamp")).collect())


def _small_files(spark, table, limit):
    """Files below the limit per day, and all files."""
    files = {(r.reading_date, r.file_path, r.file_size) for r in
             spark.table(table).select("reading_date", "_metadata.file_path", "_metadata.file_size").distinct().collect()}
    return Counter(day for day, _, size in files if size < limit), files


def test_compaction_keeps_every_row_in_few_files_whatever_arrives_when(spark, small_tables, scratch_dir, namespace):
    readings = tables.read_table(spark, small_tables, "station_readings")
    names = sorted(r.lake_file for r in readings.select("lake_file").distinct().collect())
    limit = 12_000
    for label, parts in {"once": [names], "forward": [names[::2], names], "backward": [names[1::2], names, names]}.items():
        table = f"{namespace}.{label}"
        for part in parts:
            own = readings.where(F.col("lake_file").isin(part))
            lake.compact_lake(spark, own, table, f"{scratch_dir}/{label}", small_bytes=limit)
            assert bag(spark.table(table).collect()) == _expected(own if part == parts[0] else readings)
            assert max(_small_files(spark, table, limit)[0].values(), default=0) <= 1


def test_days_cut_too_small_are_written_again_in_fewer_files(spark, data_root, scratch_dir, namespace, monkeypatch):
    readings = tables.read_table(spark, os.path.join(data_root, "sf0.01"), "station_readings")
    monkeypatch.setattr(compaction, "READING_BYTES", 400)
    lake.compact_lake(spark, readings, f"{namespace}.readings", scratch_dir, small_bytes=15_000)
    small, files = _small_files(spark, f"{namespace}.readings", 15_000)
    assert all("attempt-0" not in path for _, path, _ in files)
    assert max(small.values(), default=0) <= 1 and len(files) > len({day for day, *_ in files})
    assert bag(spark.table(f"{namespace}.readings").collect()) == _expected(readings)


@pytest.mark.parametrize("step", ["before the entry", "after the entry"])
def test_compaction_that_broke_off_neither_loses_nor_repeats_readings(spark, small_tables, scratch_dir, namespace, monkeypatch, step):
    readings = tables.read_table(spark, small_tables, "station_readings")
    names = sorted(r.lake_file for r in readings.select("lake_file").distinct().collect())
    table, half = f"{namespace}.readings", readings.where(F.col("lake_file").isin(names[: len(names) // 2]))
    lake.compact_lake(spark, half, table, scratch_dir)
    with monkeypatch.context() as broken:
        if step == "before the entry":
            write = compaction.write_large_files
            broken.setattr(compaction, "write_large_files", lambda *args: write(*args) and 1 / 0)
        else:
            show, calls = lake._show_last_load, []
            broken.setattr(lake, "_show_last_load", lambda *args: 1 / 0 if calls else calls.append(1) or show(*args))
        with pytest.raises(ZeroDivisionError):
            lake.compact_lake(spark, readings, table, scratch_dir)
    assert bag(spark.table(table).collect()) == _expected(half)
    lake.compact_lake(spark, readings, table, scratch_dir)
    assert bag(spark.table(table).collect()) == _expected(readings)


def test_every_reading_ends_in_one_table_with_its_faults(spark, odd_tables, scratch_dir, namespace):
    readings = tables.read_table(spark, odd_tables, "station_readings")
    accepted, quarantine = (spark.table(name) for name in lake.gate_readings(spark, readings, namespace, f"{scratch_dir}/graded"))
    assert bag(accepted.collect()) + bag(quarantine.drop("rules").collect()) == bag(readings.collect())
    assert quarantine.where("size(rules) = 0").isEmpty()
    assert accepted.count() == accepted.distinct().count()


def test_rules_of_the_gate(spark):
    sound = {"total_count": 1, "stationcode": "a", "name": "A", "is_installed": "OUI", "capacity": 10, "numdocksavailable": 4, "numbikesavailable": 6,
             "mechanical": 4, "ebike": 2, "is_renting": "OUI", "is_returning": "NON", "duedate": "d", "logitude": float("nan"), "latitude": None,
             "nom_arrondissement_communes": None, "code_insee_commune": None, "timestamp": dt.datetime(2026, 3, 2, 12)}
    cases = [({}, [])] + [({}, ["repeated"])] * 2 + [
        ({"name": None}, ["missing"]), ({"capacity": None}, ["missing"]), ({"is_installed": None}, []), ({"is_renting": "oui"}, ["flag"]),
        ({"total_count": -1}, ["negative"]), ({"mechanical": -4}, ["negative", "bikes"]), ({"numdocksavailable": 5}, ["docks"]),
        ({"mechanical": 2**31 - 1, "ebike": 2**31 - 1, "numbikesavailable": -2}, ["negative", "bikes"]), ({"capacity": 7, "ebike": None}, ["missing", "docks"])]
    frame = spark.createDataFrame([tuple((sound | change).values()) for change, _ in cases], schemas.READING)
    assert sorted(tuple(r.rules) for r in quality.graded_readings(frame).collect()) == sorted(tuple(rules) for _, rules in cases)


def test_many_copies_are_all_kept(spark):
    copies = quality.numbered_copies(spark.range(25_001).select(F.lit(None).cast("int").alias("a"), F.lit(float("nan")).alias("b")))
    assert copies.agg(F.count("*"), F.count_distinct("copy"), F.max("copy")).first()[:] == (25_001, 25_001, 25_000)


def test_an_empty_lake(spark, small_tables, scratch_dir, namespace):
    nothing = tables.read_table(spark, small_tables, "station_readings").where("lake_file = ''")
    lake.compact_lake(spark, nothing, f"{namespace}.readings", scratch_dir)
    assert spark.table(f"{namespace}.readings").isEmpty()
    accepted, quarantine = lake.gate_readings(spark, nothing, namespace, f"{scratch_dir}/graded")
    assert quality.rule_counts(spark.table(accepted), spark.table(quarantine)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalogue_takes_each_value_by_majority(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = tables.read_table(spark, folder, "chart_entries").collect() + charts.chart_csv_scan(spark, folder).collect()
    own = defaultdict(list)
    for row in rows:
        if row.track_id not in (None, "track_id"):
            own[row.track_id].append(row)

    def majority(values):
        votes = Counter(value for value in values if value is not None)
        return min(votes, key=lambda value: (-votes[value], value), default=None)

    names = ["title", "artist", "album", "duration_ms", "explicit", "release_date"]
    want = [(track, *[majority(r[name] for r in found) for name in names], min((r["rank"] for r in found if r["rank"] is not None), default=None), len(found))
            for track, found in own.items()]
    assert bag(tracks.track_catalogue(spark, folder).collect()) == bag(want)


def test_every_large_file_has_a_task_of_its_own(spark, scratch_dir):
    rows = spark.range(6000).select("id", F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 20).cast("int")).alias(compaction.DAY),
                                    F.lit("a").alias("stationcode"), F.lit(0).alias("timestamp"), F.xxhash64("id").alias("place"))
    written = spark.read.parquet(compaction.write_large_files(rows, scratch_dir, small_bytes=5000))
    files = [os.path.basename(r[0]) for r in written.select("_metadata.file_path").distinct().collect()]
    assert written.count() == 6000 and len(files) == 20
    assert len({name.split("-")[1] for name in files}) == len(files)


def test_the_gate_writes_readings_without_sorting_them(spark, odd_tables, scratch_dir, namespace, monkeypatch):
    # Spark sorts all rows of a write that it has to spread over partition folders.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *args: pytest.fail("readings are sorted"))
    readings = tables.read_table(spark, odd_tables, "station_readings")
    accepted, quarantine = lake.gate_readings(spark, readings, namespace, f"{scratch_dir}/graded")
    assert spark.table(accepted).count() + spark.table(quarantine).count() == readings.count()
