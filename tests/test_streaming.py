"""Stream to lake, lake to warehouse, notifications to warehouse.

Checks that the stream equals the batch, that restarts add nothing, that
late rows are kept, and that each lake file is loaded exactly once.
"""

from __future__ import annotations

import base64
import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline import schemas, workspace
from dockline.operators import  warehouse as wh_ops
from dockline.plans import  warehouse
from dockline.sources import tables

from row_bags import bag
from test_payloads import messages_frame

DAY1, DAY2 = dt.date(2026, 3, 20), dt.date(2026, 3, 21)


def _write_messages(spark, folder, texts, times=None):
    messages_frame(spark, texts, times).coalesce(1).write.mode("append").parquet(folder)


def _page(total, *records):
    return json.dumps({"total_count": total, "results": list(records)})


def test_lake_load_is_incremental(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    # One reading made up for the test.
    readings = spark.createDataFrame(
        [(1, "000042", "North", "OUI", 30, 5, 10, 6, 4, "OUI", "OUI", "2026-03-02T08:00:00+00:00", 2.3, 48.8,
          "Commune 1", None, dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc))],
        schemas.READING,
    )
    readings.coalesce(1).write.mode("append").parquet(lake)
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    ck = os.path.join(scratch_dir, "load_ck")
    warehouse.load_lake(spark, lake, wh.readings, ck, DAY1)
    warehouse.load_lake(spark, lake, wh.readings, ck, DAY2)
    assert spark.table(wh.readings).count() == 1
    readings.union(readings).coalesce(1).write.mode("append").parquet(lake)
    warehouse.load_lake(spark, lake, wh.readings, ck, DAY2)
    loaded = spark.table(wh.readings)
    counts = {r.ingest_date: r["count"] for r in loaded.groupBy("ingest_date").count().collect()}
    assert counts == {DAY1: 1, DAY2: 2}
    assert dict(loaded.dtypes)["capacity"] == "bigint"
    assert loaded.where(F.col("ingest_date") == DAY2).count() == 2


def test_warehouse_table_is_commented_and_partitioned(spark, scratch_dir):
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.readings}").collect()
    comments = {r.col_name: r.comment for r in described}
    assert comments["stationcode"] == schemas.WAREHOUSE_COMMENTS["stationcode"]
    assert any(r.col_name == "# Partition Information" for r in described)
    assert spark.table(wh.readings).columns == schemas.READING_COLUMNS + ["ingest_date"]


def test_partition_pruning_on_load_day(spark, small_tables, scratch_dir):
    loaded = warehouse.lake_to_warehouse(spark, small_tables, load_date=DAY1, work_dir=scratch_dir)
    plan = loaded.where(F.col("ingest_date") == DAY1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def _notice(name, bucket="lake-bucket"):
    payload = json.dumps({"bucket": bucket, "name": name, "size": "1"}).encode()
    return base64.b64encode(payload).decode()


def test_notification_load_each_file_once(spark, scratch_dir):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Notifications made up for the test, with repeats, checksums and dirt.
    notices = spark.createDataFrame(
        [
            ("1", t, "OBJECT_FINALIZE", _notice("bikes/f1.parquet")),
            ("2", t, "OBJECT_FINALIZE", _notice("bikes/f1.parquet")),
            ("3", t, "OBJECT_FINALIZE", _notice("bikes/.f2.parquet.crc")),
            ("4", t, "OBJECT_DELETE", _notice("bikes/f2.parquet")),
            ("5", t, "OBJECT_FINALIZE", "not-base64!!"),
            ("6", t, "OBJECT_FINALIZE", base64.b64encode(b"<html>502</html>").decode()),
            ("7", t, "OBJECT_FINALIZE", ""),
            ("8", t, "OBJECT_FINALIZE", _notice("exports/A.PARQUET", "other")),
        ],
        "message_id string, publish_time timestamp, event_type string, data string",
    )
    base = [None] * 16 + [t]
    lake_rows = spark.createDataFrame(
        [tuple(base) + ("f1.parquet",), tuple(base) + ("f1.parquet",), tuple(base) + ("f2.parquet",),
         tuple(base) + ("f3.parquet",)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.READING.fields) + ", lake_file string",
    )
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    warehouse.load_announced_files(spark, wh, notices, lake_rows, DAY1)
    assert spark.table(wh.readings).count() == 3
    warehouse.load_announced_files(spark, wh, notices, lake_rows, DAY2)
    assert spark.table(wh.readings).count() == 3
    ledger = {r.lake_file for r in spark.table(wh.ledger).collect()}
    assert {"f1.parquet", "f2.parquet"} <= ledger and "f3.parquet" not in ledger


def test_decoded_notifications_keep_every_row(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    notices = spark.createDataFrame(
        [("1", t, "OBJECT_FINALIZE", _notice("bikes/Part-0.parquet")), ("2", t, "OBJECT_FINALIZE", "@@@"),
         ("3", t, "OBJECT_FINALIZE", base64.b64encode(b"\xff\xfe").decode()),
         ("4", t, "OBJECT_FINALIZE", base64.b64encode(b"[1, 2]").decode())],
        "message_id string, publish_time timestamp, event_type string, data string",
    )
    rows = {r.message_id: r for r in wh_ops.decoded_notifications(notices).collect()}
    assert rows["1"].name == "bikes/Part-0.parquet" and rows["1"].bucket == "lake-bucket"
    assert all(rows[k].name is None and rows[k].bucket is None for k in ("2", "3", "4"))
    uris = [r.uri for r in wh_ops.data_file_uris(wh_ops.decoded_notifications(notices)).collect()]
    assert uris == ["gs://lake-bucket/bikes/Part-0.parquet"]


def test_mart_rerun_changes_nothing(spark, small_tables, scratch_dir):
    first = warehouse.lake_to_mart(spark, small_tables, load_date=DAY1, work_dir=scratch_dir)
    ordered = [r.available_docks for r in first.collect()]
    assert ordered == sorted(ordered, reverse=True)
    wh = warehouse.Warehouse(spark, [n for n in spark.catalog.listDatabases() if n.locationUri and
                                     scratch_dir in n.locationUri][0].name)
    warehouse.load_lake(spark, small_tables, wh.readings, f"{scratch_dir}/load_checkpoint", DAY2,
                        glob="station_readings.parquet")
    second = warehouse.publish_models(spark, wh)
    assert bag(second.collect()) == bag(first.collect())


def test_announced_files_load_with_and_without_a_name_filter(spark, small_tables, scratch_dir):
    lake_rows = spark.read.parquet(small_tables + "/station_readings.parquet")
    notices = spark.read.parquet(small_tables + "/file_notifications.parquet")
    whole = warehouse.Warehouse.under(spark, scratch_dir + "/whole")
    warehouse.load_announced_files(spark, whole, notices, lake_rows, DAY1)
    unfiltered = warehouse.Warehouse.under(spark, scratch_dir + "/unfiltered")
    for _ in range(2):
        warehouse.load_announced_files(spark, unfiltered, notices, lake_rows, DAY1, filtered_names=1)
    assert spark.table(unfiltered.ledger).count() > 1
    assert bag(spark.table(unfiltered.readings).collect()) == bag(spark.table(whole.readings).collect())
    names = [r.lake_file for r in spark.table(whole.ledger).collect()]
    plan = lake_rows.where(F.col("lake_file").isin(names))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(lake_file" in plan


@pytest.mark.parametrize("step", ["announced_files", "landing", "landed_loads", "first move", "all moves"])
def test_failed_notification_load_repeats_no_row(spark, odd_tables, scratch_dir, monkeypatch, step):
    lake_rows = spark.read.parquet(odd_tables + "/station_readings.parquet").repartition(3)
    notices = spark.read.parquet(odd_tables + "/file_notifications.parquet")
    whole = warehouse.Warehouse.under(spark, scratch_dir + "/whole")
    warehouse.load_announced_files(spark, whole, notices, lake_rows, DAY1)
    broken = warehouse.Warehouse.under(spark, scratch_dir + "/broken")
    insert, parquet, move = DataFrameWriter.insertInto, DataFrameWriter.parquet, workspace.move_landed_files

    def fail_after(write):
        def run(writer, target, *args, **kwargs):
            write(writer, target, *args, **kwargs)
            if target.endswith(step):
                raise RuntimeError("lost")
        return run

    def fail_moving(spark, landing, folder):
        if step == "all moves":
            move(spark, landing, folder)
        elif step == "first move":
            # One file gets through, as when the job is killed between two of them.
            [first, *rest] = glob.glob(landing.removeprefix("file:") + "/*=*/*=*/part-*")
            hidden = [(name, name.replace("part-", "later-")) for name in rest]
            for name, aside in hidden:
                os.rename(name, aside)
            move(spark, landing, folder)
            for name, aside in hidden:
                os.rename(aside, name)
            assert rest
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "insertInto", fail_after(insert))
        patch.setattr(DataFrameWriter, "parquet", fail_after(parquet))
        patch.setattr(workspace, "move_landed_files", fail_moving)
        with pytest.raises(RuntimeError, match="lost"):
            warehouse.load_announced_files(spark, broken, notices, lake_rows, DAY1)
    for _ in range(2):
        warehouse.load_announced_files(spark, broken, notices, lake_rows, DAY1)
    assert bag(spark.table(broken.readings).collect()) == bag(spark.table(whole.readings).collect())


def test_waiting_loads_land_under_their_own_days_without_a_sort(spark, odd_tables, scratch_dir, monkeypatch):
    lake_rows = spark.read.parquet(odd_tables + "/station_readings.parquet")
    files = lake_rows.select("lake_file").distinct()
    first = files.agg(F.min("lake_file").alias("lake_file"))
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    parquet, landed = DataFrameWriter.parquet, []

    def lose(writer, target, *args, **kwargs):
        raise RuntimeError("lost")

    def land(writer, target, *args, **kwargs):
        landed.append(writer._df)
        parquet(writer, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", lose)
        with pytest.raises(RuntimeError, match="lost"):
            warehouse.load_new_files(spark, wh, first, lake_rows, DAY1)
        patch.setattr(DataFrameWriter, "parquet", land)
        warehouse.load_new_files(spark, wh, files, lake_rows, DAY2)
    # A sort by constants is no work, so Spark leaves it out of the plan.
    plans = [rows.sortWithinPartitions("load", "ingest_date")._jdf.queryExecution().optimizedPlan().toString() for rows in landed]
    assert plans and not [plan for plan in plans if "Sort " in plan]
    name = first.first().lake_file
    early = lake_rows.where(F.col("lake_file") == name).count()
    days = {row.ingest_date: row["count"] for row in spark.table(wh.readings).groupBy("ingest_date").count().collect()}
    assert days == {DAY1: early, DAY2: lake_rows.count() - early}


@pytest.mark.parametrize("broadcast_names", [warehouse.BROADCAST_NAMES, 1])
def test_lake_rows_stay_where_they_are_read_unless_very_many_files_are_new(spark, scratch_dir, monkeypatch, broadcast_names):
    names = ["a.parquet", "b.parquet", "b.parquet", "c.parquet"]
    lake_rows = spark.createDataFrame([(None,) * 16 + (dt.datetime(2026, 3, 2), name) for name in names],
                                      T.StructType([*schemas.READING.fields, T.StructField("lake_file", T.StringType())]))
    files = spark.createDataFrame([("a.parquet",), ("b.parquet",)], "lake_file string")
    wh = warehouse.Warehouse.under(spark, scratch_dir)
    parquet, landed = DataFrameWriter.parquet, []

    def land(writer, target, *args, **kwargs):
        landed.append(writer._df._jdf.queryExecution().executedPlan().toString())
        parquet(writer, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", land)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the names were too large for Spark to send them by itself
    try:
        warehouse.load_new_files(spark, wh, files, lake_rows, DAY1, filtered_names=1, broadcast_names=broadcast_names)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ["Exchange hashpartitioning(lake_file" in plan for plan in landed] == [broadcast_names == 1]
    assert spark.table(wh.readings).count() == 3


def test_loaders_do_not_share_a_table(spark, small_tables, scratch_dir):
    notices = spark.read.parquet(small_tables + "/file_notifications.parquet")
    lake_rows = spark.read.parquet(small_tables + "/station_readings.parquet")
    batch_loaded = warehouse.Warehouse.under(spark, scratch_dir + "/a")
    warehouse.load_announced_files(spark, batch_loaded, notices, lake_rows, DAY1)
    with pytest.raises(ValueError, match="filled from notifications"):
        warehouse.load_lake(spark, small_tables, batch_loaded.readings, scratch_dir + "/ck1", DAY1,
                            glob="station_readings.parquet")
    stream_loaded = warehouse.Warehouse.under(spark, scratch_dir + "/b")
    warehouse.load_lake(spark, small_tables, stream_loaded.readings, scratch_dir + "/ck2", DAY1,
                        glob="station_readings.parquet")
    warehouse.load_lake(spark, small_tables, stream_loaded.readings, scratch_dir + "/ck2", DAY2,
                        glob="station_readings.parquet")
    with pytest.raises(ValueError, match="loaded by a lake stream"):
        warehouse.load_announced_files(spark, stream_loaded, notices, lake_rows, DAY2)


def test_data_file_filter_cases(spark):
    from dockline.functions import notifications

    names = ["lake/part-0.snappy.parquet", "lake/.part-0.snappy.parquet.crc", "lake/_spark_metadata/0",
             "checkpoint/offsets/0", "lake/A.PARQUET"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    kept = [r.name for r in frame.where(notifications.is_data_file(F.col("name"))).collect()]
    assert kept == ["lake/part-0.snappy.parquet", "lake/.part-0.snappy.parquet.crc"]


@pytest.mark.parametrize("job", [warehouse.incremental_station_mart, warehouse.lake_to_warehouse])
def test_streams_read_tables_that_are_folders_of_files(spark, small_tables, scratch_dir, job):
    for name in ("station_readings", "snapshot_messages"):
        tables.read_table(spark, small_tables, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = bag(job(spark, scratch_dir).collect())
    assert rows and rows == bag(job(spark, small_tables).collect())
