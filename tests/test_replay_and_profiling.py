"""Replay round trip, profiling bounds, joins and typed rows."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions import tracks
from dockline.operators import features, joins, profiling
from dockline.plans import charts, exercises
from dockline.sources import tables

from row_bags import bag


def _rank_ok(values, q, got, tolerance):
    """True when ``got`` is a value whose rank (NaN last) is within tolerance of ceil(q * n)."""
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(ordered)
    target = math.ceil(q * n)
    for rank, value in enumerate(ordered, start=1):
        same = (math.isnan(value) and math.isnan(got)) or value == got
        if same and abs(rank - target) <= tolerance * n:
            return True
    return False


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_summary_quartiles_within_rank_bounds(spark, data_root, scale):
    import os

    entries = tables.read_table(spark, os.path.join(data_root, scale), "chart_entries").repartition(4)
    summary = {r.column_name: r for r in profiling.summary_columns(entries).collect()}
    describe = {r.column_name: r for r in profiling.describe_columns(entries).collect()}
    for name, numeric in profiling.profiled_columns(entries):
        row = summary[name]
        assert bag([tuple(row)[:8]]) == bag([tuple(describe[name])])
        if not numeric:
            assert row.p25 is None and row.p50 is None and row.p75 is None
            continue
        values = [float(r[0]) for r in entries.select(name).where(F.col(name).isNotNull()).collect()]
        for q, got in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            assert _rank_ok(values, q, got, 0.01), (name, q, got)


def test_quartiles_place_nan_last(spark):
    frame = spark.createDataFrame([(float(i),) for i in range(10)] + [(float("nan"),)] * 5, "x double")
    row = profiling.summary_columns(frame).first()
    assert row.p25 == 3.0 and row.p50 == 7.0 and math.isnan(row.p75)
    assert row["count"] == 15 and math.isnan(row.mean) and math.isnan(row.max_number) and row.min_number == 0.0


def test_quartiles_tell_infinity_from_nan(spark):
    inf, nan = float("inf"), float("nan")
    row = profiling.summary_columns(spark.createDataFrame([(inf,), (inf,), (inf,), (nan,)], "x double")).first()
    assert (row.p25, row.p50, row.p75) == (inf, inf, inf)
    row = profiling.summary_columns(spark.createDataFrame([(1.0,), (inf,), (nan,), (nan,)], "x double")).first()
    assert (row.p25, row.p50) == (1.0, inf) and math.isnan(row.p75)


def test_describe_edge_cases(spark):
    frame = spark.createDataFrame([(1, None, "b"), (None, None, "a")], "i int, f float, s string")
    rows = {r.column_name: r for r in profiling.describe_columns(frame).collect()}
    assert rows["i"]["count"] == 1 and rows["i"].mean == 1.0 and rows["i"].stddev is None
    assert rows["f"]["count"] == 0 and rows["f"].mean is None and rows["f"].min_number is None
    assert rows["s"].min_text == "a" and rows["s"].max_text == "b" and rows["s"].mean is None


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("support", [0.01, 0.05])
def test_frequent_titles_cover_every_frequent_title(spark, data_root, scale, support):
    import os

    entries = tables.read_table(spark, os.path.join(data_root, scale), "chart_entries").repartition(4)
    n = entries.count()
    counts = Counter(r.title for r in entries.select("title").collect())
    must = {t for t, c in counts.items() if c > support * n}
    reported = [r.title for r in profiling.frequent_items(entries, "title", support).collect()]
    assert len(reported) == len(set(reported))
    assert must <= set(reported)
    exact = {r.title for r in profiling.frequent_items(entries, "title", support, exact=True).collect()}
    assert exact == must


def test_frequent_items_rejects_rare_values(spark, odd_tables):
    orders = tables.read_table(spark, odd_tables, "web_orders")
    n = orders.count()
    counts = Counter(r.transaction_id for r in orders.select("transaction_id").collect())
    assert not [k for k, c in counts.items() if c > 0.01 * n]
    exact = profiling.frequent_items(orders, "transaction_id", 0.01, exact=True)
    assert exact.count() == 0


@pytest.mark.parametrize(
    "energy,loudness,klass,weight,filled",
    [(0.75, -4.0, "High Energy", -3.25, -3.25), (0.5, 1.0, "Loud", 1.5, 1.5), (0.5, 0.5, "Classical", 1.0, 1.0),
     (None, 1.0, "Loud", None, 0.0), (0.75, None, "High Energy", None, 0.0), (None, None, "Classical", None, 0.0),
     (float("nan"), 0.0, "High Energy", float("nan"), 0.0)],
)
def test_feature_cases(spark, energy, loudness, klass, weight, filled):
    frame = spark.createDataFrame([(1, "Title Été", energy, loudness)], "_c0 int, title string, af_energy float, af_loudness float")
    row = features.chart_features(frame).first()
    assert row["index"] == 1 and row.title == "title été" and row.Class == klass
    assert (row.Weight is None and weight is None) or (math.isnan(weight) and math.isnan(row.Weight)) or row.Weight == weight
    assert features.fill_missing(features.chart_features(frame)).first().Weight == filled


def test_high_energy_keeps_nan_drops_boundary(spark):
    frame = spark.createDataFrame([(0.5,), (0.51,), (None,), (float("nan"),)], "af_energy float")
    kept = [r.af_energy for r in features.threshold_filter(frame).collect()]
    assert len(kept) == 2 and any(math.isnan(v) for v in kept)


def test_artists_listing_order(spark, odd_tables):
    rows = charts.artists_descending_top20(spark, odd_tables).collect()
    artists = [r.artist for r in rows]
    assert len(rows) == 20
    non_null = [a for a in artists if a is not None]
    assert non_null == sorted(non_null, reverse=True)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_join_strategies_differ_but_rows_agree(spark, odd_tables):
    shuffled = exercises.orders_users_join(spark, odd_tables)
    broadcast = exercises.orders_users_broadcast_join(spark, odd_tables)
    shuffled.collect()
    broadcast.collect()
    assert "SortMergeJoin" in _plan(shuffled) and "BroadcastHashJoin" not in _plan(shuffled)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert bag(shuffled.collect()) == bag(broadcast.collect())
    assert shuffled.columns == ["transaction_id", "quantity", "users_id", "amount", "state", "items",
                                "uid", "login", "email", "user_state"]


def test_broadcast_refuses_a_side_over_budget(spark, odd_tables):
    orders = tables.read_table(spark, odd_tables, "web_orders")
    users = tables.read_table(spark, odd_tables, "web_users")
    with pytest.raises(ValueError, match="orders_users_join"):
        joins.broadcast_join(orders, users, "users_id", "uid", max_rows=10)


def test_disk_count_after_the_cached_count_is_on_disk(spark, odd_tables):
    exercises.id_range_cached_count(spark, odd_tables)
    plan = _plan(exercises.id_range_disk_count(spark, odd_tables))
    assert "StorageLevel(disk, 1 replicas)" in plan and "memory" not in plan.split("StorageLevel")[1][:40]


def test_cached_counts_read_the_copy(spark, odd_tables):
    n = spark.read.parquet(odd_tables + "/station_readings.parquet").count()
    cached = exercises.id_range_cached_count(spark, odd_tables)
    assert cached.first().row_count == n
    assert "InMemoryTableScan" in _plan(cached)
    ids = spark.range(1000)
    disk = exercises.cached_count(ids, StorageLevel.DISK_ONLY)
    assert disk.first().row_count == 1000 and ids.storageLevel == StorageLevel.DISK_ONLY
    ids.unpersist()


def test_typed_rows_keep_values_and_reject_misfits(spark, odd_tables):
    users = tables.read_table(spark, odd_tables, "web_users")
    typed = tables.apply_ddl_schema(users, schemas.WEB_USER_DDL)
    assert typed.dtypes == [("uid", "bigint"), ("login", "string"), ("email", "string"), ("user_state", "string")]
    assert bag(typed.collect()) == bag(users.collect())
    text_ids = spark.createDataFrame([("12", "u"), ("x7", "v")], "uid string, login string")
    with pytest.raises(Exception, match="does not fit"):
        tables.apply_ddl_schema(text_ids, "uid BIGINT, login STRING").collect()


def test_scan_prunes_columns_and_pushes_filters(spark, odd_tables):
    frame = charts.high_energy_entries(spark, odd_tables).select("title")
    plan = _plan(frame)
    assert "PushedFilters: [IsNotNull(af_energy), GreaterThan(af_energy,0.5)]" in plan
    assert "ReadSchema: struct<title:string,af_energy:float>" in plan


def test_class_never_null(spark):
    frame = spark.createDataFrame([(None, None)], "e float, l float")
    assert frame.select(tracks.energy_class(F.col("e"), F.col("l"))).first()[0] == tracks.CLASSICAL


def test_hot_user_partition_is_split_at_run_time(spark):
    # One user places a third of the orders; thresholds are lowered so this
    # small input counts as skewed, as a real hot key would at scale.
    orders = spark.range(60_000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000).alias("users_id"),
    )
    users = spark.range(5000).select(F.col("id").alias("uid"), F.concat(F.lit("user_"), F.col("id")).alias("login"))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = joins.shuffle_join(orders, users, "users_id", "uid")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_exact_quartiles_are_discrete_ranks(spark, odd_tables):
    entries = tables.read_table(spark, odd_tables, "chart_entries")
    exact = {r.column_name: r for r in profiling.summary_columns(entries, exact=True).collect()}
    for name, numeric in profiling.profiled_columns(entries):
        if not numeric:
            continue
        values = sorted((float(r[0]) for r in entries.select(name).where(F.col(name).isNotNull()).collect()),
                        key=lambda v: (math.isnan(v), v))
        for q, got in zip((0.25, 0.5, 0.75), (exact[name].p25, exact[name].p50, exact[name].p75)):
            want = values[math.ceil(q * len(values)) - 1]
            assert (math.isnan(want) and math.isnan(got)) or want == got, (name, q, got, want)


def test_settings_scale_with_input():
    from dockline import session

    small = session.settings_for(10 * 1024 ** 2, 8)
    huge = session.settings_for(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(huge["spark.sql.shuffle.partitions"]) == session.MAX_SHUFFLE_PARTITIONS
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_describe_without_profiled_columns(spark):
    frame = spark.createDataFrame([(True,)], "flag boolean")
    assert profiling.describe_columns(frame).count() == 0
    assert profiling.summary_columns(frame).columns[-1] == "p75"


def test_command_line_runs_a_job(spark, small_tables, scratch_dir):
    from dockline import __main__ as cli

    out = scratch_dir + "/count"
    cli.main(["charts.chart_row_count", small_tables, "--output", out])
    assert spark.read.parquet(out).first().row_count == spark.read.parquet(small_tables + "/chart_entries.parquet").count()
    with pytest.raises(SystemExit):
        cli.resolve("feed.no_such_job")


def test_hourly_buckets_ignore_the_session_time_zone(spark, small_tables):
    from dockline.plans import warehouse

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = bag(warehouse.station_occupancy_hourly(spark, small_tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = bag(warehouse.station_occupancy_hourly(spark, small_tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted


def test_run_folders_live_under_the_checkpoint_folder(spark):
    from dockline import workspace

    root = workspace.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split(":")[-1] in root
    first, second = workspace.run_folder(spark, "job"), workspace.run_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
