"""Incremental jobs: appends, partition rewrites, silver refresh, upsert, compaction."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.jobs import incremental as IJ
from strata.jobs import lake as L
from strata.jobs import messages as M
from strata.operators.cleaning import add_event_partitions
from strata.plans import incremental
from strata.plans.layers import write_partitioned
from strata.plans.partitions import rows_in_partitions
from tests.compare import assert_same_rows, rows_of_sql

BRONZE_COLS = ["batch_id", "batch_pos", "received_at", *V.MESSAGE_FIELDS, "date", "hour"]


def arrival_days(d):
    return rows_of_sql(d, "SELECT count(DISTINCT CAST(received_at AS DATE)) FROM vehicle_messages")[0][0]


def test_append_per_arrival_day(spark, small_dir, tmp_path):
    df = IJ.bronze_append_ingest(spark, small_dir)
    assert_same_rows(df, small_dir, L.BRONZE_SQL, BRONZE_COLS)
    assert df.select("bronze_ingestion_time").distinct().count() == arrival_days(small_dir)


def test_append_runs_each_day_once(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/vehicle_messages.parquet")
    for _ in range(2):
        stored = incremental.append_by_arrival_day(
            spark, src, str(tmp_path / "lake"), "car", "received_at", "timestamp",
            str(tmp_path / "progress"),
        )
    assert stored.table.count() == src.count()


def test_append_completes_a_day_cut_short(spark, small_dir, tmp_path, monkeypatch):
    src = spark.read.parquet(f"{small_dir}/vehicle_messages.parquet")
    land, calls = incremental.layers.land_bronze, []

    def stops_half_way(part, *args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            land(part.limit(part.count() // 2), *args, **kwargs)
            raise RuntimeError("stopped")
        return land(part, *args, **kwargs)

    monkeypatch.setattr(incremental.layers, "land_bronze", stops_half_way)
    where = (str(tmp_path / "lake"), "car", "received_at", "timestamp", str(tmp_path / "progress"))
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.append_by_arrival_day(spark, src, *where)
    stored = incremental.append_by_arrival_day(spark, src, *where)
    assert_same_rows(stored.table, small_dir, L.BRONZE_SQL, BRONZE_COLS)


def test_partition_overwrite_rewrites_only_touched(spark, small_dir):
    df = IJ.bronze_partition_overwrite(spark, small_dir)
    assert_same_rows(df, small_dir, L.BRONZE_SQL, BRONZE_COLS)
    times = df.groupBy("bronze_ingestion_time").count().collect()
    assert len(times) == 2
    touched = set(
        rows_of_sql(
            small_dir,
            "SELECT DISTINCT CAST(epoch_ms(timestamp) AS DATE), CAST(hour(epoch_ms(timestamp)) AS INTEGER) "
            "FROM vehicle_messages WHERE CAST(received_at AS DATE) = DATE '2024-03-18'",
        )
    )
    newest = max(r.bronze_ingestion_time for r in times)
    rewritten = {(r.date, r.hour) for r in df.where(F.col("bronze_ingestion_time") == newest).select("date", "hour").distinct().collect()}
    assert rewritten == touched


def test_incremental_silver_equals_full_rebuild(spark, odd_dir):
    df = IJ.incremental_silver(spark, odd_dir)
    cols = [c for c in df.columns if not c.endswith("_time")]
    assert_same_rows(df, odd_dir, L.SILVER_SQL, cols)


def test_last_state_merge(spark, mid_dir):
    df = IJ.last_state_merge(spark, mid_dir)
    cols = ["vin", "last_reported_timestamp", "front_left_door_state", "wipers_state"]
    assert_same_rows(df, mid_dir, IJ.LAST_STATE_MERGE_SQL, cols)
    msg_vins = {r[0] for r in rows_of_sql(mid_dir, "SELECT DISTINCT vin FROM vehicle_messages WHERE vin IS NOT NULL")}
    snap = {r[0]: r[1] for r in rows_of_sql(mid_dir, "SELECT vin, gold_ingestion_time FROM state_snapshot")}
    for r in df.collect():
        if r.vin not in msg_vins:
            assert r.gold_ingestion_time == snap[r.vin].replace(tzinfo=None) or r.gold_ingestion_time == snap[r.vin]


def test_hash_buckets(spark, small_dir):
    df = IJ.gold_last_state_hash_buckets(spark, small_dir)
    assert_same_rows(df, small_dir, M.LAST_STATE_SQL, ["vin", "last_reported_timestamp", "front_left_door_state", "wipers_state"])
    again = df.select("vin", F.pmod(F.xxhash64("vin"), F.lit(16)).cast("int").alias("b"))
    assert df.join(again, "vin").where("bucket <> b").count() == 0
    assert {r.bucket for r in df.select("bucket").distinct().collect()} <= set(range(16))


def test_compaction_keeps_rows_and_leaves_one_file(spark, small_dir):
    df = IJ.compact_bronze_partitions(spark, small_dir)
    assert_same_rows(df, small_dir, L.BRONZE_SQL, BRONZE_COLS)
    root = df.inputFiles()[0].split("/date=")[0].removeprefix("file:")
    for part in glob.glob(f"{root}/date=*/hour=*"):
        assert len([f for f in os.listdir(part) if f.endswith(".parquet")]) == 1
    assert Counter(r.bronze_ingestion_time for r in df.select("bronze_ingestion_time").collect())


def test_touched_partitions_filter_the_scan(spark, small_dir, tmp_path):
    """Only directories of touched partitions are read, the one without a time among them."""
    path, rows = str(tmp_path / "bronze"), spark.read.parquet(f"{small_dir}/vehicle_messages.parquet")
    rows = rows.unionByName(rows.limit(2).withColumn("timestamp", F.lit(None).cast("long")))
    table = write_partitioned(add_event_partitions(rows, "timestamp"), path).table
    touched = table.where("hour = 5 OR hour IS NULL")
    found = rows_in_partitions(table, touched)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "__HIVE_DEFAULT_PARTITION__" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert found.count() == touched.count() > 2
