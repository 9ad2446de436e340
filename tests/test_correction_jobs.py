"""Erasing a vehicle and repairing event times: results, untouched files and interrupted runs."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.jobs import corrections as jobs
from strata.jobs.common import messages
from strata.plans import corrections, flow, layers
from strata.plans.layers import land_bronze, write_partitioned
from strata.plans.partitions import PartitionSwap
from strata.sources import csv_lines
from strata.sources.tables import read_table
from strata.workspace import new_run_folder
from tests.compare import assert_same_rows

FIRST, SECOND = (datetime(2024, 5, day, tzinfo=timezone.utc) for day in (1, 2))
AUDIT = ["bronze_ingestion_time", "silver_ingestion_time", "silver_processing_time", "gold_ingestion_time", "detection_time"]


def files(lake, table):
    """Every stored file of a table with the time it was written."""
    found = glob.glob(f"{lake.removeprefix('file:')}/{table}/**/*.parquet", recursive=True)
    assert found
    return {f: os.stat(f).st_mtime_ns for f in found}


def content(spark, lake, table):
    df = spark.read.parquet(f"{lake}/{table}")
    return Counter(map(str, df.drop(*AUDIT).select(*sorted(set(df.columns) - set(AUDIT))).collect()))


def test_erased_counts(spark, mid_dir):
    assert_same_rows(jobs.erase_vehicle(spark, mid_dir), mid_dir, jobs.ERASE_VEHICLE_SQL)


def test_erased_as_if_never_there(spark, small_dir, monkeypatch):
    """Stopped halfway through bronze and run again, every table equals a run without the vehicle."""
    src = messages(spark, small_dir)
    # Made up for the test: the vehicle is alone in one partition, and written differently.
    odd = src.limit(1).withColumns({V.KEY: F.lit(f"  {jobs.ERASED_VEHICLE.lower()} "), V.EVENT_TIME: F.lit(5_000_000_000), V.MAKER: F.lit("x; --")})
    src = src.unionByName(odd)
    lake, other = new_run_folder(spark, "erase"), new_run_folder(spark, "never_there")
    flow.run_layers(spark, src, lake, FIRST)
    before = files(lake, V.SILVER_TABLE)
    flow.run_layers(spark, src.where(~corrections.sent_by(jobs.ERASED_VEHICLE)), other, FIRST)
    apply = PartitionSwap.apply

    def stop(swap):
        if "bronze" in swap.path:
            raise RuntimeError("stopped for the test")
        apply(swap)

    monkeypatch.setattr(PartitionSwap, "apply", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.erase_vehicle(spark, lake, jobs.ERASED_VEHICLE, SECOND)
    monkeypatch.setattr(PartitionSwap, "apply", apply)
    assert corrections.erase_vehicle(spark, lake, jobs.ERASED_VEHICLE, SECOND)
    for table in jobs.TABLES:
        assert content(spark, lake, table) == content(spark, other, table), table
    held = src.where(V.KEY + " IS NOT NULL").withColumn("p", F.floor(F.col(V.EVENT_TIME) / 3_600_000))
    alone = held.groupBy("p").agg(F.max(corrections.sent_by(jobs.ERASED_VEHICLE)).alias("held")).where("NOT held").count()
    kept = {f for f, time in files(lake, V.SILVER_TABLE).items() if before.get(f) == time}
    assert len({os.path.dirname(f) for f in kept}) == alone > 0
    after = {t: files(lake, t) for t in jobs.TABLES}
    assert not corrections.erase_vehicle(spark, lake, jobs.ERASED_VEHICLE, SECOND)
    assert {t: files(lake, t) for t in jobs.TABLES} == after


def test_erasing_shuffles_no_stored_rows(spark, small_dir, monkeypatch):
    """Rows that stay in their partition are put back without being dealt out anew."""
    lake = new_run_folder(spark, "erase_in_place")
    flow.run_layers(spark, messages(spark, small_dir), lake, FIRST)
    write, dealt = layers.write_partitioned, []

    def noted(*args, rebalance=True, **options):
        dealt.append(rebalance)
        return write(*args, rebalance=rebalance, **options)

    monkeypatch.setattr(layers, "write_partitioned", noted)
    assert corrections.erase_vehicle(spark, lake, jobs.ERASED_VEHICLE, SECOND)
    assert dealt == [False, False]


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_repaired_silver(spark, data, request):
    data_dir = request.getfixturevalue(data)
    found = jobs.repair_event_times(spark, data_dir)
    assert_same_rows(found.drop(*AUDIT), data_dir, jobs.REPAIR_EVENT_TIMES_SQL)


def test_repair_taken_up_again(spark, small_dir, monkeypatch):
    """Stopped after half of the partitions were replaced; the next run loses and doubles nothing."""
    lake, whole = new_run_folder(spark, "repair"), new_run_folder(spark, "repair_whole")
    for root in (lake, whole):
        flow.run_layers(spark, messages(spark, small_dir), root, FIRST)
    bronze = files(lake, V.BRONZE_TABLE)
    apply = PartitionSwap.apply

    def half(swap):
        rows = spark.read.parquet(swap._staged("rows")).where("hour % 2 = 0")
        write_partitioned(rows, swap.path, dynamic=True, read_back=False)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(PartitionSwap, "apply", half)
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.repair_event_times(spark, lake, SECOND)
    monkeypatch.setattr(PartitionSwap, "apply", apply)
    assert corrections.repair_event_times(spark, lake, SECOND) and corrections.repair_event_times(spark, whole, SECOND)
    for table in jobs.TABLES:
        assert content(spark, lake, table) == content(spark, whole, table), table
    assert files(lake, V.BRONZE_TABLE) == bronze
    assert not corrections.repair_event_times(spark, lake, SECOND)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_backfill_appends_what_is_missing(spark, data, request):
    data_dir = request.getfixturevalue(data)
    found = jobs.csv_backfill(spark, data_dir)

    def fields(row):
        return tuple(v or None if isinstance(v, str) else v for v in row)

    landed = {fields(r) for r in messages(spark, data_dir).select(*V.MESSAGE_FIELDS).collect()}
    lines = read_table(spark, data_dir, "csv_drop_lines")
    bad = {(r.file_name, r.line_no) for r in csv_lines.malformed(lines).collect()}
    want = {}
    for r in sorted(map(tuple, csv_lines.typed_rows(lines, V.MESSAGE_SCHEMA).drop("entity").collect()), key=lambda r: r[:2]):
        if r[:2] not in bad and fields(r[2:]) not in landed:
            want.setdefault(fields(r[2:]), r[:2])
    got = {fields(r[2:]): r[:2] for r in map(tuple, found.select("file_name", "line_no", *V.MESSAGE_FIELDS).collect())}
    assert got == want and found.count() == len(want) > 0


def test_second_backfill_appends_nothing(spark, small_dir):
    lake = new_run_folder(spark, "backfill")
    records = csv_lines.typed_rows(read_table(spark, small_dir, "csv_drop_lines"), V.MESSAGE_SCHEMA, whole=True)
    land_bronze(messages(spark, small_dir), lake, V.ENTITY, V.EVENT_TIME, FIRST)
    before = files(lake, V.BRONZE_TABLE)
    assert corrections.append_missing(spark, records, lake, ["file_name", "line_no"], FIRST).count() > 0
    grown = files(lake, V.BRONZE_TABLE)
    assert before.items() < grown.items()
    assert corrections.append_missing(spark, records, lake, ["file_name", "line_no"], SECOND).count() == 0
    assert files(lake, V.BRONZE_TABLE).items() >= grown.items()
