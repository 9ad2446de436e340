"""Lake jobs: stored tables equal their DuckDB statements; layout and modes hold."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from strata import vehicles as V
from strata.jobs import lake as L
from strata.jobs import messages as M
from strata.plans import layers
from tests.compare import assert_same_rows, rows_of_sql

BRONZE_COLS = ["batch_id", "batch_pos", "received_at", *V.MESSAGE_FIELDS, "date", "hour"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_messages_to_bronze(spark, request, which):
    d = request.getfixturevalue(which)
    df = L.messages_to_bronze(spark, d)
    assert df.columns == BRONZE_COLS[:-2] + ["bronze_ingestion_time", "date", "hour"]
    assert dict(df.dtypes)["hour"] == "int" and dict(df.dtypes)["date"] == "date"
    assert_same_rows(df, d, L.BRONZE_SQL, BRONZE_COLS)
    assert df.select("bronze_ingestion_time").distinct().count() == 1


def test_bronze_directories_use_two_digit_hours(spark, small_dir):
    df = L.messages_to_bronze(spark, small_dir)
    root = df.inputFiles()[0].split("/date=")[0].removeprefix("file:")
    hours = {os.path.basename(p) for p in glob.glob(f"{root}/date=*/hour=*")}
    assert "hour=07" in hours and "hour=7" not in hours


def test_bronze_to_silver(spark, odd_dir):
    df = L.bronze_to_silver(spark, odd_dir)
    cols = [c for c in df.columns if not c.endswith("_time")]
    assert_same_rows(df, odd_dir, L.SILVER_SQL, cols)
    assert df.columns[-5:] == [
        "bronze_ingestion_time", "silver_ingestion_time", "silver_processing_time", "date", "hour"
    ]


def test_gold_tables(spark, small_dir):
    last = L.silver_to_last_state_gold(spark, small_dir)
    assert_same_rows(last, small_dir, M.LAST_STATE_SQL, [c for c in last.columns if c != "gold_ingestion_time"])
    fastest = L.silver_to_fastest_gold(spark, small_dir)
    assert fastest.columns == ["vin", "hour", "max_velocity", "gold_ingestion_time"]
    assert_same_rows(fastest, small_dir, M.FASTEST_VEHICLES_SQL, ["vin", "hour", "max_velocity"])


def test_injection_report_and_counts(spark, odd_dir):
    report = L.sql_injection_report(spark, odd_dir)
    cols = ["violating_column", "original_value", "matched_pattern"]
    assert_same_rows(report, odd_dir, M.INJECTION_FINDINGS_SQL, cols)
    counts = {r.metric: r.value for r in L.row_counts(spark, odd_dir).collect()}
    assert counts["bronze_rows"] == rows_of_sql(odd_dir, "SELECT count(*) FROM vehicle_messages")[0][0]
    assert counts["injection_findings"] == len(rows_of_sql(odd_dir, M.INJECTION_FINDINGS_SQL))
    assert sorted(counts.items()) == sorted(rows_of_sql(odd_dir, L.ROW_COUNTS_SQL))


def test_parquet_sink_round_trip(spark, odd_dir):
    assert_same_rows(L.parquet_sink(spark, odd_dir), odd_dir, L.MESSAGES_SQL)


def test_partition_layout(spark, small_dir):
    assert_same_rows(L.parquet_partitioned_sink(spark, small_dir), small_dir, L.PARTITION_LAYOUT_SQL)


def test_parquet_scan(spark, small_dir):
    df = L.parquet_scan(spark, small_dir)
    assert_same_rows(df, small_dir, L.BRONZE_SQL, BRONZE_COLS)


def test_save_modes(spark, small_dir):
    df = L.save_modes(spark, small_dir)
    assert_same_rows(df, small_dir, L.MESSAGES_SQL, BRONZE_COLS[:-2])
    assert df.select("bronze_ingestion_time").distinct().count() == 2


def test_error_mode_raises_and_keeps_table(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/vehicle_messages.parquet")
    layers.land_bronze(src, str(tmp_path), "car")
    with pytest.raises(AnalysisException):
        layers.land_bronze(src, str(tmp_path), "car", mode="error")
    assert spark.read.parquet(f"{tmp_path}/bronze/car_bronze").count() == src.count()


def test_messages_full_run(spark, small_dir):
    got = {r.table: r.rows for r in L.messages_full_run(spark, small_dir).collect()}
    n = rows_of_sql(small_dir, "SELECT count(*) FROM vehicle_messages")[0][0]
    assert got[V.BRONZE_TABLE] == n
    assert got[V.SILVER_TABLE] == rows_of_sql(small_dir, "SELECT count(*) FROM vehicle_messages WHERE vin IS NOT NULL")[0][0]
    assert got[V.LAST_STATE_TABLE] == len(rows_of_sql(small_dir, M.LAST_STATE_SQL))
    assert got[V.FASTEST_TABLE] == len(rows_of_sql(small_dir, M.FASTEST_VEHICLES_SQL))
    assert got[V.INTEGRITY_TABLE] == len(rows_of_sql(small_dir, M.INJECTION_FINDINGS_SQL))
    assert sorted(got.items()) == sorted(rows_of_sql(small_dir, L.MESSAGES_FULL_RUN_SQL))
