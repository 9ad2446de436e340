"""Jobs that maintain the lake incrementally: appends, partition rewrites, upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.time import instant_date
from strata.jobs.common import SNAPSHOT, messages, now, silver_rows, utc
from strata.plans import incremental, layers, vehicle
from strata.plans.merge import STATE_COLUMNS, merge_last_state
from strata.sinks.parquet import write_parquet
from strata.sources.tables import read_table
from strata.workspace import new_run_folder

GOLD_BUCKETS = 16


def bronze_append_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land messages one arrival day at a time, each day appended once, in date order."""
    run = new_run_folder(spark, "bronze_append_ingest")
    return incremental.append_by_arrival_day(
        spark, messages(spark, data_dir), f"{run}/lake", V.ENTITY,
        V.ARRIVAL_TIME, V.EVENT_TIME, f"{run}/progress/arrival_days",
    ).table


def bronze_partition_overwrite(
    spark: SparkSession, data_dir: str, day: str = "2024-03-18"
) -> DataFrame:
    """Re-land only the bronze partitions touched by one arrival day, each in full."""
    lake = f"{new_run_folder(spark, 'bronze_partition_overwrite')}/lake"
    src = messages(spark, data_dir)
    layers.land_bronze(src, lake, V.ENTITY, V.EVENT_TIME, now())
    changed = src.where(instant_date(V.ARRIVAL_TIME) == F.lit(day).cast("date"))
    return incremental.overwrite_touched_partitions(
        spark, src, changed, lake, V.ENTITY, V.EVENT_TIME, now()
    ).table


def incremental_silver(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc(2024, 3, 18)
) -> DataFrame:
    """Refresh silver for rows arriving from ``cutoff`` on, rewriting only touched partitions."""
    lake = f"{new_run_folder(spark, 'incremental_silver')}/lake"
    src = messages(spark, data_dir)
    early = F.col(V.ARRIVAL_TIME) < F.lit(cutoff)
    first = now()
    layers.land_bronze(src.where(early), lake, V.ENTITY, V.EVENT_TIME, first)
    layers.bronze_to_silver(spark, lake, V.ENTITY, V.EVENT_TIME, first, vehicle.silver_transform(first))
    second = now()
    new_rows = src.where(~early)
    layers.land_bronze(new_rows, lake, V.ENTITY, V.EVENT_TIME, second, mode="append")
    touched = layers.stamp_bronze(new_rows, V.EVENT_TIME, second)
    return incremental.refresh_silver_partitions(
        spark, lake, V.ENTITY, touched, V.EVENT_TIME, second, vehicle.silver_transform(second)
    ).table


def last_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prior state snapshot with the messages, keeping the newer state per attribute."""
    lake = f"{new_run_folder(spark, 'last_state_merge')}/lake"
    path = layers.layer_path(lake, "gold", f"{V.ENTITY}_vin_last_state_gold")
    write_parquet(read_table(spark, data_dir, SNAPSHOT).select(*STATE_COLUMNS), path)
    return upsert_state_table(spark, path, silver_rows(spark, data_dir), now())


def upsert_state_table(
    spark: SparkSession, path: str, messages_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge ``messages_df`` into the last-state table at ``path`` and store the result.

    The merged table is checkpointed to the shared checkpoint directory before it
    replaces the stored one, so the write does not read the files it overwrites.
    """
    prior = spark.read.parquet(path)
    merged = merge_last_state(prior, messages_df, run_time).checkpoint()
    write_parquet(merged, path)
    return spark.read.parquet(path)


def gold_last_state_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-state gold partitioned into 16 buckets by a hash of the vin."""
    lake = f"{new_run_folder(spark, 'gold_last_state_hash_buckets')}/lake"
    state = vehicle.last_state(silver_rows(spark, data_dir))
    bucket = F.pmod(F.xxhash64(V.KEY), F.lit(GOLD_BUCKETS)).cast("int")
    out = state.withColumn("bucket", bucket).withColumn("gold_ingestion_time", F.lit(now()))
    path = layers.layer_path(lake, "gold", f"{V.ENTITY}_vin_last_state_gold")
    write_parquet(out, path, ["bucket"])
    return spark.read.parquet(path).select(
        "vin", "last_reported_timestamp", "front_left_door_state", "wipers_state",
        F.col("bucket").cast("int"), "gold_ingestion_time",
    )


def compact_bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze by daily appends, then compact each partition's small files."""
    run = new_run_folder(spark, "compact_bronze_partitions")
    stored = incremental.append_by_arrival_day(
        spark, messages(spark, data_dir), f"{run}/lake", V.ENTITY,
        V.ARRIVAL_TIME, V.EVENT_TIME, f"{run}/progress/arrival_days",
    )
    return incremental.compact_partitions(spark, stored.path).table


# The merged last state in DuckDB: snapshot rows as extra messages that lose ties.
LAST_STATE_MERGE_SQL = """
WITH silver AS (
  SELECT * FROM vehicle_messages WHERE vin IS NOT NULL
), u AS (
  SELECT vin, timestamp AS t, frontLeftDoorState AS door, wipersState AS wipers, 1 AS real,
         received_at, batch_id, batch_pos, CAST(NULL AS TIMESTAMPTZ) AS kept FROM silver
  UNION ALL
  SELECT vin, last_reported_timestamp, front_left_door_state, wipers_state, 0,
         NULL, NULL, NULL, gold_ingestion_time FROM state_snapshot
)
SELECT vin, max(t) AS last_reported_timestamp,
  first(door ORDER BY t DESC NULLS LAST, real DESC, received_at DESC NULLS LAST,
        batch_id DESC NULLS LAST, batch_pos DESC NULLS LAST)
    FILTER (WHERE door IS NOT NULL) AS front_left_door_state,
  first(wipers ORDER BY t DESC NULLS LAST, real DESC, received_at DESC NULLS LAST,
        batch_id DESC NULLS LAST, batch_pos DESC NULLS LAST)
    FILTER (WHERE wipers IS NOT NULL) AS wipers_state
FROM u GROUP BY vin
"""
