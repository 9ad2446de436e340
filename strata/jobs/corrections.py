"""Jobs that correct a lake after the fact, each on tables that it first builds from the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.text import LOWER, UPPER
from strata.jobs.common import CSV_LINES, SNAPSHOT, messages, now
from strata.jobs.lake import MESSAGES_FULL_RUN_SQL, SILVER_SQL
from strata.plans import corrections, flow, layers
from strata.sinks.parquet import write_parquet
from strata.sources import csv_lines
from strata.sources.tables import read_table
from strata.workspace import new_run_folder

# Always present in the feed and its busiest sender.
ERASED_VEHICLE = "XK2FL7TX9RZZZ0007"
TABLES = [V.BRONZE_TABLE, V.INTEGRITY_TABLE, V.SILVER_TABLE, V.LAST_STATE_TABLE, V.FASTEST_TABLE]


def erase_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase one vehicle from every stored table; each table's row count before and after."""
    lake = new_run_folder(spark, "erase_vehicle")
    before = {name: stored.rows for name, stored in flow.run_layers(spark, messages(spark, data_dir), lake, now()).items()}
    corrections.erase_vehicle(spark, lake, ERASED_VEHICLE, now())
    after = {name: spark.read.parquet(f"{lake}/{name}").count() for name in TABLES}
    return spark.createDataFrame([(t, before[t], after[t]) for t in TABLES], "table string, rows_before long, rows_after long")


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after event times sent in seconds were corrected and their rows moved to the true partitions."""
    lake = new_run_folder(spark, "repair_event_times")
    silver = flow.run_layers(spark, messages(spark, data_dir), lake, now())[V.SILVER_TABLE]
    corrections.repair_event_times(spark, lake, now())
    return spark.read.schema(silver.table.schema).parquet(silver.path).withColumn("hour", F.col("hour").cast("int"))


def vin_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give mistyped vins in silver to the vehicle of the state snapshot they must mean; one row per repaired vin."""
    lake = new_run_folder(spark, "vin_repair")
    flow.run_layers(spark, messages(spark, data_dir), lake, now())
    return corrections.repair_vins(spark, lake, read_table(spark, data_dir, SNAPSHOT), now())


def csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV drop records that no landed message holds; malformed lines go to a quarantine."""
    lake, lines = new_run_folder(spark, "csv_backfill"), read_table(spark, data_dir, CSV_LINES)
    layers.land_bronze(messages(spark, data_dir), lake, V.ENTITY, V.EVENT_TIME, now(), read_back=False)
    write_parquet(csv_lines.malformed(lines), f"{lake}/quarantine/{V.ENTITY}_csv_lines")
    records = csv_lines.typed_rows(lines, V.MESSAGE_SCHEMA, whole=True)
    return corrections.append_missing(spark, records, lake, ["file_name", "line_no"], now())


# Row counts of the layer flow with and without the erased vehicle's messages.
ERASE_VEHICLE_SQL = f"""
WITH before AS ({MESSAGES_FULL_RUN_SQL}),
after AS (
  WITH vehicle_messages AS (
    SELECT * FROM main.vehicle_messages
    WHERE vin IS NULL OR translate(trim(vin, ' '), '{LOWER}', '{UPPER}') <> '{ERASED_VEHICLE}')
  {MESSAGES_FULL_RUN_SQL})
SELECT "table", before.rows AS rows_before, after.rows AS rows_after FROM before JOIN after USING ("table")
"""

# Silver of messages whose event time is first corrected.
REPAIR_EVENT_TIMES_SQL = f"""
WITH vehicle_messages AS (
  SELECT * REPLACE (CASE
    WHEN CAST(timestamp AS HUGEINT) * 1000000 BETWEEN epoch_us(received_at) - 604800000000 AND epoch_us(received_at)
     AND NOT CAST(timestamp AS HUGEINT) * 1000 BETWEEN epoch_us(received_at) - 604800000000 AND epoch_us(received_at)
    THEN timestamp * 1000 ELSE timestamp END AS timestamp)
  FROM main.vehicle_messages)
{SILVER_SQL}
"""

# Each vin in silver with the one vehicle of the snapshot that is fewest edits away, at most one.
VIN_REPAIR_SQL = f"""
WITH known AS (
  SELECT DISTINCT vin, translate(trim(vin, ' '), '{LOWER}', '{UPPER}') AS text FROM state_snapshot WHERE length(vin) = {corrections.VIN_LENGTH}),
sent AS (
  SELECT vin, translate(trim(vin, ' '), '{LOWER}', '{UPPER}') AS text, count(*) AS messages
  FROM vehicle_messages WHERE vin NOT IN (SELECT vin FROM known) GROUP BY ALL),
near AS (
  SELECT sent.vin AS sent_vin, known.vin, messages, levenshtein(sent.text, known.text) AS edits
  FROM sent JOIN known ON abs(length(sent.text) - length(known.text)) <= 1 AND levenshtein(sent.text, known.text) <= 1)
SELECT sent_vin, vin, messages FROM near
QUALIFY edits = min(edits) OVER (PARTITION BY sent_vin) AND count(*) OVER (PARTITION BY sent_vin, edits) = 1
"""
