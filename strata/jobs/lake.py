"""Jobs that land the message table in a lake and return what they stored.

Each run writes into a fresh folder under the session's shared checkpoint
directory; tables are laid out as ``<layer>/<entity>_<layer>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata import vehicles as V
from strata.jobs.common import messages, now
from strata.jobs.messages import FASTEST_VEHICLES_SQL, INJECTION_FINDINGS_SQL
from strata.plans import flow, layers, vehicle
from strata.plans.integrity_report import write_injection_report
from strata.sinks.parquet import directory_layout, write_parquet
from strata.workspace import new_run_folder


def messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the messages in bronze partitioned by event date and hour; return stored rows."""
    lake = new_run_folder(spark, "messages_to_bronze")
    return layers.land_bronze(messages(spark, data_dir), lake, V.ENTITY, V.EVENT_TIME, now()).table


def _bronze_and_silver(spark, data_dir, name):
    lake = new_run_folder(spark, name)
    rt = now()
    layers.land_bronze(messages(spark, data_dir), lake, V.ENTITY, V.EVENT_TIME, rt)
    silver = layers.bronze_to_silver(
        spark, lake, V.ENTITY, V.EVENT_TIME, rt, vehicle.silver_transform(rt)
    )
    return lake, rt, silver


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine stored bronze into silver partitioned by event date and hour."""
    return _bronze_and_silver(spark, data_dir, "bronze_to_silver")[2].table


def silver_to_last_state_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table of each vehicle's last reported time and newest door and wiper states."""
    lake, rt, _ = _bronze_and_silver(spark, data_dir, "silver_to_last_state_gold")
    return flow.gold_last_state(spark, lake, rt, V.ARRIVAL_ORDER).table


def silver_to_fastest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table of the ten fastest vehicles per hour of day, stored in report order."""
    lake, rt, _ = _bronze_and_silver(spark, data_dir, "silver_to_fastest_gold")
    return flow.gold_fastest(spark, lake, rt).table


def sql_injection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and count the injection findings in the landed messages' vin and manufacturer."""
    lake = new_run_folder(spark, "sql_injection_report")
    return write_injection_report(messages(spark, data_dir), lake, V.SCANNED_COLUMNS, now()).table


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages as unpartitioned Parquet and read them back unchanged."""
    path = f"{new_run_folder(spark, 'parquet_sink')}/messages"
    src = messages(spark, data_dir)
    write_parquet(src, path)
    return spark.read.schema(src.schema).parquet(path)


def parquet_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory layout of bronze: one row per date/hour directory with its row count."""
    lake = new_run_folder(spark, "parquet_partitioned_sink")
    stored = layers.land_bronze(messages(spark, data_dir), lake, V.ENTITY, V.EVENT_TIME, now())
    return directory_layout(stored.table, layers.PARTITIONS)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored bronze back with partition discovery: date and hour from directory names."""
    lake = new_run_folder(spark, "parquet_scan")
    stored = layers.land_bronze(messages(spark, data_dir), lake, V.ENTITY, V.EVENT_TIME, now())
    found = spark.read.parquet(stored.path)
    return found.withColumns(
        {"date": F.col("date").cast("date"), "hour": F.col("hour").cast("int")}
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed in bronze and injection findings, counted by the writes themselves."""
    lake = new_run_folder(spark, "row_counts")
    rt = now()
    src = messages(spark, data_dir)
    bronze = layers.land_bronze(src, lake, V.ENTITY, V.EVENT_TIME, rt)
    report = write_injection_report(src, lake, V.SCANNED_COLUMNS, rt)
    return spark.createDataFrame(
        [("bronze_rows", bronze.rows), ("injection_findings", report.rows)],
        "metric string, value bigint",
    )


def save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite, append, ignore and error modes on one bronze path, in that order."""
    lake = new_run_folder(spark, "save_modes")
    src = messages(spark, data_dir)
    median = src.select(F.percentile_approx("batch_id", 0.5, 1_000_000)).scalar()
    cut = F.col("batch_id") < F.lit(median)
    layers.land_bronze(src.where(cut), lake, V.ENTITY, V.EVENT_TIME, now(), mode="overwrite")
    layers.land_bronze(src.where(~cut), lake, V.ENTITY, V.EVENT_TIME, now(), mode="append")
    stored = layers.land_bronze(src, lake, V.ENTITY, V.EVENT_TIME, now(), mode="ignore")
    try:
        layers.land_bronze(src, lake, V.ENTITY, V.EVENT_TIME, now(), mode="error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("error mode wrote to an existing table")
    return stored.table


def messages_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, integrity report, silver and both gold tables; each table's row count."""
    lake = new_run_folder(spark, "messages_full_run")
    stored = flow.run_layers(spark, messages(spark, data_dir), lake, now())
    return flow.table_counts(spark, stored)


# DuckDB statements of the stored results; audit columns are left out.
BRONZE_SQL = """
SELECT *, CAST(epoch_ms(timestamp) AS DATE) AS date,
       CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour
FROM vehicle_messages
"""

SILVER_SQL = """
SELECT * REPLACE (
    trim(manufacturer, ' ') AS manufacturer,
    CASE WHEN gearPosition IN ('P', 'PARK', 'N', 'NEUTRAL') THEN 0
         WHEN gearPosition IN ('R', 'REVERSE') THEN -1
         WHEN gearPosition IN ('D', 'DRIVE') THEN 1
         WHEN regexp_full_match(gearPosition, '[0-9]+') THEN TRY_CAST(gearPosition AS INTEGER)
         ELSE 0 END AS gearPosition),
  CAST(epoch_ms(timestamp) AS DATE) AS date,
  CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour
FROM vehicle_messages WHERE vin IS NOT NULL
"""

PARTITION_LAYOUT_SQL = """
SELECT coalesce(strftime(epoch_ms(timestamp), '%Y-%m-%d'), '__HIVE_DEFAULT_PARTITION__') AS date_dir,
       coalesce(lpad(CAST(hour(epoch_ms(timestamp)) AS VARCHAR), 2, '0'),
                '__HIVE_DEFAULT_PARTITION__') AS hour_dir,
       count(*) AS rows
FROM vehicle_messages GROUP BY ALL
"""

MESSAGES_SQL = "SELECT * FROM vehicle_messages"

# Run metrics of a landing: rows landed and injection findings.
ROW_COUNTS_SQL = (
    "SELECT 'bronze_rows' AS metric, count(*) AS value FROM vehicle_messages\nUNION ALL\n"
    "SELECT 'injection_findings', count(*) FROM (" + INJECTION_FINDINGS_SQL + ")"
)

# Rows of each table the layer flow writes.
MESSAGES_FULL_RUN_SQL = (
    "SELECT 'bronze/car_bronze' AS \"table\", count(*) AS rows FROM vehicle_messages\n"
    "UNION ALL SELECT 'integrity/sql_injection_report', count(*) FROM ("
    + INJECTION_FINDINGS_SQL
    + ")\nUNION ALL SELECT 'silver/car_silver', count(*) FROM vehicle_messages WHERE vin IS NOT NULL\n"
    "UNION ALL SELECT 'gold/car_vin_last_state_gold', count(DISTINCT vin) FROM vehicle_messages\n"
    "UNION ALL SELECT 'gold/car_fastest_vehicles_gold', count(*) FROM ("
    + FASTEST_VEHICLES_SQL
    + ")\n"
)
