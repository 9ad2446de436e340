"""The whole layer flow for one landed batch: bronze, integrity, silver, gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata import vehicles as V
from strata.plans import layers, vehicle
from strata.plans.integrity_report import write_injection_report
from strata.plans.layers import Stored


def gold_last_state(
    spark: SparkSession, lake_root: str, run_time: datetime, tiebreak: Sequence[str]
) -> Stored:
    return layers.silver_to_gold(
        spark, lake_root, V.ENTITY, "vin_last_state",
        lambda s: vehicle.last_state(s, tiebreak), run_time,
    )


def gold_fastest(spark: SparkSession, lake_root: str, run_time: datetime) -> Stored:
    return layers.silver_to_gold(
        spark, lake_root, V.ENTITY, "fastest_vehicles",
        lambda s: vehicle.fastest_vehicles(s).select(V.KEY, "hour", "max_velocity"),
        run_time, sort_by=vehicle.fastest_stored_order(),
    )


def run_layers(
    spark: SparkSession,
    landed: DataFrame,
    lake_root: str,
    run_time: datetime,
    tiebreak: Sequence[str] = tuple(V.ARRIVAL_ORDER),
    time_col: str = V.EVENT_TIME,
) -> dict[str, Stored]:
    """Land ``landed`` and carry it through every layer; each write replaces its table.

    The integrity scan reads the stored bronze table, silver reads stored bronze
    and gold reads stored silver, so each layer is computed exactly once.
    """
    out: dict[str, Stored] = {}
    bronze = layers.land_bronze(landed, lake_root, V.ENTITY, time_col, run_time)
    out[V.BRONZE_TABLE] = bronze
    out[V.INTEGRITY_TABLE] = write_injection_report(
        bronze.table, lake_root, V.SCANNED_COLUMNS, run_time
    )
    out[V.SILVER_TABLE] = layers.bronze_to_silver(
        spark, lake_root, V.ENTITY, time_col, run_time, vehicle.silver_transform(run_time)
    )
    out[V.LAST_STATE_TABLE] = gold_last_state(spark, lake_root, run_time, tiebreak)
    out[V.FASTEST_TABLE] = gold_fastest(spark, lake_root, run_time)
    return out


def table_counts(spark: SparkSession, stored: dict[str, Stored]) -> DataFrame:
    """One row per written table with the row count its write observed."""
    rows = [(name, s.rows) for name, s in stored.items()]
    return spark.createDataFrame(rows, "table string, rows bigint")
