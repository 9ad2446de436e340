"""Vehicle-telemetry transforms: silver cleaning and the two gold reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.time import utc_hour
from strata.operators.cleaning import silver_clean
from strata.operators.reports import latest_state, peak_per_key_bucket, top_n_per_group

FASTEST_N = 10


def silver_transform(run_time: datetime | None):
    """The silver cleaning as a transform for a layer job."""

    def transform(df: DataFrame) -> DataFrame:
        return silver_clean(
            df, run_time, key=V.KEY, trim=[V.MAKER], gear=V.GEAR,
            audit_col="silver_processing_time",
        )

    return transform


def numeric(df: DataFrame, column: str, dtype: str) -> DataFrame:
    """``df`` with a column that was landed as text read as a number; other text is null."""
    if column in df.columns and df.schema[column].dataType.simpleString() == "string":
        return df.withColumn(column, F.col(column).try_cast("double").try_cast(dtype))
    return df


def last_state(silver: DataFrame, tiebreak=tuple(V.ARRIVAL_ORDER)) -> DataFrame:
    """Per vin: last reported time and the newest known door and wiper states."""
    return latest_state(
        numeric(silver, V.EVENT_TIME, "bigint"),
        V.KEY,
        V.EVENT_TIME,
        {"front_left_door_state": V.DOOR, "wipers_state": V.WIPERS},
        tiebreak=list(tiebreak),
    )


def fastest_order():
    return [F.col("max_velocity").desc_nulls_last(), F.col(V.KEY).asc()]


def fastest_vehicles(
    silver: DataFrame, n: int = FASTEST_N, buckets=("hour",), keep_rank: bool = False
) -> DataFrame:
    """The ``n`` fastest vehicles per bucket (hour of day by default) by peak speed.

    Ties on speed go to the smaller vin, so the report is deterministic and a
    tie never adds rows. The hour is silver's event-time hour (derived from the
    event time when the rows carry none), so all dates pool into hours of day.
    """
    src = numeric(silver, V.SPEED, "int")
    if "hour" in buckets and "hour" not in silver.columns:
        src = src.withColumn("hour", utc_hour(V.EVENT_TIME))
    peaks = peak_per_key_bucket(src, V.KEY, buckets, V.SPEED)
    return top_n_per_group(peaks, list(buckets), fastest_order(), n, keep_rank=keep_rank)


def fastest_stored_order():
    return [F.col("hour").asc_nulls_last(), F.col("max_velocity").desc_nulls_last(), F.col(V.KEY)]
