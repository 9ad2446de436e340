"""Profiles of arrival behaviour that drive incremental rewrites and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_date, utc_hour


def partitions_touched(df: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """Per batch, the (date, hour) partitions of its rows with their row counts."""
    return (
        df.select(batch_col, utc_date(time_col).alias("date"), utc_hour(time_col).alias("hour"))
        .groupBy(batch_col, "date", "hour")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def arrival_delay_ms(time_col: str, arrival_col: str):
    """Arrival time minus event time, in milliseconds; negative when early."""
    return F.unix_millis(F.col(arrival_col)) - F.col(time_col)


def late_arrival_profile(
    df: DataFrame, time_col: str, arrival_col: str, late_ms: int
) -> DataFrame:
    """Per event-time (date, hour): messages, late messages and the largest delay."""
    delay = arrival_delay_ms(time_col, arrival_col)
    return (
        df.where(F.col(time_col).isNotNull())
        .select(
            utc_date(time_col).alias("date"),
            utc_hour(time_col).alias("hour"),
            delay.alias("_delay"),
        )
        .groupBy("date", "hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("_delay") > late_ms, True)).alias("late_messages"),
            F.max("_delay").alias("max_delay_ms"),
        )
    )
