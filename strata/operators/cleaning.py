"""Stamping, partition derivation and cleaning steps of the refinement layers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import gear_code
from strata.functions.text import trim_spaces
from strata.functions.time import instant_date, instant_hour, utc_date, utc_hour


def run_time_literal(run_time: datetime | None) -> Column:
    """One processing time for a whole run.

    A literal, unlike ``current_timestamp()``, keeps the same value when the plan
    is evaluated again by a later action or a retried task.
    """
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def add_audit_time(df: DataFrame, name: str, run_time: datetime | None) -> DataFrame:
    """Stamp every row with the run's processing time under ``name``."""
    return df.withColumn(name, run_time_literal(run_time))


def add_event_partitions(
    df: DataFrame, time_col: str, date_col: str = "date", hour_col: str = "hour"
) -> DataFrame:
    """Add UTC ``date`` and ``hour`` of an epoch-millisecond event time."""
    return df.withColumns({date_col: utc_date(time_col), hour_col: utc_hour(time_col)})


def add_ingest_partitions(
    df: DataFrame, audit_col: str, date_col: str = "date", hour_col: str = "hour"
) -> DataFrame:
    """Add ``date`` and ``hour`` of the run's ingestion time (one value per run)."""
    return df.withColumns(
        {date_col: instant_date(audit_col), hour_col: instant_hour(audit_col)}
    )


def add_partitions(
    df: DataFrame, time_col: str | None, audit_col: str
) -> DataFrame:
    """Event-time partitions when a time column is named, else ingestion-time ones."""
    if time_col:
        return add_event_partitions(df, time_col)
    return add_ingest_partitions(df, audit_col)


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip U+0020 spaces from both ends of each named string column."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any key is null; empty strings and repeated rows stay."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def standardize_codes(df: DataFrame, column: str, **mapping) -> DataFrame:
    """Replace a gear-label column with its integer gear code."""
    return df.withColumn(column, gear_code(column, **mapping))


def silver_clean(
    df: DataFrame,
    run_time: datetime | None,
    key: str = "vin",
    trim: Iterable[str] = ("manufacturer",),
    gear: str = "gearPosition",
    audit_col: str = "silver_processing_time",
) -> DataFrame:
    """The silver cleaning: stamp, drop null keys, trim, map gear labels."""
    out = add_audit_time(df, audit_col, run_time)
    out = drop_null_keys(out, [key])
    out = trim_columns(out, trim)
    return standardize_codes(out, gear)
