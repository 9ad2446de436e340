"""Shared inputs of the jobs: the message table, silver rows and run times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata import vehicles as V
from strata.operators.cleaning import silver_clean
from strata.sources.tables import read_table

MESSAGES = "vehicle_messages"
FEED = "feed_responses"
CSV_LINES = "csv_drop_lines"
SNAPSHOT = "state_snapshot"


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def now() -> datetime:
    """The run time: read once per run and shared by every row the run writes."""
    return datetime.now(timezone.utc)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def silver_rows(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Messages cleaned by the silver rules, without writing anything."""
    return silver_clean(
        messages(spark, data_dir), run_time or now(), key=V.KEY, trim=[V.MAKER], gear=V.GEAR
    )
