"""Bronze, silver and gold layer jobs over path-based Parquet tables.

A lake is a root folder holding ``bronze/``, ``integrity/``, ``silver/`` and
``gold/``; each entity is a Parquet table addressed by path. Layers are linked
only through stored tables: silver reads stored bronze and gold reads stored
silver. Every job returns the table it stored, read back, plus the row count
observed while writing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from strata.operators.cleaning import add_audit_time, add_partitions
from strata.sinks.parquet import write_parquet
from strata.sources.tables import read_parquet

PARTITIONS = ["date", "hour"]
BRONZE_AUDIT = "bronze_ingestion_time"
SILVER_AUDIT = "silver_ingestion_time"
GOLD_AUDIT = "gold_ingestion_time"


@dataclass
class Stored:
    """A table a job wrote: where, how many rows the write counted, and its rows."""

    path: str
    rows: int | None
    table: DataFrame | None


def layer_path(lake_root: str, layer: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{layer}/{table}"


def with_hive_hour(df: DataFrame) -> DataFrame:
    """Store ``hour`` as two-digit text so directories read ``hour=07``."""
    return df.withColumn("hour", F.lpad(F.col("hour").cast("string"), 2, "0"))


def stored_schema(df: DataFrame) -> StructType:
    """Schema a partitioned layer table reads back with: ``hour`` as int."""
    fields = []
    for f in df.schema.fields:
        if f.name == "hour":
            f = type(f)("hour", IntegerType(), True)
        fields.append(f)
    return StructType(fields)


def partitions_last(df: DataFrame, partitions=PARTITIONS) -> DataFrame:
    cols = [c for c in df.columns if c not in partitions] + list(partitions)
    return df.select(*cols)


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    dynamic: bool = False,
    read_back: bool = True,
    rebalance: bool = True,
) -> Stored:
    """Write a layer table partitioned by date and hour and read it back typed.

    ``rebalance=False`` writes straight from the input tasks, for input that is
    already laid out by the same partitions (each task then writes only the
    partitions its files hold) and needs no shuffle.
    """
    df = partitions_last(df)
    schema = stored_schema(df)
    rows = write_parquet(
        with_hive_hour(df), path, PARTITIONS, mode=mode, dynamic=dynamic, rebalance=rebalance
    )
    table = read_parquet(df.sparkSession, path, schema) if read_back else None
    return Stored(path, rows, table)


def stamp_bronze(
    df: DataFrame, time_col: str | None, run_time: datetime | None
) -> DataFrame:
    """Bronze stamping: the run's ingestion time, then date/hour partitions."""
    out = add_audit_time(df, BRONZE_AUDIT, run_time)
    return partitions_last(add_partitions(out, time_col, BRONZE_AUDIT))


def land_bronze(
    df: DataFrame,
    lake_root: str,
    entity: str,
    time_col: str | None = "timestamp",
    run_time: datetime | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    read_back: bool = True,
) -> Stored:
    """Stamp, partition and write ``<entity>_bronze``; count the rows landed.

    With ``time_col`` the partitions come from event time; without it, from the
    run's ingestion time, chosen once per run.
    """
    if not entity:
        raise ValueError("an entity name is required")
    path = layer_path(lake_root, "bronze", f"{entity}_bronze")
    return write_partitioned(stamp_bronze(df, time_col, run_time), path, mode, dynamic, read_back)


def refine_to_silver(
    bronze: DataFrame,
    time_col: str | None,
    run_time: datetime | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Silver rows from bronze rows: stamp, recompute partitions, transform."""
    out = add_audit_time(bronze, SILVER_AUDIT, run_time)
    out = add_partitions(out, time_col, SILVER_AUDIT)
    if transform is not None:
        out = transform(out)
    return partitions_last(out)


def bronze_to_silver(
    spark,
    lake_root: str,
    entity: str,
    time_col: str | None = "timestamp",
    run_time: datetime | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "overwrite",
) -> Stored:
    """Read all of stored ``<entity>_bronze``, refine it and write ``<entity>_silver``.

    ``transform`` must keep ``date`` and ``hour``: they are added before it
    and used to partition after it, and it must not change the event time.
    """
    bronze = spark.read.parquet(layer_path(lake_root, "bronze", f"{entity}_bronze"))
    silver = refine_to_silver(bronze, time_col, run_time, transform)
    path = layer_path(lake_root, "silver", f"{entity}_silver")
    # With event-time partitions every row keeps the date and hour it has in
    # bronze, whose files are already laid out by them, so the write is map-only.
    return write_partitioned(silver, path, mode, rebalance=time_col is None)


def silver_to_gold(
    spark,
    lake_root: str,
    entity: str,
    report: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    run_time: datetime | None = None,
    partition_by: tuple[str, ...] = (),
    sort_by: list | None = None,
) -> Stored:
    """Read all of stored ``<entity>_silver``, build a report, write ``<entity>_<report>_gold``.

    No transform means the silver rows are copied as they are. ``sort_by`` gives
    the stored order of an unpartitioned report.
    """
    silver = spark.read.parquet(layer_path(lake_root, "silver", f"{entity}_silver"))
    out = silver if transform is None else transform(silver)
    out = add_audit_time(out, GOLD_AUDIT, run_time)
    if sort_by:
        out = out.orderBy(*sort_by)
    path = layer_path(lake_root, "gold", f"{entity}_{report}_gold")
    rows = write_parquet(out, path, partition_by)
    return Stored(path, rows, spark.read.parquet(path))
