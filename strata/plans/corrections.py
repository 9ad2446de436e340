"""Corrections of stored tables: erasing one vehicle, and repairing event times and vehicle ids.

Both rewrite only the partitions that hold affected rows and rebuild what was
derived from them. A run that stopped anywhere is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.text import folded_id
from strata.functions.time import MS_PER_DAY
from strata.operators.cleaning import add_event_partitions
from strata.operators.near_ids import nearest_known
from strata.plans import flow, layers
from strata.plans.integrity_report import write_injection_report
from strata.plans.partitions import PartitionSwap, rows_in_partitions
from strata.sources.feed import lost_record_values, typed_records

LATEST_ARRIVAL_MS = 7 * MS_PER_DAY
VIN_LENGTH = 17


def sent_by(vehicle: str, key: str = V.KEY) -> Column:
    """Whether a row's vehicle id is ``vehicle``, spaces at its ends and ASCII case aside."""
    return F.coalesce(folded_id(key) == folded_id(F.lit(vehicle)), F.lit(False))


def _rebuild_gold(spark: SparkSession, lake: str, run_time: datetime) -> None:
    flow.gold_last_state(spark, lake, run_time, V.ARRIVAL_ORDER)
    flow.gold_fastest(spark, lake, run_time)


def _drop_rows(swap: PartitionSwap, gone: Column) -> None:
    """Take rows out of the partitions that hold any; others keep their files."""
    if not swap.pending:
        stored = swap.spark.read.parquet(swap.path)
        touched = stored.where(gone).select("date", "hour").distinct()
        swap.stage(rows_in_partitions(stored, touched).where(~gone), touched)
    swap.apply()
    swap.finish()


def erase_vehicle(spark: SparkSession, lake: str, vehicle: str, run_time: datetime) -> bool:
    """Remove a vehicle from all five tables of a lake, as if it had never reported; False if it had not.

    Bronze comes last: while it holds the vehicle, a stopped run is seen to be
    unfinished and everything derived is made anew. The injection report is
    scanned again, since a finding doesn't say whose message it was found in.
    """
    gone = sent_by(vehicle)
    progress = f"{lake}/progress/erase_vehicle"
    bronze = PartitionSwap(spark, f"{lake}/{V.BRONZE_TABLE}", f"{progress}/bronze", moved=False)
    silver = PartitionSwap(spark, f"{lake}/{V.SILVER_TABLE}", f"{progress}/silver", moved=False)
    stored = spark.read.parquet(bronze.path)
    if not bronze.pending and stored.where(gone).isEmpty():
        return False
    if not bronze.pending:
        _drop_rows(silver, gone)
        _rebuild_gold(spark, lake, run_time)
        write_injection_report(stored.where(~gone), lake, V.SCANNED_COLUMNS, run_time)
    _drop_rows(bronze, gone)
    return True


def sent_in_seconds(time_col: str = V.EVENT_TIME, arrival_col: str = V.ARRIVAL_TIME) -> Column:
    """Whether an event time only makes sense in seconds: then it lies at most a week before the arrival."""
    arrival = F.unix_micros(arrival_col)
    latest, earliest = F.floor(arrival / 1000), F.ceil(arrival / 1000) - LATEST_ARRIVAL_MS

    def plausible(ms: Column) -> Column:
        return F.coalesce(ms.between(earliest, latest), F.lit(False))

    return plausible(F.try_multiply(F.col(time_col), F.lit(1000))) & ~plausible(F.col(time_col))


def in_milliseconds(rows: DataFrame, time_col: str = V.EVENT_TIME) -> DataFrame:
    """Rows with event times that were sent in seconds corrected, and date and hour to match."""
    time = F.when(sent_in_seconds(time_col), F.try_multiply(F.col(time_col), F.lit(1000))).otherwise(F.col(time_col))
    return add_event_partitions(rows.withColumn(time_col, time), time_col)


def repair_event_times(spark: SparkSession, lake: str, run_time: datetime) -> bool:
    """Correct silver's event times that were sent in seconds and rebuild gold; False if there were none.

    Rows move to the partition of their true time. Partitions that lose or gain
    rows are replaced together, so no row is lost or doubled wherever a run stops.
    """
    swap = PartitionSwap(spark, f"{lake}/{V.SILVER_TABLE}", f"{lake}/progress/repair_event_times")
    if not swap.pending:
        silver = spark.read.parquet(swap.path)
        wrong = silver.where(sent_in_seconds())
        if wrong.isEmpty():
            return False
        touched = wrong.select("date", "hour").unionByName(in_milliseconds(wrong).select("date", "hour")).distinct()
        swap.stage(in_milliseconds(rows_in_partitions(silver, touched)), touched)
    swap.apply()
    _rebuild_gold(spark, lake, run_time)
    swap.finish()
    return True


def repair_vins(spark: SparkSession, lake: str, known: DataFrame, run_time: datetime) -> DataFrame:
    """Give silver's mistyped vins to the known vehicle they must mean, and rebuild gold.

    Returns (sent_vin, vin, messages) for each repaired vin. ``known`` holds the
    vehicles to choose from. The repairs are stored before silver changes, so a
    stopped run goes on with the same ones; run again after that, it finds none.
    """
    swap = PartitionSwap(spark, f"{lake}/{V.SILVER_TABLE}", f"{lake}/progress/repair_vins")
    repairs = f"{lake}/progress/repair_vins/repairs/run_{swap.run if swap.pending else swap.run + 1}"
    if not swap.pending:
        silver = spark.read.parquet(swap.path)
        sent = silver.groupBy(F.col(V.KEY).alias("sent_vin")).agg(F.count(F.lit(1)).alias("messages"))
        nearest = nearest_known(silver, known, V.KEY, VIN_LENGTH).select(F.col(V.KEY).alias("sent_vin"), F.col("known").alias(V.KEY))
        nearest.join(sent, "sent_vin").select("sent_vin", V.KEY, "messages").write.mode("overwrite").parquet(repairs)
        found = spark.read.parquet(repairs)
        if found.isEmpty():
            return found
        meant = found.select(F.col("sent_vin").alias(V.KEY), F.col(V.KEY).alias("meant"))
        touched = silver.join(meant, V.KEY, "left_semi").select("date", "hour").distinct()
        rows = rows_in_partitions(silver, touched).join(meant, V.KEY, "left").withColumn(V.KEY, F.coalesce("meant", V.KEY))
        swap.stage(rows.select(*silver.columns), touched)
    swap.apply()
    _rebuild_gold(spark, lake, run_time)
    swap.finish()
    return spark.read.parquet(repairs)


def append_missing(spark: SparkSession, records: DataFrame, lake: str, place: Sequence[str], run_time: datetime) -> DataFrame:
    """Append to bronze the records that no stored row holds, and return them with their ``place``.

    A record is held by a row that agrees in every message field, null with null and
    with an empty text. Of equal missing records the one with the smallest place is
    kept. Both sides meet in one aggregation by all fields; of bronze only the
    partitions that records fall into are read. Run again, it appends nothing.
    """
    path = f"{lake}/{V.BRONZE_TABLE}"
    stored = spark.read.parquet(path)
    texts = {f.name for f in V.MESSAGE_SCHEMA if f.dataType.simpleString() == "string"}
    fields = [F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in V.MESSAGE_FIELDS]
    near = rows_in_partitions(stored, add_event_partitions(records, V.EVENT_TIME))
    sent = records.select(*fields, F.struct(*place).alias("place"))
    both = sent.unionByName(near.select(*fields, F.lit(None).cast(sent.schema["place"].dataType).alias("place")))
    found = both.groupBy(*V.MESSAGE_FIELDS).agg(F.count_if(F.col("place").isNull()).alias("held"), F.min("place").alias("place"))
    missing = found.where("held = 0").select("place.*", *V.MESSAGE_FIELDS)
    # Stored before bronze grows, as the result is what bronze lacked until now.
    staged = f"{lake}/backfill/{run_time:%Y%m%dT%H%M%S%f}"
    missing.write.parquet(staged)
    added = spark.read.schema(missing.schema).parquet(staged)
    delivery = {c: F.lit(None).cast(stored.schema[c].dataType) for c in V.DELIVERY_FIELDS if c in stored.columns}
    layers.land_bronze(added.drop(*place).withColumns(delivery), lake, V.ENTITY, V.EVENT_TIME, run_time, mode="append", read_back=False)
    return layers.stamp_bronze(added, V.EVENT_TIME, run_time)


def salvage_feed(spark: SparkSession, responses: DataFrame, lake: str, quarantine: str, run_time: datetime) -> DataFrame:
    """Add to bronze the records of quarantined responses that can still be read, and return them with their place.

    Responses that yield a record leave the quarantine, so a second run adds nothing.
    Partitions that gain rows are replaced together, and the quarantine after them;
    a run that stopped in between is completed by the next one.
    """
    progress = f"{lake}/progress/salvage_feed"
    swap = PartitionSwap(spark, f"{lake}/{V.BRONZE_TABLE}", progress)
    run = f"run_{swap.run if swap.pending else swap.run + 1}"
    salvaged, left = f"{progress}/salvaged/{run}", f"{progress}/left/{run}"
    if not swap.pending:
        held = spark.read.parquet(quarantine)
        records = lost_record_values(responses.join(held, "response_id", "left_semi"))
        rows = layers.stamp_bronze(typed_records(records, V.MESSAGE_SCHEMA), V.EVENT_TIME, run_time)
        rows.write.mode("overwrite").parquet(salvaged)
        found = spark.read.parquet(salvaged)
        if found.isEmpty():
            return found
        held.join(found, "response_id", "left_anti").write.mode("overwrite").parquet(left)
        new = found.drop("response_id", "position")
        stored = spark.read.schema(new.schema).parquet(swap.path)
        swap.stage(rows_in_partitions(stored, new).unionByName(new), new)
    swap.apply()
    spark.read.parquet(left).write.mode("overwrite").parquet(quarantine)
    swap.finish()
    return spark.read.parquet(salvaged)
