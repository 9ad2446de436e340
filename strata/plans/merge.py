"""Upserting new messages into a stored last-state table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata import vehicles as V
from strata.operators.cleaning import run_time_literal

STATE_COLUMNS = [
    "vin",
    "last_reported_timestamp",
    "front_left_door_state",
    "wipers_state",
    "gold_ingestion_time",
]


ATTRIBUTES = {"front_left_door_state": V.DOOR, "wipers_state": V.WIPERS}


def _dated(value: str, order: Column) -> Column:
    """A value with its place in the order of messages; null if there is no value."""
    return F.when(F.col(value).isNotNull(), F.struct(order.alias("order"), F.col(value).alias("value")))


def snapshot_state(prior: DataFrame, messages: DataFrame, arrival_order: Sequence[str] = tuple(V.ARRIVAL_ORDER)) -> DataFrame:
    """A stored last-state table with the age of every attribute, to merge messages into.

    Each row counts as one more message of its vin at its last reported time. It has
    no place in the arrival order, so it loses every tie with a real message.
    """
    arrival = [F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in arrival_order]
    order = F.struct(F.col("last_reported_timestamp").alias("time"), F.lit(0).alias("real"), *arrival)
    return prior.select(
        "vin", "last_reported_timestamp", *[_dated(c, order).alias(c) for c in ATTRIBUTES], "gold_ingestion_time"
    )


def merge_into_state(
    state: DataFrame,
    messages: DataFrame,
    run_time: datetime | None,
    arrival_order: Sequence[str] = tuple(V.ARRIVAL_ORDER),
) -> DataFrame:
    """``state`` after ``messages``: per vin the greatest event time and each attribute's newest value.

    Every attribute keeps its own age, so any split of the messages into merges gives
    the same state. A vin with no new message keeps its ingestion time; the others get
    the run time. Both inputs meet in one aggregation by vin, which Spark combines
    map-side before the shuffle.
    """
    order = F.struct(F.col(V.EVENT_TIME).alias("time"), F.lit(1).alias("real"), *arrival_order)
    new = messages.select(
        F.col(V.KEY).alias("vin"),
        F.col(V.EVENT_TIME).alias("last_reported_timestamp"),
        *[_dated(c, order).alias(name) for name, c in ATTRIBUTES.items()],
        F.lit(None).cast("timestamp").alias("gold_ingestion_time"),
        F.lit(True).alias("touched"),
    )
    both = state.withColumn("touched", F.lit(False)).unionByName(new)
    stamp = F.when(F.max("touched"), run_time_literal(run_time)).otherwise(F.max("gold_ingestion_time"))
    return both.groupBy("vin").agg(
        *[F.max(c).alias(c) for c in ("last_reported_timestamp", *ATTRIBUTES)], stamp.alias("gold_ingestion_time")
    )


def published(state: DataFrame) -> DataFrame:
    """The last-state table of a state: plain values without their ages."""
    return state.select(*[F.col(f"{c}.value").alias(c) if c in ATTRIBUTES else F.col(c) for c in STATE_COLUMNS])


def merge_last_state(prior: DataFrame, messages: DataFrame, run_time: datetime | None) -> DataFrame:
    """The last-state table after merging ``messages`` into ``prior``, the newer value of each attribute kept."""
    return published(merge_into_state(snapshot_state(prior, messages), messages, run_time))


def upsert_state_epoch(
    spark: SparkSession,
    path: str,
    messages: DataFrame,
    run_time: datetime | None,
    epoch_id: int,
    progress: str,
) -> None:
    """Merge one micro-batch into the state table at ``path``, safely across restarts.

    First the merged state, ages included, goes to one of two slots (by epoch parity)
    and the epoch is recorded; only then is the table replaced from that slot. A re-run
    of a recorded epoch only repeats the replacement, so the table always ends as the
    merge of every micro-batch once, wherever a run stopped.
    """
    publish_state(spark, path, stage_state_epoch(spark, path, messages, run_time, epoch_id, progress))


def stage_state_epoch(
    spark: SparkSession, path: str, messages: DataFrame, run_time: datetime | None, epoch_id: int, progress: str
) -> str:
    """Store the state after this epoch, if that has not been done, and return where it is."""
    ledger, slot = f"{progress}/staged_epochs", f"{progress}/state/slot={epoch_id % 2}"
    last = _newest(spark, ledger)
    if last is None or last < epoch_id:
        if last is None:
            state = snapshot_state(spark.read.parquet(path), messages)
        else:
            state = spark.read.parquet(f"{progress}/state/slot={last % 2}")
        merge_into_state(state, messages, run_time).write.mode("overwrite").parquet(slot)
        _record(spark, ledger, epoch_id)
    return slot


def publish_state(spark: SparkSession, path: str, slot: str) -> None:
    """Replace the table at ``path`` by the state in ``slot``."""
    published(spark.read.parquet(slot)).write.mode("overwrite").parquet(path)


def _newest(spark: SparkSession, ledger: str) -> int | None:
    """The last epoch recorded in a progress ledger; none before the first record."""
    try:
        return spark.read.schema("epoch long").parquet(ledger).agg(F.max("epoch")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _record(spark: SparkSession, ledger: str, epoch_id: int) -> None:
    spark.createDataFrame([(epoch_id,)], "epoch long").write.mode("append").parquet(ledger)
