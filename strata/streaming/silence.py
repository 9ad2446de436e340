"""Alerts about keys that have gone silent, kept current over a stream in arrival order.

A key's first and last arrival on each day are all that its long silences depend
on, so a micro-batch is first reduced to those, however many rows one key sends.
Between micro-batches the state holds one row per key, its last arrival, and the
clock, which is the latest arrival of all rows. An alert is raised as soon as the
clock shows a silence, not when the key returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import instant_date
from strata.streaming.streams import EPOCH, latest_per_key

DAY_US = 86_400_000_000
STATE = "key string, last timestamp, clock boolean"


def _longer(start: Column, end: Column, limit_us: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > limit_us


def raise_alerts(batch: DataFrame, state: DataFrame, key: str, arrival: str, limit_us: int = DAY_US) -> tuple[DataFrame, DataFrame]:
    """Alerts (key, silent_since, resumed_at) that change with a micro-batch, and the state after it.

    ``limit_us`` must be a day or more. Rows without a key only move the clock.
    """
    days = batch.groupBy(F.col(key).alias("key"), instant_date(arrival).alias("day")).agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    before = state.where("clock").agg(F.max("last")).first()[0]
    latest = batch.agg(F.max(arrival)).first()[0]
    clock = max((t for t in (before, latest) if t is not None), default=None)
    seen = state.where("NOT clock").select("key", F.col("last").alias("first"), "last", F.lit(False).alias("new"))
    arrivals = seen.unionByName(days.where("key IS NOT NULL AND last IS NOT NULL").select("key", "first", "last", F.lit(True).alias("new")))
    since = F.lag("last").over(Window.partitionBy("key").orderBy("first", "last"))
    ended = arrivals.withColumn("since", since).where(_longer(F.col("since"), F.col("first"), limit_us))
    keys = arrivals.groupBy("key").agg(F.max("last").alias("last"), F.max("new").alias("new"))
    now, then = (F.lit(t).cast("timestamp") for t in (clock, before))
    told = ~F.col("new") & F.coalesce(_longer(F.col("last"), then, limit_us), F.lit(False))
    begun = keys.where(_longer(F.col("last"), now, limit_us) & ~told)
    alerts = ended.select(F.col("key").alias(key), F.col("since").alias("silent_since"), F.col("first").alias("resumed_at")).unionByName(
        begun.select(F.col("key").alias(key), F.col("last").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
    )
    tick = batch.sparkSession.range(1).select(F.lit(None).cast("string").alias("key"), now.alias("last"), F.lit(True).alias("clock"))
    return alerts, keys.select("key", "last", F.lit(False).alias("clock")).unionByName(tick)


def watch_epoch(spark: SparkSession, batch: DataFrame, epoch: int, path: str, progress: str, key: str, arrival: str) -> None:
    """Publish the alerts of one micro-batch and keep the state for the next.

    Alerts have a folder per epoch, and states take turns in two slots. A repeated
    epoch finds the state that it started from and replaces only what it wrote.
    """
    previous = spark.read.schema(STATE).parquet(f"{progress}/slot={(epoch - 1) % 2}") if epoch else spark.createDataFrame([], STATE)
    alerts, state = raise_alerts(batch.select(key, arrival), previous, key, arrival)
    alerts.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch}")
    state.write.mode("overwrite").parquet(f"{progress}/slot={epoch % 2}")


def current_alerts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Every silence raised so far, with its end if the key has returned."""
    return latest_per_key(spark, path, [key, "silent_since"])
