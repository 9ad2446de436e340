"""Gold tables about the fleet: what each vehicle is, and how makers and models are used day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.operators.consensus import most_frequent

# Speeds that stand for no reading.
NO_READING = (-1, 65535)


def vehicles(silver: DataFrame) -> DataFrame:
    """One row per vehicle with the maker, model and model year that most of its messages give."""
    return most_frequent(silver, V.KEY, [V.MAKER, "model", "year"], "messages")


def daily_usage(silver: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Active vehicles, messages and average speed per date: by maker and model, by maker, and of the fleet.

    ``vehicles`` says which maker and model a vehicle counts for. Each vehicle is
    first summed up by day, so levels are plain sums and no vehicle is counted twice.
    """
    speed = F.when(~F.col(V.SPEED).isin(*NO_READING), F.col(V.SPEED))
    days = silver.where(F.col(V.EVENT_TIME).isNotNull()).groupBy("date", V.KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(speed).alias("speeds"), F.count(speed).alias("readings")
    )
    known = days.join(vehicles.select(V.KEY, V.MAKER, "model"), V.KEY)
    by = [F.col("date"), F.col(V.MAKER), F.col("model")]
    level = F.when(F.grouping("model") == 0, "model").when(F.grouping(V.MAKER) == 0, V.MAKER).otherwise("fleet")
    usage = known.groupingSets([by, by[:2], by[:1]], *by).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("messages").alias("messages"),
        F.try_divide(F.sum("speeds"), F.sum("readings")).alias("avg_velocity"),
    )
    return usage.select("date", "level", V.MAKER, "model", "vehicles", "messages", "avg_velocity")
