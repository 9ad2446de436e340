"""Trips and state histories against whole-timeline SQL, on the tables and on one busy vehicle made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from strata.jobs.messages import INJECTION_FINDINGS_SQL
from strata.operators.timelines import state_spans, trips
from tests.compare import assert_same_rows

TRIP = ["vin", "start_timestamp", "end_timestamp", "messages", "max_velocity"]
SPAN = ["vin", "attribute", "state", "valid_from", "valid_to"]


def test_busy_vehicle_spans_slices(spark):
    """A vehicle that sends a third of all rows: slices of any length give the same trips and spans."""
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(900):
        t += rng.choice([0, 1000, 600_000, 1_900_000])
        vin = "BUSY" if i % 3 == 0 else f"v{i % 40}"
        rows.append((vin, t, i, rng.choice([None, 91.0, 10.0 + i / 1000]), 20.0, i, rng.choice([None, "on", "on", "off"])))
    df = spark.createDataFrame(rows, "vin string, t long, n int, lat double, lon double, speed int, state string").repartition(5)

    def found(slice_ms):
        cut = trips(df, "vin", "t", ["n"], "lat", "lon", "speed", slice_ms=slice_ms)
        spans = state_spans(df, "vin", "t", {"state": F.col("state")}, ["n"], slice_ms=slice_ms)
        return sorted(tuple(r) for r in cut.withColumn("distance_km", F.round("distance_km", 6)).collect()), sorted(map(str, spans.collect()))

    whole = found(10**15)
    assert found(3_600_000) == whole and found(1_700_000) == whole
    assert sum(r[0] == "BUSY" for r in whole[0]) > 20


def test_state_spans_shuffle_the_messages_once(spark):
    from pyspark.sql import functions as F

    from strata.operators.timelines import state_spans

    rows = [("V1", 1, 1, "a"), ("V1", 2, 2, "a"), ("V1", 3, 3, "b"), (None, 4, 4, "a")]
    df = spark.createDataFrame(rows, "vin string, time long, pos int, door string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spans = state_spans(df, "vin", "time", {"door": F.col("door")}, ["pos"])
        assert "ReusedExchange" in spans._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in spans.collect()) == [("V1", "door", "a", 1, 3), ("V1", "door", "b", 3, None)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
