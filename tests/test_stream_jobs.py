"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

from __future__ import annotations

from strata import vehicles as V
from tests.compare import assert_same_rows

BRONZE_COLS = ["batch_id", "batch_pos", "received_at", *V.MESSAGE_FIELDS, "date", "hour"]


def test_state_upsert_survives_a_stop_between_its_phases(spark, tmp_path):
    from datetime import datetime, timezone

    from strata.plans import merge

    rt = datetime(2024, 4, 1, tzinfo=timezone.utc)
    # Made-up state and messages for the test.
    path = str(tmp_path / "state")
    spark.createDataFrame(
        [("A", 100, "LOCKED", True, rt)],
        "vin string, last_reported_timestamp bigint, front_left_door_state string, "
        "wipers_state boolean, gold_ingestion_time timestamp",
    ).write.parquet(path)
    schema = ("vin string, timestamp bigint, frontLeftDoorState string, wipersState boolean, "
              "received_at timestamp, batch_id bigint, batch_pos int")
    batch0 = spark.createDataFrame([("A", 200, "UNLOCKED", None, rt, 1, 0)], schema)
    batch1 = spark.createDataFrame([("B", 300, None, False, rt, 2, 0)], schema)
    progress = str(tmp_path / "progress")
    merge.upsert_state_epoch(spark, path, batch0, rt, 0, progress)
    # Epoch 1 stops after staging; the table is then found damaged (emptied here).
    merge.stage_state_epoch(spark, path, batch1, rt, 1, progress)
    spark.read.parquet(path).limit(0).write.mode("overwrite").parquet(path)
    for _ in range(2):
        merge.upsert_state_epoch(spark, path, batch1, rt, 1, progress)
        got = sorted((r.vin, r.last_reported_timestamp, r.front_left_door_state, r.wipers_state)
                     for r in spark.read.parquet(path).collect())
        assert got == [("A", 200, "UNLOCKED", True), ("B", 300, None, False)]


def test_late_value_counts_by_its_own_age(spark, tmp_path):
    from datetime import datetime, timezone

    from strata.plans import merge

    rt = datetime(2024, 4, 1, tzinfo=timezone.utc)
    # Made-up messages: the newest has no door state, and the last to arrive is late.
    path = str(tmp_path / "state")
    state = ("vin string, last_reported_timestamp bigint, front_left_door_state string, "
             "wipers_state boolean, gold_ingestion_time timestamp")
    spark.createDataFrame([("A", 10, "LOCKED", True, rt)], state).write.parquet(path)
    schema = ("vin string, timestamp bigint, frontLeftDoorState string, wipersState boolean, "
              "received_at timestamp, batch_id bigint, batch_pos int")
    messages = [("A", 50, "LOCKED", None, rt, 1, 0), ("A", 100, None, None, rt, 2, 0), ("A", 70, "UNLOCKED", None, rt, 3, 0)]
    for epoch, message in enumerate(messages):
        merge.upsert_state_epoch(spark, path, spark.createDataFrame([message], schema), rt, epoch, str(tmp_path / "progress"))
    assert [tuple(r)[:4] for r in spark.read.parquet(path).collect()] == [("A", 100, "UNLOCKED", True)]
