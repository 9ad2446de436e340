"""Silence alerts after every micro-batch, for several ways to cut the stream."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from strata.streaming.silence import current_alerts, watch_epoch
from strata.workspace import new_run_folder
from tests.compare import assert_same_rows

DAY = timedelta(days=1)


def silences(rows):
    """All silences of over a day in the rows read so far."""
    clock, last, out = max(t for _, t in rows), {}, set()
    for vin, t in sorted(rows, key=lambda r: r[1]):
        if vin is not None:
            if vin in last and t - last[vin] > DAY:
                out.add((vin, last[vin], t))
            last[vin] = t
    return out | {(vin, t, None) for vin, t in last.items() if clock - t > DAY}


@pytest.mark.parametrize("cuts", [[40], [3, 4, 30, 31, 60]])
def test_alerts_after_every_batch(spark, cuts):
    rng, t, rows = random.Random(5), datetime(2024, 3, 1, tzinfo=timezone.utc), []
    for _ in range(90):
        t += rng.choice([timedelta(0), timedelta(hours=2), timedelta(hours=9), DAY])
        rows.append((rng.choice(["a", "a", "a", "b", "c", "", None]), t))
    folder = new_run_folder(spark, "silence")
    for epoch, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[start:end], "vin string, received_at timestamp")
        for _ in range(1 + epoch % 2):  # some micro-batches run twice, as after a stop
            watch_epoch(spark, batch, epoch, f"{folder}/alerts", f"{folder}/state", "vin", "received_at")
        got = {tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in current_alerts(spark, f"{folder}/alerts", "vin").collect()}
        assert got == silences(rows[:end])
