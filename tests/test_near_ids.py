"""The known id that a mistyped one must mean, and silver repaired by it."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.jobs import corrections as jobs
from strata.jobs.common import messages
from strata.operators.near_ids import nearest_known
from strata.plans import corrections, flow
from strata.plans.partitions import PartitionSwap
from strata.workspace import new_run_folder
from tests.compare import assert_same_rows
from tests.test_correction_jobs import content, files

FIRST, SECOND = (datetime(2024, 5, day, tzinfo=timezone.utc) for day in (1, 2))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def folded(text):
    return "".join(c.upper() if c.isascii() else c for c in text.strip(" "))


def nearest(sent, known, length):
    """Every id compared with every known one."""
    known, out = {k for k in known if k is not None and len(k) == length}, set()
    for s in {s for s in sent if s is not None} - known:
        near = {k: edits(folded(s), folded(k)) for k in known}
        best = [k for k in near if near[k] == min(near.values())]
        if len(best) == 1 and near[best[0]] <= 1:
            out.add((s, best[0]))
    return out


@pytest.mark.parametrize("length", [1, 4])
def test_nearest_known_against_all_pairs(spark, length):
    """Few letters, so many ids are equally near; with spaces, both cases and characters beyond ASCII."""
    rng = random.Random(length)

    def ids(count, longest):
        return [None, "", "x" * 5000, *("".join(rng.choices("abAB é🚗", k=rng.randint(0, longest))) for _ in range(count))]

    sent, known = ids(900, length + 2), [*ids(12, length), *("".join(rng.choices("abABcdé🚗 ", k=length)) for _ in range(12))]
    found = nearest_known(*(spark.createDataFrame([(i,) for i in rows], "vin string") for rows in (sent, known)), "vin", length)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == nearest(sent, known, length) and len(rows) == len(set(rows)) > 0


def test_no_rows(spark):
    none, some = (spark.createDataFrame(rows, "vin string") for rows in ([], [("abcd",)]))
    assert nearest_known(none, some, "vin", 4).isEmpty() and nearest_known(some, none, "vin", 4).isEmpty()


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_repaired_vins(spark, data, request):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(jobs.vin_repair(spark, data_dir), data_dir, jobs.VIN_REPAIR_SQL)


def test_repair_taken_up_again(spark, small_dir, monkeypatch):
    """Stopped before silver is replaced and run again, all tables equal those of messages sent with the right vins."""
    src = messages(spark, small_dir)
    # Made up for the test: the busiest vehicle sends a third of its messages with a wrong last character.
    busy = F.col(V.KEY) == jobs.ERASED_VEHICLE
    wrong = F.when(busy & (F.col("batch_pos") % 3 == 0), jobs.ERASED_VEHICLE[:-1] + "Q").otherwise(F.col(V.KEY))
    known = spark.createDataFrame([(jobs.ERASED_VEHICLE,)], "vin string")
    meant = F.when(corrections.sent_by(jobs.ERASED_VEHICLE), jobs.ERASED_VEHICLE).otherwise(F.col(V.KEY))
    lake, right = new_run_folder(spark, "vins"), new_run_folder(spark, "right_vins")
    flow.run_layers(spark, src.withColumn(V.KEY, wrong), lake, FIRST)
    flow.run_layers(spark, src.withColumn(V.KEY, meant), right, FIRST)
    bronze, apply = files(lake, V.BRONZE_TABLE), PartitionSwap.apply

    def stop(swap):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(PartitionSwap, "apply", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.repair_vins(spark, lake, known, SECOND)
    monkeypatch.setattr(PartitionSwap, "apply", apply)
    repaired = {r.sent_vin: r.messages for r in corrections.repair_vins(spark, lake, known, SECOND).collect()}
    assert repaired[jobs.ERASED_VEHICLE[:-1] + "Q"] == src.where(busy & (F.col("batch_pos") % 3 == 0)).count() > 0
    for table in (V.SILVER_TABLE, V.LAST_STATE_TABLE, V.FASTEST_TABLE):
        assert content(spark, lake, table) == content(spark, right, table), table
    assert files(lake, V.BRONZE_TABLE) == bronze
    silver = files(lake, V.SILVER_TABLE)
    assert corrections.repair_vins(spark, lake, known, SECOND).isEmpty() and files(lake, V.SILVER_TABLE) == silver
