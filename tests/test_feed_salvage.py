"""Records recovered from responses that the feed landing could not use."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from strata import vehicles as V
from strata.functions.json import lost_objects
from strata.jobs import feed as jobs
from strata.plans import corrections
from strata.plans.layers import land_bronze
from strata.plans.partitions import PartitionSwap
from strata.sinks.parquet import write_parquet
from strata.sources import feed as S
from strata.workspace import new_run_folder
from tests.brute import DECLARED, table, typed, verdict
from tests.test_correction_jobs import content

FIRST, SECOND = (datetime(2024, 5, day, tzinfo=timezone.utc) for day in (1, 2))

# Bodies made up for the test, with the records to be found in them by place.
BODIES = {
    '[{"vin": "A"}, {"vin": "B"}, {"vi': {0: '{"vin": "A"}', 1: '{"vin": "B"}'},
    ' [1, {"vin": 1.50} , "x", {"vin": "]}"}': {1: '{"vin": 1.50}', 3: '{"vin": "]}"}'},
    '[{"vin": "A"}, nonsense, {"vin": "B"}]': {0: '{"vin": "A"}'},
    '[{"vin": "A"}] and more': {0: '{"vin": "A"}'},
    '[{"vin": "A"},]': {0: '{"vin": "A"}'},
    '[{"vin": NaN}, {"vin": "B"}]': {},
    '[{"vin": "A"}]': {},
    '{"next": {"a": [1]}, "data" : [ {"vin": "A"}, [], {"vin": [2]} ], "n": 3}': {0: '{"vin": "A"}', 2: '{"vin": [2]}'},
    '{"data": [{"vin": "A"}], "more": []}': {},
    '{"data": [{"vin": "A"}': {},
    "{}": {}, "[": {}, "": {}, " ": {}, "null": {}, "<p>": {},
}


@pytest.mark.parametrize("body", BODIES)
def test_lost_objects(body):
    assert {i: r for i, r in enumerate(lost_objects(body)) if r is not None} == BODIES[body]


def salvageable(resp):
    """The records of a response by place: the longest beginning that closing the array makes valid, or the one array inside."""
    body = resp["body"]
    if verdict(resp)[0] == "unparseable" and body.lstrip().startswith("["):
        ends = (i for i in range(len(body) - 1, 0, -1) if body[i] == "}")
        for end in ends:
            try:
                return json.loads(body[: end + 1] + "]")
            except ValueError:
                continue
    if verdict(resp)[0] == "not_array" and isinstance(json.loads(body), dict):
        arrays = [v for v in json.loads(body).values() if isinstance(v, list)]
        return arrays[0] if len(arrays) == 1 else []
    return []


@pytest.mark.parametrize("data", ["sf0.1", "odd"])
def test_salvaged_records(spark, data, small_dir):
    data_dir = small_dir.replace("sf0.001", data)
    want = {
        (r["response_id"], i): tuple(typed(rec.get(f), kind) for f, kind in DECLARED.items())
        for r in table(data_dir, "feed_responses") for i, rec in enumerate(salvageable(r)) if isinstance(rec, dict)
    }
    rows = jobs.feed_salvage(spark, data_dir).select("response_id", "position", *DECLARED).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    assert want or data == "odd"


def test_salvage_taken_up_again(spark, monkeypatch):
    lake = new_run_folder(spark, "salvage")
    bodies = [*BODIES, '[{"vin": "B", "timestamp": 5}, {"vin": "B"}]']
    src = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status_code int, body string")
    write_parquet(S.quarantine(src), f"{lake}/quarantine")
    land_bronze(S.typed_records(S.record_values(src), V.MESSAGE_SCHEMA, keep=()), lake, V.ENTITY, V.EVENT_TIME, FIRST)
    before, finish = content(spark, lake, V.BRONZE_TABLE), PartitionSwap.finish

    def stop(swap):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(PartitionSwap, "finish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.salvage_feed(spark, src, lake, f"{lake}/quarantine", SECOND)
    monkeypatch.setattr(PartitionSwap, "finish", finish)
    found = {(r.response_id, r.position) for r in corrections.salvage_feed(spark, src, lake, f"{lake}/quarantine", SECOND).collect()}
    assert found == {(i, place) for i, b in enumerate(BODIES) for place in BODIES[b]}
    after = content(spark, lake, V.BRONZE_TABLE)
    assert before <= after and after.total() == before.total() + len(found)
    held = {r.response_id for r in spark.read.parquet(f"{lake}/quarantine").collect()}
    assert held == {r.response_id for r in S.quarantine(src).collect()} - {i for i, _ in found}
    assert corrections.salvage_feed(spark, src, lake, f"{lake}/quarantine", SECOND).isEmpty()
    assert content(spark, lake, V.BRONZE_TABLE) == after
