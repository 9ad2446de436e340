"""Feed jobs against plain-Python parsing of the same responses."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from strata.jobs import feed as FJ
from tests import brute
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_response_validation(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r.response_id, r.verdict, r.records) for r in FJ.feed_response_validation(spark, d).collect()}
    want = set()
    for r in brute.table(d, "feed_responses"):
        kind, v = brute.verdict(r)
        want.add((r["response_id"], kind, len(v) if kind == "ok" else 0))
    assert got == want
    assert_same_rows(FJ.feed_response_validation(spark, d), d, FJ.FEED_RESPONSE_VALIDATION_SQL)


def test_feed_records_are_the_array_elements(spark, mid_dir):
    got = Counter(
        (r.response_id, r.position, json.dumps(json.loads(r.record), sort_keys=True))
        for r in FJ.feed_records(spark, mid_dir).collect()
    )
    want = Counter((rid, pos, json.dumps(e, sort_keys=True)) for rid, pos, e in brute.records(mid_dir))
    assert got == want


def test_json_with_schema(spark, mid_dir):
    got = Counter(
        tuple(r) for r in FJ.json_with_schema(spark, mid_dir).collect()
    )
    want = Counter()
    for rid, pos, e in brute.records(mid_dir):
        e = e if isinstance(e, dict) else {}
        want[(rid, pos) + tuple(brute.typed(e.get(k), t) for k, t in brute.DECLARED.items())] += 1
    assert got == want


def test_field_census(spark, odd_dir):
    got = {(r.field_name, r.records, r.nulls, r.declared) for r in FJ.json_field_census(spark, odd_dir).collect()}
    seen, nulls = Counter(), Counter()
    for _, _, e in brute.records(odd_dir):
        if isinstance(e, dict):
            for k, v in e.items():
                seen[k] += 1
                nulls[k] += v is None
    want = {(k, seen[k], nulls[k], k in brute.DECLARED) for k in seen}
    assert got == want


def test_schema_inference_and_conformance(spark, mid_dir):
    inferred = {r.field_name: r.inferred_type for r in FJ.json_schema_inference(spark, mid_dir).collect()}
    kinds: dict = {}
    for _, _, e in brute.records(mid_dir):
        if isinstance(e, dict):
            for k, v in e.items():
                kinds[k] = brute.merge(kinds.get(k), brute.json_kind(v))
    assert inferred == {k: brute.render(t) for k, t in kinds.items()}
    conf = {r.field_name: (r.declared_type, r.inferred_type, r.conforms) for r in FJ.schema_conformance(spark, mid_dir).collect()}
    assert set(conf) == set(brute.DECLARED)
    for name, (declared, found, ok) in conf.items():
        assert ok == (found == declared or (declared == "int" and found == "bigint"))


def test_feed_to_bronze_typed(spark, mid_dir):
    df = FJ.feed_to_bronze_typed(spark, mid_dir)
    assert df.columns[-3:] == ["bronze_ingestion_time", "date", "hour"]
    assert df.count() == len(brute.records(mid_dir))


def test_full_run_counts(spark, small_dir):
    got = {r.table: r.rows for r in FJ.full_run(spark, small_dir).collect()}
    recs = [e for _, _, e in brute.records(small_dir)]
    assert got["bronze/car_bronze"] == len(recs)
    vins = {json.dumps(e.get("vin")) if not isinstance(e.get("vin"), str) else e["vin"]
            for e in recs if isinstance(e, dict) and e.get("vin") is not None}
    assert got["gold/car_vin_last_state_gold"] == len(vins)
    assert got["silver/car_silver"] == sum(1 for e in recs if isinstance(e, dict) and e.get("vin") is not None)


def test_union_findings(spark, odd_dir):
    from strata.jobs import messages as M
    from tests.compare import rows_of_sql

    df = FJ.union_findings(spark, odd_dir)
    assert df.columns == ["source", "violating_column", "original_value", "matched_pattern", "detection_time"]
    got = Counter((r.source, r.violating_column, r.original_value, r.matched_pattern) for r in df.collect())
    msgs = Counter(("messages", c, v, m) for c, v, _, m in rows_of_sql(odd_dir, M.INJECTION_FINDINGS_SQL))
    assert Counter({k: n for k, n in got.items() if k[0] == "messages"}) == msgs
    import re

    from strata.operators.integrity import INJECTION_PATTERNS

    feed = Counter()
    for _, _, e in brute.records(odd_dir):
        e = e if isinstance(e, dict) else {}
        for col in ("vin", "manufacturer"):
            v = brute.typed(e.get(col), "string")
            if v is None:
                continue
            for p in INJECTION_PATTERNS:
                m = re.search(p, v)
                if m and m.group(0):
                    feed[("feed", col, v, m.group(0))] += 1
    assert Counter({k: n for k, n in got.items() if k[0] == "feed"}) == feed


def test_union_of_nothing_keeps_columns(spark):
    from strata.operators.integrity import union_findings

    empty = union_findings(spark, {})
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields] == [
        "source", "violating_column", "original_value", "matched_pattern", "detection_time"
    ]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_typed_records_and_census_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(FJ.json_with_schema(spark, data_dir), data_dir, FJ.JSON_WITH_SCHEMA_SQL)
    assert_same_rows(FJ.json_field_census(spark, data_dir), data_dir, FJ.JSON_FIELD_CENSUS_SQL)


def test_full_run_ranks_speeds_as_numbers(spark, mid_dir):
    stored = FJ.feed_layers(spark, mid_dir)
    peaks = {}
    for _, _, e in brute.records(mid_dir):
        t = e.get("timestamp") if isinstance(e, dict) else None
        if not isinstance(e, dict) or e.get("vin") is None:
            continue
        hour = None if isinstance(t, (str, bool)) or t is None else int(t // 3_600_000 % 24)
        vin = e["vin"] if isinstance(e["vin"], str) else json.dumps(e["vin"])
        try:
            speed = int(float(e["velocity"]))
        except (KeyError, TypeError, ValueError):
            speed = None
        old = peaks.setdefault(hour, {}).get(vin)
        peaks[hour][vin] = speed if old is None else old if speed is None else max(old, speed)
    want = set()
    for hour, speeds in peaks.items():
        ranked = sorted(speeds.items(), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        want |= {(vin, hour, speed) for vin, speed in ranked[:10]}
    got = {(r.vin, r.hour, r.max_velocity) for r in stored["gold/car_fastest_vehicles_gold"].table.collect()}
    assert got == want


# Made-up records with what JSON allows and tables do not expect.
ODD_BODY = """[{"vin": 2.0, "VIN": "x", "timestamp": 1709510400000, "extra": {}, "serial": 12345678901234567890},
 {"vin": {"b": 1, "a": 2.0},
  "velocity": 7, "extra": {}},
 {"vin": "twice", "vin": "named", "model": "m"}]"""


@pytest.fixture()
def odd_responses(spark):
    rows = [(1, 200, ODD_BODY), (2, 200, '[{"velocity": NaN}]')]
    return spark.createDataFrame(rows, "response_id bigint, status_code int, body string")


def test_odd_records_keep_their_text_and_types(spark, odd_responses):
    from strata import vehicles as V
    from strata.sources import feed as S
    from strata.sources.json_types import implied_schema

    typed = S.typed_records(S.record_values(odd_responses), V.MESSAGE_SCHEMA).orderBy("position").collect()
    assert [(r.vin, r.velocity) for r in typed] == [("2.0", None), ('{"b":1,"a":2.0}', 7), (None, None)]
    found = {f.name: f.dataType.simpleString() for f in implied_schema(S.records(odd_responses))}
    assert found == {
        "vin": "string", "VIN": "string", "timestamp": "bigint", "extra": "struct<>",
        "serial": "bigint", "velocity": "bigint", "model": "string",
    }


def test_odd_records_land(spark, odd_responses, tmp_path):
    from strata.sources import feed as S

    S.stage_records(spark, odd_responses, str(tmp_path))
    S.inferred_records(spark, str(tmp_path)).write.parquet(str(tmp_path / "bronze"))
    rows = spark.read.parquet(str(tmp_path / "bronze")).orderBy("position").collect()
    assert [(r.vin, r.VIN_2, r.extra) for r in rows][:2] == [("2.0", "x", "{}"), ('{"b":1,"a":2.0}', None, "{}")]
    assert len(rows) == 3


def test_feed_to_bronze_holds_every_record(spark, mid_dir):
    df = FJ.feed_to_bronze(spark, mid_dir)
    got = Counter((r.model, r.wipersState, r.date is None) for r in df.select("model", "wipersState", "date").collect())
    want = Counter()
    for _, _, e in brute.records(mid_dir):
        t = e.get("timestamp")
        want[(e.get("model"), brute.typed(e.get("wipersState"), "string"), isinstance(t, str) or t is None)] += 1
    assert got == want


def test_bodies_go_to_python_in_small_batches(spark):
    from strata.sources import feed as S

    df = spark.createDataFrame([(1, 200, "[1, 2]")], "response_id long, status_code int, body string")
    plan = S.records(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_a_body_goes_to_python_once(spark):
    """A filter on the verdict or on the fields neither cuts a body again nor starts another kind of worker."""
    from strata import vehicles as V
    from strata.sources import feed as S

    df = spark.createDataFrame([(1, 200, '[{"vin": 1.50, "velocity": 3}, {"vin": "a"}, 7]')], "response_id long, status_code int, body string")
    typed = S.typed_messages(df, V.MESSAGE_SCHEMA)
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan
    assert [(r.position, r.vin, r.velocity) for r in typed.collect()] == [(0, "1.50", 3), (1, "a", None), (2, None, None)]


def test_python_holds_few_bodies_at_a_time(spark):
    from strata.sources import feed as S

    rows = [(i, 200, "[1]" if i % 2 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "response_id long, status_code int, body string").coalesce(1)
    sent = [r.body for r in S.spaced_bodies(df).collect()]
    assert max(sum(b is not None for b in sent[i : i + 100]) for i in range(len(sent))) <= 10
    assert {(r.response_id, r.verdict) for r in S.response_verdicts(df).collect()} == {(i, "ok" if b else "no_body") for i, _, b in rows}


def test_reading_types_loads_no_pandas():
    """Workers that infer the schema import this module, and pandas would double their memory."""
    import subprocess
    import sys

    code = "import sys, strata.sources.json_types; print('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.strip() == "False"
