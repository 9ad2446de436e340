"""Quality profiles: vin defect classes, gear-label drift and silver's quarantine."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from strata.jobs import quality as QJ
from strata.operators import integrity
from strata.operators.quality import key_defects
from tests import brute
from tests.compare import assert_same_rows
from tests.test_csv_jobs import expected_records

PADDED = re.compile("\\A[ \t\r\n\u00a0]|[ \t\r\n\u00a0]\\Z")


def defects(v):
    if v is None:
        return ["null"]
    if v == "":
        return ["empty"]
    found = []
    if PADDED.search(v):
        found.append("padded")
    if re.search(r"[a-z]", v):
        found.append("lower_case")
    if len(v) != 17:
        found.append("wrong_length")
    if any((m := re.search(p, v)) and m.group(0) for p in integrity.INJECTION_PATTERNS):
        found.append("sql_like")
    return found or ["clean"]


def expected_profile(data_dir):
    vins = {
        "messages": [r["vin"] for r in brute.table(data_dir, "vehicle_messages")],
        "feed": [
            brute.typed(e.get("vin"), "string") if isinstance(e, dict) else None
            for _, _, e in brute.records(data_dir)
        ],
        "csv": [r[3] for r in expected_records(data_dir)],
    }
    rows = []
    for source, values in vins.items():
        counts, keys = Counter(), {}
        for v in values:
            for d in defects(v):
                counts[d] += 1
                keys.setdefault(d, set())
                if v is not None:
                    keys[d].add(v)
        rows += [(source, d, n, len(keys[d])) for d, n in counts.items()]
    return Counter(rows)


def test_key_defects_on_made_up_ids(spark):
    # Made-up ids for the test: one per class, and some in several classes.
    ids = [
        None, "", "XK2FL7TX9RZZZ0007", " XK2FL7TX9RZZZ0007", "XK2FL7TX9RZZZ0007\t",
        "xk2fl7tx9rzzz0007", "XK2FL7", "X' OR '1'='1", "XK2FL7TX9RZZZ0007 ",
        "1; DROP TABLE cars", "ab--", "XK2FL7TX9R ZZ0007", "\u00a0XK2FL7TX9RZZZ0007",
    ]
    df = spark.createDataFrame([(v,) for v in ids], "vin string")
    got = [r.d for r in df.select(key_defects(df.vin).alias("d")).collect()]
    assert got == [defects(v) for v in ids]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_vin_quality_profile(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in QJ.vin_quality_profile(spark, data_dir).collect())
    assert got == expected_profile(data_dir)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_gear_label_drift(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(QJ.gear_label_drift(spark, data_dir), data_dir, QJ.GEAR_LABEL_DRIFT_SQL)


def test_silver_quarantine(spark, odd_dir):
    out = QJ.silver_quarantine(spark, odd_dir)
    assert_same_rows(out, odd_dir, QJ.SILVER_QUARANTINE_SQL)
    assert {r.rule for r in out.select("rule").distinct().collect()} <= {
        "null_vin", "gear_default", "gear_overflow", "speed_sentinel"
    }
