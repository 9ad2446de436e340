"""Operators on small rows built here, odd values included."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.functions.codes import gear_code
from strata.functions.time import utc_date, utc_hour
from strata.operators import cleaning, dedupe, integrity, reports
from strata.plans import vehicle


def test_gear_codes(spark):
    labels = ["P", "PARK", "N", "NEUTRAL", "R", "REVERSE", "D", "DRIVE", "007", "-1", " 3",
              "2.0", "drive", "", None, "99999999999", "3\n", "S", "0"]
    df = spark.createDataFrame([(x,) for x in labels], "g string")
    got = {r.g: r.c for r in df.select("g", gear_code("g").alias("c")).collect()}
    want = {"P": 0, "PARK": 0, "N": 0, "NEUTRAL": 0, "R": -1, "REVERSE": -1, "D": 1, "DRIVE": 1,
            "007": 7, "-1": 0, " 3": 0, "2.0": 0, "drive": 0, "": 0, None: 0,
            "99999999999": None, "3\n": 0, "S": 0, "0": 0}
    assert got == want


@pytest.mark.parametrize(
    "ms,day,hour",
    [
        (1704067199999, date(2023, 12, 31), 23),
        (1704067200000, date(2024, 1, 1), 0),
        (-1, date(1969, 12, 31), 23),
        (0, date(1970, 1, 1), 0),
        (1709510761, date(1970, 1, 20), 18),
        (None, None, None),
    ],
)
def test_utc_partitions(spark, ms, day, hour):
    df = spark.createDataFrame([(ms,)], "t bigint")
    r = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
    assert (r.d, r.h) == (day, hour)


def test_partitions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.createDataFrame([(1704067200000,)], "t bigint").select(
            utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.d, r.h) == (date(2024, 1, 1), 0)


def test_trim_and_null_keys(spark):
    # Made-up manufacturer values with padding, a tab and a no-break space.
    rows = [("A", " Land Rover "), ("B", "  "), ("C", "\ta "), (None, "x"), ("", " y "), ("C", "\ta ")]
    df = spark.createDataFrame(rows, "vin string, manufacturer string")
    out = cleaning.trim_columns(cleaning.drop_null_keys(df, ["vin"]), ["manufacturer"])
    assert sorted((r.vin, r.manufacturer) for r in out.collect()) == sorted(
        [("A", "Land Rover"), ("B", ""), ("C", "\ta"), ("", " y"), ("C", "\ta")]
    )


def test_last_state_ties_and_nulls(spark):
    rows = [
        (1, "A", 3000, None, None), (2, "A", 2000, "UNLOCKED", None), (3, "A", 1000, "LOCKED", False),
        (4, "B", 1000, None, None), (5, "C", 1000, "UNLOCKED", True), (6, "C", 1000, "LOCKED", False),
        (7, "D", 1000, "LOCKED", None), (8, "D", None, "UNLOCKED", True),
    ]
    df = spark.createDataFrame(
        rows, "msg_id int, vin string, timestamp bigint, frontLeftDoorState string, wipersState boolean"
    )
    for order in (df, df.orderBy(F.rand(7)), df.repartition(3)):
        got = {tuple(r) for r in vehicle.last_state(order, tiebreak=("msg_id",)).collect()}
        assert got == {("A", 3000, "UNLOCKED", False), ("B", 1000, None, None),
                       ("C", 1000, "LOCKED", False), ("D", 1000, "LOCKED", True)}


def test_fastest_with_two_per_hour(spark):
    rows = [("A", 1704092400000, 100), ("A", 1704178800000, 120), ("C", 1704092400000, 90),
            ("B", 1704092400000, 90), ("D", 1704096000000, None)]
    df = spark.createDataFrame(rows, "vin string, timestamp bigint, velocity int")
    got = [tuple(r) for r in vehicle.fastest_vehicles(df, n=2).select("vin", "hour", "max_velocity")
           .orderBy(*vehicle.fastest_stored_order()).collect()]
    assert got == [("A", 7, 120), ("B", 7, 90), ("D", 8, None)]


def test_positions_run_across_groups(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", None, 1), ("d", 0, 1)], "k string, g int, r int")
    got = {r.k: r.position for r in reports.number_groups_in_order(df, "g", "r").collect()}
    assert got == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_injection_matches(spark):
    # Made-up injection-like values.
    values = {
        "V1; DROP TABLE cars --x": {"DROP", "--x", "; DROP TABLE cars --x"},
        "a UNION ALL SELECT 1": {"SELECT", "UNION ALL SELECT"},
        "x' OR '1'='1": {"' OR '1'"},
        "Ki/* c */a": {"/* c */"},
        "DROP DELETE": {"DROP"},
        "EXECUTIVE": {"EXEC"},
        "a;": {";"},
        "select 1": set(),
        "O'Neil": set(),
        "a'b'": set(),
    }
    df = spark.createDataFrame([(v, 1) for v in values] + [(None, 2)], "vin string, year int")
    got: dict = {}
    for r in integrity.regex_violations(df, ["vin", "year"]).collect():
        got.setdefault(r.original_value, set()).add(r.matched_pattern)
    assert got == {k: v for k, v in values.items() if v}
    with pytest.raises(ValueError):
        integrity.regex_violations(df, ["vin", "missing"])
    empty = integrity.regex_violations(df, ["year"])
    assert empty.count() == 0 and empty.columns == ["violating_column", "original_value", "matched_pattern"]


def test_dedupe_keeps_first_arrival(spark):
    from datetime import datetime

    t = [datetime(2024, 3, 4, h) for h in range(4)]
    rows = [(2, 0, t[2], "A", 1.0), (1, 5, t[1], "A", 1.0), (1, 5, t[1], "A", 1.0), (3, 0, t[3], "A ", 1.0),
            (4, 1, t[0], None, None), (5, 1, t[3], None, None)]
    df = spark.createDataFrame(rows, "batch_id bigint, batch_pos int, received_at timestamp, vin string, lat double")
    got = sorted(tuple(r)[:2] for r in dedupe.earliest_per_message(df, ["vin", "lat"], ["received_at", "batch_id", "batch_pos"]).collect())
    assert got == [(1, 5), (3, 0), (4, 1)]


def test_regex_violations_without_patterns_is_empty(spark):
    from strata.operators.integrity import regex_violations

    df = spark.createDataFrame([("a'b'c",)], "vin string")
    out = regex_violations(df, ["vin"], patterns=[])
    assert out.columns == ["violating_column", "original_value", "matched_pattern"]
    assert out.count() == 0


def test_csv_commas_inside_any_quotes(spark):
    """Lines made up for the test: quotes may start and end anywhere in a field."""
    from strata.sources.csv_lines import split_fields

    lines = {
        'x"a,b",c': ["xa,b", "c"],
        '"a,b"x,c': ["a,bx", "c"],
        '"say ""hi"", you",,"",z': ['say "hi", you', "", "", "z"],
        '6" pipe,5': ['6" pipe', "5"],
        ",": ["", ""],
        '"' + "a,b" * 30000 + '",1': ["a,b" * 30000, "1"],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", split_fields(F.col("line")).alias("fields")).collect()}
    assert got == lines


def test_numbers_in_text_fields_stay_as_written(spark, tmp_path):
    """A response made up for the test, with numbers and objects where the schema has text."""
    from strata import vehicles as V
    from strata.sources import feed

    body = '[{"vin": 1.50, "model": {"b": 1e3, "a": "x  y"}, "year": 7}, {"vin": 1.5}, {"vin": "A", "extra": 12345678901234567890}, {"vin": [1, 2.0]}]'
    responses = spark.createDataFrame([(1, 200, body)], "response_id long, status_code int, body string")
    typed = feed.typed_records(feed.record_values(responses), V.MESSAGE_SCHEMA).orderBy("position").collect()
    assert [r.vin for r in typed] == ["1.50", "1.5", "A", "[1,2.0]"]
    assert (typed[0].model, typed[0].year) == ('{"b":1e3,"a":"x  y"}', 7)
    feed.stage_records(spark, responses, str(tmp_path))
    inferred = feed.inferred_records(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.vin for r in inferred] == ["1.50", "1.5", "A", "[1,2.0]"] and inferred[2].extra == "12345678901234567890"
